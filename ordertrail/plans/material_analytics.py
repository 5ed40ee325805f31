"""Material-level analytics: distinct customers, heavy hitters and items bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.headers import distinct_items, not_rejected, sales_order_items
from ordertrail.operators.ranges import with_running_total
from ordertrail.sources.tables import ErpTables


def _customer_items(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    items = sales_order_items(vbap, vbak, ["MATNR"], ["KUNNR"])
    return items.where(F.col("MATNR").isNotNull() & F.col("KUNNR").isNotNull())


def distinct_customers_per_material(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Exact number of distinct customers and orders per client and material.

    Distinct counts are planned as an expansion keyed on the counted value,
    so the rows of a very popular material spread over many tasks.
    """
    return _customer_items(vbak, vbap).groupBy("MANDT", "MATNR").agg(
        F.countDistinct("KUNNR").alias("customers"), F.countDistinct("VBELN").alias("orders"))


DISTINCT_CUSTOMERS_PER_MATERIAL_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(KUNNR) AS KUNNR FROM vbak GROUP BY MANDT, VBELN)
SELECT i.MANDT, i.MATNR, count(DISTINCT h.KUNNR) AS customers, count(DISTINCT i.VBELN) AS orders
FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
WHERE h.VBTYP = 'C' AND h.KUNNR IS NOT NULL AND i.MATNR IS NOT NULL AND (i.ABGRU IS NULL OR i.ABGRU = '')
GROUP BY i.MANDT, i.MATNR
"""


def distinct_customers_per_material_approx(vbak: DataFrame, vbap: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per client and material from mergeable
    HyperLogLog sketches (one pass, fixed memory per group).

    With ``lg_config_k`` 14 the relative standard error is about 0.8%, and
    small counts are held as exact coupon lists, so counts below a few
    hundred come out exact.
    """
    return _customer_items(vbak, vbap).groupBy("MANDT", "MATNR").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("KUNNR", lg_config_k)).alias("approx_customers"))


def material_heavy_hitters_approx(vbap: DataFrame, share: float = 0.01) -> DataFrame:
    """Materials making up at least ``share`` of a client's distinct items.

    Counts per (client, material) are combined map-side and the client totals
    are a second tiny aggregate, so one pass over the items finds every heavy
    material with its item count (exact, hence within any tolerance).
    """
    items = distinct_items(vbap, ["MANDT", "VBELN", "POSNR", "MATNR"]).where(F.col("MATNR").isNotNull())
    per_material = items.groupBy("MANDT", "MATNR").agg(F.count(F.lit(1)).alias("approx_items"))
    totals = per_material.groupBy("MANDT").agg(F.sum("approx_items").alias("n"))
    return per_material.join(totals, "MANDT").where(F.col("approx_items") >= F.lit(share) * F.col("n")).select(
        "MANDT", "MATNR", "approx_items")


def frequent_material_pairs(
    vbap: DataFrame, min_share: float = 0.001, min_orders: int = 2, block: int = 1000
) -> DataFrame:
    """Pairs of materials found together in many orders of one client.

    A pair qualifies when it occurs in at least max(``min_orders``,
    ceil(``min_share`` * orders of the client)) baskets.  Materials in fewer
    orders are dropped first, since none of their pairs can qualify; the pairs of
    each order are then summed where they arise.  An order of more than ``block``
    materials is split, so that its pairs are listed by several tasks.
    """
    items = (
        vbap.where(F.col("MATNR").isNotNull() & not_rejected())
        .select("MANDT", "VBELN", "MATNR").distinct()
    )
    per_client = items.groupBy("MANDT").agg(F.count_distinct("VBELN").alias("orders")).withColumn(
        "min_orders", F.greatest(F.lit(min_orders), F.ceil(F.col("orders") * F.lit(min_share))))
    frequent = items.groupBy("MANDT", "MATNR").agg(F.count(F.lit(1)).alias("n")).join(per_client, "MANDT").where(
        F.col("n") >= F.col("min_orders")).select("MANDT", "MATNR")
    baskets = items.join(frequent, ["MANDT", "MATNR"]).groupBy("MANDT", "VBELN").agg(
        F.collect_list("MATNR").alias("items")).where(F.size("items") > 1)
    blocks = F.ceil(F.size("items") / F.lit(block)).cast("int")
    first = baskets.select("MANDT", "VBELN", blocks.alias("blocks"), F.explode("items").alias("material_a"))
    first = first.withColumn("part", F.pmod(F.hash("material_a"), F.col("blocks"))).drop("blocks")
    second = baskets.select("MANDT", "VBELN", "items", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("part"))
    second = second.select("MANDT", "VBELN", "part", F.explode("items").alias("material_b"))
    pairs = first.join(second, ["MANDT", "VBELN", "part"]).where("material_a < material_b")
    counted = pairs.groupBy("MANDT", "material_a", "material_b").agg(F.count(F.lit(1)).alias("order_count"))
    return counted.join(per_client, "MANDT").where(F.col("order_count") >= F.col("min_orders")).select(
        "MANDT", "material_a", "material_b", "order_count",
        (F.col("order_count") / F.col("orders")).cast("double").alias("support"),
    )


FREQUENT_MATERIAL_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT MANDT, VBELN, MATNR FROM vbap WHERE MATNR IS NOT NULL AND (ABGRU IS NULL OR ABGRU = '')),
o AS (SELECT MANDT, count(DISTINCT VBELN) AS orders FROM i GROUP BY MANDT),
p AS (SELECT a.MANDT, a.MATNR AS material_a, b.MATNR AS material_b, count(*) AS order_count
      FROM i a JOIN i b ON a.MANDT = b.MANDT AND a.VBELN = b.VBELN AND a.MATNR < b.MATNR
      GROUP BY a.MANDT, a.MATNR, b.MATNR)
SELECT p.MANDT, material_a, material_b, order_count, CAST(order_count AS DOUBLE) / o.orders AS support
FROM p JOIN o ON p.MANDT = o.MANDT WHERE order_count >= greatest(2, ceil(0.001 * o.orders))
"""


def distinct_customers_per_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return distinct_customers_per_material(t.vbak, t.vbap)


def distinct_customers_per_material_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return distinct_customers_per_material_approx(t.vbak, t.vbap)


def material_heavy_hitters_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return material_heavy_hitters_approx(ErpTables(spark, data_dir).vbap)


def frequent_material_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_material_pairs(ErpTables(spark, data_dir).vbap)


def material_abc_classes(vbak: DataFrame, vbap: DataFrame, a_limit: str = "0.80", b_limit: str = "0.95") -> DataFrame:
    """Class of every ordered material per client and currency, by its share of the net order value.

    Materials stand from the greatest value to the least, ties by number.  One is in
    class A if those before it hold less than ``a_limit`` of all value, in B if less than
    ``b_limit``, else in C; without a positive value it is in C and has no share.  Limits
    are exact decimals.
    """
    items = sales_order_items(vbap, vbak, ["MATNR", "WAERK", "NETWR"]).where(F.col("MATNR").isNotNull())
    group = ["MANDT", "WAERK"]
    values = items.groupBy(*group, "MATNR").agg(F.coalesce(F.sum("NETWR"), F.lit(0).cast("decimal(25,2)")).alias("net_value"))
    counted = F.greatest("net_value", F.lit(0).cast("decimal(25,2)"))
    # Those without a positive value come last and add nothing.
    ranked = with_running_total(values.withColumn("counted", counted), group, [F.desc("counted"), F.col("MATNR")], "counted")
    below = lambda limit: F.col("before") < F.col("total") * F.lit(Decimal(limit))
    positive = F.col("net_value") > 0
    share = (F.col("before") + F.col("counted")).cast("double") / F.col("total").cast("double")
    return ranked.select(
        *group, "MATNR", "net_value", F.when(positive, share).alias("cumulative_share"),
        F.when(positive & below(a_limit), "A").when(positive & below(b_limit), "B").otherwise("C").alias("abc_class"),
    )


MATERIAL_ABC_CLASSES_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP FROM vbak GROUP BY MANDT, VBELN),
v AS (
  SELECT i.MANDT, i.WAERK, i.MATNR, coalesce(sum(i.NETWR), 0) AS net_value
  FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
  WHERE h.VBTYP = 'C' AND i.MATNR IS NOT NULL AND (i.ABGRU IS NULL OR i.ABGRU = '')
  GROUP BY ALL),
r AS (SELECT *, sum(net_value) OVER (PARTITION BY MANDT, WAERK ORDER BY net_value DESC, MATNR ROWS UNBOUNDED PRECEDING) AS upto,
             sum(net_value) OVER (PARTITION BY MANDT, WAERK) AS total
      FROM v WHERE net_value > 0)
SELECT MANDT, WAERK, MATNR, net_value, upto::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (upto - net_value) * 100 < total * 80 THEN 'A' WHEN (upto - net_value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
UNION ALL SELECT MANDT, WAERK, MATNR, net_value, NULL, 'C' FROM v WHERE net_value <= 0
"""


def material_abc_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return material_abc_classes(t.vbak, t.vbap)
