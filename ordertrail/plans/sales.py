"""Sales analytics over orders: intake, hierarchy roll-up, rankings, customers,
prices, material texts and item status.

Header attributes are the greatest non-null values among a document's header
rows; items are distinct item rows of sales orders (category 'C') without a
rejection reason, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.dates import days_between, month_start
from ordertrail.functions.status import decode_status
from ordertrail.operators.headers import header_attributes, sales_order_items
from ordertrail.operators.salting import salt_of, with_every_salt
from ordertrail.operators.topk import top_k_per_group
from ordertrail.sources.tables import ErpTables


def _zero2():
    return F.lit(0).cast("decimal(25,2)")


# --------------------------------------------------------------------------
# Intake and roll-up
# --------------------------------------------------------------------------

def order_intake_by_month(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Orders, items and net value per client, sales organisation, item currency
    and month of order creation.  No currency conversion."""
    items = sales_order_items(vbap, vbak, ["NETWR", "WAERK", "POSNR"], ["VKORG", "ERDAT"])
    return items.groupBy("MANDT", "VKORG", "WAERK", month_start("ERDAT").alias("month")).agg(
        F.countDistinct("VBELN").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("NETWR"), _zero2()).cast("decimal(25,2)").alias("net_value"),
    )


_HEADERS_SQL = """
h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(VKORG) AS VKORG, max(ERDAT) AS ERDAT, max(KUNNR) AS KUNNR,
             max(VDATU) AS VDATU FROM vbak GROUP BY MANDT, VBELN),
it AS (SELECT i.*, h.VKORG, h.ERDAT AS H_ERDAT, h.KUNNR FROM (SELECT DISTINCT * FROM vbap) i
       JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
       WHERE h.VBTYP = 'C' AND (i.ABGRU IS NULL OR i.ABGRU = ''))
"""

ORDER_INTAKE_BY_MONTH_SQL = f"""
WITH {_HEADERS_SQL}
SELECT MANDT, VKORG, WAERK, CAST(date_trunc('month', H_ERDAT) AS DATE) AS month, count(DISTINCT VBELN) AS orders,
       count(*) AS items, coalesce(sum(NETWR), 0) AS net_value
FROM it GROUP BY MANDT, VKORG, WAERK, CAST(date_trunc('month', H_ERDAT) AS DATE)
"""


def net_value_hierarchy_rollup(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Net value per currency rolled up the three product-hierarchy levels.

    Level 0 is the currency total (node ''); levels 1, 2 and 3 group on the
    first 5, 10 and 18 characters of PRODH.  A single ``rollup`` computes all
    levels in one aggregation; the cross-currency grand total is dropped.
    """
    items = sales_order_items(vbap, vbak, ["NETWR", "WAERK", "PRODH"])
    levels = items.select(
        "WAERK", "NETWR",
        F.substring("PRODH", 1, 5).alias("p1"),
        F.substring("PRODH", 1, 10).alias("p2"),
        F.substring("PRODH", 1, 18).alias("p3"),
    )
    agg = levels.rollup("WAERK", "p1", "p2", "p3").agg(
        F.coalesce(F.sum("NETWR"), _zero2()).cast("decimal(25,2)").alias("net_value"),
        F.count(F.lit(1)).alias("items"),
        F.grouping_id().alias("gid"),
    ).where(F.col("gid") < 15)
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    node = (F.when(F.col("gid") == 0, F.col("p3")).when(F.col("gid") == 1, F.col("p2"))
            .when(F.col("gid") == 3, F.col("p1")).otherwise(F.lit("")))
    return agg.select("WAERK", level.cast("int").alias("level"), node.alias("node"), "net_value", "items")


NET_VALUE_HIERARCHY_ROLLUP_SQL = f"""
WITH {_HEADERS_SQL}
SELECT WAERK, 0 AS level, '' AS node, coalesce(sum(NETWR), 0) AS net_value, count(*) AS items FROM it GROUP BY WAERK
UNION ALL SELECT WAERK, 1, substr(PRODH, 1, 5), coalesce(sum(NETWR), 0), count(*) FROM it GROUP BY WAERK, substr(PRODH, 1, 5)
UNION ALL SELECT WAERK, 2, substr(PRODH, 1, 10), coalesce(sum(NETWR), 0), count(*) FROM it GROUP BY WAERK, substr(PRODH, 1, 10)
UNION ALL SELECT WAERK, 3, substr(PRODH, 1, 18), coalesce(sum(NETWR), 0), count(*) FROM it GROUP BY WAERK, substr(PRODH, 1, 18)
"""


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------

def top_materials_by_net_value(vbak: DataFrame, vbap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` materials with the highest net order value per client, sales
    organisation and currency; ties go to the smaller material number."""
    items = sales_order_items(vbap, vbak, ["NETWR", "WAERK", "MATNR"], ["VKORG"]).where(F.col("MATNR").isNotNull())
    per_material = items.groupBy("MANDT", "VKORG", "WAERK", "MATNR").agg(F.sum("NETWR").alias("net_value"))
    ranked = top_k_per_group(
        per_material, ["MANDT", "VKORG", "WAERK"], [F.col("net_value").desc_nulls_last(), F.col("MATNR").asc()], k
    )
    return ranked.select("MANDT", "VKORG", "WAERK", F.col("rank").cast("int"), "MATNR", "net_value")


TOP_MATERIALS_BY_NET_VALUE_SQL = f"""
WITH {_HEADERS_SQL},
m AS (SELECT MANDT, VKORG, WAERK, MATNR, sum(NETWR) AS net_value FROM it WHERE MATNR IS NOT NULL
      GROUP BY MANDT, VKORG, WAERK, MATNR),
r AS (SELECT *, row_number() OVER (PARTITION BY MANDT, VKORG, WAERK ORDER BY net_value DESC NULLS LAST, MATNR) AS rank
      FROM m)
SELECT MANDT, VKORG, WAERK, CAST(rank AS INTEGER) AS rank, MATNR, net_value FROM r WHERE rank <= 10
"""


def top_customers_by_net_value(vbak: DataFrame, vbap: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest net order value per client and currency."""
    items = sales_order_items(vbap, vbak, ["NETWR", "WAERK"], ["KUNNR"]).where(F.col("KUNNR").isNotNull())
    per_customer = items.groupBy("MANDT", "WAERK", "KUNNR").agg(
        F.sum("NETWR").alias("net_value"), F.countDistinct("VBELN").alias("orders")
    )
    ranked = top_k_per_group(
        per_customer, ["MANDT", "WAERK"], [F.col("net_value").desc_nulls_last(), F.col("KUNNR").asc()], k
    )
    return ranked.select("MANDT", "WAERK", F.col("rank").cast("int"), "KUNNR", "net_value", "orders")


TOP_CUSTOMERS_BY_NET_VALUE_SQL = f"""
WITH {_HEADERS_SQL},
c AS (SELECT MANDT, WAERK, KUNNR, sum(NETWR) AS net_value, count(DISTINCT VBELN) AS orders FROM it
      WHERE KUNNR IS NOT NULL GROUP BY MANDT, WAERK, KUNNR),
r AS (SELECT *, row_number() OVER (PARTITION BY MANDT, WAERK ORDER BY net_value DESC NULLS LAST, KUNNR) AS rank FROM c)
SELECT MANDT, WAERK, CAST(rank AS INTEGER) AS rank, KUNNR, net_value, orders FROM r WHERE rank <= 20
"""


# --------------------------------------------------------------------------
# Customers, prices, texts, status
# --------------------------------------------------------------------------

def customer_order_frequency(vbak: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, mean days between orders."""
    headers = header_attributes(vbak, ["VBTYP", "KUNNR", "ERDAT"]).where(
        (F.col("VBTYP") == "C") & F.col("KUNNR").isNotNull()
    )
    agg = headers.groupBy("MANDT", "KUNNR").agg(
        F.countDistinct("VBELN").alias("orders"),
        F.min("ERDAT").alias("first_order"),
        F.max("ERDAT").alias("last_order"),
    )
    gap = F.when(F.col("orders") > 1,
                 days_between("last_order", "first_order").cast("double") / (F.col("orders") - 1).cast("double"))
    return agg.select("MANDT", "KUNNR", "orders", "first_order", "last_order", gap.alias("mean_gap_days"))


CUSTOMER_ORDER_FREQUENCY_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(KUNNR) AS KUNNR, max(ERDAT) AS ERDAT FROM vbak
           GROUP BY MANDT, VBELN)
SELECT MANDT, KUNNR, count(DISTINCT VBELN) AS orders, min(ERDAT) AS first_order, max(ERDAT) AS last_order,
       CASE WHEN count(DISTINCT VBELN) > 1 THEN CAST(max(ERDAT) - min(ERDAT) AS DOUBLE) / (count(DISTINCT VBELN) - 1)
       END AS mean_gap_days
FROM h WHERE VBTYP = 'C' AND KUNNR IS NOT NULL GROUP BY MANDT, KUNNR
"""


def material_price_outliers(vbap: DataFrame, z: float = 3.0) -> DataFrame:
    """Items whose unit price lies more than ``z`` population standard deviations
    from the mean unit price of their client, material, unit and currency.

    Group statistics are an aggregate joined back to the items, so a material
    carrying a large share of all items is summarised map-side rather than
    gathered in one task as a window would; the join back is salted.
    """
    group = ["MANDT", "MATNR", "VRKME", "WAERK"]
    items = (
        vbap.select("MANDT", "VBELN", "POSNR", "MATNR", "VRKME", "WAERK", "NETWR", "KWMENG")
        .where(F.col("MATNR").isNotNull() & F.col("NETWR").isNotNull() & F.col("VRKME").isNotNull()
               & F.col("WAERK").isNotNull() & (F.col("KWMENG") > 0))
        .distinct()
        .withColumn("unit_price", F.col("NETWR").cast("double") / F.col("KWMENG").cast("double"))
    )
    stats = items.groupBy(*group).agg(
        F.avg("unit_price").alias("group_mean"), F.stddev_pop("unit_price").alias("group_std")
    ).where(F.col("group_std") > 0)
    salted = items.withColumn("salt", salt_of("VBELN", "POSNR"))
    return salted.join(with_every_salt(stats), [*group, "salt"], "inner").where(
        F.abs(F.col("unit_price") - F.col("group_mean")) > F.lit(z) * F.col("group_std")
    ).select("MANDT", "VBELN", "POSNR", "MATNR", "VRKME", "WAERK", "unit_price", "group_mean", "group_std")


MATERIAL_PRICE_OUTLIERS_SQL = """
WITH i AS (SELECT DISTINCT MANDT, VBELN, POSNR, MATNR, VRKME, WAERK, NETWR, KWMENG FROM vbap
           WHERE MATNR IS NOT NULL AND NETWR IS NOT NULL AND VRKME IS NOT NULL AND WAERK IS NOT NULL AND KWMENG > 0),
p AS (SELECT *, CAST(NETWR AS DOUBLE) / CAST(KWMENG AS DOUBLE) AS unit_price FROM i),
s AS (SELECT MANDT, MATNR, VRKME, WAERK, avg(unit_price) AS group_mean, stddev_pop(unit_price) AS group_std
      FROM p GROUP BY MANDT, MATNR, VRKME, WAERK)
SELECT p.MANDT, p.VBELN, p.POSNR, p.MATNR, p.VRKME, p.WAERK, p.unit_price, s.group_mean, s.group_std
FROM p JOIN s ON p.MANDT = s.MANDT AND p.MATNR = s.MATNR AND p.VRKME = s.VRKME AND p.WAERK = s.WAERK
WHERE s.group_std > 0 AND abs(p.unit_price - s.group_mean) > 3 * s.group_std
"""


def material_text_languages(mara: DataFrame, makt: DataFrame) -> DataFrame:
    """One row per material with its English, German and French texts side by side.

    Several texts of one language resolve to the smallest in code-point order;
    ``languages`` counts the distinct languages having a non-null text.
    """
    texts = makt.groupBy("MANDT", "MATNR").agg(
        F.min(F.when(F.col("SPRAS") == "E", F.col("MAKTX"))).alias("text_e"),
        F.min(F.when(F.col("SPRAS") == "D", F.col("MAKTX"))).alias("text_d"),
        F.min(F.when(F.col("SPRAS") == "F", F.col("MAKTX"))).alias("text_f"),
        F.countDistinct(F.when(F.col("MAKTX").isNotNull(), F.col("SPRAS"))).alias("languages"),
    )
    materials = mara.select("MANDT", "MATNR").distinct()
    return materials.join(texts, ["MANDT", "MATNR"], "left").select(
        "MANDT", "MATNR", "text_e", "text_d", "text_f",
        F.coalesce(F.col("languages"), F.lit(0).cast("bigint")).alias("languages"),
    )


MATERIAL_TEXT_LANGUAGES_SQL = """
WITH t AS (SELECT MANDT, MATNR, min(MAKTX) FILTER (WHERE SPRAS = 'E') AS text_e,
                  min(MAKTX) FILTER (WHERE SPRAS = 'D') AS text_d, min(MAKTX) FILTER (WHERE SPRAS = 'F') AS text_f,
                  count(DISTINCT SPRAS) FILTER (WHERE MAKTX IS NOT NULL) AS languages
           FROM makt GROUP BY MANDT, MATNR)
SELECT m.MANDT, m.MATNR, t.text_e, t.text_d, t.text_f, coalesce(t.languages, 0) AS languages
FROM (SELECT DISTINCT MANDT, MATNR FROM mara) m LEFT JOIN t ON m.MANDT = t.MANDT AND m.MATNR = t.MATNR
"""


def order_status_summary(vbup: DataFrame, vbak: DataFrame) -> DataFrame:
    """Count of order-item status rows per client, sales organisation and
    decoded delivery and billing status."""
    headers = header_attributes(vbak, ["VKORG"])
    rows = vbup.distinct()
    return (
        rows.join(headers, ["MANDT", "VBELN"], "inner")
        .groupBy("MANDT", "VKORG", decode_status("LFSTA").alias("Delivery_Status"),
                 decode_status("FKSTA").alias("Billing_Status"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def _decode(col: str) -> str:
    return (f"CASE {col} WHEN 'A' THEN 'Not Yet Processed' WHEN 'B' THEN 'Partially Processed' "
            f"WHEN 'C' THEN 'Completely Processed' END")


ORDER_STATUS_SUMMARY_SQL = f"""
WITH h AS (SELECT MANDT, VBELN, max(VKORG) AS VKORG FROM vbak GROUP BY MANDT, VBELN)
SELECT u.MANDT, h.VKORG, {_decode('u.LFSTA')} AS Delivery_Status, {_decode('u.FKSTA')} AS Billing_Status,
       count(*) AS items
FROM (SELECT DISTINCT * FROM vbup) u JOIN h ON u.MANDT = h.MANDT AND u.VBELN = h.VBELN
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def order_intake_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_intake_by_month(t.vbak, t.vbap)


def net_value_hierarchy_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return net_value_hierarchy_rollup(t.vbak, t.vbap)


def top_materials_by_net_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return top_materials_by_net_value(t.vbak, t.vbap)


def top_customers_by_net_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return top_customers_by_net_value(t.vbak, t.vbap)


def customer_order_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_frequency(ErpTables(spark, data_dir).vbak)


def material_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return material_price_outliers(ErpTables(spark, data_dir).vbap)


def material_text_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return material_text_languages(t.mara, t.makt)


def order_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_status_summary(t.vbup, t.vbak)
