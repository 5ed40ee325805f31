"""What customers do after an order: order again, or send goods back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.operators.flow import DELIVERY, ORDER, RETURNS_ORDER, distinct_edges, edge_kind
from ordertrail.operators.headers import header_attributes, sales_order_items
from ordertrail.sources.tables import ErpTables


def customer_retention_cohorts(vbak: DataFrame) -> DataFrame:
    """Per client and month of first order: how many customers order again in each later month.

    Every cohort has a row for each month up to its client's last one with an order.
    A customer shrinks to the set of its months before anything else happens, so
    neither a very busy customer nor a large cohort meets in one task.
    """
    orders = header_attributes(vbak, ["VBTYP", "KUNNR", "ERDAT"]).where(
        (F.col("VBTYP") == ORDER) & F.col("KUNNR").isNotNull() & F.col("ERDAT").isNotNull())
    customers = orders.groupBy("MANDT", "KUNNR").agg(F.collect_set(F.trunc("ERDAT", "month")).alias("months"))
    active = customers.select("MANDT", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    active = active.groupBy("MANDT", "cohort_month", "month").count()

    # Every customer is active in its first month, so a cohort's first row has its size.
    cohort = Window.partitionBy("MANDT", "cohort_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(cohort), -1), F.max("month").over(Window.partitionBy("MANDT")))
    filled = active.withColumns({"customers": F.first("count").over(cohort), "until": until}).select(
        "*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("then"))
    seen = F.when(F.col("then") == F.col("month"), F.col("count")).otherwise(F.lit(0))
    return filled.select(
        "MANDT", "cohort_month", F.months_between("then", "cohort_month").cast("int").alias("months_since"),
        "customers", seen.alias("active_customers"), (seen / F.col("customers")).alias("retention"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH h AS (SELECT MANDT, max(KUNNR) AS KUNNR, date_trunc('month', max(ERDAT)) AS month FROM vbak GROUP BY MANDT, VBELN HAVING max(VBTYP) = 'C'),
o AS (SELECT DISTINCT * FROM h WHERE KUNNR IS NOT NULL AND month IS NOT NULL),
c AS (SELECT MANDT, KUNNR, min(month) AS cohort FROM o GROUP BY ALL),
s AS (SELECT MANDT, cohort, count(*) AS customers FROM c GROUP BY ALL),
l AS (SELECT MANDT, max(month) AS last FROM o GROUP BY ALL),
g AS (SELECT s.*, unnest(generate_series(cohort::TIMESTAMP, last::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM s JOIN l USING (MANDT)),
a AS (SELECT c.MANDT, c.cohort, o.month, count(*) AS n FROM o JOIN c USING (MANDT, KUNNR) GROUP BY ALL)
SELECT g.MANDT, g.cohort::DATE, date_diff('month', g.cohort, g.month)::INT, customers, coalesce(n, 0), coalesce(n, 0) / customers
FROM g LEFT JOIN a ON a.MANDT = g.MANDT AND a.cohort = g.cohort AND a.month = g.month
"""


def return_origins(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Each returned item with the latest earlier delivery of its material to the same customer.

    The flow does not link returns to sales, so this is the likeliest origin; one
    delivery may be the origin of several returns.  Deliveries and returns shrink to
    one row per client, material, customer and day before the search, which then
    looks back over days, not over all pairs of a customer's deliveries and returns.
    """
    same = ["MANDT", "MATNR", "KUNNR"]
    returned = sales_order_items(vbap, vbak, ["POSNR", "MATNR", "KWMENG"], ["VBTYP", "KUNNR", "ERDAT"], require_order=False).where(
        F.col("VBTYP") == RETURNS_ORDER).drop("VBTYP").withColumnRenamed("ERDAT", "day")
    orders = header_attributes(vbak, ["KUNNR"]).withColumnRenamed("VBELN", "VBELV")
    deliveries = distinct_edges(vbfa, ["ERDAT", "MATNR"]).where(edge_kind(ORDER, DELIVERY)).join(orders, ["MANDT", "VBELV"])
    origin = F.struct("ERDAT", "VBELN", "POSNN", "VBELV", "POSNV")
    delivered = deliveries.select(*same, F.col("ERDAT").alias("day"), origin.alias("origin"), F.lit(False).alias("asked"))
    kind = delivered.schema["origin"].dataType
    asked = returned.select(*same, "day", F.lit(None).cast(kind).alias("origin"), F.lit(True).alias("asked"))
    days = delivered.unionAll(asked).dropna(subset=[*same, "day"]).groupBy(*same, "day").agg(
        F.max("origin").alias("origin"), F.bool_or("asked").alias("asked"))
    latest = F.last("origin", ignorenulls=True).over(Window.partitionBy(*same).orderBy("day"))
    origins = days.withColumn("origin", latest).where("asked and origin is not null").drop("asked")
    return returned.join(origins, [*same, "day"], "left").select(
        "MANDT", F.col("VBELN").alias("ReturnOrder"), F.col("POSNR").alias("ReturnItem"), "MATNR",
        F.col("KWMENG").alias("returned_qty"), F.col("day").alias("returned_on"),
        F.col("origin.VBELN").alias("DeliveryNumber"), F.col("origin.POSNN").alias("DeliveryItem"),
        F.col("origin.VBELV").alias("SalesOrder"), F.col("origin.POSNV").alias("SalesItem"),
        F.col("origin.ERDAT").alias("delivered_on"), F.datediff("day", "origin.ERDAT").alias("days_to_return"))


RETURN_ORIGINS_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(KUNNR) AS KUNNR, max(ERDAT) AS day FROM vbak GROUP BY ALL),
r AS (SELECT i.MANDT, i.VBELN, i.POSNR, i.MATNR, i.KWMENG, h.KUNNR, h.day
      FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
      WHERE h.VBTYP = 'H' AND coalesce(i.ABGRU, '') = ''),
d AS (SELECT f.*, h.KUNNR FROM vbfa f JOIN h ON f.MANDT = h.MANDT AND f.VBELV = h.VBELN WHERE f.VBTYP_V = 'C' AND f.VBTYP_N = 'J')
SELECT r.MANDT, r.VBELN, r.POSNR, r.MATNR, r.KWMENG, r.day, d.VBELN, d.POSNN, d.VBELV, d.POSNV, d.ERDAT, r.day - d.ERDAT
FROM r LEFT JOIN d ON r.MANDT = d.MANDT AND r.MATNR = d.MATNR AND r.KUNNR = d.KUNNR AND d.ERDAT <= r.day
QUALIFY row_number() OVER (PARTITION BY r.MANDT, r.VBELN, r.POSNR
                           ORDER BY d.ERDAT DESC NULLS LAST, d.VBELN DESC, d.POSNN DESC, d.VBELV DESC, d.POSNV DESC) = 1
"""


def customer_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention_cohorts(ErpTables(spark, data_dir).vbak)


def return_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return return_origins(t.vbak, t.vbap, t.vbfa)
