"""Lead times from order creation to delivery and invoice, on-time rates and
lead-time percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions.dates import days_between, month_start
from ordertrail.operators.flow import DELIVERY, INVOICE, ORDER, distinct_edges, edge_kind
from ordertrail.operators.headers import header_attributes
from ordertrail.sources.tables import ErpTables

PERCENTILES = (50, 90, 99)


def order_to_delivery_lead_time(vbak: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Per distinct order -> delivery edge: days from order creation to delivery
    and lateness against the requested delivery date (negative when early)."""
    headers = header_attributes(vbak, ["ERDAT", "VDATU", "VKORG"]).select(
        "MANDT", F.col("VBELN").alias("VBELV"), "VKORG",
        F.col("ERDAT").alias("order_date"), F.col("VDATU").alias("requested_date"),
    )
    edges = distinct_edges(vbfa, ["ERDAT"]).where(edge_kind(ORDER, DELIVERY))
    rows = edges.join(headers, ["MANDT", "VBELV"], "inner")
    return rows.select(
        "MANDT", "VBELV", "POSNV", "VBELN", "POSNN", "VKORG", "order_date", "requested_date",
        F.col("ERDAT").alias("delivery_date"),
        days_between("ERDAT", "order_date").alias("lead_days"),
        days_between("ERDAT", "requested_date").alias("days_late"),
    )


ORDER_TO_DELIVERY_LEAD_TIME_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(ERDAT) AS ERDAT, max(VDATU) AS VDATU, max(VKORG) AS VKORG FROM vbak
           GROUP BY MANDT, VBELN)
SELECT e.MANDT, e.VBELV, e.POSNV, e.VBELN, e.POSNN, h.VKORG, h.ERDAT AS order_date, h.VDATU AS requested_date,
       e.ERDAT AS delivery_date, CAST(e.ERDAT - h.ERDAT AS INTEGER) AS lead_days,
       CAST(e.ERDAT - h.VDATU AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM vbfa) e JOIN h ON e.MANDT = h.MANDT AND e.VBELV = h.VBELN
WHERE e.VBTYP_V = 'C' AND e.VBTYP_N = 'J'
"""


def order_to_invoice_cycle_time(vbak: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Per invoiced order item: first delivery and first invoice date, and days
    to each from order creation.

    Invoices count directly (order -> invoice edges) or through the item's
    deliveries (delivery -> invoice edges).  All three date contributions are
    stacked and reduced with one aggregation per order item.
    """
    edges = distinct_edges(vbfa, ["ERDAT"])
    deliveries = edges.where(edge_kind(ORDER, DELIVERY))
    invoice_per_delivery = (
        edges.where(edge_kind(DELIVERY, INVOICE))
        .groupBy("MANDT", "VBELV", "POSNV").agg(F.min("ERDAT").alias("inv_date"))
    )
    d, i = deliveries.alias("d"), invoice_per_delivery.alias("i")
    via_delivery = d.join(
        i, (F.col("d.MANDT") == F.col("i.MANDT")) & (F.col("d.VBELN") == F.col("i.VBELV"))
        & (F.col("d.POSNN") == F.col("i.POSNV")), "inner"
    ).select(F.col("d.MANDT").alias("MANDT"), F.col("d.VBELV").alias("VBELV"), F.col("d.POSNV").alias("POSNV"),
             F.lit(None).cast("date").alias("del_date"), F.col("i.inv_date").alias("inv_date"))
    direct = edges.where(edge_kind(ORDER, INVOICE)).select(
        "MANDT", "VBELV", "POSNV", F.lit(None).cast("date").alias("del_date"), F.col("ERDAT").alias("inv_date"))
    delivered = deliveries.select(
        "MANDT", "VBELV", "POSNV", F.col("ERDAT").alias("del_date"), F.lit(None).cast("date").alias("inv_date"))
    per_item = delivered.unionByName(direct).unionByName(via_delivery).groupBy("MANDT", "VBELV", "POSNV").agg(
        F.min("del_date").alias("first_delivery"), F.min("inv_date").alias("first_invoice")
    ).where(F.col("first_invoice").isNotNull())
    headers = header_attributes(vbak, ["ERDAT"]).select(
        "MANDT", F.col("VBELN").alias("VBELV"), F.col("ERDAT").alias("order_date"))
    return per_item.join(headers, ["MANDT", "VBELV"], "inner").select(
        "MANDT", "VBELV", "POSNV", "order_date", "first_delivery", "first_invoice",
        days_between("first_delivery", "order_date").alias("days_to_delivery"),
        days_between("first_invoice", "order_date").alias("days_to_invoice"),
    )


ORDER_TO_INVOICE_CYCLE_TIME_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
dl AS (SELECT * FROM e WHERE VBTYP_V = 'C' AND VBTYP_N = 'J'),
iv AS (SELECT MANDT, VBELV, POSNV, min(ERDAT) AS d FROM e WHERE VBTYP_V = 'J' AND VBTYP_N = 'M'
       GROUP BY MANDT, VBELV, POSNV),
c AS (SELECT MANDT, VBELV, POSNV, ERDAT AS del_date, NULL::DATE AS inv_date FROM dl
      UNION ALL SELECT MANDT, VBELV, POSNV, NULL, ERDAT FROM e WHERE VBTYP_V = 'C' AND VBTYP_N = 'M'
      UNION ALL SELECT dl.MANDT, dl.VBELV, dl.POSNV, NULL, iv.d FROM dl JOIN iv
        ON dl.MANDT = iv.MANDT AND dl.VBELN = iv.VBELV AND dl.POSNN = iv.POSNV),
p AS (SELECT MANDT, VBELV, POSNV, min(del_date) AS first_delivery, min(inv_date) AS first_invoice FROM c
      GROUP BY MANDT, VBELV, POSNV),
h AS (SELECT MANDT, VBELN, max(ERDAT) AS ERDAT FROM vbak GROUP BY MANDT, VBELN)
SELECT p.MANDT, p.VBELV, p.POSNV, h.ERDAT AS order_date, p.first_delivery, p.first_invoice,
       CAST(p.first_delivery - h.ERDAT AS INTEGER) AS days_to_delivery,
       CAST(p.first_invoice - h.ERDAT AS INTEGER) AS days_to_invoice
FROM p JOIN h ON p.MANDT = h.MANDT AND p.VBELV = h.VBELN WHERE p.first_invoice IS NOT NULL
"""


def on_time_delivery_rate_by_org(vbak: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Share of deliveries made by the requested date per client, sales
    organisation and month of the requested date."""
    rows = order_to_delivery_lead_time(vbak, vbfa).where(F.col("days_late").isNotNull())
    agg = rows.groupBy("MANDT", "VKORG", month_start("requested_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("days_late") <= 0, 1)).alias("on_time"),
    )
    return agg.withColumn("on_time_rate", F.col("on_time").cast("double") / F.col("deliveries").cast("double"))


ON_TIME_DELIVERY_RATE_BY_ORG_SQL = f"""
WITH l AS ({ORDER_TO_DELIVERY_LEAD_TIME_SQL})
SELECT MANDT, VKORG, CAST(date_trunc('month', requested_date) AS DATE) AS month, count(*) AS deliveries,
       count(*) FILTER (WHERE days_late <= 0) AS on_time,
       CAST(count(*) FILTER (WHERE days_late <= 0) AS DOUBLE) / count(*) AS on_time_rate
FROM l WHERE days_late IS NOT NULL GROUP BY ALL
"""


def lead_time_percentiles(vbak: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of lead days per client and sales
    organisation: the value at position ceil(p * n) of the sorted values.

    Computed from a histogram of (group, lead days): lead days are whole days,
    so the histogram is small whatever the row count, and a running sum over
    it locates each position without sorting any group's rows in one task.
    """
    group = ["MANDT", "VKORG"]
    rows = order_to_delivery_lead_time(vbak, vbfa).where(F.col("lead_days").isNotNull())
    hist = rows.groupBy(*group, "lead_days").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(*group).orderBy("lead_days").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("c").over(running)).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*group)))
    cols = []
    for p in PERCENTILES:
        position = F.floor((F.col("n") * p + 99) / 100)  # ceil(n * p / 100) in integers
        cols.append(F.min(F.when(F.col("cum") >= position, F.col("lead_days"))).cast("int").alias(f"p{p}"))
    return hist.groupBy(*group).agg(F.max("n").cast("bigint").alias("n"), *cols)


LEAD_TIME_PERCENTILES_SQL = f"""
WITH l AS ({ORDER_TO_DELIVERY_LEAD_TIME_SQL}),
r AS (SELECT MANDT, VKORG, lead_days, row_number() OVER (PARTITION BY MANDT, VKORG ORDER BY lead_days) AS rn,
             count(*) OVER (PARTITION BY MANDT, VKORG) AS n FROM l WHERE lead_days IS NOT NULL)
SELECT MANDT, VKORG, max(n) AS n,
       CAST(max(lead_days) FILTER (WHERE rn = (n * 50 + 99) // 100) AS INTEGER) AS p50,
       CAST(max(lead_days) FILTER (WHERE rn = (n * 90 + 99) // 100) AS INTEGER) AS p90,
       CAST(max(lead_days) FILTER (WHERE rn = (n * 99 + 99) // 100) AS INTEGER) AS p99
FROM r GROUP BY MANDT, VKORG
"""


def lead_time_percentiles_approx(vbak: DataFrame, vbfa: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead days per client and
    sales organisation, one mergeable quantile sketch per group (relative rank
    error about 1 / ``accuracy``), with the exact row count."""
    rows = order_to_delivery_lead_time(vbak, vbfa).where(F.col("lead_days").isNotNull())
    agg = rows.groupBy("MANDT", "VKORG").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_days", [p / 100 for p in PERCENTILES], accuracy).alias("q"),
    )
    return agg.select("MANDT", "VKORG", "n", *[F.col("q")[i].cast("int").alias(f"p{p}")
                                              for i, p in enumerate(PERCENTILES)])


def order_to_delivery_lead_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_to_delivery_lead_time(t.vbak, t.vbfa)


def order_to_invoice_cycle_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_to_invoice_cycle_time(t.vbak, t.vbfa)


def on_time_delivery_rate_by_org_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return on_time_delivery_rate_by_org(t.vbak, t.vbfa)


def lead_time_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return lead_time_percentiles(t.vbak, t.vbfa)


def lead_time_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return lead_time_percentiles_approx(t.vbak, t.vbfa)
