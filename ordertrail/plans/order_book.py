"""The order book: what is ordered and not yet delivered, rolled forward month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.operators.flow import DELIVERY, ORDER, distinct_edges, edge_kind
from ordertrail.operators.headers import sales_order_items
from ordertrail.sources.tables import ErpTables

BOOK = ["MANDT", "VKORG", "VRKME"]


def order_book_by_month(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Opening quantity, orders, deliveries and closing quantity per client, sales organisation, unit and month.

    A book runs without gaps from its first month to the last one in which its client had
    any movement.  Service items and rejected ones are left out; an order counts in
    the month of its header, a delivery in its own.  Over-deliveries count in full, so
    a balance may be negative.

    Quantities are summed per book and month before anything is put in order, so a
    window holds one row a month.
    """
    items = sales_order_items(vbap, vbak, ["POSNR", "PSTYV", "KWMENG", "VRKME"], ["VKORG", "ERDAT"]).where(
        (F.col("PSTYV").isNull() | (F.col("PSTYV") != "TAD")) & F.col("KWMENG").isNotNull() & F.col("ERDAT").isNotNull())
    deliveries = distinct_edges(vbfa, ["RFMNG", "ERDAT"]).where(
        edge_kind(ORDER, DELIVERY) & F.col("RFMNG").isNotNull() & F.col("ERDAT").isNotNull())
    deliveries = deliveries.select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNR"), "RFMNG", F.col("ERDAT").alias("delivered_on"))

    none, month = F.lit(0).cast("decimal(15,3)"), lambda day: F.trunc(day, "month").alias("month")
    ordered = items.select(*BOOK, month("ERDAT"), F.col("KWMENG").alias("ordered"), none.alias("delivered"))
    delivered = items.join(deliveries, ["MANDT", "VBELN", "POSNR"]).select(
        *BOOK, month("delivered_on"), none.alias("ordered"), F.col("RFMNG").alias("delivered"))
    moved = ordered.unionAll(delivered).groupBy(*BOOK, "month").agg(F.sum("ordered").alias("ordered_qty"), F.sum("delivered").alias("delivered_qty"))

    by_month = Window.partitionBy(*BOOK).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.max("month").over(Window.partitionBy("MANDT")))
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("_month")
    moves = lambda quantity: F.when(F.col("_month") == F.col("month"), F.col(quantity)).otherwise(F.lit(0)).cast("decimal(25,3)").alias(quantity)
    book = moved.withColumn("until", until).select(*BOOK, "month", "ordered_qty", "delivered_qty", months)
    book = book.select(*BOOK, F.col("_month").alias("month"), moves("ordered_qty"), moves("delivered_qty"))
    change = F.col("ordered_qty") - F.col("delivered_qty")
    closing = F.sum(change).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return book.withColumn("_closing", closing).select(
        *BOOK, "month", (F.col("_closing") - change).cast("decimal(26,3)").alias("opening_qty"), "ordered_qty", "delivered_qty",
        F.col("_closing").cast("decimal(26,3)").alias("closing_qty"))


ORDER_BOOK_BY_MONTH_SQL = """
WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(VKORG) AS VKORG, max(ERDAT) AS day FROM vbak GROUP BY ALL),
i AS (SELECT i.MANDT, h.VKORG, i.VRKME, i.VBELN, i.POSNR, i.KWMENG, h.day
      FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
      WHERE h.VBTYP = 'C' AND h.day IS NOT NULL AND i.KWMENG IS NOT NULL AND coalesce(i.ABGRU, '') = '' AND i.PSTYV IS DISTINCT FROM 'TAD'),
m AS (SELECT MANDT, VKORG, VRKME, date_trunc('month', day)::DATE AS month, KWMENG AS o, 0 AS d FROM i
      UNION ALL
      SELECT i.MANDT, i.VKORG, i.VRKME, date_trunc('month', f.ERDAT)::DATE, 0, f.RFMNG
      FROM i JOIN (SELECT DISTINCT * FROM vbfa) f ON f.MANDT = i.MANDT AND f.VBELV = i.VBELN AND f.POSNV = i.POSNR
      WHERE f.VBTYP_V = 'C' AND f.VBTYP_N = 'J' AND f.RFMNG IS NOT NULL AND f.ERDAT IS NOT NULL),
g AS (SELECT MANDT, VKORG, VRKME, min(month) AS first FROM m GROUP BY ALL),
l AS (SELECT MANDT, max(month) AS last FROM m GROUP BY ALL),
c AS (SELECT g.*, unnest(generate_series(first::TIMESTAMP, last::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM g JOIN l ON g.MANDT = l.MANDT),
q AS (SELECT c.MANDT, c.VKORG, c.VRKME, c.month, coalesce(sum(m.o), 0) AS o, coalesce(sum(m.d), 0) AS d
      FROM c LEFT JOIN m ON c.MANDT = m.MANDT AND c.VKORG IS NOT DISTINCT FROM m.VKORG AND c.VRKME IS NOT DISTINCT FROM m.VRKME AND c.month = m.month
      GROUP BY ALL)
SELECT MANDT, VKORG, VRKME, month,
       coalesce(sum(o - d) OVER (PARTITION BY MANDT, VKORG, VRKME ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_qty,
       o AS ordered_qty, d AS delivered_qty,
       sum(o - d) OVER (PARTITION BY MANDT, VKORG, VRKME ORDER BY month) AS closing_qty
FROM q
"""


def order_book_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_book_by_month(t.vbak, t.vbap, t.vbfa)
