"""Billing, cancellation and returns reports from the document flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.dates import days_between, month_start
from ordertrail.operators.flow import (
    CANCELLATION,
    INVOICE,
    RETURNS_DELIVERY,
    RETURNS_ORDER,
    distinct_edges,
    edge_kind,
)
from ordertrail.sources.tables import ErpTables


def _zero():
    return F.lit(0).cast("decimal(25,2)")


def billing_by_month_currency(vbfa: DataFrame) -> DataFrame:
    """Invoiced, cancelled and net billed value per client, currency and month.

    Invoices are edges into an invoice ('M'); cancellations are invoice ->
    cancellation ('M' -> 'N') edges.  Each edge counts in the month of its
    own date and in its own currency.  One pass over the distinct edges.
    """
    edges = distinct_edges(vbfa, ["RFWRT", "WAERS", "ERDAT"])
    is_invoice = F.col("VBTYP_N") == INVOICE
    is_cancel = edge_kind(INVOICE, CANCELLATION)
    agg = (
        edges.where(is_invoice | is_cancel)
        .groupBy("MANDT", "WAERS", month_start("ERDAT").alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(is_invoice, F.col("RFWRT"))), _zero())
            .cast("decimal(25,2)").alias("invoiced_value"),
            F.coalesce(F.sum(F.when(is_cancel, F.col("RFWRT"))), _zero())
            .cast("decimal(25,2)").alias("cancelled_value"),
        )
    )
    return agg.withColumn("net_value", F.col("invoiced_value") - F.col("cancelled_value"))


BILLING_BY_MONTH_CURRENCY_SQL = """
SELECT MANDT, WAERS, CAST(date_trunc('month', ERDAT) AS DATE) AS month,
       coalesce(sum(RFWRT) FILTER (WHERE VBTYP_N = 'M'), 0) AS invoiced_value,
       coalesce(sum(RFWRT) FILTER (WHERE VBTYP_V = 'M' AND VBTYP_N = 'N'), 0) AS cancelled_value,
       coalesce(sum(RFWRT) FILTER (WHERE VBTYP_N = 'M'), 0)
         - coalesce(sum(RFWRT) FILTER (WHERE VBTYP_V = 'M' AND VBTYP_N = 'N'), 0) AS net_value
FROM (SELECT DISTINCT * FROM vbfa) WHERE VBTYP_N = 'M' OR (VBTYP_V = 'M' AND VBTYP_N = 'N')
GROUP BY MANDT, WAERS, CAST(date_trunc('month', ERDAT) AS DATE)
"""


def cancelled_invoices(vbfa: DataFrame) -> DataFrame:
    """Cancelled invoice items with cancelled value and days from invoicing to cancelling.

    ``invoiced_on`` is the earliest date of an edge into the invoice item.
    """
    edges = distinct_edges(vbfa, ["RFWRT", "WAERS", "ERDAT"])
    cancels = edges.where(edge_kind(INVOICE, CANCELLATION))
    invoiced = (
        edges.where(F.col("VBTYP_N") == INVOICE)
        .groupBy("MANDT", F.col("VBELN").alias("inv_doc"), F.col("POSNN").alias("inv_item"))
        .agg(F.min("ERDAT").alias("invoiced_on"))
    )
    c, i = cancels.alias("c"), invoiced.alias("i")
    joined = c.join(
        i, (F.col("c.MANDT") == F.col("i.MANDT")) & (F.col("c.VBELV") == F.col("i.inv_doc"))
        & (F.col("c.POSNV") == F.col("i.inv_item")), "left"
    )
    return joined.select(
        F.col("c.MANDT").alias("MANDT"),
        F.col("c.VBELV").alias("InvoiceNumber"),
        F.col("c.POSNV").alias("InvoiceItem"),
        F.col("c.VBELN").alias("CancellationNumber"),
        F.col("c.POSNN").alias("CancellationItem"),
        F.col("c.RFWRT").alias("cancelled_value"),
        F.col("c.WAERS").alias("currency"),
        F.col("c.ERDAT").alias("cancelled_on"),
        F.col("i.invoiced_on").alias("invoiced_on"),
        days_between(F.col("c.ERDAT"), F.col("i.invoiced_on")).alias("days_to_cancel"),
    )


CANCELLED_INVOICES_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
i AS (SELECT MANDT, VBELN, POSNN, min(ERDAT) AS invoiced_on FROM e WHERE VBTYP_N = 'M' GROUP BY MANDT, VBELN, POSNN)
SELECT c.MANDT, c.VBELV AS InvoiceNumber, c.POSNV AS InvoiceItem, c.VBELN AS CancellationNumber,
       c.POSNN AS CancellationItem, c.RFWRT AS cancelled_value, c.WAERS AS currency, c.ERDAT AS cancelled_on,
       i.invoiced_on, CAST(c.ERDAT - i.invoiced_on AS INTEGER) AS days_to_cancel
FROM e c LEFT JOIN i ON c.MANDT = i.MANDT AND c.VBELV = i.VBELN AND c.POSNV = i.POSNN
WHERE c.VBTYP_V = 'M' AND c.VBTYP_N = 'N'
"""


def returns_by_material(vbfa: DataFrame) -> DataFrame:
    """Returned quantity and value per client, material, unit, currency and month."""
    edges = distinct_edges(vbfa, ["RFMNG", "RFWRT", "MEINS", "WAERS", "ERDAT", "MATNR"])
    return (
        edges.where(edge_kind(RETURNS_ORDER, RETURNS_DELIVERY))
        .groupBy("MANDT", "MATNR", "MEINS", "WAERS", month_start("ERDAT").alias("month"))
        .agg(
            F.sum("RFMNG").alias("returned_qty"),
            F.sum("RFWRT").alias("returned_value"),
            F.count(F.lit(1)).alias("return_lines"),
        )
    )


RETURNS_BY_MATERIAL_SQL = """
SELECT MANDT, MATNR, MEINS, WAERS, CAST(date_trunc('month', ERDAT) AS DATE) AS month,
       sum(RFMNG) AS returned_qty, sum(RFWRT) AS returned_value, count(*) AS return_lines
FROM (SELECT DISTINCT * FROM vbfa) WHERE VBTYP_V = 'H' AND VBTYP_N = 'T'
GROUP BY MANDT, MATNR, MEINS, WAERS, CAST(date_trunc('month', ERDAT) AS DATE)
"""


def billing_by_month_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_by_month_currency(ErpTables(spark, data_dir).vbfa)


def cancelled_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancelled_invoices(ErpTables(spark, data_dir).vbfa)


def returns_by_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_material(ErpTables(spark, data_dir).vbfa)
