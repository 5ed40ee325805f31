"""Corrected fulfilment figures from the document flow.

Unlike the published fulfilment report, these count each distinct edge once, keep
deliveries that are not yet invoiced, and sum deliveries and invoices per
order item before joining, so a delivery's quantity is never repeated per
invoice line.  Every per-item figure is an aggregate with a map-side partial
step, joined to the items on the item key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.changelog import latest_by_key
from ordertrail.operators.flow import (
    CANCELLATION,
    DELIVERY,
    INVOICE,
    ORDER,
    RETURNS_DELIVERY,
    delivered_per_order_item,
    distinct_edges,
    edge_kind,
)
from ordertrail.operators.headers import distinct_items, header_attributes, not_rejected
from ordertrail.sources.tables import ErpTables

ITEM = ["MANDT", "VBELN", "POSNR"]


def _zero():
    return F.lit(0).cast("decimal(25,3)")


# --------------------------------------------------------------------------
# Paths that keep unbilled deliveries
# --------------------------------------------------------------------------

def document_flow_open(vbfa: DataFrame) -> DataFrame:
    """Order -> delivery -> invoice paths, keeping deliveries without an invoice.

    Like the flow view, but a left join: a delivery edge with no invoice edge
    gives one row with the invoice columns null, and the delivery columns come
    from the delivery edge itself.
    """
    a = vbfa.where(edge_kind(ORDER, [DELIVERY, RETURNS_DELIVERY])).alias("a")
    b = vbfa.where(F.col("VBTYP_N") == INVOICE).alias("b")
    cond = (
        (F.col("a.MANDT") == F.col("b.MANDT"))
        & (F.col("a.VBELN") == F.col("b.VBELV"))
        & (F.col("a.POSNN") == F.col("b.POSNV"))
    )
    return a.join(b, cond, "left").select(
        F.col("a.MANDT").alias("Client_MANDT"),
        F.col("a.VBELV").alias("SalesOrder_VBELV"),
        F.col("a.POSNV").alias("SalesItem_POSNV"),
        F.col("a.VBELN").alias("DeliveryNumber_VBELV"),
        F.col("a.POSNN").alias("DeliveryItem_POSNV"),
        F.col("b.VBELN").alias("InvoiceNumber_VBELN"),
        F.col("b.POSNN").alias("InvoiceItem_POSNN"),
        F.col("a.RFMNG").alias("DeliveredQty_RFMNG"),
        F.col("a.MEINS").alias("DeliveredUoM_MEINS"),
        F.col("b.RFMNG").alias("InvoiceQty_RFMNG"),
        F.col("b.MEINS").alias("InvoiceUoM_MEINS"),
        F.col("b.RFWRT").alias("InvoiceValue_RFWRT"),
        F.col("b.WAERS").alias("InvoiceCurrency_WAERS"),
    )


DOCUMENT_FLOW_OPEN_SQL = """
SELECT a.MANDT AS Client_MANDT, a.VBELV AS SalesOrder_VBELV, a.POSNV AS SalesItem_POSNV,
       a.VBELN AS DeliveryNumber_VBELV, a.POSNN AS DeliveryItem_POSNV,
       b.VBELN AS InvoiceNumber_VBELN, b.POSNN AS InvoiceItem_POSNN,
       a.RFMNG AS DeliveredQty_RFMNG, a.MEINS AS DeliveredUoM_MEINS,
       b.RFMNG AS InvoiceQty_RFMNG, b.MEINS AS InvoiceUoM_MEINS,
       b.RFWRT AS InvoiceValue_RFWRT, b.WAERS AS InvoiceCurrency_WAERS
FROM (SELECT * FROM vbfa WHERE VBTYP_V = 'C' AND VBTYP_N IN ('J', 'T')) a
LEFT JOIN (SELECT * FROM vbfa WHERE VBTYP_N = 'M') b
  ON a.MANDT = b.MANDT AND a.VBELN = b.VBELV AND a.POSNN = b.POSNV
"""


# --------------------------------------------------------------------------
# Reconciled fulfilment
# --------------------------------------------------------------------------

def delivered_and_billed_per_item(vbfa: DataFrame) -> DataFrame:
    """Per order item: delivered quantity (order -> 'J'/'T' edges) and billed
    quantity (invoice edges out of those deliveries), distinct edges, nulls as 0.

    Both contributions are stacked and summed in one aggregation keyed on the
    order item, so the items need only one join.
    """
    edges = distinct_edges(vbfa, ["RFMNG"])
    deliveries = edges.where(edge_kind(ORDER, [DELIVERY, RETURNS_DELIVERY]))
    billed_per_delivery = (
        edges.where(F.col("VBTYP_N") == INVOICE)
        .groupBy("MANDT", "VBELV", "POSNV").agg(F.sum("RFMNG").alias("billed"))
    )
    # A delivery item that several kinds of edge lead to is billed once.
    delivery_items = deliveries.select("MANDT", "VBELV", "POSNV", "VBELN", "POSNN").distinct()
    d, b = delivery_items.alias("d"), billed_per_delivery.alias("b")
    billed = d.join(
        b, (F.col("d.MANDT") == F.col("b.MANDT")) & (F.col("d.VBELN") == F.col("b.VBELV"))
        & (F.col("d.POSNN") == F.col("b.POSNV")), "inner"
    ).select(F.col("d.MANDT").alias("MANDT"), F.col("d.VBELV").alias("VBELN"), F.col("d.POSNV").alias("POSNR"),
             _zero().alias("delivered"), F.col("b.billed").cast("decimal(25,3)").alias("billed"))
    delivered = deliveries.select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNR"),
        F.col("RFMNG").cast("decimal(25,3)").alias("delivered"), _zero().alias("billed"),
    )
    return delivered.unionByName(billed).groupBy(*ITEM).agg(
        F.coalesce(F.sum("delivered"), _zero()).alias("delivered"),
        F.coalesce(F.sum("billed"), _zero()).alias("billed"),
    )


def reconciled_fulfillment(items: DataFrame, vbak: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Ordered, delivered, billed and pending quantities per client, material,
    sales organisation, sales unit and currency, for the given item rows.

    Items need a header; the organisation is the greatest non-null VKORG of
    the header's rows.  No unit or currency conversion; cancellations are not
    applied.
    """
    headers = header_attributes(vbak, ["VKORG"])
    per_item = delivered_and_billed_per_item(vbfa)
    rows = (
        items.join(headers, ["MANDT", "VBELN"], "inner")
        .join(per_item, ITEM, "left")
    )
    agg = rows.groupBy("MANDT", "MATNR", "VKORG", "VRKME", "WAERK").agg(
        F.coalesce(F.sum("KWMENG"), _zero()).cast("decimal(25,3)").alias("ordered_qty"),
        F.coalesce(F.sum("delivered"), _zero()).cast("decimal(25,3)").alias("delivered_qty"),
        F.coalesce(F.sum("billed"), _zero()).cast("decimal(25,3)").alias("billed_qty"),
    )
    return agg.select(
        "MANDT", "MATNR", "VKORG", "VRKME", "WAERK", "ordered_qty", "delivered_qty", "billed_qty",
        (F.col("ordered_qty") - F.col("delivered_qty")).alias("pending_delivery_qty"),
        (F.col("delivered_qty") - F.col("billed_qty")).alias("pending_billing_qty"),
    )


_ITEM_COLS = ["MANDT", "VBELN", "POSNR", "MATNR", "VRKME", "WAERK", "KWMENG"]


def fulfillment_reconciled(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Reconciled fulfilment over the loaded item snapshot (distinct item rows)."""
    return reconciled_fulfillment(distinct_items(vbap, _ITEM_COLS), vbak, vbfa)


def fulfillment_from_change_log(vbak: DataFrame, vbap_changes: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Reconciled fulfilment over the current items rebuilt from the change log."""
    # The whole row is carried so that items tied on every ordering field
    # resolve exactly as in vbap_latest_by_key.
    return reconciled_fulfillment(latest_by_key(vbap_changes).select(*_ITEM_COLS), vbak, vbfa)


_EDGES_SQL = "(SELECT DISTINCT * FROM vbfa)"
_PER_ITEM_SQL = f"""
e AS {_EDGES_SQL},
dl AS (SELECT * FROM e WHERE VBTYP_V = 'C' AND VBTYP_N IN ('J', 'T')),
bd AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS billed FROM e WHERE VBTYP_N = 'M' GROUP BY MANDT, VBELV, POSNV),
pi AS (
  SELECT MANDT, VBELN, POSNR, coalesce(sum(delivered), 0) AS delivered, coalesce(sum(billed), 0) AS billed FROM (
    SELECT MANDT, VBELV AS VBELN, POSNV AS POSNR, RFMNG AS delivered, 0 AS billed FROM dl
    UNION ALL
    SELECT di.MANDT, di.VBELV, di.POSNV, 0, bd.billed FROM (SELECT DISTINCT MANDT, VBELV, POSNV, VBELN, POSNN FROM dl) di JOIN bd
      ON di.MANDT = bd.MANDT AND di.VBELN = bd.VBELV AND di.POSNN = bd.POSNV
  ) GROUP BY MANDT, VBELN, POSNR),
h AS (SELECT MANDT, VBELN, max(VKORG) AS VKORG FROM vbak GROUP BY MANDT, VBELN)
"""


def _reconciled_sql(items_sql: str) -> str:
    return f"""
WITH it AS ({items_sql}),
{_PER_ITEM_SQL},
r AS (SELECT it.*, h.VKORG, pi.delivered, pi.billed FROM it JOIN h ON it.MANDT = h.MANDT AND it.VBELN = h.VBELN
      LEFT JOIN pi ON it.MANDT = pi.MANDT AND it.VBELN = pi.VBELN AND it.POSNR = pi.POSNR)
SELECT MANDT, MATNR, VKORG, VRKME, WAERK, coalesce(sum(KWMENG), 0) AS ordered_qty,
       coalesce(sum(delivered), 0) AS delivered_qty, coalesce(sum(billed), 0) AS billed_qty,
       coalesce(sum(KWMENG), 0) - coalesce(sum(delivered), 0) AS pending_delivery_qty,
       coalesce(sum(delivered), 0) - coalesce(sum(billed), 0) AS pending_billing_qty
FROM r GROUP BY MANDT, MATNR, VKORG, VRKME, WAERK
"""


FULFILLMENT_RECONCILED_SQL = _reconciled_sql("SELECT DISTINCT * FROM vbap")


def _latest_items_sql() -> str:
    from ordertrail.plans.change_log import VBAP_LATEST_BY_KEY_SQL

    return VBAP_LATEST_BY_KEY_SQL


FULFILLMENT_FROM_CHANGE_LOG_SQL = _reconciled_sql(_latest_items_sql())


# --------------------------------------------------------------------------
# Open orders and fill rate
# --------------------------------------------------------------------------

def open_order_items(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Distinct order items with their delivered quantity (order -> 'J' edges, 0 if none).

    Order items: some header row has category 'C', no rejection reason, and
    item category other than 'TAD' (services).  ``requested_date`` is the
    smallest non-null requested delivery date among the header's rows.
    """
    headers = vbak.groupBy("MANDT", "VBELN").agg(
        F.max(F.col("VBTYP") == ORDER).alias("is_order"),
        F.min("VDATU").alias("requested_date"),
    ).where(F.col("is_order"))
    items = (
        distinct_items(vbap, ["MANDT", "VBELN", "POSNR", "MATNR", "VRKME", "KWMENG", "ABGRU", "PSTYV"])
        .where(not_rejected() & ~F.col("PSTYV").eqNullSafe("TAD"))
        .join(headers, ["MANDT", "VBELN"], "inner")
    )
    delivered = delivered_per_order_item(vbfa)
    return items.join(delivered, ITEM, "left").withColumn(
        "delivered_qty", F.coalesce(F.col("delivered_qty"), _zero())
    )


def open_order_backlog(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Order items not yet fully delivered, with open quantity and requested date."""
    items = open_order_items(vbak, vbap, vbfa).where(F.col("KWMENG").isNotNull())
    return items.select(
        *ITEM, "MATNR", "VRKME", "KWMENG", "delivered_qty",
        (F.col("KWMENG") - F.col("delivered_qty")).alias("open_qty"), "requested_date",
    ).where(F.col("open_qty") > 0)


def delivery_fill_rate_by_material(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Share of ordered quantity delivered per client, material and sales unit."""
    items = open_order_items(vbak, vbap, vbfa)
    agg = items.groupBy("MANDT", "MATNR", "VRKME").agg(
        F.sum("KWMENG").alias("ordered_qty"),
        F.sum("delivered_qty").cast("decimal(25,3)").alias("delivered_qty"),
    )
    rate = F.when(F.col("ordered_qty") != 0,
                  F.col("delivered_qty").cast("double") / F.col("ordered_qty").cast("double"))
    return agg.select("MANDT", "MATNR", "VRKME", "ordered_qty", "delivered_qty", rate.alias("fill_rate"))


_OPEN_ITEMS_SQL = """
h AS (SELECT MANDT, VBELN, bool_or(VBTYP = 'C') AS is_order, min(VDATU) AS requested_date
      FROM vbak GROUP BY MANDT, VBELN),
e AS (SELECT DISTINCT * FROM vbfa),
d AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS q FROM e WHERE VBTYP_V = 'C' AND VBTYP_N = 'J'
      GROUP BY MANDT, VBELV, POSNV),
oi AS (SELECT i.*, h.requested_date, coalesce(d.q, 0) AS delivered_qty
       FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN AND h.is_order
       LEFT JOIN d ON i.MANDT = d.MANDT AND i.VBELN = d.VBELV AND i.POSNR = d.POSNV
       WHERE (i.ABGRU IS NULL OR i.ABGRU = '') AND i.PSTYV IS DISTINCT FROM 'TAD')
"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH {_OPEN_ITEMS_SQL}
SELECT MANDT, VBELN, POSNR, MATNR, VRKME, KWMENG, delivered_qty, KWMENG - delivered_qty AS open_qty, requested_date
FROM oi WHERE KWMENG IS NOT NULL AND KWMENG - delivered_qty > 0
"""

DELIVERY_FILL_RATE_BY_MATERIAL_SQL = f"""
WITH {_OPEN_ITEMS_SQL}
SELECT MANDT, MATNR, VRKME, sum(KWMENG) AS ordered_qty, sum(delivered_qty) AS delivered_qty,
       CASE WHEN sum(KWMENG) <> 0 THEN CAST(sum(delivered_qty) AS DOUBLE) / CAST(sum(KWMENG) AS DOUBLE) END AS fill_rate
FROM oi GROUP BY MANDT, MATNR, VRKME
"""


# --------------------------------------------------------------------------
# Delivery and billing exceptions
# --------------------------------------------------------------------------

def unbilled_deliveries(vbfa: DataFrame) -> DataFrame:
    """Delivery items whose delivered quantity is not covered by valid invoices.

    A cancelled invoice item (one with an invoice -> cancellation edge) does
    not bill.  One row per delivery item and order item.
    """
    edges = distinct_edges(vbfa, ["RFMNG"])
    delivered = (
        edges.where(edge_kind(ORDER, DELIVERY))
        .groupBy("MANDT", "VBELN", "POSNN", "VBELV", "POSNV")
        .agg(F.coalesce(F.sum("RFMNG"), _zero()).alias("delivered_qty"))
    )
    cancelled = edges.where(edge_kind(INVOICE, CANCELLATION)).select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNN")
    )
    billed = (
        edges.where(edge_kind(DELIVERY, INVOICE))
        .join(cancelled, ["MANDT", "VBELN", "POSNN"], "left_anti")
        .groupBy("MANDT", "VBELV", "POSNV").agg(F.sum("RFMNG").alias("billed"))
    )
    d, b = delivered.alias("d"), billed.alias("b")
    joined = d.join(
        b, (F.col("d.MANDT") == F.col("b.MANDT")) & (F.col("d.VBELN") == F.col("b.VBELV"))
        & (F.col("d.POSNN") == F.col("b.POSNV")), "left"
    )
    billed_qty = F.coalesce(F.col("b.billed"), _zero())
    return joined.select(
        F.col("d.MANDT").alias("MANDT"),
        F.col("d.VBELN").alias("DeliveryNumber"),
        F.col("d.POSNN").alias("DeliveryItem"),
        F.col("d.VBELV").alias("SalesOrder"),
        F.col("d.POSNV").alias("SalesItem"),
        F.col("d.delivered_qty").alias("delivered_qty"),
        billed_qty.alias("billed_qty"),
        (F.col("d.delivered_qty") - billed_qty).alias("unbilled_qty"),
    ).where(F.col("delivered_qty") > F.col("billed_qty"))


UNBILLED_DELIVERIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
d AS (SELECT MANDT, VBELN, POSNN, VBELV, POSNV, coalesce(sum(RFMNG), 0) AS delivered_qty FROM e
      WHERE VBTYP_V = 'C' AND VBTYP_N = 'J' GROUP BY MANDT, VBELN, POSNN, VBELV, POSNV),
c AS (SELECT MANDT, VBELV, POSNV FROM e WHERE VBTYP_V = 'M' AND VBTYP_N = 'N'),
b AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS billed FROM e
      WHERE VBTYP_V = 'J' AND VBTYP_N = 'M' AND NOT EXISTS (
        SELECT 1 FROM c WHERE c.MANDT = e.MANDT AND c.VBELV = e.VBELN AND c.POSNV = e.POSNN)
      GROUP BY MANDT, VBELV, POSNV)
SELECT d.MANDT, d.VBELN AS DeliveryNumber, d.POSNN AS DeliveryItem, d.VBELV AS SalesOrder, d.POSNV AS SalesItem,
       d.delivered_qty, coalesce(b.billed, 0) AS billed_qty, d.delivered_qty - coalesce(b.billed, 0) AS unbilled_qty
FROM d LEFT JOIN b ON d.MANDT = b.MANDT AND d.VBELN = b.VBELV AND d.POSNN = b.POSNV
WHERE d.delivered_qty > coalesce(b.billed, 0)
"""


def partial_delivery_items(vbfa: DataFrame) -> DataFrame:
    """Order items whose delivery edges reach two or more delivery documents."""
    return (
        distinct_edges(vbfa, ["RFMNG"]).where(edge_kind(ORDER, DELIVERY))
        .groupBy("MANDT", "VBELV", "POSNV")
        .agg(F.countDistinct("VBELN").alias("delivery_count"), F.sum("RFMNG").alias("delivered_qty"))
        .where(F.col("delivery_count") >= 2)
    )


PARTIAL_DELIVERY_ITEMS_SQL = """
SELECT MANDT, VBELV, POSNV, count(DISTINCT VBELN) AS delivery_count, sum(RFMNG) AS delivered_qty
FROM (SELECT DISTINCT * FROM vbfa) WHERE VBTYP_V = 'C' AND VBTYP_N = 'J'
GROUP BY MANDT, VBELV, POSNV HAVING count(DISTINCT VBELN) >= 2
"""


def split_billing_deliveries(vbfa: DataFrame) -> DataFrame:
    """Delivery items billed by two or more invoice items (summed across currencies)."""
    return (
        distinct_edges(vbfa, ["RFMNG", "RFWRT"]).where(edge_kind(DELIVERY, INVOICE))
        .groupBy("MANDT", "VBELV", "POSNV")
        .agg(
            F.countDistinct("VBELN", "POSNN").alias("invoice_count"),
            F.sum("RFMNG").alias("billed_qty"),
            F.sum("RFWRT").alias("billed_value"),
        )
        .where(F.col("invoice_count") >= 2)
    )


SPLIT_BILLING_DELIVERIES_SQL = """
SELECT MANDT, VBELV, POSNV, count(DISTINCT (VBELN, POSNN)) AS invoice_count, sum(RFMNG) AS billed_qty,
       sum(RFWRT) AS billed_value
FROM (SELECT DISTINCT * FROM vbfa) WHERE VBTYP_V = 'J' AND VBTYP_N = 'M'
GROUP BY MANDT, VBELV, POSNV HAVING count(DISTINCT (VBELN, POSNN)) >= 2
"""


def over_delivered_items(vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Order items (per distinct ordered quantity) delivered beyond that quantity."""
    items = vbap.select(*ITEM, "KWMENG").where(F.col("KWMENG").isNotNull()).distinct()
    delivered = delivered_per_order_item(vbfa)
    rows = items.join(delivered, ITEM, "left").withColumn(
        "delivered_qty", F.coalesce(F.col("delivered_qty"), _zero())
    )
    return rows.where(F.col("delivered_qty") > F.col("KWMENG")).select(
        *ITEM, "KWMENG", "delivered_qty", (F.col("delivered_qty") - F.col("KWMENG")).alias("excess_qty")
    )


OVER_DELIVERED_ITEMS_SQL = """
WITH d AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS q FROM (SELECT DISTINCT * FROM vbfa)
           WHERE VBTYP_V = 'C' AND VBTYP_N = 'J' GROUP BY MANDT, VBELV, POSNV),
i AS (SELECT DISTINCT MANDT, VBELN, POSNR, KWMENG FROM vbap WHERE KWMENG IS NOT NULL)
SELECT i.MANDT, i.VBELN, i.POSNR, i.KWMENG, coalesce(d.q, 0) AS delivered_qty, coalesce(d.q, 0) - i.KWMENG AS excess_qty
FROM i LEFT JOIN d ON i.MANDT = d.MANDT AND i.VBELN = d.VBELV AND i.POSNR = d.POSNV
WHERE coalesce(d.q, 0) > i.KWMENG
"""


def over_billed_items(vbfa: DataFrame) -> DataFrame:
    """Delivery items billed (cancellations not applied) for more than was delivered."""
    edges = distinct_edges(vbfa, ["RFMNG"])
    delivered = edges.where(edge_kind(ORDER, DELIVERY)).groupBy("MANDT", "VBELN", "POSNN").agg(
        F.sum("RFMNG").alias("delivered_qty"))
    billed = edges.where(edge_kind(DELIVERY, INVOICE)).groupBy("MANDT", "VBELV", "POSNV").agg(
        F.sum("RFMNG").alias("billed_qty"))
    d, b = delivered.alias("d"), billed.alias("b")
    return d.join(
        b, (F.col("d.MANDT") == F.col("b.MANDT")) & (F.col("d.VBELN") == F.col("b.VBELV"))
        & (F.col("d.POSNN") == F.col("b.POSNV")), "inner"
    ).where(F.col("b.billed_qty") > F.col("d.delivered_qty")).select(
        F.col("d.MANDT").alias("MANDT"), F.col("d.VBELN").alias("DeliveryNumber"),
        F.col("d.POSNN").alias("DeliveryItem"), "d.delivered_qty", "b.billed_qty",
    )


OVER_BILLED_ITEMS_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
d AS (SELECT MANDT, VBELN, POSNN, sum(RFMNG) AS delivered_qty FROM e WHERE VBTYP_V = 'C' AND VBTYP_N = 'J'
      GROUP BY MANDT, VBELN, POSNN),
b AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS billed_qty FROM e WHERE VBTYP_V = 'J' AND VBTYP_N = 'M'
      GROUP BY MANDT, VBELV, POSNV)
SELECT d.MANDT, d.VBELN AS DeliveryNumber, d.POSNN AS DeliveryItem, d.delivered_qty, b.billed_qty
FROM d JOIN b ON d.MANDT = b.MANDT AND d.VBELN = b.VBELV AND d.POSNN = b.POSNV WHERE b.billed_qty > d.delivered_qty
"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def document_flow_open_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_flow_open(ErpTables(spark, data_dir).vbfa)


def fulfillment_reconciled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return fulfillment_reconciled(t.vbak, t.vbap, t.vbfa)


def fulfillment_from_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return fulfillment_from_change_log(t.vbak, t.vbap_changes, t.vbfa)


def open_order_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return open_order_backlog(t.vbak, t.vbap, t.vbfa)


def delivery_fill_rate_by_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return delivery_fill_rate_by_material(t.vbak, t.vbap, t.vbfa)


def unbilled_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unbilled_deliveries(ErpTables(spark, data_dir).vbfa)


def partial_delivery_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partial_delivery_items(ErpTables(spark, data_dir).vbfa)


def split_billing_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_billing_deliveries(ErpTables(spark, data_dir).vbfa)


def over_delivered_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return over_delivered_items(t.vbap, t.vbfa)


def over_billed_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return over_billed_items(ErpTables(spark, data_dir).vbfa)


# --------------------------------------------------------------------------
# Backlog ageing and invoiced value
# --------------------------------------------------------------------------

AGE_BANDS = (  # (label, lowest days overdue, highest days overdue), in order
    ("not_due", None, -1),
    ("overdue_0_30", 0, 30),
    ("overdue_31_90", 31, 90),
    ("overdue_91_180", 91, 180),
    ("overdue_over_180", 181, None),
)


def delivery_backlog_ageing(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame, as_of: str | None = None) -> DataFrame:
    """Open order quantity and items per client, sales organisation and age band.

    The backlog is the open order items (see :func:`open_order_backlog`); an
    item's age is the days from its requested delivery date to ``as_of``
    (default: the latest document-flow date in the data, so the report is
    stable for a given extract).  Items without a requested date form the band
    ``no_date``.  Quantities are summed per sales unit, never across units.
    """
    headers = header_attributes(vbak, ["VKORG"])
    backlog = open_order_backlog(vbak, vbap, vbfa).join(headers, ["MANDT", "VBELN"], "left")
    if as_of is None:
        as_of_row = vbfa.agg(F.max("ERDAT").alias("as_of")).withColumn("_k", F.lit(1))
    else:
        as_of_row = backlog.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"), F.lit(1).alias("_k"))
    aged = backlog.withColumn("_k", F.lit(1)).join(F.broadcast(as_of_row), "_k").withColumn(
        "days_overdue", F.datediff("as_of", "requested_date"))
    band = F.when(F.col("requested_date").isNull(), "no_date")
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("days_overdue") >= low)
        if high is not None:
            cond = cond & (F.col("days_overdue") <= high)
        band = band.when(cond, label)
    return aged.groupBy("MANDT", "VKORG", "VRKME", band.alias("age_band"), "as_of").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("open_qty").cast("decimal(26,3)").alias("open_qty"),
    )


DELIVERY_BACKLOG_AGEING_SQL = f"""
WITH {_OPEN_ITEMS_SQL},
b AS (SELECT *, KWMENG - delivered_qty AS open_qty FROM oi WHERE KWMENG IS NOT NULL AND KWMENG - delivered_qty > 0),
v AS (SELECT MANDT, VBELN, max(VKORG) AS VKORG FROM vbak GROUP BY MANDT, VBELN),
a AS (SELECT b.*, v.VKORG, (SELECT max(ERDAT) FROM vbfa) AS as_of FROM b
      LEFT JOIN v ON b.MANDT = v.MANDT AND b.VBELN = v.VBELN)
SELECT MANDT, VKORG, VRKME,
       CASE WHEN requested_date IS NULL THEN 'no_date' WHEN as_of - requested_date <= -1 THEN 'not_due'
            WHEN as_of - requested_date <= 30 THEN 'overdue_0_30' WHEN as_of - requested_date <= 90 THEN 'overdue_31_90'
            WHEN as_of - requested_date <= 180 THEN 'overdue_91_180' ELSE 'overdue_over_180' END AS age_band,
       as_of, count(*) AS items, sum(open_qty) AS open_qty
FROM a GROUP BY ALL
"""


def invoiced_vs_ordered_value(vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Invoiced value per order item against the item's net value, same currency only.

    Invoice edges reach an item directly (order -> invoice) or through its
    deliveries (delivery -> invoice); cancelled invoice items (with an invoice
    -> cancellation edge) do not count, and only invoices in the item's
    currency are summed; an item without any has an invoiced value of 0.
    ``status`` is ``under``, ``exact`` or ``over``.
    """
    edges = distinct_edges(vbfa, ["RFWRT", "WAERS"])
    cancelled = edges.where(edge_kind(INVOICE, CANCELLATION)).select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNN"))
    invoices = edges.where(F.col("VBTYP_N") == INVOICE).join(cancelled, ["MANDT", "VBELN", "POSNN"], "left_anti")
    deliveries = edges.where(edge_kind(ORDER, [DELIVERY, RETURNS_DELIVERY])).select(
        "MANDT", F.col("VBELV").alias("order_doc"), F.col("POSNV").alias("order_item"),
        F.col("VBELN").alias("VBELV"), F.col("POSNN").alias("POSNV"))
    via_delivery = invoices.where(F.col("VBTYP_V").isin(DELIVERY, RETURNS_DELIVERY)).join(
        deliveries, ["MANDT", "VBELV", "POSNV"]).select(
        "MANDT", F.col("order_doc").alias("VBELN"), F.col("order_item").alias("POSNR"), "RFWRT", "WAERS")
    direct = invoices.where(F.col("VBTYP_V") == ORDER).select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNR"), "RFWRT", "WAERS")
    invoiced = via_delivery.unionByName(direct).groupBy("MANDT", "VBELN", "POSNR", "WAERS").agg(
        F.sum("RFWRT").alias("invoiced_value"))
    items = vbap.select(*ITEM, "WAERK", "NETWR").where(F.col("NETWR").isNotNull()).distinct()
    joined = items.join(invoiced, (items["MANDT"] == invoiced["MANDT"]) & (items["VBELN"] == invoiced["VBELN"])
                        & (items["POSNR"] == invoiced["POSNR"]) & (items["WAERK"] == invoiced["WAERS"]), "left")
    out = joined.select(items["MANDT"], items["VBELN"], items["POSNR"], items["WAERK"],
                        items["NETWR"].alias("order_value"),
                        F.coalesce("invoiced_value", F.lit(0)).cast("decimal(25,2)").alias("invoiced_value"))
    status = (F.when(F.col("invoiced_value") < F.col("order_value"), "under")
              .when(F.col("invoiced_value") == F.col("order_value"), "exact").otherwise("over"))
    return out.withColumn("difference", F.col("invoiced_value") - F.col("order_value")).withColumn("status", status)


INVOICED_VS_ORDERED_VALUE_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
c AS (SELECT MANDT, VBELV, POSNV FROM e WHERE VBTYP_V = 'M' AND VBTYP_N = 'N'),
inv AS (SELECT * FROM e WHERE VBTYP_N = 'M'
        AND NOT EXISTS (SELECT 1 FROM c WHERE c.MANDT = e.MANDT AND c.VBELV = e.VBELN AND c.POSNV = e.POSNN)),
d AS (SELECT * FROM e WHERE VBTYP_V = 'C' AND VBTYP_N IN ('J', 'T')),
p AS (SELECT d.MANDT, d.VBELV AS VBELN, d.POSNV AS POSNR, inv.RFWRT, inv.WAERS FROM inv JOIN d
        ON inv.MANDT = d.MANDT AND inv.VBELV = d.VBELN AND inv.POSNV = d.POSNN WHERE inv.VBTYP_V IN ('J', 'T')
      UNION ALL
      SELECT MANDT, VBELV, POSNV, RFWRT, WAERS FROM inv WHERE VBTYP_V = 'C'),
s AS (SELECT MANDT, VBELN, POSNR, WAERS, sum(RFWRT) AS value FROM p GROUP BY ALL),
i AS (SELECT DISTINCT MANDT, VBELN, POSNR, WAERK, NETWR FROM vbap WHERE NETWR IS NOT NULL),
j AS (SELECT i.*, coalesce(s.value, 0) AS invoiced_value FROM i LEFT JOIN s
      ON i.MANDT = s.MANDT AND i.VBELN = s.VBELN AND i.POSNR = s.POSNR AND i.WAERK = s.WAERS)
SELECT MANDT, VBELN, POSNR, WAERK, NETWR AS order_value, invoiced_value, invoiced_value - NETWR AS difference,
       CASE WHEN invoiced_value < NETWR THEN 'under' WHEN invoiced_value = NETWR THEN 'exact' ELSE 'over' END AS status
FROM j
"""


def delivery_backlog_ageing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return delivery_backlog_ageing(t.vbak, t.vbap, t.vbfa)


def invoiced_vs_ordered_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return invoiced_vs_ordered_value(t.vbap, t.vbfa)
