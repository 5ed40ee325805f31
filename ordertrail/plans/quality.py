"""Data-quality checks on the replicated ERP tables.

Each check names rows that make the reporting views miscount: orphans on
either side of a join, repeated keys that multiply rows, texts missing for a
language, currency and unit mismatches along the flow, and status codes that
disagree with the flow or fall outside the documented set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.status import KNOWN_STATUS_CODES
from ordertrail.operators.flow import (
    DELIVERY,
    INVOICE,
    ORDER,
    delivered_per_order_item,
    distinct_edges,
    edge_kind,
)
from ordertrail.operators.headers import not_rejected
from ordertrail.sources.tables import ErpTables

ITEM = ["MANDT", "VBELN", "POSNR"]

# Keys under which each table's rows should be unique.
TABLE_KEYS = {
    "mara": ["MANDT", "MATNR"],
    "makt": ["MANDT", "MATNR", "SPRAS"],
    "vbak": ["MANDT", "VBELN"],
    "vbap": ["MANDT", "VBELN", "POSNR"],
    "vbfa": ["MANDT", "VBELV", "POSNV", "VBELN", "POSNN", "VBTYP_N"],
    "vbup": ["MANDT", "VBELN", "POSNR"],
}

# Status fields checked against the documented codes.
STATUS_FIELDS = ["LFSTA", "LFGSA", "FKSTA", "FKSAA", "GBSTA", "ABSTA", "KOSTA", "WBSTA"]


# --------------------------------------------------------------------------
# Orphans
# --------------------------------------------------------------------------

def order_items_without_header(vbap: DataFrame, vbak: DataFrame) -> DataFrame:
    """Item keys whose document has no header row, with the item's material."""
    items = vbap.groupBy(*ITEM).agg(F.max("MATNR").alias("MATNR"))
    headers = vbak.select("MANDT", "VBELN").distinct()
    return items.join(headers, ["MANDT", "VBELN"], "left_anti").select(*ITEM, "MATNR")


ORDER_ITEMS_WITHOUT_HEADER_SQL = """
SELECT MANDT, VBELN, POSNR, max(MATNR) AS MATNR FROM vbap i
WHERE NOT EXISTS (SELECT 1 FROM vbak h WHERE h.MANDT = i.MANDT AND h.VBELN = i.VBELN)
GROUP BY MANDT, VBELN, POSNR
"""


def headers_without_items(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Header keys with no item rows, with the number of header rows."""
    headers = vbak.groupBy("MANDT", "VBELN").agg(F.count(F.lit(1)).alias("header_rows"))
    return headers.join(vbap.select("MANDT", "VBELN").distinct(), ["MANDT", "VBELN"], "left_anti")


HEADERS_WITHOUT_ITEMS_SQL = """
SELECT MANDT, VBELN, count(*) AS header_rows FROM vbak h
WHERE NOT EXISTS (SELECT 1 FROM vbap i WHERE h.MANDT = i.MANDT AND h.VBELN = i.VBELN)
GROUP BY MANDT, VBELN
"""


def flow_edges_without_order_item(vbfa: DataFrame, vbap: DataFrame) -> DataFrame:
    """Distinct edges leaving an order item that the item table does not have."""
    edges = distinct_edges(vbfa, ["RFMNG"]).where(F.col("VBTYP_V") == ORDER)
    items = vbap.select("MANDT", F.col("VBELN").alias("VBELV"), F.col("POSNR").alias("POSNV")).distinct()
    return edges.join(items, ["MANDT", "VBELV", "POSNV"], "left_anti").select(
        "MANDT", "VBELV", "POSNV", "VBELN", "POSNN", "VBTYP_N", "RFMNG")


FLOW_EDGES_WITHOUT_ORDER_ITEM_SQL = """
SELECT DISTINCT MANDT, VBELV, POSNV, VBELN, POSNN, VBTYP_N, RFMNG FROM (SELECT DISTINCT * FROM vbfa) e
WHERE VBTYP_V = 'C'
  AND NOT EXISTS (SELECT 1 FROM vbap i WHERE i.MANDT = e.MANDT AND i.VBELN = e.VBELV AND i.POSNR = e.POSNV)
"""


# --------------------------------------------------------------------------
# Repeated keys
# --------------------------------------------------------------------------

def _key_repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key with two or more rows: row_count and distinct_rows.

    Rows are first counted per key and content (nulls equal), then per key; both
    steps are aggregates with map-side combining, so a heavily repeated key
    is never gathered row by row.  128 bits of hashes stand for the content, so
    that only they and the key are shuffled.
    """
    # The hash functions skip nulls, so the places of nulls are hashed as well.
    content = [*df.columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])]
    variants = df.groupBy(*key, F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"))
    return variants.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("row_count") >= 2)


def duplicate_status_rows(vbup: DataFrame) -> DataFrame:
    """Item status keys present more than once."""
    return _key_repeats(vbup, ITEM)


DUPLICATE_STATUS_ROWS_SQL = """
SELECT MANDT, VBELN, POSNR, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM vbup GROUP BY ALL) GROUP BY MANDT, VBELN, POSNR HAVING sum(n) >= 2
"""


def grain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once, over every table with a declared grain.

    ``key_value`` joins the key parts with '|' (a null part as empty).
    """
    parts = []
    for name, key in TABLE_KEYS.items():
        if name not in tables:
            continue
        repeats = _key_repeats(tables[name], key)
        parts.append(repeats.select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in key]).alias("key_value"),
            "row_count", "distinct_rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _grain_sql(name: str, key: list[str]) -> str:
    kv = " || '|' || ".join(f"coalesce({k}, '')" for k in key)
    return (f"SELECT '{name}' AS table_name, {kv} AS key_value, sum(n) AS row_count, count(*) AS distinct_rows "
            f"FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY {', '.join(key)} HAVING sum(n) >= 2")


GRAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(_grain_sql(n, k) for n, k in TABLE_KEYS.items())


# --------------------------------------------------------------------------
# Texts
# --------------------------------------------------------------------------

def materials_missing_text(mara: DataFrame, makt: DataFrame, language: str = "E") -> DataFrame:
    """Materials without a non-null text in ``language``, with how many
    languages do have a text."""
    texts = makt.where(F.col("MAKTX").isNotNull()).groupBy("MANDT", "MATNR").agg(
        F.countDistinct("SPRAS").alias("text_languages"),
        F.max(F.col("SPRAS") == language).alias("has_language"),
    )
    materials = mara.select("MANDT", "MATNR").distinct()
    return materials.join(texts, ["MANDT", "MATNR"], "left").where(
        ~F.coalesce(F.col("has_language"), F.lit(False))
    ).select("MANDT", "MATNR", F.coalesce(F.col("text_languages"), F.lit(0).cast("bigint")).alias("text_languages"))


MATERIALS_MISSING_TEXT_SQL = """
SELECT m.MANDT, m.MATNR,
       (SELECT count(DISTINCT t.SPRAS) FROM makt t WHERE t.MANDT = m.MANDT AND t.MATNR = m.MATNR
        AND t.MAKTX IS NOT NULL) AS text_languages
FROM (SELECT DISTINCT MANDT, MATNR FROM mara) m
WHERE NOT EXISTS (SELECT 1 FROM makt t WHERE t.MANDT = m.MANDT AND t.MATNR = m.MATNR AND t.SPRAS = 'E'
                  AND t.MAKTX IS NOT NULL)
"""


# --------------------------------------------------------------------------
# Mismatches along the flow
# --------------------------------------------------------------------------

def invoice_currency_mismatches(vbfa: DataFrame, vbap: DataFrame) -> DataFrame:
    """Invoice items billed in another currency than their order item's.

    An invoice belongs to an order item through a delivery (order -> delivery
    -> invoice) or directly (order -> invoice).
    """
    edges = distinct_edges(vbfa, ["WAERS"])
    deliveries = edges.where(edge_kind(ORDER, DELIVERY)).alias("a")
    invoices = edges.where(edge_kind(DELIVERY, INVOICE)).alias("b")
    via_delivery = deliveries.join(
        invoices, (F.col("a.MANDT") == F.col("b.MANDT")) & (F.col("a.VBELN") == F.col("b.VBELV"))
        & (F.col("a.POSNN") == F.col("b.POSNV")), "inner"
    ).select(F.col("a.MANDT").alias("MANDT"), F.col("a.VBELV").alias("SalesOrder"),
             F.col("a.POSNV").alias("SalesItem"), F.col("b.VBELN").alias("InvoiceNumber"),
             F.col("b.POSNN").alias("InvoiceItem"), F.col("b.WAERS").alias("invoice_currency"))
    direct = edges.where(edge_kind(ORDER, INVOICE)).select(
        "MANDT", F.col("VBELV").alias("SalesOrder"), F.col("POSNV").alias("SalesItem"),
        F.col("VBELN").alias("InvoiceNumber"), F.col("POSNN").alias("InvoiceItem"),
        F.col("WAERS").alias("invoice_currency"))
    items = vbap.select("MANDT", F.col("VBELN").alias("SalesOrder"), F.col("POSNR").alias("SalesItem"),
                        F.col("WAERK").alias("order_currency")).where(F.col("order_currency").isNotNull()).distinct()
    return (
        via_delivery.unionByName(direct).where(F.col("invoice_currency").isNotNull())
        .join(items, ["MANDT", "SalesOrder", "SalesItem"], "inner")
        .where(F.col("order_currency") != F.col("invoice_currency"))
        .select("MANDT", "SalesOrder", "SalesItem", "InvoiceNumber", "InvoiceItem", "order_currency",
                "invoice_currency")
        .distinct()
    )


INVOICE_CURRENCY_MISMATCHES_SQL = """
WITH e AS (SELECT DISTINCT * FROM vbfa),
p AS (SELECT a.MANDT, a.VBELV AS SalesOrder, a.POSNV AS SalesItem, b.VBELN AS InvoiceNumber, b.POSNN AS InvoiceItem,
             b.WAERS AS invoice_currency
      FROM e a JOIN e b ON a.MANDT = b.MANDT AND a.VBELN = b.VBELV AND a.POSNN = b.POSNV
      WHERE a.VBTYP_V = 'C' AND a.VBTYP_N = 'J' AND b.VBTYP_V = 'J' AND b.VBTYP_N = 'M'
      UNION ALL
      SELECT MANDT, VBELV, POSNV, VBELN, POSNN, WAERS FROM e WHERE VBTYP_V = 'C' AND VBTYP_N = 'M')
SELECT DISTINCT p.MANDT, p.SalesOrder, p.SalesItem, p.InvoiceNumber, p.InvoiceItem, i.WAERK AS order_currency,
       p.invoice_currency
FROM p JOIN vbap i ON i.MANDT = p.MANDT AND i.VBELN = p.SalesOrder AND i.POSNR = p.SalesItem
WHERE i.WAERK IS NOT NULL AND p.invoice_currency IS NOT NULL AND i.WAERK <> p.invoice_currency
"""


def unit_of_measure_mismatches(vbfa: DataFrame, vbap: DataFrame) -> DataFrame:
    """Delivery edges whose unit differs (exactly) from the ordered sales unit."""
    edges = distinct_edges(vbfa, ["MEINS"]).where(edge_kind(ORDER, DELIVERY) & F.col("MEINS").isNotNull())
    items = vbap.select("MANDT", F.col("VBELN").alias("VBELV"), F.col("POSNR").alias("POSNV"),
                        F.col("VRKME").alias("order_unit")).where(F.col("order_unit").isNotNull()).distinct()
    return (
        edges.join(items, ["MANDT", "VBELV", "POSNV"], "inner")
        .where(F.col("MEINS") != F.col("order_unit"))
        .select("MANDT", "VBELV", "POSNV", "VBELN", "POSNN", "order_unit", F.col("MEINS").alias("flow_unit"))
        .distinct()
    )


UNIT_OF_MEASURE_MISMATCHES_SQL = """
SELECT DISTINCT e.MANDT, e.VBELV, e.POSNV, e.VBELN, e.POSNN, i.VRKME AS order_unit, e.MEINS AS flow_unit
FROM (SELECT DISTINCT * FROM vbfa) e JOIN vbap i ON i.MANDT = e.MANDT AND i.VBELN = e.VBELV AND i.POSNR = e.POSNV
WHERE e.VBTYP_V = 'C' AND e.VBTYP_N = 'J' AND i.VRKME IS NOT NULL AND e.MEINS IS NOT NULL AND i.VRKME <> e.MEINS
"""


def status_flow_disagreements(vbup: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Order items whose delivery status contradicts their recorded deliveries:
    'A' (not delivered) with deliveries, or 'B'/'C' without any."""
    items = vbap.where(not_rejected()).select(*ITEM).distinct()
    delivered = delivered_per_order_item(vbfa)
    zero = F.lit(0).cast("decimal(25,3)")
    status = vbup.select(*ITEM, "LFSTA").distinct()
    rows = (
        status.join(items, ITEM, "left_semi")
        .join(delivered, ITEM, "left")
        .withColumn("delivered_qty", F.coalesce(F.col("delivered_qty"), zero))
    )
    contradicts = ((F.col("LFSTA") == "A") & (F.col("delivered_qty") > 0)) | (
        F.col("LFSTA").isin("B", "C") & (F.col("delivered_qty") == 0))
    return rows.where(contradicts).select(*ITEM, "LFSTA", "delivered_qty")


STATUS_FLOW_DISAGREEMENTS_SQL = """
WITH it AS (SELECT DISTINCT MANDT, VBELN, POSNR FROM vbap WHERE ABGRU IS NULL OR ABGRU = ''),
d AS (SELECT MANDT, VBELV, POSNV, sum(RFMNG) AS q FROM (SELECT DISTINCT * FROM vbfa)
      WHERE VBTYP_V = 'C' AND VBTYP_N = 'J' GROUP BY MANDT, VBELV, POSNV),
s AS (SELECT DISTINCT u.MANDT, u.VBELN, u.POSNR, u.LFSTA, coalesce(d.q, 0) AS delivered_qty
      FROM vbup u JOIN it ON u.MANDT = it.MANDT AND u.VBELN = it.VBELN AND u.POSNR = it.POSNR
      LEFT JOIN d ON u.MANDT = d.MANDT AND u.VBELN = d.VBELV AND u.POSNR = d.POSNV)
SELECT * FROM s WHERE (LFSTA = 'A' AND delivered_qty > 0) OR (LFSTA IN ('B', 'C') AND delivered_qty = 0)
"""


def unknown_status_codes(vbup: DataFrame) -> DataFrame:
    """Status values outside 'A', 'B', 'C', '' and null, per status field (exact)."""
    long = vbup.unpivot([], STATUS_FIELDS, "field_name", "code")
    return (
        long.where(F.col("code").isNotNull() & ~F.col("code").isin(*KNOWN_STATUS_CODES))
        .groupBy("field_name", "code").agg(F.count(F.lit(1)).alias("row_count"))
    )


UNKNOWN_STATUS_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field_name, {f} AS code, count(*) AS row_count FROM vbup "
    f"WHERE {f} IS NOT NULL AND {f} NOT IN ('A', 'B', 'C', '') GROUP BY {f}"
    for f in STATUS_FIELDS
)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def order_items_without_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_items_without_header(t.vbap, t.vbak)


def headers_without_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return headers_without_items(t.vbak, t.vbap)


def flow_edges_without_order_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return flow_edges_without_order_item(t.vbfa, t.vbap)


def duplicate_status_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_status_rows(ErpTables(spark, data_dir).vbup)


def grain_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return grain_violations({name: getattr(t, name) for name in TABLE_KEYS})


def materials_missing_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return materials_missing_text(t.mara, t.makt)


def invoice_currency_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return invoice_currency_mismatches(t.vbfa, t.vbap)


def unit_of_measure_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return unit_of_measure_mismatches(t.vbfa, t.vbap)


def status_flow_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return status_flow_disagreements(t.vbup, t.vbap, t.vbfa)


def unknown_status_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_status_codes(ErpTables(spark, data_dir).vbup)
