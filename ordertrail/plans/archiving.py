"""Moving finished business out of the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.components import connected_components
from ordertrail.session import new_run_dir, written
from ordertrail.sources.tables import read_table

# The tables that are split, with the column that names the document of a row.  A
# flow edge has two, but both are always in one transaction.
DOCUMENT_OF = {"vbak": "VBELN", "vbap": "VBELN", "vbfa": "VBELN", "vbup": "VBELN"}
DOCUMENT = ["MANDT", "document"]


def closed_transactions(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame, vbup: DataFrame, before: str = "2025-01-01") -> DataFrame:
    """The documents of every closed transaction without any activity since ``before``.

    A transaction is all documents of a client that the flow links, directly or through
    others.  It is closed if every status row of its documents is complete or not
    relevant; documents without status rows do not keep it open.
    """
    def seen(table: DataFrame, document: str, date: str | None = "ERDAT", is_open=F.lit(False)) -> DataFrame:
        day = F.col(date) if date else F.lit(None).cast("date")
        return table.select("MANDT", F.col(document).alias("document"), day.alias("day"), is_open.alias("is_open"))

    unfinished = ~F.coalesce(F.col("GBSTA").isin("C", ""), F.lit(False))
    rows = seen(vbak, "VBELN").unionAll(seen(vbap, "VBELN")).unionAll(seen(vbfa, "VBELN")).unionAll(seen(vbfa, "VBELV"))
    rows = rows.unionAll(seen(vbup, "VBELN", None, unfinished))
    documents = rows.groupBy(*DOCUMENT).agg(F.max("day").alias("day"), F.bool_or("is_open").alias("is_open"))

    end = lambda column: F.struct("MANDT", F.col(column).alias("document")).alias(column)
    linked = connected_components(vbfa.select(end("VBELV"), end("VBELN")), "VBELV", "VBELN")
    linked = linked.select("node.*", F.col("component.document").alias("transaction_id"))
    documents = documents.join(linked, DOCUMENT, "left").withColumn("transaction_id", F.coalesce("transaction_id", "document"))
    # Both tables are written, so that adaptive execution can split the join of a very large transaction.
    documents = written(documents, "transaction-documents")
    transactions = documents.groupBy("MANDT", "transaction_id").agg(F.max("day").alias("last_activity"), F.bool_or("is_open").alias("is_open"))
    closed = written(transactions.where(~F.col("is_open") & (F.col("last_activity") < F.lit(before).cast("date"))), "closed-transactions")
    return documents.join(closed.drop("is_open"), ["MANDT", "transaction_id"]).select(*DOCUMENT, "transaction_id", "last_activity")


def split_tables(tables: dict[str, DataFrame], archived: DataFrame, location: str) -> None:
    """Write each table's rows of the ``archived`` documents to ``location``/archive, all others to ``location``/remaining."""
    for name, table in tables.items():
        keys = archived.select("MANDT", F.col("document").alias(DOCUMENT_OF[name]))
        table.join(keys, keys.columns, "left_semi").select(*table.columns).write.parquet(f"{location}/archive/{name}.parquet")
        table.join(keys, keys.columns, "left_anti").select(*table.columns).write.parquet(f"{location}/remaining/{name}.parquet")


ARCHIVE_CLOSED_TRANSACTIONS_SQL = """
WITH RECURSIVE
e AS (SELECT MANDT, VBELV AS a, VBELN AS b FROM vbfa UNION SELECT MANDT, VBELN, VBELV FROM vbfa),
s AS (SELECT MANDT, VBELN AS document, ERDAT AS day, FALSE AS is_open FROM vbak
      UNION ALL SELECT MANDT, VBELN, ERDAT, FALSE FROM vbap
      UNION ALL SELECT MANDT, VBELN, ERDAT, FALSE FROM vbfa
      UNION ALL SELECT MANDT, VBELV, ERDAT, FALSE FROM vbfa
      UNION ALL SELECT MANDT, VBELN, NULL, GBSTA IS NULL OR GBSTA NOT IN ('C', '') FROM vbup),
d AS (SELECT MANDT, document, max(day) AS day, bool_or(is_open) AS is_open FROM s GROUP BY ALL),
r(MANDT, document, other) AS (
  SELECT MANDT, document, document FROM d
  UNION SELECT r.MANDT, r.document, e.b FROM r JOIN e ON e.MANDT = r.MANDT AND e.a = r.other),
t AS (SELECT r.MANDT, r.document, min(r.other) AS transaction_id, max(d.day) AS last_activity, bool_or(d.is_open) AS is_open
      FROM r JOIN d ON d.MANDT = r.MANDT AND d.document = r.other GROUP BY ALL)
SELECT MANDT, document, transaction_id, last_activity FROM t WHERE NOT is_open AND last_activity < DATE '2025-01-01'
"""


def archive_closed_transactions(spark: SparkSession, data_dir: str, location: str, before: str = "2025-01-01") -> DataFrame:
    """Split the four sales tables in ``data_dir`` into archived and remaining rows; return the archived documents."""
    tables = {name: read_table(spark, data_dir, name) for name in DOCUMENT_OF}
    archived = written(closed_transactions(**tables, before=before), "archived-documents")
    split_tables(tables, archived, location)
    return archived


def archive_closed_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_closed_transactions(spark, data_dir, new_run_dir(spark, "archive"))
