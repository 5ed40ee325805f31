"""Replication tables: empty typed change-log tables that replicated rows are appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertrail.schemas import replication_schema


def replication_table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table.lower()}"


def create_replication_tables(
    spark: SparkSession, sources: dict[str, StructType], location: str
) -> DataFrame:
    """Create one empty change-log table per source table, unless it exists.

    Each table has the source's columns (same names, order and types)
    followed by ``operation_flag``, ``is_deleted`` and ``recordstamp``.  Writing
    with mode ``ignore`` leaves an existing table, and any rows already
    appended to it, untouched.  Returns one row per table: its name, column
    count and current row count.
    """
    summaries = []
    for name, schema in sources.items():
        target = replication_schema(schema)
        path = replication_table_path(location, name)
        spark.createDataFrame([], target).write.mode("ignore").parquet(path)
        summaries.append(
            spark.read.schema(target).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"),
                F.lit(len(target.fields)).cast("int").alias("column_count"),
                "row_count",
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def append_changes(changes: DataFrame, location: str, table: str) -> None:
    """Append replicated change rows to a replication table."""
    changes.write.mode("append").parquet(replication_table_path(location, table))


def read_replication_table(spark: SparkSession, location: str, table: str, source: StructType) -> DataFrame:
    """Scan a replication table under its change-log schema."""
    return spark.read.schema(replication_schema(source)).parquet(replication_table_path(location, table))
