"""Column profiles, to judge a new extract before reports are built on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, TimestampType

from ordertrail.schemas import column_names
from ordertrail.sources.tables import read_table

PROFILED = ("mara", "makt", "vbak", "vbap", "vbfa", "vbup", "vbap_changes")


def as_text(field: StructField) -> Column:
    """A value as text that sorts like the value itself, except for decimals."""
    if isinstance(field.dataType, TimestampType):
        return F.date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(field.name).cast("string")


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts, distinct values, extremes and the most frequent value of every column of ``tables``.

    Each table is read once.  Its values are counted per column before they move,
    so a value that fills a column is one row per task; the profile then follows
    from the counts, exact distinct numbers included.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        # Decimals sort by ``number``, all other values by their text.
        cells = F.array(*(
            F.struct(F.lit(f.name).alias("column_name"),
                     (F.col(f.name) if isinstance(f.dataType, DecimalType) else F.lit(None)).cast("decimal(18,3)").alias("number"),
                     as_text(f).alias("text"))
            for f in table.schema.fields))
        return table.select(F.lit(name).alias("table_name"), F.inline(cells))

    spark = next(iter(tables.values())).sparkSession
    counted = reduce(DataFrame.unionAll, (values(n, t) for n, t in tables.items()))
    counted = counted.groupBy("table_name", "column_name", "number", "text").agg(F.count("*").alias("times"))
    # A column of a table without rows has a profile too.
    empty = spark.createDataFrame([(n, c) for n, t in tables.items() for c in t.columns], "table_name string, column_name string")
    counted = counted.unionAll(empty.select("*", F.lit(None).cast("decimal(18,3)"), F.lit(None).cast("string"), F.lit(0).cast("long")))

    value, known = F.struct("number", "text"), F.col("text").isNotNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("times"))), F.lit(0))
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("times").alias("row_count"),
        rows(~known).alias("null_count"),
        rows(F.trim("text") == "").alias("blank_count"),
        F.count("text").alias("distinct_count"),
        F.min(F.when(known, value)).alias("least"),
        F.max(F.when(known, value)).alias("greatest"),
        F.min(F.when(known, F.struct((-F.col("times")).alias("rank"), value.alias("value")))).alias("top"),
    ).select(
        "table_name", "column_name", "row_count", "null_count", "blank_count", "distinct_count",
        F.col("least.text").alias("min_value"), F.col("greatest.text").alias("max_value"),
        F.col("top.value.text").alias("top_value"), F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_count"))


def _profile_sql(table: str, column: str) -> str:
    shown = f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')" if column == "recordstamp" else f"{column}::VARCHAR"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0) AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0) AS null_count,
       coalesce(sum(n) FILTER (typeof(v) = 'VARCHAR' AND trim(v::VARCHAR, ' ') = ''), 0) AS blank_count, count(v) AS distinct_count,
       arg_min(s, v) AS min_value, arg_max(s, v) AS max_value, first(s ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT {column} AS v, {shown} AS s, count(*) AS n FROM {table} GROUP BY ALL)"""


SALES_TABLES_PROFILE_SQL = "\nUNION ALL".join(_profile_sql(t, c) for t in PROFILED for c in column_names(t))


def sales_tables_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profiles({name: read_table(spark, data_dir, name) for name in PROFILED})
