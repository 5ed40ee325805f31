"""Typed scans of the ERP tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.schemas import TABLE_DDL, schema_of


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one table under its fixed schema.

    Supplying the schema skips footer inference; Catalyst still prunes columns
    and pushes filters into the Parquet scan.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


class ErpTables:
    """Lazy accessor for the tables in one data folder: ``ErpTables(spark, d).vbap``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_DDL:
            raise AttributeError(table)
        return read_table(self.spark, self.data_dir, table)
