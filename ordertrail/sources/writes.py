"""Writing result tables as versions, so that reruns replace without deleting.

A table at ``path`` is a set of version folders ``path/version=<id>`` plus a
small ``path/_versions`` table of committed version ids.  A write creates a
new version folder (never touching existing files) and only then appends its
id to ``_versions``; readers take the greatest committed id.  A run that stops
midway leaves an uncommitted folder that no reader sees, and a rerun commits a
complete new version, so the table never holds rows twice.  Old versions stay
until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/version={version}"


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; return its id."""
    version = new_version_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(path, version))
    df.sparkSession.createDataFrame([(version,)], "version string").write.mode("append").parquet(
        f"{path.rstrip('/')}/_versions")
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The greatest committed version id of the table at ``path``, or None."""
    try:
        versions = spark.read.schema("version string").parquet(f"{path.rstrip('/')}/_versions")
    except AnalysisException:
        return None
    return versions.agg(F.max("version")).collect()[0][0]


def read_version(spark: SparkSession, path: str, version: str, schema=None) -> DataFrame:
    reader = spark.read.option("basePath", version_path(path, version))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(path, version))


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The latest committed version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return read_version(spark, path, version, schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version at ``path`` and return that version read back.

    Reading the written version also cuts the lineage of the returned frame.
    """
    version = write_version(df, path)
    return read_version(df.sparkSession, path, version, df.schema)
