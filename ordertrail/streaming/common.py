"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files matching ``file_glob`` as they appear in ``source_dir``.

    A table may be a single file or, as Spark writes it, a folder of files: if
    ``file_glob`` names a folder, its files are streamed.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{file_glob}")
    if "*" not in file_glob and table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        source_dir, file_glob = f"{source_dir}/{file_glob}", "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def appender(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch to the Parquet table at ``output``.

    A repeated batch appends its rows again, so readers must not mind repeated rows.
    """
    return lambda batch, batch_id: batch.write.mode("append").parquet(output)


def appended_rows(spark: SparkSession, output: str, schema: StructType | str) -> DataFrame:
    """The rows appended so far; none if no batch has run yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(output)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)
