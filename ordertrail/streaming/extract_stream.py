"""Streaming load of header extract lines into the typed table and quarantine.

Each micro-batch is parsed exactly like the batch load and appended through
Spark's file sink, partitioned by outcome.  The sink's own commit log makes
the output exactly-once: files of a batch that did not commit are never read,
so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.schemas import schema_of
from ordertrail.session import new_run_dir
from ordertrail.sources.header_extract import (
    LOADED_COLUMNS,
    PARSED_SCHEMA,
    QUARANTINE_COLUMNS,
    parse_header_lines,
    with_outcome,
)
from ordertrail.streaming.common import file_stream, run_to_end


def start_header_extract_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
):
    stream = file_stream(spark, source_dir, schema_of("vbak_extract"), file_glob, max_files_per_trigger)
    return (
        with_outcome(parse_header_lines(stream)).writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _read(spark: SparkSession, output: str, outcome: str, columns: list[str]) -> DataFrame:
    return spark.read.schema(PARSED_SCHEMA).parquet(output).where(F.col("outcome") == outcome).select(*columns)


def read_stream_loaded(spark: SparkSession, output: str) -> DataFrame:
    return _read(spark, output, "loaded", LOADED_COLUMNS)


def read_stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return _read(spark, output, "quarantined", QUARANTINE_COLUMNS)


def header_extract_stream_job(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                              file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the extract stream over everything available and return the loaded header rows."""
    run_to_end(start_header_extract_stream(spark, source_dir, output, checkpoint, file_glob, max_files_per_trigger))
    return read_stream_loaded(spark, output)


def header_extract_stream_load_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the header extract lines of ``data_dir`` into the typed table and quarantine.

    A call with the ``run_dir`` of an earlier one only loads new files.
    """
    run = run_dir or new_run_dir(spark, "header_extract_stream_load")
    return header_extract_stream_job(spark, data_dir, f"{run}/table", f"{run}/checkpoint",
                                     file_glob="vbak_extract.parquet")
