"""Change-log streams: the current item table kept up to date, and hourly
change counts.

Current items: the stream is aggregated per item key into the row that
decides the key's state -- the same ordering as the batch rule (latest stamp,
then 'U' over 'I' over 'D', then greater KWMENG and NETWR).  The aggregation's
state store keeps that row for every key, deletes included, so a late upsert
older than a delete never revives a key, and the state survives restarts
through the checkpoint.

Each micro-batch appends only what it changed, and readers take the deciding
row (or the greatest count) per key.  A batch that is repeated after a failure
appends rows that are there already, which changes neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.changelog import KNOWN_FLAGS, flag_precedence, latest_by_key
from ordertrail.schemas import ITEM_KEY, schema_of
from ordertrail.session import new_run_dir
from ordertrail.streaming.common import appended_rows, appender, file_stream, run_to_end

KEYS = list(ITEM_KEY)
HOURLY_SCHEMA = "window_start timestamp, operation_flag string, row_count bigint"


def deciding_rows_stream(changes: DataFrame, tie_breakers=("KWMENG", "NETWR")) -> DataFrame:
    """Streaming per-key aggregate holding each key's deciding row (as ``_row``)."""
    valid = changes.where(
        F.col("operation_flag").isin(*KNOWN_FLAGS)
        & F.col("MANDT").isNotNull() & F.col("VBELN").isNotNull() & F.col("POSNR").isNotNull()
        & F.col("recordstamp").isNotNull()
    )
    order = [F.col("recordstamp").alias("_ts"), flag_precedence().alias("_rank")]
    order += [F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_breakers)]
    best = valid.groupBy(*KEYS).agg(F.max(F.struct(*order, *[F.col(c) for c in changes.columns])).alias("_best"))
    return best.select(F.struct(*[F.col(f"_best.{c}").alias(c) for c in changes.columns]).alias("_row"))


def start_current_items_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream that keeps the current item table at ``output`` up to date."""
    stream = file_stream(spark, source_dir, schema_of("vbap_changes"), file_glob, max_files_per_trigger)
    writer = (
        deciding_rows_stream(stream).select("_row.*").writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(appender(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_items(spark: SparkSession, output: str) -> DataFrame:
    """The current items as of the last batch."""
    return latest_by_key(appended_rows(spark, output, schema_of("vbap_changes")))


def hourly_activity_stream(changes: DataFrame) -> DataFrame:
    """Streaming count of changes per hour window and operation flag.

    Rows without a stamp are skipped; every other row counts, however late,
    so no watermark drops anything (the state is one row per hour and flag).
    """
    return (
        changes.where(F.col("recordstamp").isNotNull())
        .groupBy(F.window("recordstamp", "1 hour").alias("w"), "operation_flag")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.col("w.start").alias("window_start"), "operation_flag", "row_count")
    )


CHANGE_LOG_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', recordstamp) AS window_start, operation_flag, count(*) AS row_count
FROM vbap_changes WHERE recordstamp IS NOT NULL GROUP BY date_trunc('hour', recordstamp), operation_flag
"""


def start_hourly_activity_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
):
    """Start the hourly count stream; each batch writes the new counts of the hours it changed."""
    stream = file_stream(spark, source_dir, schema_of("vbap_changes"), file_glob, max_files_per_trigger)
    return (
        hourly_activity_stream(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(appender(output))
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_activity(spark: SparkSession, output: str) -> DataFrame:
    """The counts as of the last batch.  A count only grows, so the greatest is the latest."""
    counts = appended_rows(spark, output, HOURLY_SCHEMA)
    return counts.groupBy("window_start", "operation_flag").agg(F.max("row_count").alias("row_count"))


def current_items_job(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the current-item stream over everything available and return the table."""
    run_to_end(start_current_items_stream(spark, source_dir, output, checkpoint, file_glob, max_files_per_trigger))
    return read_current_items(spark, output)


def hourly_activity_job(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                        file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly count stream over everything available and return the counts."""
    run_to_end(start_hourly_activity_stream(spark, source_dir, output, checkpoint, file_glob, max_files_per_trigger))
    return read_hourly_activity(spark, output)


def vbap_incremental_stream_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the item change log of ``data_dir`` into a current-item table.

    Table and progress are kept in ``run_dir``; a call with the same folder goes on
    where the last one stopped.  By default it is a new one under the checkpoint root.
    """
    run = run_dir or new_run_dir(spark, "vbap_incremental_stream")
    return current_items_job(spark, data_dir, f"{run}/table", f"{run}/checkpoint", file_glob="vbap_changes.parquet")


def change_log_hourly_activity_stream_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the item change log of ``data_dir`` into hourly change counts, kept like the item table."""
    run = run_dir or new_run_dir(spark, "change_log_hourly_activity_stream")
    return hourly_activity_job(spark, data_dir, f"{run}/table", f"{run}/checkpoint", file_glob="vbap_changes.parquet")
