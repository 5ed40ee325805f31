"""Versioned table writes: reruns replace for readers, nothing is deleted."""

from __future__ import annotations

from ordertrail.sources.writes import latest_version, read_latest, version_path, write_table, write_version


def test_rerun_adds_a_version_and_readers_see_the_latest(spark, tmp_path):
    path = str(tmp_path / "table")
    assert latest_version(spark, path) is None
    first = write_version(spark.range(3), path)
    second = write_version(spark.range(5), path)
    assert second > first
    assert read_latest(spark, path).count() == 5
    # The earlier version is still there.
    assert spark.read.parquet(version_path(path, first)).count() == 3


def test_stopped_write_is_invisible(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.range(4), path)
    # A write that stopped before committing leaves a folder but no commit entry.
    spark.range(100).write.parquet(version_path(path, "99999999999999999999-stopped"))
    assert read_latest(spark, path).count() == 4


def test_write_table_returns_the_written_rows(spark, tmp_path):
    df = spark.range(7).withColumnRenamed("id", "n")
    written = write_table(df, str(tmp_path / "t"))
    assert written.columns == ["n"] and written.count() == 7
