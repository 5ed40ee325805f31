"""Streams over change-log and extract files: any batching and restarts give the batch result."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ordertrail.operators.changelog import latest_by_key
from ordertrail.plans.extract import extract_line_quarantine, load_header_extract
from ordertrail.schemas import schema_of
from ordertrail.streaming.changelog_stream import (
    current_items_job,
    hourly_activity_job,
    read_current_items,
    read_hourly_activity,
)
from ordertrail.streaming.extract_stream import header_extract_stream_job, read_stream_quarantine
from tests.conftest import data_dir, rows_of


def split_into_files(table_path: str, folder, parts: int, prefix: str, reverse: bool = False):
    """Write the rows of one Parquet table as ``parts`` files named in arrival order."""
    table = pq.read_table(table_path)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks.reverse()
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = folder / f"{prefix}_{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("reverse", [False, True])
def test_current_items_stream_equals_batch_rule(spark, tmp_path, reverse):
    src = data_dir("odd") + "/vbap_changes.parquet"
    split_into_files(src, tmp_path / "in", 4, "changes", reverse=reverse)
    got = current_items_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"),
                            max_files_per_trigger=1)
    want = latest_by_key(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_current_items_stream_restart(spark, tmp_path):
    src = data_dir("sf0.001") + "/vbap_changes.parquet"
    table = pq.read_table(src)
    (tmp_path / "in").mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), tmp_path / "in" / "changes_000.parquet")
    current_items_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"))
    pq.write_table(table.slice(half), tmp_path / "in" / "changes_001.parquet")
    got = current_items_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"))
    want = latest_by_key(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_late_upsert_does_not_revive_deleted_item(spark, tmp_path):
    schema = schema_of("vbap_changes")
    cols = [f.name for f in schema.fields]

    def row(flag, hour, qty):
        values = dict.fromkeys(cols)
        values.update(MANDT="200", VBELN="0000000009", POSNR="000010", operation_flag=flag,
                      is_deleted=flag == "D", recordstamp=datetime(2025, 1, 1, hour), KWMENG=Decimal(qty))
        return tuple(values[c] for c in cols)

    # Made-up log rows: a delete at 10:00 arrives first, an older update (09:00) later.
    first = spark.createDataFrame([row("I", 8, "1.000"), row("D", 10, "1.000")], schema)
    late = spark.createDataFrame([row("U", 9, "5.000")], schema)
    first.write.parquet(str(tmp_path / "first"))
    late.write.parquet(str(tmp_path / "late"))
    (tmp_path / "in").mkdir()
    for f in (tmp_path / "first").glob("*.parquet"):
        (tmp_path / "in" / ("first-" + f.name)).write_bytes(f.read_bytes())
    first_state = current_items_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"),
                                    file_glob="*.parquet")
    assert first_state.count() == 0
    # The late file lands next to the first one.
    for f in (tmp_path / "late").glob("*.parquet"):
        (tmp_path / "in" / ("late-" + f.name)).write_bytes(f.read_bytes())
    got = current_items_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"),
                            file_glob="*.parquet")
    assert got.count() == 0


def test_hourly_activity_stream_equals_batch_count(spark, tmp_path):
    src = data_dir("odd") + "/vbap_changes.parquet"
    split_into_files(src, tmp_path / "in", 3, "changes", reverse=True)
    got = hourly_activity_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"),
                              max_files_per_trigger=1)
    spark.read.parquet(src).createOrReplaceTempView("changes_for_hours")
    want = spark.sql("""SELECT date_trunc('hour', recordstamp) AS window_start, operation_flag, count(*) AS row_count
                        FROM changes_for_hours WHERE recordstamp IS NOT NULL GROUP BY 1, 2""")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_header_extract_stream_equals_batch_load(spark, tmp_path):
    src = data_dir("odd") + "/vbak_extract.parquet"
    split_into_files(src, tmp_path / "in", 3, "lines")
    got = header_extract_stream_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"),
                                    max_files_per_trigger=1)
    lines = spark.read.parquet(src)
    assert rows_of(got.collect()) == rows_of(load_header_extract(lines).collect())
    quarantine = read_stream_quarantine(spark, str(tmp_path / "out"))
    assert rows_of(quarantine.collect()) == rows_of(extract_line_quarantine(lines).collect())
    # Running again finds nothing new and changes nothing.
    again = header_extract_stream_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp"))
    assert rows_of(again.collect()) == rows_of(got.collect())


def test_small_batch_writes_only_the_items_it_changes(spark, tmp_path):
    src = data_dir("sf0.001") + "/vbap_changes.parquet"
    table = pq.read_table(src)
    (tmp_path / "in").mkdir()
    pq.write_table(table, tmp_path / "in" / "changes_000.parquet")
    out = str(tmp_path / "out")
    current_items_job(spark, str(tmp_path / "in"), out, str(tmp_path / "cp"))
    before = spark.read.parquet(out).count()
    # One later update of one existing item arrives.
    pq.write_table(table.slice(0, 1), tmp_path / "in" / "changes_001.parquet")
    got = current_items_job(spark, str(tmp_path / "in"), out, str(tmp_path / "cp"))
    assert spark.read.parquet(out).count() == before + 1
    want = latest_by_key(spark.read.parquet(str(tmp_path / "in")))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_repeated_batches_change_nothing(spark, tmp_path):
    src = data_dir("odd") + "/vbap_changes.parquet"
    split_into_files(src, tmp_path / "in", 2, "changes")
    for job, read in ((current_items_job, read_current_items), (hourly_activity_job, read_hourly_activity)):
        out = str(tmp_path / job.__name__)
        assert read(spark, out).count() == 0
        before = job(spark, str(tmp_path / "in"), out, f"{out}-cp", max_files_per_trigger=1).collect()
        # As after a stop between writing a batch and recording it as done.
        spark.read.parquet(out).sample(0.5, seed=1).write.mode("append").parquet(out)
        assert rows_of(read(spark, out).collect()) == rows_of(before)


def test_hourly_stream_job_matches_sql(spark):
    from ordertrail.streaming.changelog_stream import (
        CHANGE_LOG_HOURLY_ACTIVITY_SQL,
        change_log_hourly_activity_stream_job,
    )
    from tests.conftest import assert_same_rows, duck_for

    d = data_dir("sf0.01")
    assert_same_rows(change_log_hourly_activity_stream_job(spark, d), duck_for(d), CHANGE_LOG_HOURLY_ACTIVITY_SQL)


def test_streams_read_tables_stored_as_folders_and_go_on_where_they_stopped(spark, tmp_path):
    from ordertrail.streaming import changelog_stream, extract_stream

    for name in ("vbap_changes", "vbak_extract"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    single, folder = data_dir("sf0.001"), str(tmp_path / "data")
    for i, job in enumerate((
        changelog_stream.vbap_incremental_stream_job,
        changelog_stream.change_log_hourly_activity_stream_job,
        extract_stream.header_extract_stream_load_job,
    )):
        run_dir = str(tmp_path / f"run{i}")
        found = job(spark, folder, run_dir).count()
        assert found == job(spark, single).count() > 0
        assert job(spark, folder, run_dir).count() == found
