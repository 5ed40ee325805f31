"""Compaction of the change log and how late its rows arrive."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ordertrail.operators import ranges
from ordertrail.operators.changelog import latest_by_key
from ordertrail.plans import change_log as c
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for, rows_of
from tests.test_change_log import ITEM_COLS

LOG = ITEM_COLS + ", operation_flag string, is_deleted boolean, recordstamp timestamp"
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_compaction_matches_sql(spark, folder):
    df = c.change_log_compaction_job(spark, data_dir(folder))
    assert_schema(df, LOG)
    assert assert_same_rows(df, duck_for(data_dir(folder)), c.CHANGE_LOG_COMPACTION_SQL) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_compaction_keeps_every_later_state_and_happens_once(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/vbap_changes.parquet")
    compacted = c.compacted_change_log(log, "2025-07-01 00:00:00").cache()
    assert 0 < compacted.count() < log.count()
    for moment in ("2025-07-01 00:00:00", "2025-07-01 00:00:01", "2025-10-15 12:00:00", "2030-01-01 00:00:00"):
        assert rows_of(c.vbap_state_as_of(compacted, moment).collect()) == rows_of(c.vbap_state_as_of(log, moment).collect())
    assert rows_of(c.compacted_change_log(compacted, "2025-07-01 00:00:00").collect()) == rows_of(compacted.collect())


def test_a_late_row_does_not_bring_a_deleted_item_back(spark):
    # Made-up log: an item inserted and deleted before the retention date, and an update in between that arrives after compaction.
    row = lambda flag, day, quantity: ("100", "1", "10", quantity, 1, flag, datetime(2025, 1, day))
    schema = "MANDT string, VBELN string, POSNR string, KWMENG int, NETWR int, operation_flag string, recordstamp timestamp"
    compacted = c.compacted_change_log(spark.createDataFrame([row("I", 1, 5), row("D", 9, 5)], schema))
    assert [r.operation_flag for r in compacted.collect()] == ["D"]
    assert latest_by_key(compacted.unionByName(spark.createDataFrame([row("U", 5, 7)], schema))).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_replication_lag_matches_sql(spark, folder):
    df = c.change_log_replication_lag_job(spark, data_dir(folder))
    assert_schema(df, "stamp_hour timestamp, row_count bigint, min_lag double, p50_lag double, p95_lag double, max_lag double")
    assert assert_same_rows(df, duck_for(data_dir(folder)), c.CHANGE_LOG_REPLICATION_LAG_SQL) > 0


def test_a_busy_hour_is_sorted_by_several_tasks(spark, monkeypatch):
    # Made-up arrivals: one hour has nearly all rows, a third of them with the same lag.
    chance, hour = random.Random(2), datetime(2025, 3, 30, 2)
    lags = [60_000_000] * 1000 + [chance.randrange(-5_000_000, 900_000_000) for _ in range(2000)]
    rows = [(hour + timedelta(seconds=i % 3600), hour + timedelta(seconds=i % 3600, microseconds=lag)) for i, lag in enumerate(lags)]
    rows += [(hour + timedelta(hours=5), hour + timedelta(hours=5, seconds=1)), (None, hour)]
    kept, write = [], ranges.written
    monkeypatch.setattr(ranges, "written", lambda *a: kept.append(write(*a)) or kept[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    zone = spark.conf.get("spark.sql.session.timeZone")
    arrivals = spark.createDataFrame(rows, "recordstamp timestamp, loaded_at timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off whole hours
        found = sorted(tuple(r) for r in c.change_log_replication_lag(arrivals).selectExpr(
            "unix_micros(stamp_hour)", "row_count", "min_lag", "p50_lag", "p95_lag", "max_lag").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lags.sort()
    micros = (hour - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert found == [
        (micros, 3000, lags[0] / 1e6, lags[1499] / 1e6, lags[2849] / 1e6, lags[-1] / 1e6), (micros + 5 * 3_600_000_000, 1, 1, 1, 1, 1)]
    sizes = [r["count"] for r in kept[0].where(f"hour = {micros}").groupBy("_range").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 1500
