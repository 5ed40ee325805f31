"""One key with all the rows: joins on it still use several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import changelog
from ordertrail.operators.changelog import effective_deletes
from ordertrail.plans import change_log, sales
from ordertrail.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of


@pytest.fixture
def large_data_plans(spark):
    """Plans as on large data: no broadcasts, no small partitions put together."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def test_items_of_one_material(spark, large_data_plans):
    items = spark.range(400).select(
        F.lit("100").alias("MANDT"), F.col("id").cast("string").alias("VBELN"), F.lit("10").alias("POSNR"),
        F.lit("M").alias("MATNR"), F.lit("EA").alias("VRKME"), F.lit("EUR").alias("WAERK"),
        (1 + F.col("id") % 2).cast("decimal(15,2)").alias("NETWR"), F.lit(1).cast("decimal(15,3)").alias("KWMENG"))
    outliers = sales.material_price_outliers(items, z=0.5)
    assert outliers.count() == 400
    assert tasks_with_rows(outliers) > 1


def test_deletes_of_one_item(spark, large_data_plans):
    log = spark.range(200).select(
        F.lit("100").alias("MANDT"), F.lit("1").alias("VBELN"), F.lit("10").alias("POSNR"),
        F.when(F.col("id") == 0, "U").otherwise("D").alias("operation_flag"),
        F.timestamp_seconds(F.col("id") * 3600).alias("recordstamp"))
    deletes = effective_deletes(log)
    assert deletes.count() == 199
    assert tasks_with_rows(deletes) > 1


@pytest.mark.parametrize("longest", [10, 10**6])
@pytest.mark.parametrize("query", ["vbap_version_history", "vbap_quantity_deltas"])
def test_history_of_one_item(spark, large_data_plans, monkeypatch, query, longest):
    monkeypatch.setattr(changelog, "LONG_KEY", longest)
    log = read_table(spark, data_dir("odd"), "vbap_changes").withColumns({"VBELN": F.lit("1"), "POSNR": F.lit("10")})
    history = getattr(change_log, query)(log.unionAll(log))
    tables = duck_for(data_dir("odd"))
    tables.execute("CREATE TABLE one_item AS SELECT * REPLACE ('1' AS VBELN, '10' AS POSNR) FROM vbap_changes")
    tables.execute("CREATE OR REPLACE VIEW vbap_changes AS SELECT * FROM one_item UNION ALL SELECT * FROM one_item")
    assert assert_same_rows(history, tables, getattr(change_log, f"{query.upper()}_SQL")) > 0
    if longest == 10:
        assert tasks_with_rows(history) > 1


@pytest.mark.parametrize("job", [change_log.vbap_state_as_of_job, change_log.vbap_merge_into_snapshot_job])
def test_result_does_not_depend_on_the_session_zone(spark, job):
    utc = rows_of(job(spark, data_dir("odd")).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(job(spark, data_dir("odd")).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
