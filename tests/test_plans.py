"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from ordertrail.operators.joins import dealt_evenly
from ordertrail.plans import (
    change_log,
    publishing,
    sales,
)
from tests.conftest import data_dir


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    publishing.publish_reporting_views_job,
])
def test_reports_send_no_table_through_the_driver(spark, job):
    # Small files may hold millions of rows, so their size must not decide.
    assert "Broadcast" not in physical_plan(job(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", [publishing.publish_reporting_views_job])
def test_reports_join_item_tables_over_all_partitions(spark, job):
    # Adaptive execution merges partitions of few compressed bytes, however many rows a task then sorts.
    assert physical_plan(job(spark, data_dir("sf0.001"))).count("REPARTITION_BY_NUM") == 2


def test_dealt_evenly_keeps_small_partitions(spark):
    joined = spark.range(100).join(dealt_evenly(spark.range(100), "id").hint("merge"), "id")
    assert joined.count() == 100
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


@pytest.mark.parametrize("job", [change_log.vbap_version_history_job, change_log.vbap_quantity_deltas_job])
def test_history_shuffles_no_column_it_leaves_out(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not any("ARKTX" in line for line in exchanges)


def test_top_k_limits_each_partition_before_the_shuffle(spark):
    plan = physical_plan(sales.top_materials_by_net_value_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_stamp_filter_reaches_the_scan(spark):
    plan = physical_plan(change_log.vbap_state_as_of_job(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("LessThanOrEqual(recordstamp" in line for line in scan)
