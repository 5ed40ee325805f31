"""Change-log reports against SQL over the same tables."""

from __future__ import annotations

import pytest

from ordertrail.plans import change_log as c
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

ITEM_COLS = ("MANDT string, VBELN string, POSNR string, MATNR string, ARKTX string, PSTYV string, ABGRU string, "
             "PRODH string, NETWR decimal(15,2), WAERK string, KWMENG decimal(15,3), VRKME string, "
             "NETPR decimal(11,2), WERKS string, LGORT string, VSTEL string, ROUTE string, KDMAT string, "
             "KZWI1 decimal(13,2), BRGEW decimal(15,3), GEWEI string, ERDAT date, ERZET string")

CASES = {
    "vbap_latest_by_key": (c.vbap_latest_by_key_job, c.VBAP_LATEST_BY_KEY_SQL, ITEM_COLS),
    "vbap_state_as_of": (c.vbap_state_as_of_job, c.VBAP_STATE_AS_OF_SQL, ITEM_COLS),
    "vbap_effective_deletes": (c.vbap_effective_deletes_job, c.VBAP_EFFECTIVE_DELETES_SQL,
                               "MANDT string, VBELN string, POSNR string, recordstamp timestamp, "
                               "last_upsert timestamp"),
    "vbap_version_history": (c.vbap_version_history_job, c.VBAP_VERSION_HISTORY_SQL,
                             "MANDT string, VBELN string, POSNR string, MATNR string, KWMENG decimal(15,3), "
                             "NETWR decimal(15,2), WAERK string, operation_flag string, valid_from timestamp, "
                             "valid_to timestamp, ended_by_delete boolean"),
    "vbap_quantity_deltas": (c.vbap_quantity_deltas_job, c.VBAP_QUANTITY_DELTAS_SQL,
                             "MANDT string, VBELN string, POSNR string, recordstamp timestamp, "
                             "operation_flag string, KWMENG decimal(15,3), previous_kwmeng decimal(15,3), "
                             "delta decimal(16,3)"),
    "change_log_quality_report": (c.change_log_quality_report_job, c.CHANGE_LOG_QUALITY_REPORT_SQL,
                                  "issue string, row_count bigint"),
    "change_log_dedup": (c.change_log_dedup_job, c.CHANGE_LOG_DEDUP_SQL,
                         ITEM_COLS + ", operation_flag string, is_deleted boolean, recordstamp timestamp"),
    "vbap_merge_into_snapshot": (c.vbap_merge_into_snapshot_job, c.VBAP_MERGE_INTO_SNAPSHOT_SQL,
                                 ITEM_COLS + ", AEDAT date"),
    "snapshot_vs_log_reconciliation": (c.snapshot_vs_log_reconciliation_job, c.SNAPSHOT_VS_LOG_RECONCILIATION_SQL,
                                       "MANDT string, VBELN string, POSNR string, snapshot_kwmeng decimal(15,3), "
                                       "log_kwmeng decimal(15,3), status string"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_change_log_report_matches_sql(spark, name, folder):
    job, sql, ddl = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    assert_schema(df, ddl)
    assert_same_rows(df, duck_for(d), sql)


def test_quality_report_has_every_issue_once(spark):
    df = c.change_log_quality_report_job(spark, data_dir("odd"))
    issues = [r.issue for r in df.collect()]
    assert sorted(issues) == sorted(c.QUALITY_ISSUES)


def test_state_as_of_after_last_stamp_equals_latest(spark):
    d = data_dir("sf0.001")
    late = c.vbap_state_as_of_job(spark, d, as_of="2100-01-01 00:00:00")
    now = c.vbap_latest_by_key_job(spark, d)
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0


def test_row_order_does_not_matter(spark):
    from pyspark.sql import functions as F

    from ordertrail.operators.changelog import current_state_as_replicated, latest_by_key
    from ordertrail.plans.fulfillment import fulfillment_reconciled
    from tests.conftest import rows_of

    d = data_dir("odd")
    log = spark.read.parquet(f"{d}/vbap_changes.parquet")
    shuffled = log.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    for rule in (latest_by_key, current_state_as_replicated):
        assert rows_of(rule(shuffled).collect()) == rows_of(rule(log).collect())
    vbak, vbap, vbfa = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("vbak", "vbap", "vbfa"))
    mixed = [df.repartition(5, F.rand(seed=11)) for df in (vbak, vbap, vbfa)]
    assert rows_of(fulfillment_reconciled(*mixed).collect()) == rows_of(fulfillment_reconciled(vbak, vbap, vbfa).collect())
