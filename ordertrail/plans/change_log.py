"""Reports over the replicated item change log.

The correct current state of an item is decided by its latest valid change
(exact flags 'I', 'U', 'D'; key parts and stamp present), with deletes applied
by key.  The same rule yields the state at any past moment, the merge of the
log into the item snapshot, and a reconciliation against the loaded snapshot.
History reports (validity intervals, quantity deltas) look at neighbouring
versions of a key without ever gathering a long key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.changelog import (
    DELETE_FLAG,
    UPSERT_FLAGS,
    adjacent_in_key,
    deciding_rows,
    effective_deletes,
    last_stamps,
    latest_by_key,
    narrowed,
    valid_changes,
)
from ordertrail.operators.ranges import with_running_total
from ordertrail.schemas import CDC_COLUMNS, ITEM_KEY, column_names
from ordertrail.session import new_run_dir, written
from ordertrail.sources.tables import ErpTables
from ordertrail.sources.writes import write_table

KEYS = list(ITEM_KEY)
DEFAULT_AS_OF = "2025-07-01 00:00:00"


# --------------------------------------------------------------------------
# Current and past state
# --------------------------------------------------------------------------

def vbap_latest_by_key(vbap_changes: DataFrame) -> DataFrame:
    """Current sales items: the latest valid change per item, deletes applied by key."""
    return latest_by_key(vbap_changes)


def vbap_state_as_of(vbap_changes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales items as they stood at ``as_of``: the latest-change rule over earlier rows.

    ``as_of`` is a time in UTC, whatever the session's zone.  The stamp filter is
    pushed into the Parquet scan.
    """
    return latest_by_key(vbap_changes.where(F.col("recordstamp") <= F.lit(f"{as_of}Z").cast("timestamp")))


def vbap_effective_deletes(vbap_changes: DataFrame) -> DataFrame:
    """Delete records later than their item's last insert or update."""
    return effective_deletes(vbap_changes)


def _payload_order_sql(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


_LOG_COLUMNS = column_names("vbap_changes")
_ITEM_OUT = [c for c in _LOG_COLUMNS if c not in CDC_COLUMNS]
_VALID = ("operation_flag IN ('I', 'U', 'D') AND MANDT IS NOT NULL AND VBELN IS NOT NULL "
          "AND POSNR IS NOT NULL AND recordstamp IS NOT NULL")
_DECIDING = (
    "row_number() OVER (PARTITION BY MANDT, VBELN, POSNR ORDER BY recordstamp DESC, "
    "CASE operation_flag WHEN 'U' THEN 3 WHEN 'I' THEN 2 ELSE 1 END DESC, KWMENG DESC NULLS LAST, "
    f"NETWR DESC NULLS LAST, {_payload_order_sql(_LOG_COLUMNS)})"
)


def _latest_sql(where: str = "TRUE") -> str:
    return f"""
WITH v AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID} AND {where}),
r AS (SELECT *, {_DECIDING} AS rn FROM v)
SELECT {', '.join(_ITEM_OUT)} FROM r WHERE rn = 1 AND operation_flag <> 'D'
"""


VBAP_LATEST_BY_KEY_SQL = _latest_sql()
VBAP_STATE_AS_OF_SQL = _latest_sql(f"recordstamp <= TIMESTAMP '{DEFAULT_AS_OF}'")

VBAP_EFFECTIVE_DELETES_SQL = """
WITH k AS (SELECT * FROM vbap_changes WHERE MANDT IS NOT NULL AND VBELN IS NOT NULL AND POSNR IS NOT NULL
           AND recordstamp IS NOT NULL),
t AS (SELECT MANDT, VBELN, POSNR, max(recordstamp) AS last_upsert FROM k
      WHERE operation_flag IN ('I', 'U') GROUP BY MANDT, VBELN, POSNR)
SELECT k.MANDT, k.VBELN, k.POSNR, k.recordstamp, t.last_upsert
FROM k JOIN t ON k.MANDT = t.MANDT AND k.VBELN = t.VBELN AND k.POSNR = t.POSNR
WHERE k.operation_flag = 'D' AND k.recordstamp > t.last_upsert
"""


# --------------------------------------------------------------------------
# Version history
# --------------------------------------------------------------------------

def vbap_version_history(vbap_changes: DataFrame) -> DataFrame:
    """Validity interval of every inserted or updated version of each item.

    ``valid_to`` is the next stamp of any valid change of the key (null for
    the current version); ``ended_by_delete`` says whether a delete sits at
    that stamp.  Versions tied on a stamp share their interval.
    """
    reported = [*KEYS, "MATNR", "KWMENG", "NETWR", "WAERK", "operation_flag"]
    changes = narrowed(valid_changes(vbap_changes), [*reported, "recordstamp"])
    # The least value at the next stamp is false if any change there is a delete.
    changes = changes.withColumn("stays", F.col("operation_flag") != DELETE_FLAG)
    versions = adjacent_in_key(changes, KEYS, "recordstamp", ["stays"], direction="next", prefix="next_")
    return versions.where(F.col("operation_flag").isin(*UPSERT_FLAGS)).select(
        *reported,
        F.col("recordstamp").alias("valid_from"),
        F.col("next_recordstamp").alias("valid_to"),
        F.coalesce(~F.col("next_stays"), F.lit(False)).alias("ended_by_delete"),
    )


VBAP_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID}),
s AS (SELECT MANDT, VBELN, POSNR, recordstamp, bool_or(operation_flag = 'D') AS has_delete
      FROM v GROUP BY MANDT, VBELN, POSNR, recordstamp),
n AS (SELECT *, lead(recordstamp) OVER w AS valid_to, lead(has_delete) OVER w AS next_delete
      FROM s WINDOW w AS (PARTITION BY MANDT, VBELN, POSNR ORDER BY recordstamp))
SELECT v.MANDT, v.VBELN, v.POSNR, v.MATNR, v.KWMENG, v.NETWR, v.WAERK, v.operation_flag,
       v.recordstamp AS valid_from, n.valid_to, coalesce(n.next_delete, false) AS ended_by_delete
FROM v JOIN n ON v.MANDT = n.MANDT AND v.VBELN = n.VBELN AND v.POSNR = n.POSNR AND v.recordstamp = n.recordstamp
WHERE v.operation_flag IN ('I', 'U')
"""


def vbap_quantity_deltas(vbap_changes: DataFrame) -> DataFrame:
    """Order-quantity change of each insert or update against the previous version.

    The previous version is the key's insert/update at the greatest earlier
    stamp (the greatest quantity when several share it); deletes in between
    are ignored.
    """
    upserts = valid_changes(vbap_changes).where(F.col("operation_flag").isin(*UPSERT_FLAGS))
    reported = [*KEYS, "recordstamp", "operation_flag", "KWMENG"]
    versions = adjacent_in_key(
        narrowed(upserts, reported), KEYS, "recordstamp", ["KWMENG"], direction="prev", prefix="previous_")
    return versions.select(
        *reported,
        F.col("previous_KWMENG").alias("previous_kwmeng"),
        (F.col("KWMENG") - F.col("previous_KWMENG")).alias("delta"),
    )


VBAP_QUANTITY_DELTAS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID} AND operation_flag IN ('I', 'U')),
s AS (SELECT MANDT, VBELN, POSNR, recordstamp, max(KWMENG) AS k FROM v GROUP BY MANDT, VBELN, POSNR, recordstamp),
p AS (SELECT *, lag(k) OVER (PARTITION BY MANDT, VBELN, POSNR ORDER BY recordstamp) AS previous_kwmeng FROM s)
SELECT v.MANDT, v.VBELN, v.POSNR, v.recordstamp, v.operation_flag, v.KWMENG, p.previous_kwmeng,
       v.KWMENG - p.previous_kwmeng AS delta
FROM v JOIN p ON v.MANDT = p.MANDT AND v.VBELN = p.VBELN AND v.POSNR = p.POSNR AND v.recordstamp = p.recordstamp
"""


# --------------------------------------------------------------------------
# Log quality and cleaning
# --------------------------------------------------------------------------

QUALITY_ISSUES = ("null_key", "null_stamp", "unknown_flag", "repeated_row", "flag_mismatch", "tied_latest")


def change_log_quality_report(vbap_changes: DataFrame) -> DataFrame:
    """Counts of defects in the change log, one row per issue (zeros included).

    A row may count under several issues.  ``tied_latest`` counts keys whose
    latest upsert stamp is shared by two or more distinct valid rows.
    """
    flag = F.col("operation_flag")
    known = F.coalesce(flag.isin("I", "U", "D"), F.lit(False))
    null_key = F.col("MANDT").isNull() | F.col("VBELN").isNull() | F.col("POSNR").isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    simple = vbap_changes.agg(
        count_if(null_key).alias("null_key"),
        count_if(F.col("recordstamp").isNull()).alias("null_stamp"),
        count_if(~known).alias("unknown_flag"),
        count_if(known & (F.col("is_deleted") != (flag == DELETE_FLAG))).alias("flag_mismatch"),
    )
    # One shuffle of whole rows serves both the repeat count and the ties:
    # each distinct row with how often it occurs.
    variants = vbap_changes.groupBy(*vbap_changes.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = variants.agg(F.sum(F.col("_n") - 1).cast("bigint").alias("row_count"))
    stamps = last_stamps(vbap_changes).where(F.col("last_upsert").isNotNull())
    tied = (
        valid_changes(variants)
        .join(stamps.select(*KEYS, F.col("last_upsert").alias("recordstamp")), [*KEYS, "recordstamp"], "left_semi")
        .groupBy(*KEYS).count().where(F.col("count") >= 2)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    rows = (
        simple.select(F.expr(
            "stack(4, 'null_key', null_key, 'null_stamp', null_stamp, 'unknown_flag', unknown_flag, "
            "'flag_mismatch', flag_mismatch) AS (issue, row_count)"))
        .unionByName(repeated.select(F.lit("repeated_row").alias("issue"), F.coalesce("row_count", F.lit(0))
                                     .cast("bigint").alias("row_count")))
        .unionByName(tied.select(F.lit("tied_latest").alias("issue"), F.col("row_count").cast("bigint")))
    )
    return rows.select("issue", F.col("row_count").cast("bigint"))


CHANGE_LOG_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT MANDT, VBELN, POSNR, max(recordstamp) AS ts FROM vbap_changes
           WHERE operation_flag IN ('I', 'U') AND MANDT IS NOT NULL AND VBELN IS NOT NULL AND POSNR IS NOT NULL
           AND recordstamp IS NOT NULL GROUP BY MANDT, VBELN, POSNR),
d AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID}),
tied AS (SELECT d.MANDT, d.VBELN, d.POSNR FROM d JOIN t ON d.MANDT = t.MANDT AND d.VBELN = t.VBELN
         AND d.POSNR = t.POSNR AND d.recordstamp = t.ts GROUP BY d.MANDT, d.VBELN, d.POSNR HAVING count(*) >= 2)
SELECT 'null_key' AS issue, count(*) FILTER (WHERE MANDT IS NULL OR VBELN IS NULL OR POSNR IS NULL) AS row_count
FROM vbap_changes
UNION ALL SELECT 'null_stamp', count(*) FILTER (WHERE recordstamp IS NULL) FROM vbap_changes
UNION ALL SELECT 'unknown_flag', count(*) FILTER (WHERE operation_flag IS NULL OR operation_flag NOT IN ('I', 'U', 'D'))
FROM vbap_changes
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM vbap_changes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vbap_changes))
UNION ALL SELECT 'flag_mismatch', count(*) FILTER (WHERE operation_flag IN ('I', 'U', 'D')
       AND is_deleted <> (operation_flag = 'D')) FROM vbap_changes
UNION ALL SELECT 'tied_latest', count(*) FROM tied
"""


def change_log_dedup(vbap_changes: DataFrame) -> DataFrame:
    """The change log with replayed rows (equal in every column) collapsed to one."""
    return vbap_changes.distinct()


CHANGE_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM vbap_changes"


# --------------------------------------------------------------------------
# Snapshot merge and reconciliation
# --------------------------------------------------------------------------

def vbap_merge_into_snapshot(vbap: DataFrame, vbap_changes: DataFrame) -> DataFrame:
    """Apply the change log to the item snapshot: upserts replace, deletes remove.

    Keys the log decides take the deciding row's values with AEDAT set to the
    date of its stamp in UTC; keys the log does not touch keep their snapshot
    row (identical repeats once).  Columns follow the snapshot.
    """
    decided = deciding_rows(vbap_changes)
    live = decided.where(F.col("operation_flag") != DELETE_FLAG).withColumn(
        "AEDAT", F.date_from_unix_date(F.floor(F.unix_seconds("recordstamp") / 86400).cast("int"))
    )
    kept = vbap.distinct().join(decided.select(*KEYS), KEYS, "left_anti")
    cols = vbap.columns
    return kept.select(*cols).unionByName(live.select(*cols))


VBAP_MERGE_INTO_SNAPSHOT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID}),
d AS (SELECT * FROM (SELECT *, {_DECIDING} AS rn FROM v) WHERE rn = 1)
SELECT {', '.join(_ITEM_OUT)}, CAST(recordstamp AS DATE) AS AEDAT FROM d WHERE operation_flag <> 'D'
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM vbap) s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.MANDT = s.MANDT AND d.VBELN = s.VBELN AND d.POSNR = s.POSNR)
"""


def snapshot_vs_log_reconciliation(vbap: DataFrame, vbap_changes: DataFrame) -> DataFrame:
    """Item keys where the loaded snapshot and the state rebuilt from the log disagree.

    Status ``only_snapshot``, ``only_log`` or ``quantity_differs`` (null equals
    only null); agreeing keys are not output.
    """
    snap = vbap.select(*KEYS, F.col("KWMENG").alias("snapshot_kwmeng")).distinct()
    # KWMENG is a tie-breaker, so carrying only it yields the same quantity.
    log = latest_by_key(vbap_changes, columns=["KWMENG"]).select(*KEYS, F.col("KWMENG").alias("log_kwmeng"))
    both = snap.withColumn("_s", F.lit(True)).join(log.withColumn("_l", F.lit(True)), KEYS, "full_outer")
    status = (
        F.when(F.col("_l").isNull(), "only_snapshot")
        .when(F.col("_s").isNull(), "only_log")
        .when(~F.col("snapshot_kwmeng").eqNullSafe(F.col("log_kwmeng")), "quantity_differs")
    )
    return both.select(*KEYS, "snapshot_kwmeng", "log_kwmeng", status.alias("status")).where(
        F.col("status").isNotNull()
    )


SNAPSHOT_VS_LOG_RECONCILIATION_SQL = f"""
WITH l AS ({VBAP_LATEST_BY_KEY_SQL}),
s AS (SELECT DISTINCT MANDT, VBELN, POSNR, KWMENG FROM vbap)
SELECT coalesce(s.MANDT, l.MANDT) AS MANDT, coalesce(s.VBELN, l.VBELN) AS VBELN, coalesce(s.POSNR, l.POSNR) AS POSNR,
       s.KWMENG AS snapshot_kwmeng, l.KWMENG AS log_kwmeng,
       CASE WHEN l.MANDT IS NULL THEN 'only_snapshot' WHEN s.MANDT IS NULL THEN 'only_log'
            ELSE 'quantity_differs' END AS status
FROM s FULL OUTER JOIN l ON s.MANDT = l.MANDT AND s.VBELN = l.VBELN AND s.POSNR = l.POSNR
WHERE l.MANDT IS NULL OR s.MANDT IS NULL OR s.KWMENG IS DISTINCT FROM l.KWMENG
"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def vbap_latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vbap_latest_by_key(ErpTables(spark, data_dir).vbap_changes)


def vbap_state_as_of_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return vbap_state_as_of(ErpTables(spark, data_dir).vbap_changes, as_of)


def vbap_effective_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vbap_effective_deletes(ErpTables(spark, data_dir).vbap_changes)


def vbap_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vbap_version_history(ErpTables(spark, data_dir).vbap_changes)


def vbap_quantity_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vbap_quantity_deltas(ErpTables(spark, data_dir).vbap_changes)


def change_log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log_quality_report(ErpTables(spark, data_dir).vbap_changes)


def change_log_dedup_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """De-duplicate the log and write the cleaned log table (under the checkpoint root by default)."""
    cleaned = change_log_dedup(ErpTables(spark, data_dir).vbap_changes)
    return write_table(cleaned, output or new_run_dir(spark, "change_log_dedup"))


def vbap_merge_into_snapshot_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the log into the item snapshot and write the new item table."""
    t = ErpTables(spark, data_dir)
    merged = vbap_merge_into_snapshot(t.vbap, t.vbap_changes)
    return write_table(merged, output or new_run_dir(spark, "vbap_merge_into_snapshot"))


def snapshot_vs_log_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return snapshot_vs_log_reconciliation(t.vbap, t.vbap_changes)


# --------------------------------------------------------------------------
# Upkeep of the log
# --------------------------------------------------------------------------

def compacted_change_log(vbap_changes: DataFrame, retention: str = DEFAULT_AS_OF) -> DataFrame:
    """The log without the versions that were superseded before ``retention`` (a time in UTC).

    All valid changes after it stay, and of each item the one earlier change that
    decides its state then.  A deciding delete stays too: without it an older change that
    arrives late would bring the item back.  The state at any moment from
    ``retention`` on is the same as before; repeated rows are kept once.
    """
    moment = F.lit(f"{retention}Z").cast("timestamp")
    later = valid_changes(vbap_changes.where(F.col("recordstamp") > moment)).distinct()
    return later.unionByName(deciding_rows(vbap_changes.where(F.col("recordstamp") <= moment)))


CHANGE_LOG_COMPACTION_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM vbap_changes WHERE {_VALID}),
old AS (SELECT *, {_DECIDING} AS place FROM v WHERE recordstamp <= TIMESTAMP '{DEFAULT_AS_OF}')
SELECT * FROM v WHERE recordstamp > TIMESTAMP '{DEFAULT_AS_OF}'
UNION ALL SELECT * EXCLUDE (place) FROM old WHERE place = 1
"""


def change_log_replication_lag(vbap_arrivals: DataFrame) -> DataFrame:
    """How many seconds after their stamp the rows of each hour were loaded: least, median, 95th percentile, greatest.

    A percentile is the smallest lag that at least that share of the hour's rows does
    not exceed.  Rows of one hour and lag are counted first and the counts then
    added up in order of the lag, so an hour may hold any share of the log.
    """
    hour, second = 3_600_000_000, 1_000_000
    stamp = F.unix_micros("recordstamp")
    lags = vbap_arrivals.where("recordstamp IS NOT NULL").select(
        (stamp - F.pmod(stamp, F.lit(hour))).alias("hour"), (F.unix_micros("loaded_at") - stamp).alias("lag"))
    counts = lags.groupBy("hour", "lag").agg(F.count(F.lit(1)).alias("rows"))
    counted = with_running_total(counts, ["hour"], [F.col("lag")], "rows")

    def percentile(hundredths: int):
        return F.min(F.when(100 * (F.col("before") + F.col("rows")) >= hundredths * F.col("total"), F.col("lag"))) / second

    return counted.groupBy("hour").agg(
        F.sum("rows").alias("row_count"), (F.min("lag") / second).alias("min_lag"), percentile(50).alias("p50_lag"),
        percentile(95).alias("p95_lag"), (F.max("lag") / second).alias("max_lag"),
    ).select(F.timestamp_micros("hour").alias("stamp_hour"), "row_count", "min_lag", "p50_lag", "p95_lag", "max_lag")


CHANGE_LOG_REPLICATION_LAG_SQL = """
SELECT date_trunc('hour', recordstamp) AS stamp_hour, count(*) AS row_count, min(lag) AS min_lag,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (SELECT recordstamp, (epoch_us(loaded_at) - epoch_us(recordstamp)) / 1e6 AS lag FROM vbap_arrivals WHERE recordstamp IS NOT NULL)
GROUP BY 1
"""


def change_log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(compacted_change_log(ErpTables(spark, data_dir).vbap_changes), "compacted-change-log")


def change_log_replication_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log_replication_lag(ErpTables(spark, data_dir).vbap_arrivals)
