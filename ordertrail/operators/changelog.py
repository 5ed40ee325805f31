"""Resolving replicated change logs into current rows.

A change log holds one row per insert ('I'), update ('U') or delete ('D') of a
keyed row, stamped with ``recordstamp``.  A single key may hold a large share of
the log (an item that is changed constantly), so nothing here puts all rows of
such a key into one task: per-key results are aggregates, which Spark combines
map-side before the shuffle, and joins back to the log use the stamp as part of
the join key so that the rows of a hot key spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.schemas import CDC_COLUMNS, ITEM_KEY
from ordertrail.session import written

UPSERT_FLAGS = ("I", "U")
DELETE_FLAG = "D"
KNOWN_FLAGS = ("I", "U", "D")
# Keys with more changes are never gathered in one task.
LONG_KEY = 10_000


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def keyed_changes(log: DataFrame, keys: Sequence[str] = ITEM_KEY, ts: str = "recordstamp") -> DataFrame:
    """Log rows with every key part and the stamp present."""
    return log.where(_not_null([*keys, ts]))


def valid_changes(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
) -> DataFrame:
    """Keyed rows whose flag is exactly 'I', 'U' or 'D' (case matters)."""
    return keyed_changes(log, keys, ts).where(F.col(flag).isin(*KNOWN_FLAGS))


def last_stamps(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
) -> DataFrame:
    """Per key: the latest upsert stamp and the latest delete stamp.

    One aggregation; the partial aggregate collapses a hot key to one row per
    input partition before anything is shuffled.
    """
    return keyed_changes(log, keys, ts).groupBy(*keys).agg(
        F.max(F.when(F.col(flag).isin(*UPSERT_FLAGS), F.col(ts))).alias("last_upsert"),
        F.max(F.when(F.col(flag) == DELETE_FLAG, F.col(ts))).alias("last_delete"),
    )


def flag_precedence(flag: str = "operation_flag") -> Column:
    """Tie-break rank among rows of one stamp: update, then insert, then delete."""
    return F.when(F.col(flag) == "U", 3).when(F.col(flag) == "I", 2).otherwise(1)


def deciding_rows(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
    tie_breakers: Sequence[str] = ("KWMENG", "NETWR"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The one valid row per key that decides its current state, deletes included.

    Order: greatest stamp, then 'U' over 'I' over 'D', then the greater value of
    each tie-breaker column (nulls lose), then the greater remaining row, which
    makes the choice deterministic when rows are otherwise tied.  Written as a
    ``max`` over a struct so that it is an ordinary aggregate with a map-side
    partial step, not a window over each key.

    ``columns`` limits the carried row to the columns a caller needs (keys,
    stamp and flag are always kept), so the scan and the aggregate stay
    narrow.  The final tie-break runs over the carried columns, so the result
    is only guaranteed to match the full-row choice for columns that are
    themselves ordering fields (the stamp, flag and tie-breakers).
    """
    order = [F.col(ts).alias("_ts"), flag_precedence(flag).alias("_rank")]
    order += [F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_breakers)]
    carried = log.columns if columns is None else [
        c for c in log.columns if c in set(columns) | {*keys, ts, flag}]
    # One flat struct (ordering fields, then the row's columns in order):
    # compared field by field exactly like a nested row, but cheaper to build
    # and compare.
    best = (
        valid_changes(log, keys, ts, flag)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order, *[F.col(c) for c in carried])).alias("_best"))
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in carried])


def latest_by_key(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
    tie_breakers: Sequence[str] = ("KWMENG", "NETWR"),
    drop_columns: Sequence[str] = CDC_COLUMNS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current rows: the deciding row of each key, keys decided by a delete removed.

    A delete with no later upsert removes its key, a later insert revives it and
    ``is_deleted`` is not read.  One row per surviving key, log columns in input
    order without the CDC metadata.
    """
    decided = deciding_rows(log, keys, ts, flag, tie_breakers, columns)
    return decided.where(F.col(flag) != DELETE_FLAG).drop(*[c for c in drop_columns if c in decided.columns])


def effective_deletes(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
) -> DataFrame:
    """Delete rows stamped strictly after their key's latest upsert.

    Repeated delete rows each appear.  Keys with only deletes give nothing.
    Columns: the key, the delete's stamp and ``last_upsert``.  Deletes meet
    their key's latest upsert per hour, so those of a hot key spread out.
    """
    latest = last_stamps(log, keys, ts, flag).where(
        F.col("last_upsert").isNotNull() & (F.col("last_delete") > F.col("last_upsert"))
    )
    deletes = keyed_changes(log, keys, ts).where(F.col(flag) == DELETE_FLAG).select(
        *keys, ts, F.date_trunc("hour", F.col(ts)).alias("_hour"))
    hours = deletes.select(*keys, "_hour").distinct().join(latest.select(*keys, "last_upsert"), list(keys))
    return (
        deletes.join(hours, [*keys, "_hour"], "inner")
        .where(F.col(ts) > F.col("last_upsert"))
        .select(*keys, ts, "last_upsert")
    )


def current_state_as_replicated(
    log: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    ts: str = "recordstamp",
    flag: str = "operation_flag",
    drop_columns: Sequence[str] = CDC_COLUMNS,
    few_valued: Sequence[str] = ("MANDT", "POSNR"),
) -> DataFrame:
    """Current rows exactly as the published replication view derives them.

    1. per key, t = latest stamp among 'I' and 'U' rows;
    2. a key has an effective delete when one of its 'D' rows is later than t;
    3. candidates are all rows of a key stamped exactly t, whatever their flag,
       so tied rows all survive and a tied delete is returned as data;
    4. a candidate is dropped when its client, or its document number, or its
       item number occurs in any effective delete -- column by column, not by
       key, so one delete can remove rows of other keys;
    5. the CDC metadata columns are dropped.

    Rows with a null key part or stamp take no part.  The candidates are found
    with a semi-join on key *and* stamp, which spreads a hot key's rows by stamp.

    ``few_valued`` names the key parts whose length bounds their values (a client has
    three characters, an item number six digits).  Their deleted values are sent to
    every task and thin out the log before anything of it is shuffled.
    """
    stamps = last_stamps(log, keys, ts, flag).where(F.col("last_upsert").isNotNull())
    deleting = stamps.where(F.col("last_delete") > F.col("last_upsert"))
    result = keyed_changes(log, keys, ts)
    for key in keys:
        if key in few_valued:
            result = result.join(F.broadcast(deleting.select(key).distinct()), key, "left_anti")
    result = result.join(stamps.select(*keys, F.col("last_upsert").alias(ts)), [*keys, ts], "left_semi")
    for key in keys:
        if key not in few_valued:
            result = result.join(deleting.select(key).distinct(), key, "left_anti")
    # A join on column names moves the key first; restore the log's order.
    return result.select(*[c for c in log.columns if c not in drop_columns])


def narrowed(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row, with 128 bits of hashes in place of the others.

    Rows that differ only in other columns stay apart, but less of them is shuffled.
    """
    others = [F.col(c) for c in log.columns if c not in columns]
    # The hash functions skip nulls, so the places of nulls are hashed as well.
    content = [*others, *[c.isNull() for c in others]]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"_others_{seed}") for seed in (0, 1)]
    return log.select(*columns, *hashes)


def adjacent_in_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    direction: str = "next",
    bucket: Column | None = None,
    prefix: str = "adj_",
) -> DataFrame:
    """Distinct rows, each with the values at its key's neighbouring time.

    ``direction='next'`` looks at the smallest greater ``order_col``, a timestamp,
    and takes the least values there; ``'prev'`` looks at the greatest smaller one
    and takes the greatest values.  Rows of one time share their neighbour.  The added
    columns are ``prefix + order_col`` and ``prefix + c`` for each value column,
    null when there is no neighbour.

    A window over a whole key is cheap while the key has up to ``LONG_KEY`` rows.
    Longer keys are cut into buckets of ``order_col`` (default: its hour); the
    window runs per (key, bucket), and a row at the edge of its bucket takes the
    values from the nearest non-empty bucket, found by a window over one summary
    row per bucket.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    bucket = bucket if bucket is not None else F.date_trunc("hour", F.col(order_col))
    nearest, across = (F.min, F.lead) if direction == "next" else (F.max, F.lag)
    time = F.unix_micros(order_col)
    packed = F.struct(F.col(order_col).alias("o"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(value_cols)])

    # Written, so that Spark knows how few they are, and every use sees the same ones.
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    long_keys = written(hashed.groupBy("_key").count().where(F.col("count") > LONG_KEY).select("_key"), "long-keys")
    # Copies of a long key's rows are dropped before they meet in one task.
    long = hashed.join(long_keys, "_key", "left_semi").select(*rows.columns).distinct().withColumn("_bucket", bucket)
    short = hashed.join(long_keys, "_key", "left_anti").select(*rows.columns, F.when(F.lit(False), bucket).alias("_bucket"))

    # One shuffle and one sort serve the window, the removal of copies and the join.
    data = short.unionAll(long).repartition(*keys, "_bucket").withColumn("_time", -time if direction == "next" else time)
    ahead = Window.partitionBy(*keys, "_bucket").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    others = [c for c in rows.columns if c not in (*keys, order_col)]
    copies = Window.partitionBy(*keys, "_bucket", "_time", *others).orderBy("_time")
    data = data.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    data = data.withColumn("_near", nearest(packed).over(ahead))

    summary = long.groupBy(*keys, "_bucket").agg(nearest(packed).alias("_edge"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", across("_edge").over(by_bucket).alias("_beyond"))

    neighbour = F.coalesce("_near", "_beyond")
    return data.join(summary, [*keys, "_bucket"], "left").select(
        *rows.columns,
        neighbour["o"].alias(prefix + order_col),
        *[neighbour[f"v{i}"].alias(prefix + c) for i, c in enumerate(value_cols)],
    )
