"""Running totals in order over groups of any size.

A window over a whole group would sort it in one task.  Here rows are sorted into
ranges over all tasks, each range is summed up by itself, and the sums of the
ranges before it (one row per group and range) are added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.operators.joins import join_null_safe
from ordertrail.session import written


def with_running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """``df`` with ``before``, the sum of ``value`` over the group's rows ahead of this one, and the group's ``total``.

    Nulls in ``group`` form a group.  ``group`` and ``order`` together should tell rows
    apart: many rows that are equal in them would stay in one range, so they are
    better summed up first.
    """
    ranged = written(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    ahead = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    offsets = sums.select(
        *group, "_range", F.sum("_sum").over(ahead.partitionBy(*group).orderBy("_range")).alias("_ahead"),
        F.sum("_sum").over(Window.partitionBy(*group)).alias("total"),
    )
    within = F.sum(value).over(ahead.partitionBy("_range", *group).orderBy(*order))
    joined = join_null_safe(ranged.withColumn("_within", within), offsets, ["_range", *group])
    before = F.coalesce("_ahead", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return joined.select(*df.columns, before.alias("before"), "total")
