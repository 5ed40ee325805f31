"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over the session's number of shuffle partitions, all of which stay.

    Adaptive execution merges partitions by their compressed size, and a few
    megabytes may hold millions of rows.  Joined on ``keys``, the whole join keeps
    these partitions, so each task sorts little.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column.

    Used where grouping treats nulls as one value and a later join must match
    those groups again.  Spark plans ``<=>`` as an ordinary hash or sort-merge
    equi-join.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) if how in ("right", "full_outer", "outer")
                else F.col(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)
