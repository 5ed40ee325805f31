"""Spreading the rows of a hot join key over many tasks.

Adaptive execution splits a skewed join only where both sides are shuffled for
that join alone, not where one side is an aggregate on the join columns.  There
the large side gets a salt per row, the small side is repeated once per salt,
and the salt joins the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salt_of(*columns: str) -> Column:
    """A row's salt, which follows from ``columns`` alone, so that a repeated task gives the same."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def with_every_salt(df: DataFrame) -> DataFrame:
    """``df`` repeated for each value of a new column ``salt``."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
