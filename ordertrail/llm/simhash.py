"""SimHash fingerprints of texts, and the search for near ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Two 32-bit vote counters share a long.
PAIR = (1 << 32) + 1


def fingerprints(df: DataFrame, keys: Sequence[str], text: str = "text", output: str = "fingerprint") -> DataFrame:
    """The 64-bit SimHash (long) of each text: columns ``keys`` and ``output``.

    Each word's hash votes for or against every bit with the word's length as
    weight (at most 15), so that the short words all texts share count little.
    Words are what stands between white space, in lower case.  A null or empty
    text has fingerprint 0.  Rows with equal keys (null equals null) count as one
    text, so repeated rows give one row with an unchanged fingerprint.  Votes are
    summed where a text is read; only a row of sums per text moves.
    """
    words = df.select(*keys, F.explode(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")).alias("_word"))
    terms = words.select(*keys, F.xxhash64("_word").alias("_hash"), F.least(F.length("_word"), F.lit(15)).cast("long").alias("_weight"))
    half = BITS // 2
    votes = [F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(PAIR) * F.col("_weight")).alias(f"_votes{k}") for k in range(half)]
    sums = terms.groupBy(*keys).agg(F.sum("_weight").alias("_weight"), *votes)

    def sign(counted: Column, bit: int) -> Column:
        value = 1 << bit if bit < BITS - 1 else -(1 << bit)
        return F.when(2 * counted > F.col("_weight"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    low = [sign(F.col(f"_votes{k}").bitwiseAND((1 << half) - 1), k) for k in range(half)]
    high = [sign(F.shiftrightunsigned(f"_votes{k}", half), k + half) for k in range(half)]
    return sums.select(*keys, reduce(Column.bitwiseOR, low + high).alias(output))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint") -> DataFrame:
    """All pairs of a query's and an index fingerprint that differ in at most ``radius`` bits.

    Columns: ``fingerprint``, ``near`` and ``distance``; equal fingerprints on
    either side count once, and nulls are left out.  The bits are cut into
    ``blocks``; up to ``radius`` of them can differ, so every pair agrees on all
    the others.  One table per choice of those others holds the fingerprints under
    the agreeing blocks, and only what meets in a table is compared.
    """
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(cuts, cuts[1:])), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
        return distinct.select(name, F.inline(keys))

    met = tables(queries, "fingerprint").join(tables(index, "near"), ["table", "key"])
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return met.select("fingerprint", "near", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
