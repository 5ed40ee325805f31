"""Shards of near equal size: sampled splitters, ranges, and exact running totals."""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.llm.common import read_documents, stored

# Ranges hold at most about this many rows, so that each fits a task; at least a few make up a shard.
RANGE_ROWS, RANGES_A_SHARD = 1_000_000, 8
SAMPLES = 64  # expected sampled keys per range
# A row of more than this share of a shard is placed by itself, and equal keys stay together up to it.
SHARE = 0.01


def splitters(sample: list[tuple[int, float]], ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys that cut a sample of (key, weight) into about ``ranges`` ranges of equal weight.

    A key with half a range's weight or more gets a range for itself.  The second array
    tells for each range whether it is one of those.
    """
    if not sample:
        return np.empty(0, np.int64), np.zeros(1, bool)
    keys, weights = np.array([k for k, _ in sample], np.int64), np.array([w for _, w in sample], float)
    keys, at = np.unique(keys, return_inverse=True)
    weights = np.bincount(at, weights)
    ends, share = np.cumsum(weights), weights.sum() / ranges
    cuts = keys[np.minimum(np.searchsorted(ends, np.arange(1, ranges) * share), len(keys) - 1)]
    heavy = keys[(weights >= share / 2) & (keys < np.iinfo(np.int64).max)]
    bounds = np.unique(np.concatenate([cuts, heavy, heavy + 1]))
    return bounds, np.concatenate([[False], np.isin(bounds, heavy)])


def largest_first(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """The shard of each size, in descending order, always the emptiest one; and each shard's sum."""
    filled = [(0, s) for s in range(shards)]
    heapify(filled)
    chosen = []
    for size in sizes:
        total, shard = filled[0]
        heapreplace(filled, (total + size, shard))
        chosen.append(shard)
    return chosen, [total for total, _ in sorted(filled, key=lambda x: x[1])]


def room_ends(taken: list[int], more: int) -> list[float]:
    """Where each shard's part of ``more`` bytes ends, if they level the shards that hold ``taken``."""
    held = np.sort(np.array(taken, float))
    levels = (np.cumsum(held) + more) / np.arange(1, len(held) + 1)
    level = levels[np.flatnonzero(levels >= held)[-1]]
    return np.cumsum(np.maximum(0.0, level - np.array(taken))).tolist()


def position(value: Column, bounds: np.ndarray | list[float]) -> Column:
    """How many of the ascending ``bounds`` are not above ``value``."""
    bounds = np.asarray(bounds)

    @F.arrow_udf("int")
    def found(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, values.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return found(value)


def even_shards(df: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place there, gapless from 0.

    The shards' sums of ``size`` are near equal: they differ by about two hundredths of a
    shard, or by what a single row is larger than a shard.  Rows with equal ``key``
    stand in one shard unless they take more than a hundredth of it.

    The few rows above that share are dealt out first, the largest to the emptiest
    shard.  For the others, keys drawn with a chance in proportion to their size give
    splitters of equal ranges; a range that turns out overfull is divided again, by row if
    it is one of a single key that many rows have.  A running total in each range,
    added to the totals of those before it, says where in all data a row stands and so
    which shard it fills.

    A null size counts as 0 (a negative one too), a null key as a key of its own; repeated rows
    are rows like others; an empty table gives an empty one.  Columns called shard or
    slot are replaced.
    """
    df = df.drop("shard", "slot")
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    rows = stored(df.select(
        F.struct(*df.columns).alias("row"), weight.alias("size"), F.xxhash64(key).alias("key"), F.monotonically_increasing_id().alias("id")
    ), "sized")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    large = total * SHARE / shards
    # At most shards / SHARE rows are that large.
    single = sorted(((s, i) for s, i in rows.where(F.col("size") > large).select("size", "id").collect()), reverse=True)
    chosen, taken = largest_first([s for s, _ in single], shards)
    counts, places = [0] * shards, []
    for (_, i), shard in zip(single, chosen):
        places.append((i, shard, counts[shard]))
        counts[shard] += 1
    placed = F.broadcast(df.sparkSession.createDataFrame(places, "id long, shard int, slot long"))
    alone = rows.where(F.col("size") > large).join(placed, "id").select("row", "shard", "slot")

    rest = rows.where(F.col("size") <= large)
    n, rest_total = n - len(single), total - sum(s for s, _ in single)
    ranges = max(shards * RANGES_A_SHARD, n // RANGE_ROWS)
    # Ranges are to be equal in size and in rows, so every row weighs the mean size more.
    mean = max(1, rest_total // max(n, 1))
    step = (rest_total + n * mean) / (ranges * SAMPLES) or 1
    drawn = rest.where((F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)) * step < F.col("size") + mean)
    bounds, one_key = splitters([(k, max(step, s + mean)) for k, s in drawn.select("key", "size").collect()], ranges)
    ranged = rest.withColumn("range", position(F.col("key"), bounds))
    fill = {r: (rows_in, size_in) for r, rows_in, size_in in ranged.groupBy("range").agg(F.count("*"), F.sum("size")).collect()}
    parts = [
        1 + int(max(rows_in * ranges / max(n, 1), size_in * ranges / max(rest_total, 1)) // 2)
        for rows_in, size_in in (fill.get(r, (0, 0)) for r in range(len(bounds) + 1))
    ]
    starts = np.cumsum([0, *parts])

    @F.arrow_udf("int")
    def part_of(where: pa.Array, by_key: pa.Array, by_row: pa.Array) -> pa.Array:
        where, by_key, by_row = (x.to_numpy(zero_copy_only=False) for x in (where, by_key, by_row))
        spread = np.where(one_key[where], by_row, by_key)
        return pa.array((starts[where] + spread % np.array(parts)[where]).astype(np.int32))

    spread = lambda c: F.pmod(F.xxhash64(c, F.lit(1)), F.lit(1 << 30))
    # Within a part rows stand by key; equal keys share the middle of their group.
    by_key = Window.partitionBy("part").orderBy("key")
    group_end = F.sum("size").over(by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    group_size = F.sum("size").over(by_key.rangeBetween(Window.currentRow, Window.currentRow))
    by_row = Window.partitionBy("part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.when(group_size <= large, group_end - group_size / 2).otherwise(F.sum("size").over(by_row) - F.col("size") / 2)
    ordered = stored(
        ranged.withColumn("part", part_of("range", spread("key"), spread("id")))
        .select("row", "part", "size", middle.alias("middle"), F.count("*").over(by_row).alias("number")),
        "ordered",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    offsets = ordered.groupBy("part").agg(F.sum("size").alias("size"))
    offsets = offsets.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    ends = room_ends(taken, rest_total)
    shard = F.least(position(F.col("offset") + F.col("middle"), ends[:-1]), F.lit(shards - 1))
    sharded = stored(ordered.join(offsets, "part").select("row", "part", "number", shard.alias("shard")), "sharded")
    # A part's rows in one shard follow each other, so each such run needs only its first number.
    runs = sharded.groupBy("part", "shard").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    earlier = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = F.array(*map(F.lit, counts))[F.col("shard")]
    runs = runs.select("part", "shard", (earlier + ahead - F.col("first")).alias("shift"))
    others = sharded.join(runs, ["part", "shard"]).select("row", "shard", (F.col("number") + F.col("shift")).alias("slot"))
    return alone.unionAll(others).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of near equal bytes (of each text and its 8-byte length); equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    sized = read_documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    )
    return even_shards(sized, "text_key", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
