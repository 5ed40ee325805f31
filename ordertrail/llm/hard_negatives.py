"""Hard negatives for contrastive training: the best rows of other labels in a window under each positive's score."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.common import stored

LOT = 50_000  # anchors that are worked on at a time, sent to all executors
BLOCK = 256  # anchors whose scores with a batch of rows are held at a time
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "anchor long, slot int, id long, score long"


class Found:
    """The best ``k`` ids of each anchor and slot so far: higher scores first, ties by smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.empty((4, 0), np.int64)

    def add(self, anchor: np.ndarray, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.array([anchor, slot, ids, score], np.int64)], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[3], rows[1], rows[0]))]
        n = np.arange(rows.shape[1])
        new = np.ones(len(n), bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        self.rows = rows[:, n - np.maximum.accumulate(np.where(new, n, 0)) < self.k]

    def least(self, anchors: int, slots: int) -> np.ndarray:
        """The score that a row needs to get in, by anchor and slot: that of the last one where all places are taken."""
        scores = np.full((anchors, slots), np.iinfo(np.int64).min)
        anchor, slot, _, score = self.rows
        np.minimum.at(full := np.full((anchors, slots), np.iinfo(np.int64).max), (anchor, slot), score)
        count = np.zeros((anchors, slots), np.int64)
        np.add.at(count, (anchor, slot), 1)
        return np.where(count == self.k, full, scores)


def vectors_of(column: pa.ListArray, width: int | None, scale: float) -> np.ndarray:
    """Components as floor(scale * x), one row each: the first ``width``, or all; missing ones at the end are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    out = np.zeros((len(column), max(width or 0, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out[:, :width]


def best_matches(rows: DataFrame, anchors: Broadcast, k: int, scale: float) -> DataFrame:
    """For each anchor and slot the best ``k`` rows in ``rows`` (id, label, vector), as ``FOUND``.

    Anchors without limits look for rows of their own label, all in slot 0.  With
    limits, each anchor's in descending order, they look for rows of other labels, and
    the limits split the scores into disjoint slots: slot i has those that exactly i + 1 limits are not below.
    Every task keeps only the best of its rows, so few leave it.
    """
    arrow = pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits, floors = anchors.value
        blocks = [slice(a, a + BLOCK) for a in range(0, len(ids), BLOCK)]
        found = [Found(k) for _ in blocks]
        slots = 1 if limits is None else limits.shape[1]
        for batch in batches:
            other, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            components = vectors_of(batch.column("vector"), vectors.shape[1], scale).T
            for block, best in zip(blocks, found):
                scores = vectors[block] @ components
                same = labels[block, None] == label
                least = best.least(len(scores), slots)
                if limits is None:
                    fits = same & (ids[block, None] != other) & (scores >= least)
                else:
                    fits = ~same & (scores <= limits[block, :1]) & (scores >= floors[block, None])
                anchor, row = np.nonzero(fits)
                score = scores[anchor, row]
                slot = np.zeros(len(row), np.int64) if limits is None else (limits[block][anchor] >= score[:, None]).sum(axis=1) - 1
                better = score >= least[anchor, slot]
                if better.any():
                    best.add(anchor[better], slot[better], other[row[better]], score[better])
        for block, best in zip(blocks, found):
            anchor, slot, other, score = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((ids[block][anchor], slot, other, score), arrow)], schema=arrow)

    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(matched, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, scale: float = 256.0
) -> DataFrame:
    """Hard negatives for every anchor and positive: anchor_id, positive_id, rank, negative_id, and both scores.

    Both tables have vec_id, embedding and label (an integer); ``anchors`` names rows of ``vectors``.  A score is
    the inner product of components taken as floor(scale * x), exact below 2**53.  An
    anchor's positives are the best ``positives`` other rows of its label.  For each of them
    the best ``negatives`` rows of other labels count that score no more than the
    positive, and no less than ``least`` hundredths of it.  Ties go to the smaller vec_id.

    The positives' scores are upper limits that split all scores into disjoint
    slots.  One pass keeps the best rows of each slot; a window has all slots from its
    limit down, so its rows are the first ones of those slots in descending order.

    Rows with a null vec_id, label or vector, or any null or non-finite component, take no part.
    Missing components at the end count as 0.  Repeated rows are rows of their own, but rows with
    the anchor's vec_id are never its positives, and of anchors with one vec_id the smallest
    row counts.  Other columns are ignored; empty tables give an empty one.
    Anchors are sent to the executors ``LOT`` at a time, with all rows read for each lot.
    """
    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = stored(asked.select("id", "row.*"), "anchors")
    lots = -(-asked.count() // LOT)
    mined = [mined_lot(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(lots)) == lot), positives, negatives, least, scale) for lot in range(lots)]
    return reduce(DataFrame.unionAll, mined) if mined else vectors.sparkSession.createDataFrame([], MINED)


def usable(df: DataFrame) -> DataFrame:
    """id, label and vector of the rows that have all of them, with finite components only."""
    rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.dropna().where(finite)


def mined_lot(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least: int, scale: float) -> DataFrame:
    """The hard negatives of one lot of anchors, few enough to be sent to all executors."""
    context = rows.sparkSession.sparkContext
    lot = anchors.orderBy("id").toArrow().combine_chunks()
    ids, labels = (lot.column(c).to_numpy() for c in ("id", "label"))
    vectors = vectors_of(pa.concat_arrays(lot.column("vector").chunks or [pa.array([], pa.list_(pa.float32()))]), None, scale)

    found = best_matches(rows, context.broadcast((ids, labels, vectors, None, None)), positives, scale)
    pairs = stored(found.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = np.full((len(ids), positives), np.iinfo(np.int64).min)
    anchor, rank, score = (c.to_numpy() for c in pairs.select("anchor", "rank", "positive_score").toArrow().columns)
    limits[np.searchsorted(ids, anchor), rank - 1] = score
    # Below zero a positive has no window: its share lies above it.
    floors = np.where(limits >= 0, -(-least * limits // 100), np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)

    found = stored(best_matches(rows, context.broadcast((ids, labels, vectors, limits, floors)), negatives, scale), "negatives")
    # All slots of an anchor one after the other, from the highest score down.
    slots = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found"))
    window = F.slice(F.filter("found", lambda x: -x.below <= F.col("positive_score")), 1, negatives)
    window = F.filter(window, lambda x: -100 * x.below >= least * F.col("positive_score"))
    return pairs.join(slots, "anchor").select("anchor", "positive_id", "positive_score", F.posexplode(window).alias("at", "negative")).select(
        F.col("anchor").alias("anchor_id"), "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.below")).alias("negative_score"),
    )
