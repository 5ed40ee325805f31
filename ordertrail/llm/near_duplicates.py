"""Near-duplicate documents: BagMinHash signatures, banding, and an exact check of the overlap."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from ordertrail.llm.common import in_slices, read_documents, stored
from ordertrail.operators.components import connected_components

SHINGLE = 5
# 32 bands of 6 values: texts with a similarity of 0.8 miss each other in all
# bands once in 17,000 times; at 0.3, one pair in 43 meets.
BANDS, ROWS = 32, 6
SIZE = BANDS * ROWS
# Signatures of texts with just the wanted similarity agree in less than it by more
# than this margin once in 4,000 times.
MARGIN = 0.1
# Texts of one band that meet in one piece of work; larger groups take several pieces.
BLOCK = 1000


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: number of the text, hash, and times it occurs there.

    A shingle is five words in a row; a text of fewer words is one shingle.
    """
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    # Blanks after each text fill up the last shingle of short ones.
    padded = [x for w in words for x in (*w, *[""] * (SHINGLE - 1))]
    hashes = pd.util.hash_array(np.array([*padded, *[""] * SHINGLE], object), categorize=True)
    starts = np.cumsum(sizes + SHINGLE - 1) - (sizes + SHINGLE - 1)
    number = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(words)), number)
    first = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + starts[owner]
    shingles = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        shingles = mixed(shingles * np.uint64(3) + hashes[first + k])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(new)
    return owner[at], shingles[at], np.diff(at, append=len(order))


def bag_signatures(owner: np.ndarray, shingles: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures: two texts agree in each value with their weighted Jaccard similarity.

    Every shingle has a Poisson process in time over its possible weights, the
    same in all texts, and each point belongs to one of the signature's values.  A
    text sees the points up to its own weight; a value is the time of the first.
    Weights are covered by intervals that double in length (0 to 1, 1 to 2, 2 to 4
    and so on), so a shingle that occurs a thousand times costs ten processes, and
    a process ends once its time exceeds all values of its text.
    """
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(times)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    owner, weight = owner[item], times[item].astype(float)
    state = mixed(shingles[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time, values = np.zeros(len(item)), np.full((texts, SIZE), np.inf)
    while len(owner):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / width
        going = time < values.max(axis=1)[owner]
        owner, weight, state, time, low, width = (x[going] for x in (owner, weight, state, time, low, width))
        point = mixed(state ^ np.uint64(0xD6E8FEB86659FD93))
        seen = low + width * ((point >> np.uint64(32)) * 2.0**-32) < weight
        value = ((point & np.uint64(0xFFFFFFFF)) % np.uint64(SIZE)).astype(np.int64)
        np.minimum.at(values.ravel(), (owner * SIZE + value)[seen], time[seen])
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per text and band; texts that agree in all values of a band have equal keys."""
    values = values.view(np.uint64).reshape(len(values), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(3) + values[:, :, k])
    return keys.view(np.int64)


def sketches(values: np.ndarray) -> np.ndarray:
    """One byte of each signature value: enough to see how many values two texts share."""
    return (mixed(values.view(np.uint64)) & np.uint64(255)).astype(np.uint8)


@lru_cache(maxsize=64)
def bag(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1)))


def overlap(a: str, b: str) -> float:
    """The weighted Jaccard similarity of two texts' shingles."""
    a, b = bag(a), bag(b)
    small, large = sorted((a, b), key=len)
    common = sum(min(n, large[s]) for s, n in small.items() if s in large)
    return common / (a.total() + b.total() - common)


@F.arrow_udf(StructType([StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())]))
def _signatures(texts: pa.Array) -> pa.Array:
    keys, short = [np.empty(0, np.int64)], [b""]
    for group in in_slices(x.as_py() for x in texts):
        values = bag_signatures(*shingle_bags(group), len(group))
        keys.append(band_keys(values).ravel())
        short.append(sketches(values).tobytes())
    bands = pa.FixedSizeListArray.from_arrays(np.concatenate(keys), BANDS).cast(pa.list_(pa.int64()))
    short = pa.Array.from_buffers(pa.binary(SIZE), len(texts), [None, pa.py_buffer(b"".join(short))]).cast(pa.binary())
    return pa.StructArray.from_arrays([bands, short], ["bands", "sketch"])


@F.arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SIZE) for x in (a, b))
    return pa.array((a == b).mean(axis=1))


# Otherwise a filter on the result computes it a second time, in a second Python worker beside the first.
_agreement = _agreement.asNondeterministic()


@F.arrow_udf(DoubleType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    found = pa.array([overlap(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())
    bag.cache_clear()  # long texts have large bags, and the Python worker lives on
    return found


def compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of texts with whether they are ``alike``: overlap by ``similarity``."""
    # Texts move by a merge join at every size, so that a plan tried on little data is the one that runs on much.
    of = lambda side: texts.select(F.col("digest").alias(side), F.col("text").alias(f"text_{side}")).hint("merge")
    both = stored(pairs, "pairs").join(of("a"), "a").join(of("b"), "b")
    return stored(both.select("a", "b", (_overlap("text_a", "text_b") >= similarity).alias("alike")), "compared")


def leader_pairs(met: DataFrame, sketch: DataFrame, least: float) -> DataFrame:
    """Each text (``digest``) of a ``key`` with one leader, both as ``a`` and ``b``.

    The leader of a key is the text there that meets most others over all its keys;
    among edited copies that is the one they come from.  Of its keys' leaders a text
    keeps the one whose signature agrees best with its own, if in a share of ``least`` or more.
    """
    degree = stored(met.groupBy("digest").agg(F.sum("n").alias("degree")), "degrees")
    leaders = met.join(degree, "digest").groupBy("key").agg(F.max(F.struct("degree", "digest")).alias("leader"))
    leaders = stored(leaders.select("key", F.col("leader.digest").alias("leader")), "leaders")
    pairs = stored(met.join(leaders, "key").where("digest <> leader").select("digest", "leader").distinct(), "led")
    pairs = stored(pairs.join(sketch, "digest"), "led-sketches")
    leading = sketch.select(F.col("digest").alias("leader"), F.col("sketch").alias("leading"))
    agreed = pairs.join(leading, "leader").select("digest", "leader", _agreement("sketch", "leading").alias("agreement"))
    best = agreed.where(F.col("agreement") >= least).groupBy("digest").agg(F.max(F.struct("agreement", "leader")).alias("best"))
    return best.select(F.greatest("digest", "best.leader").alias("a"), F.least("digest", "best.leader").alias("b")).distinct()


def dealt(placed: DataFrame) -> DataFrame:
    """The texts of each ``key`` with several classes, dealt into cells: columns cell, key, digest and component.

    Any two texts of a key from different classes meet in some cell, however many there
    are.  Texts outside the key's largest class meet all others, in blocks of about
    ``BLOCK``; those of the largest class need not meet each other.
    """
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest")).where("n > largest.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select("key", blocks(F.col("n")).alias("parts"), blocks(F.col("n") - F.col("largest.n")).alias("rests"), "largest.component")
    sizes = stored(sizes.withColumnRenamed("component", "largest"), "open-keys")
    spread = F.expr("""concat(
        transform(sequence(0, rests - 1), r -> struct(r, pmod(hash(digest), parts) AS p)),
        if(parts > 1 AND component <> largest,
           transform(sequence(0, parts - 1), p -> struct(pmod(hash(digest, 1), rests) AS r, p)), array()))""")
    cells = placed.join(sizes, "key").select("key", "digest", "component", F.explode(F.array_distinct(spread)).alias("at"))
    return cells.select(F.xxhash64("key", "at").alias("cell"), "key", "digest", "component")


def alike(texts: list[str], pairs: list[tuple[int, int]], classes: list[bytes], similarity: float) -> Iterator[tuple[int, int]]:
    """Those ``pairs`` of ``texts`` that overlap by ``similarity``; one link between two classes is enough."""
    bags, tied = [], set()
    for group in in_slices(texts):
        owner, shingles, times = shingle_bags(group)
        # The second occurrence of a shingle is an element of its own, and so on.
        owner, shingles = np.repeat(owner, times), np.repeat(shingles, times)
        repeat = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)
        shingles = np.where(repeat > 0, mixed(shingles + repeat.astype(np.uint64)), shingles)
        bags += np.split(shingles, np.searchsorted(owner, np.arange(1, len(group))))
    for i, j in pairs:
        between = frozenset((classes[i], classes[j]))
        if between not in tied:
            common = len(np.intersect1d(bags[i], bags[j], assume_unique=True))
            if common >= similarity * (len(bags[i]) + len(bags[j]) - common):
                tied.add(between)
                yield i, j


def crossing_links(cells: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between classes with texts in one cell that overlap by ``similarity``.

    ``cells`` has columns cell, key, component, bands, sketch and text.  All pairs are
    looked at; two texts with several keys in common are only compared in the first.
    """
    columns = ("cell", "key", "component", "bands", "sketch", "text")
    arrow = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            if not len(rows):
                continue
            cell, key = rows.column("cell").to_numpy(), rows.column("key").to_numpy()
            bands = rows.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            classes = rows.column("component").to_pylist()
            component = np.unique(np.array(classes, object), return_inverse=True)[1]
            sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, SIZE)
            # Each new row meets the one before it, then the one before that, to the start of its cell.
            at, k, found = np.arange(0 if last is None else len(last), len(rows)), 1, []
            while len(at := at[at >= k]) and len(at := at[cell[at] == cell[at - k]]):
                near = at[component[at] != component[at - k]]
                near = near[(sketch[near] == sketch[near - k]).mean(axis=1) >= similarity - MARGIN]
                first = (bands[near] == bands[near - k]).argmax(axis=1)
                near = near[bands[near, first] == key[near]]
                found.append(np.stack([near, near - k], axis=1))
                k += 1
            if found and len(pairs := np.concatenate(found)):
                used, pairs = np.unique(pairs, return_inverse=True)
                texts = rows.column("text").take(pa.array(used)).to_pylist()
                met = [classes[i] for i in used]
                tied = alike(texts, pairs.reshape(-1, 2).tolist(), met, similarity)
                yield pa.RecordBatch.from_pylist([{"a": met[i], "b": met[j]} for i, j in tied], arrow)
            # The last cell may go on in the next batch.
            last = rows.slice(int(np.flatnonzero(cell == cell[-1])[0]))

    ordered = cells.select(*columns).repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(links, "a binary, b binary")


def near_classes(distinct: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Classes (``node``, ``component``) of distinct texts (``digest``, ``bands``, ``sketch``) tied by an overlap of ``similarity``.

    First each text is compared with the best leader of its bands, which ties most
    copies.  In bands that still hold several classes, every text is then compared with
    all those of other classes, so no link between classes is left out.  Texts are only
    fetched for pairs whose signatures agree nearly enough.
    """
    least = similarity - MARGIN
    keys = distinct.select("digest", F.explode("bands").alias("key"))
    sizes = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key-sizes")
    met = stored(keys.join(sizes, "key"), "shared-keys")
    sketch = distinct.select("digest", "sketch")
    led = compared(leader_pairs(met, sketch, least), texts, similarity).where("alike")
    classes = stored(connected_components(led, "a", "b").withColumnRenamed("node", "digest"), "classes")
    placed = met.join(classes, "digest", "left")
    placed = stored(placed.select("key", "digest", F.coalesce("component", "digest").alias("component")), "placed")
    cells = stored(dealt(placed), "cells")
    whole = distinct.join(texts.hint("merge"), "digest")
    # Classes are tied as wholes, so the links within them are not followed again.
    tied = stored(connected_components(crossing_links(cells.join(whole, "digest"), similarity), "a", "b"), "tied-classes")
    joined = classes.join(tied.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
    joined = joined.select(F.col("digest").alias("node"), F.coalesce("whole", "component").alias("component"))
    # A class of one text is only named by its links.
    return stored(joined.unionAll(tied).distinct(), "classes")


def near_duplicates(df: DataFrame, key: str, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The class of every row of ``df``: columns ``key``, ``digest``, ``class_id`` and ``stays``.

    Rows are in one class if their texts are equal or tied by links between texts
    whose five-word shingles, counted as often as they occur, overlap by at least
    ``similarity``.  ``class_id`` is the smallest key in the class; ``stays`` marks
    the row with it (and its exact repetitions).  A null text counts as empty, and
    empty texts are equal.  Null keys are allowed; a class with only such has a
    null class_id.  Equal texts are one text from the start, so copies cost nothing.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    source = df.select(F.col(key).alias("key"), F.unhex(F.md5(content)).alias("digest"), content.alias("text"))
    rows = stored(source.select("key", "digest", _signatures("text").alias("signature")), "signatures")
    distinct = rows.groupBy("digest").agg(F.min("key").alias("key"), F.any_value("signature").alias("signature"))
    distinct = stored(distinct.select("digest", "key", "signature.*"), "distinct-texts")
    bands = distinct.select("digest", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared-bands")
    # Only texts that share a band are ever compared.
    needed = stored(bands.join(shared.hint("merge"), "band", "left_semi").select("digest").distinct(), "needed")
    texts = source.select("digest", "text").join(needed.hint("merge"), "digest", "left_semi")
    texts = stored(texts.dropDuplicates(["digest"]), "texts")
    met = stored(distinct.select("digest", "bands", "sketch").join(needed, "digest", "left_semi"), "met")
    tied = near_classes(met, texts, similarity)
    classed = distinct.select("digest", "key").join(tied.withColumnRenamed("node", "digest"), "digest", "left")
    classed = stored(classed.select("digest", "key", F.coalesce("component", "digest").alias("component")), "classed")
    first = F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "digest"))
    heads = stored(classed.groupBy("component").agg(first.alias("head")), "heads")
    heads = classed.join(heads, "component").select("digest", F.col("head.key").alias("class_id"), F.col("head.digest").alias("_head"))
    found = rows.select("key", "digest").join(stored(heads, "heads-of-texts"), "digest")
    stays = F.col("key").eqNullSafe(F.col("class_id")) & (F.col("digest") == F.col("_head"))
    return found.select("key", "digest", "class_id", stays.alias("stays"))


def without_near_duplicates(df: DataFrame, key: str, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row of each near-duplicate class, with all its columns, whatever their names."""
    kept = stored(near_duplicates(df, key, text, similarity).where("stays").select("key", "digest").distinct(), "kept")
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(key).alias("row_key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("row_digest"))
    # By key and digest together, so that the copies of a text do not meet.
    joined = rows.join(kept, F.col("row_key").eqNullSafe(F.col("key")) & (F.col("row_digest") == F.col("digest")))
    return joined.dropDuplicates(["digest"]).select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near duplicates, itself included."""
    classes = near_duplicates(read_documents(spark, data_dir, "doc_id", "text"), "doc_id")
    return classes.select(F.col("key").alias("doc_id"), "class_id", "stays")
