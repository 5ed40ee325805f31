"""The tree of common openings of conversations, from vertical bitmaps of their turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.common import stored

# Conversations in one set of bitmaps: enough to share most openings, few enough for short bitsets.
SHARD = 1024
ROOT = bytes(16)
NODE = "node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ending long, ends string"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]


class Conversation(NamedTuple):
    """One conversation's turns as (digest, words), and what it adds to the tree.

    Going down its path, a conversation is the smallest member of every node from
    depth ``new_from`` on; ``ends_leaf`` tells whether the last of these has no children.
    """

    conv_id: int
    turns: list[tuple[bytes, int]]
    new_from: int | None = None
    ends_leaf: bool = False


def shard_tree(shard: list[Conversation]) -> list[tuple]:
    """The nodes of one shard, conversations in ascending order, in the columns of ``NODE``.

    An index holds, for each position and turn, the set of conversations with that turn
    there, as the bits of one integer.  A node is a set of members; intersecting it
    with the postings of the next position gives its children, depth first.  Counts that
    are to be made once in the whole tree are made by the conversation that is new there.
    """
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    longer: defaultdict[int, int] = defaultdict(int)  # conversations with a turn at the position
    new: defaultdict[int, int] = defaultdict(int)  # conversations that are new from the depth on
    for i, conversation in enumerate(shard):
        for position, (turn, _) in enumerate(conversation.turns):
            postings[position, turn] |= 1 << i
            longer[position] |= 1 << i
        if conversation.new_from is not None:
            new[conversation.new_from] |= 1 << i
    for depth in range(1, len(longer) + 1):
        new[depth] |= new[depth - 1]

    nodes, parents, members, words, waiting = [ROOT], [-1], [(1 << len(shard)) - 1], [0], [(0, 0)]
    depths = [0]
    while waiting:
        at, depth = waiting.pop()
        rest = members[at] & longer.get(depth, 0)
        while rest:
            turn, size = shard[(rest & -rest).bit_length() - 1].turns[depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((len(nodes), depth + 1))
            nodes.append(hashlib.md5(nodes[at] + turn).digest())
            parents.append(at)
            members.append(child)
            words.append(size)
            depths.append(depth + 1)

    n = len(nodes)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):  # children stand after their parents
        first = members[i] & new.get(depths[i], 0)
        if first:
            owner = shard[first.bit_length() - 1]
            leaves[i] += owner.ends_leaf and len(owner.turns) == depths[i]
        saved[i] += (members[i].bit_count() - bool(first)) * words[i]
        if i:
            up = parents[i]
            children[up] += bool(first)
            leaves[up] += leaves[i]
            saved[up] += saved[i]

    rows = []
    for i in range(n):
        ended = members[i] & ~longer.get(depths[i], 0)
        count, ids = ended.bit_count(), []
        while ended:
            one = ended & -ended
            ids.append(str(shard[one.bit_length() - 1].conv_id))
            ended ^= one
        rows.append((
            nodes[i], nodes[parents[i]] if i else None, depths[i], shard[(members[i] & -members[i]).bit_length() - 1].conv_id,
            members[i].bit_count(), children[i], leaves[i], saved[i], count, ",".join(ids) if ids else None,
        ))
    return rows


def shard_trees(conversations: DataFrame) -> DataFrame:
    """One row per node and shard of ``conversations`` (conv_id, turns, new_from, ends_leaf).

    A shard is a run of neighbouring conv_ids, so that lists of ids from several shards join in order.
    """
    arrow = pa.schema([
        *((c, pa.binary()) for c in NODE_COLUMNS[:2]), ("depth", pa.int32()), *((c, pa.int64()) for c in NODE_COLUMNS[3:9]), ("ends", pa.string()),
    ])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group in batched(rows, SHARD):
            shard = [Conversation(r["conv_id"], [(t["digest"], t["words"]) for t in r["turns"]], r["new_from"], r["ends_leaf"]) for r in group]
            for part in batched(shard_tree(shard), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    ordered = conversations.select("conv_id", "turns", "new_from", "ends_leaf").repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    return ordered.mapInArrow(trees, NODE)


def joined_digests(lists: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its lists of ids (``ends``), joined by commas in the order of ``conv_id``.

    The lists pass by in that order and are hashed one after the other, never held together.
    """
    arrow = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        for batch in batches:
            yield from zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist())

    def digests(rows: Iterable[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
        for node, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, ids in group:
                digest.update(b"," + ids.encode())
            yield node, digest.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batched(digests(parts(batches)), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    together = lists.select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
    return together.select("node", "ends").mapInArrow(hashed, "node binary, ends_sha256 string")


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations: one row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` (conv_id) may name conversations without any turn.  Turns follow
    each other by ``turn``, null first; those with the same number by a digest of role
    and text.  A null role or text is empty, and a repeated row is a turn of its own.
    Rows without a conv_id belong to no conversation and are left out.  Without any
    conversation there is no tree, not even its root.

    Columns: conv_id, the smallest of the node's members; depth, its number of turns
    (0 for the root); parent_conv_id; n_convs, its members; n_children; n_leaves, the
    nodes without children from here down; saved_tokens, the words that need no
    second reading if every common opening is read once; ends_sha256, a digest of the
    members that end here, in ascending order.

    The tree is grown twice.  The first pass finds each node's smallest member in the
    whole table; with it, the second counts every node of a subtree in one shard only.
    A node comes from a shard as one row, however many members it has, and only one
    conversation's digests are ever held as a whole.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    read = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    known = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("turns"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        known = known.join(named, "conv_id", "full")
    turns_of = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(t.digest.alias("digest"), t.words.alias("words")))
    known = stored(known.select("conv_id", turns_of.alias("turns")), "conversations")

    unowned = known.withColumns({"new_from": F.lit(None).cast("int"), "ends_leaf": F.lit(False)})
    first = shard_trees(unowned).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), (F.sum("ending") == F.sum("n_convs")).alias("is_leaf")
    )
    new = first.groupBy("conv_id").agg(F.min("depth").alias("new_from"), F.max(F.struct("depth", "is_leaf")).alias("last"))
    new = new.select("conv_id", "new_from", F.col("last.is_leaf").alias("ends_leaf"))
    owned = known.join(stored(new, "new-from"), "conv_id", "left").withColumn("ends_leaf", F.coalesce("ends_leaf", F.lit(False)))

    grown = stored(shard_trees(owned), "shard-trees")
    total = lambda c: F.sum(c).alias(c)
    nodes = grown.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"),
    )
    nodes = stored(nodes, "nodes")
    ends = joined_digests(grown.where("ends IS NOT NULL"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
