"""The tree of openings against one built from nested tuples.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ordertrail.llm import conversations
from ordertrail.llm.conversations import opening_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(paths: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {(): []}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = ",".join(map(str, sorted(i for i in ids if paths[i] == node)))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * words(n) for n in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard", [3, 1024])
def test_equals_a_tree_of_tuples(spark, monkeypatch, shard):
    monkeypatch.setattr(conversations, "SHARD", shard)
    chance = random.Random(5)
    turns = [("user", "hi there"), ("bot", "hi there"), ("user", ""), ("bot", "one  two\nthree")]
    paths = {i * 7: tuple(chance.choices(turns, weights=[6, 2, 1, 1], k=chance.randint(0, 6))) for i in range(60)}
    paths |= {1000 + i: paths[7] for i in range(20)}
    rows = [(c, t, *turn, "x") for c, path in paths.items() for t, turn in enumerate(path)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = [tuple(r) for r in opening_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(paths)


def test_nulls_repeated_rows_and_long_texts(spark):
    long = "word " * 100_000
    rows = [(1, 2, "user", long, ""), (1, None, None, None, None), (2, 5, "user", "b", None), (2, 5, "user", "b", None), (None, 1, "user", "lost", None)]
    found = {tuple(r) for r in opening_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_tree({1: (("", ""), ("user", long)), 2: (("user", "b"), ("user", "b"))})


def test_empty_table(spark):
    assert opening_tree(spark.createDataFrame([], SCHEMA)).collect() == []
