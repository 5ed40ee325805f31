"""Shards of near equal size.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ordertrail.llm.sharding import document_shards, even_shards, room_ends
from tests.conftest import data_dir

SCHEMA = "name string, bytes long, id long, shard string"


def check(spark, rows, shards, tolerance):
    found = even_shards(spark.createDataFrame(rows, SCHEMA), "name", "bytes", shards).collect()
    assert sorted(map(str, (r[:3] for r in found))) == sorted(str(r[:3]) for r in rows)
    sums, slots = [0] * shards, defaultdict(list)
    for r in found:
        sums[r.shard] += max(r.bytes or 0, 0)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sums) - min(sums) <= tolerance * sum(sums) / shards, sums
    return found


def test_hot_keys_large_rows_and_rows_without_size(spark):
    chance = random.Random(3)
    rows = [(f"k{chance.randint(0, 9000)}", chance.randint(1, 2000), i, "old") for i in range(9000)]
    rows += [("hot", 1000, i, "old") for i in range(6000)] + [(None, None, i, "old") for i in range(5000)]
    rows += [(f"large {i}", 300_000, i, "old") for i in range(5)]
    found = check(spark, rows, 8, 0.02)
    together = defaultdict(set)
    for r in found:
        together[r.name].add(r.shard)
    assert len(together["hot"]) > 1
    assert all(len(s) == 1 for name, s in together.items() if name and name.startswith("k"))


@pytest.mark.parametrize("rows", [[], [("a", 5, 1, None)], [("a", 0, 1, None)] * 5, [("a", None, None, None), (None, -3, 1, None)]])
def test_odd_tables(spark, rows):
    check(spark, rows, 3, 3)


def test_bytes_level_shards_that_hold_some():
    assert room_ends([10, 0, 4], 7) == [0, 5.5, 7]


def test_documents(spark):
    folder = data_dir("sf0.01")
    found = document_shards(spark, folder)
    sums = [r[1] for r in found.groupBy("shard").sum("size").collect()]
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert len(sums) == 24
