"""Hard negatives against a comparison of all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from ordertrail.llm import hard_negatives as mining
from ordertrail.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def all_pairs(rows, anchors, k):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows]
    found = set()
    for i, vector, label in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, v, other in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != i][:k]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            found |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("block, lot, labels", [(3, 4, 3), (256, 50_000, 2), (256, 50_000, 15)])
def test_equals_comparing_all_pairs(spark, monkeypatch, block, lot, labels):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "LOT", lot)
    chance = random.Random(labels)
    near = [chance.gauss(0, 1) for _ in range(6)]
    vectors = [[round(x + chance.gauss(0, 0.4), 2) for x in near] for _ in range(150)] + [[0.5] * 6] * 60 + [[-0.5] * 6] * 20
    # Some have fewer components; those that are missing count as zero.
    rows = [(i, v[:chance.choice([6, 6, 4])], chance.randrange(labels), None) for i, v in enumerate(vectors)]
    anchors = {i for i in range(0, len(rows), 13)}
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives(df, df.where(df.vec_id % 13 == 0)).collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(rows, anchors, 5)


def test_rows_that_take_no_part(spark):
    odd = [(None, [1.0], 1, None), (1, None, 1, None), (2, [1.0], None, None), (3, [float("nan")], 1, None), (4, [float("inf")], 1, None), (5, [None], 1, None)]
    good = [(10, [1.0], 1, None), (10, [1.0], 1, None), (11, [1.0], 1, None), (12, [0.9], 2, None), (13, [], 2, None)]
    df = spark.createDataFrame(odd + good, SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, df).where("anchor_id = 10").collect()] == [(10, 11, 1, 12, 65536, 58880)]
    assert hard_negatives(df.where("false"), df.where("false")).collect() == []
    assert hard_negatives(df, df.where("vec_id < 10")).collect() == []
