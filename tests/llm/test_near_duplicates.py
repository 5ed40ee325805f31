"""How many near links a large group of edited copies keeps.  All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ordertrail.llm import near_duplicates as module
from ordertrail.llm.near_duplicates import near_duplicates, overlap, without_near_duplicates


def edited(text: list[str], chance: random.Random) -> list[str]:
    """A copy with some stretches replaced: from a few words to so many that it is no near copy any more."""
    text = list(text)
    for _ in range(chance.randint(1, 6)):
        at = chance.randrange(len(text))
        text[at:at + chance.randint(1, 6)] = [f"w{chance.randrange(10**6)}" for _ in range(3)]
    return text


def test_links_within_groups_of_edited_copies(spark):
    chance = random.Random(8)
    texts = []
    for size in (400, 30, 5, 2):
        copies = [[f"v{chance.randrange(5000)}" for _ in range(150)]]
        while len(copies) < size:
            # Most come from the first text, the others from any copy before them.
            copies.append(edited(copies[0] if chance.random() < 0.7 else chance.choice(copies), chance))
        texts.append([" ".join(c) for c in copies])
    rows = list(enumerate(t for group in texts for t in group))
    classes = {r.key: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    at, links, kept = 0, 0, 0
    for group in texts:
        near = [(i, j) for i, j in combinations(range(at, at + len(group)), 2) if overlap(rows[i][1], rows[j][1]) >= 0.8]
        found = sum(classes[i] == classes[j] for i, j in near)
        assert found >= 0.9 * len(near)
        links, kept, at = links + len(near), kept + found, at + len(group)
    assert links > 1000 and kept >= 0.995 * links


@pytest.mark.parametrize("block", [20, 1000])
def test_pairs_within_a_crowd_of_similar_texts(spark, monkeypatch, block):
    """All texts resemble the first, but each is a near copy of one other only."""
    monkeypatch.setattr(module, "BLOCK", block)
    chance = random.Random(4)
    first, rows = [f"v{n}" for n in range(300)], []
    for n in range(400):
        text = list(first)
        for at in chance.sample(range(0, 300, 10), 9):
            text[at] = f"a{n}"
        copy = list(text)
        for at in chance.sample(range(5, 300, 10), 4):
            copy[at] = f"b{n}"
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(copy))]
    classes = {r.key: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert all(overlap(rows[k][1], rows[k + 1][1]) >= 0.8 for k in range(0, 800, 2))
    assert [k for k in range(0, 800, 2) if classes[k] != classes[k + 1]] == []
    assert len(set(classes.values())) > 300


def test_signatures_are_compared_once(spark):
    """A second evaluation would need a second Python worker in each task."""
    met = spark.createDataFrame([(b"a", 1, 2), (b"b", 1, 2)], "digest binary, key long, n long")
    sketch = spark.createDataFrame([(b"a", bytes(module.SIZE)), (b"b", bytes(module.SIZE))], "digest binary, sketch binary")
    pairs = module.leader_pairs(met, sketch, 0.7)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(bytes(r.a), bytes(r.b)) for r in pairs.collect()] == [(b"b", b"a")]


def test_any_column_names_and_repeated_rows(spark):
    schema = "_key string, digest string, row string, key long, text string"
    df = spark.createDataFrame([("a", "b", "c", 2, "one text"), ("a", "b", "c", 2, "one text"), (None, "d", "e", None, None), (None, None, None, 7, "")], schema)
    kept = without_near_duplicates(df, "key")
    assert kept.columns == df.columns and sorted(r.key for r in kept.collect()) == [2, 7]
