"""Encoders and counters against the tokenizer libraries."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordertrail.llm import bpe, common, merges, packing, token_counts
from ordertrail.llm.common import tokenizer_file

PARTS = [
    "a", "b", "the", "ing", "tion", " ", "  ", "\n", "\t", "é", "ß", "漢", "😀", "'s", "'ll", "12", "½", "!", "...", "=", "aaaa",
    "<|endoftext|>", "</s>", "\x1c", "\xa0", " ", "​", "\x00", "_", "▁", "ﬁ", "é",
]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    return ["", " ", *("".join(chance.choices(PARTS, k=chance.randint(1, 40))) for _ in range(2000))]


@pytest.mark.parametrize("codec", [bpe.BpeCodec, packing.tokenizer])
def test_encoding_equals_the_library(texts, codec, monkeypatch):
    definition = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition.decode())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in codec(definition).encode(texts)]
    assert found == expected
    monkeypatch.setattr(bpe, "SLICE_CHARS", 9)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec(definition).encode(texts)] == expected


def test_texts_are_cut_at_the_same_white_space_in_less_time(texts):
    every = [f"a{chr(c)}b {chr(c)}" for c in range(0x3100)]
    assert [bpe.units_of(t) for t in texts + every] == [bpe.UNITS.findall(t) for t in texts + every]


def test_plain_texts_are_cut_at_once_as_one_by_one(texts):
    plain = [t for t in ["", *texts, "".join(map(chr, range(128))), " \t a", ""] if t.isascii()]
    units, sizes = bpe.plain_units(plain)
    assert units.to_pylist() == [u for t in plain for u in bpe.units_of(t)]
    assert sizes.tolist() == [len(bpe.units_of(t)) for t in plain]
    assert [len(part) for part in bpe.plain_units([])] == [0, 0]


def test_a_word_is_learned_once_whatever_marks_follow():
    learned = []
    cache = bpe.UnitCache(lambda units: learned.extend(units) or {u: u.encode() for u in units}, {})
    texts = ["a word, a word. a word", "é word... word12 é, don't"]
    assert cache.encode(texts) == [t.encode() for t in texts]
    assert sorted(learned) == sorted(["a", " a", " word", ",", ".", "é", "...", "12", " é", " don't"])


def test_words_stay_known_within_the_memory(texts, monkeypatch):
    codec = bpe.BpeCodec(tokenizer_file("byte_bpe_50k.json"))
    expected = codec.encode_units([" words"])[" words"]
    monkeypatch.setattr(codec.rules, "fits", None)
    codec.rules.known.clear()
    assert codec.encode_units([" words"])[" words"] == expected
    monkeypatch.undo()
    expected = codec.encode(texts)
    monkeypatch.setattr(bpe.BpeCodec, "MEMORY", 50)
    codec = bpe.BpeCodec(tokenizer_file("byte_bpe_50k.json"))
    assert [codec.encode([t])[0] for t in texts] == expected and len(codec.words) < 500


def test_a_batch_asked_for_again_is_encoded_once(monkeypatch):
    codec, asked = bpe.BpeCodec(tokenizer_file("byte_bpe_50k.json")), []
    encode = codec.encode
    monkeypatch.setattr(codec, "encode", lambda texts: asked.append(texts) or encode(texts))
    first, other = ["a text", None, ""], ["a text", "", "b"]
    found = [codec.encode_array(pa.array(t, pa.string())).to_pylist() for t in (first, first, other, first)]
    assert found[0] == found[1] == found[3] and [len(ids) for ids in found[0]] == [2, 0, 0] and len(found[2][2]) == 1
    assert asked == [["a text", "", ""], other, ["a text", "", ""]]


def test_decoding_gives_the_text_back(texts):
    codec = bpe.BpeCodec(tokenizer_file("byte_bpe_50k.json"))
    assert [codec.decode(np.frombuffer(ids, "<u4").tolist()) for ids in codec.encode(texts)] == texts


@pytest.mark.parametrize("chunk", [7, 2_000_000])
def test_counts_equal_the_library_for_any_chunk_size(texts, chunk, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_CHARS", chunk)
    definition = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=definition)
    counter = token_counts.TokenCounter(definition)
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_models_of_earlier_stages_are_dropped(monkeypatch):
    stage = SimpleNamespace(stageId=lambda: number)
    monkeypatch.setattr(common, "TaskContext", SimpleNamespace(get=lambda: stage))
    monkeypatch.setattr(common, "_KEPT", {})
    number = 1
    first = common.kept(list, "a")
    assert common.kept(list, "b") == ["b"] and common.kept(list, "a") is first
    number = 2
    assert common.kept(list, "a") is first
    assert common.kept(list, "c") == ["c"]
    assert [given for _, given in common._KEPT] == ["a", "c"]


def test_border_merges_agree_with_plain_merging():
    codec = bpe.BpeCodec(tokenizer_file("byte_bpe_50k.json"))
    assert isinstance(codec.rules, merges.OrderedMerges)
    plain = merges.MergeRules(codec.rules.ranks)
    chance, tokens = random.Random(3), list(codec.ids)
    pools = [[t for t in tokens if len(t) <= longest] for longest in (2, 3, 100)]
    pairs = [chance.choices(pool, k=2) for pool in pools for _ in range(5000)]
    runs = [b"a" * n for n in range(1, 70)] + [b"-" * n for n in range(1, 70)]
    pairs += [(a, b) for a in runs for b in runs if a in codec.ids and b in codec.ids]
    assert [codec.rules.fits(a, b) for a, b in pairs] == [plain.fits(a, b) for a, b in pairs]
    assert not merges.OrderedMerges.are({("a", "bc"): 0, ("b", "c"): 1})
    assert not merges.OrderedMerges.are({("a", "b"): 0, ("b", "c"): 1, ("a", "bc"): 2, ("ab", "c"): 3})
