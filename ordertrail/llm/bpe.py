"""Byte-pair encoding of whole texts through a trie of distinct words, and decoding."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import re
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import SLICE_CHARS, in_slices, kept, read_documents, tokenizer_file
from ordertrail.llm.merges import MergeRules, OrderedMerges

# Unicode white space, as a character class.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No word of the tokenizer has white space after another character, so a text
# can be cut in front of every run of white space.
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The same, in less time, for texts without the separators that only Python takes for white space.
PLAIN_UNITS = re.compile(r"\s*\S+|\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
CUT = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
# What ends a word after a letter; an apostrophe may belong to the letters after it.
MARKS = (string.punctuation + string.digits).replace("'", "")
# The split pattern of byte-level tokenizers.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on.
    """
    same = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(same)]
    return {chr(b): b for b in same} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes() -> Callable[[str], bytes]:
    """A function that gives the bytes of a token as byte-level vocabularies write it."""
    byte = byte_of_character()
    return lambda token: bytes(byte[c] for c in token)


def units_of(text: str) -> list[str]:
    """The text cut in front of every run of white space."""
    return (UNITS if any(c in text for c in SEPARATORS) else PLAIN_UNITS).findall(text)


def plain_units(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The units of ASCII texts in a row, and how many each text has; ``units_of`` for all texts at once."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    begins = np.cumsum([0, *map(len, texts)])
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = space[1:] > space[:-1]
    first[begins] = True
    starts = np.flatnonzero(first).astype(np.int64)
    units = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return units, np.diff(np.searchsorted(starts, begins))


def head_of(unit: str) -> str:
    """The unit up to its last letter, if only marks and digits follow, for there a word of the tokenizer always ends."""
    if unit[-1].isalpha():
        return unit
    head = unit.rstrip(MARKS)
    return head if head[-1:].isalpha() else unit


class UnitCache:
    """Encodes texts unit by unit (a run of white space and the characters after it).

    ``learn`` gives the token ids of new units as little-endian unsigned 32-bit
    integers; they are kept, because most units of a corpus occur again.
    A word is kept without the marks after it.  Beyond ``memory`` units, only those
    of the texts at hand stay.
    ``special`` maps special tokens, which count wherever they are written out
    in a text, to their ids.
    """

    def __init__(self, learn: Callable[[set[str]], dict[str, bytes]], special: dict[str, int], memory: int = 1_000_000):
        self.learn, self.special, self.memory = learn, special, memory
        self.splits = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def _segments(self, text: str) -> Iterator[str]:
        """The text cut at special tokens and, if very long, in front of white space."""
        for part in self.splits.split(text) if self.splits else (text,):
            at = 0
            while len(part) - at > SLICE_CHARS and (cut := CUT.search(part, at + SLICE_CHARS)):
                yield part[at:cut.start()]
                at = cut.start()
            yield part[at:]

    def _ids(self, units: list[str]) -> list[bytes]:
        """The ids of distinct units; new ones are learned without the marks at their end."""
        found = list(map(self.known.get, units))
        new = [i for i, ids in enumerate(found) if ids is None]
        heads = [units[i] if units[i] in self.special else head_of(units[i]) for i in new]
        tails = [units[i][len(head):] for i, head in zip(new, heads)]
        parts = {*heads, *tails} - {""}
        missing = parts.difference(self.known)
        if missing and len(self.known) + len(missing) > self.memory:
            self.known = {p: self.known[p] for p in parts - missing} | {u: ids for u, ids in zip(units, found) if ids is not None}
        for token in missing & self.special.keys():
            self.known[token] = self.special[token].to_bytes(4, "little")
        if missing := missing - self.special.keys():
            self.known |= self.learn(missing)
        for i, head, tail in zip(new, heads, tails):
            found[i] = self.known[head] + self.known[tail] if tail else self.known[head]
        return found

    def _encode(self, segments: list[str]) -> list[bytes]:
        plain = [s.isascii() and s not in self.special for s in segments]
        units, sizes = plain_units(list(compress(segments, plain)))
        others = [[s] if s in self.special else units_of(s) for s, p in zip(segments, plain) if not p]
        # Arrow finds the distinct units and lines up their ids without a Python object for each place.
        units = pa.concat_arrays([units, pa.array(list(chain.from_iterable(others)), pa.large_string())]).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([*self._ids(distinct), b""], pa.large_binary()).take(pa.concat_arrays([units.indices, pa.array([len(distinct)], pa.int32())]))
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *sizes, *map(len, others)])].tolist()
        data = memoryview(data)
        encoded = [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
        of_plain, of_others = iter(encoded[:len(sizes)]), iter(encoded[len(sizes):])
        return [next(of_plain if p else of_others) for p in plain]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        owner, segments = [], []
        for k, text in enumerate(texts):
            for segment in self._segments(text):
                owner.append(k)
                segments.append(segment)
        out = [[] for _ in range(owner[-1] + 1)] if owner else []
        for k, ids in zip(owner, chain.from_iterable(map(self._encode, in_slices(segments)))):
            out[k].append(ids)
        return list(map(b"".join, out))


class BpeDecoder:
    """Decodes token ids with a byte-level BPE tokenizer file; it holds little more than the tokens' bytes."""

    def __init__(self, definition: bytes):
        spec, raw = json.loads(definition), token_bytes()
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        tokens = {i: raw(t) for t, i in spec["model"]["vocab"].items() if i not in special} | special
        self.pieces = pa.array([tokens.get(i, b"") for i in range(1 + max(tokens))], pa.large_binary())

    def decode(self, ids: Sequence[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        data = self.pieces.take(pa.array(np.asarray(ids, np.int64))).buffers()[2]
        return str(data or b"", "utf-8", "replace")


class BpeCodec:
    """Encodes and decodes texts with a byte-level BPE tokenizer file.

    Distinct words are visited in sorted order, which is a depth-first walk
    through their prefix trie.  Each trie node holds the last token of its
    prefix's encoding; a child needs only the nodes above it, so a prefix that
    many words share is encoded once.  Words stay known, since they come again
    with other punctuation.
    """

    # Words and units whose ids are kept (about 150 bytes each).
    MEMORY = 500_000

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        raw = token_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.rules = OrderedMerges(ranks) if OrderedMerges.are(ranks) else MergeRules(ranks)
        self.codes = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        # The length of the longest token with each four last bytes.
        self.longest = {}
        for token in self.ids:
            if len(token) > 3:
                self.longest[token[-4:]] = max(len(token), self.longest.get(token[-4:], 4))
        self.words: dict[bytes, bytes] = {}
        self.decode = BpeDecoder(definition).decode
        self.cache = UnitCache(self.encode_units, self.special, self.MEMORY)
        self.encode = self.cache.encode
        self.latest: tuple[pa.Array, pa.Array] | None = None

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The token ids of at least the given words, as little-endian unsigned 32-bit integers."""
        codes, fits, known, longest = self.codes, self.rules.fits, self.rules.known.get, self.longest.get
        distinct = set(words)
        missing = distinct.difference(self.words)
        if len(self.words) + len(missing) > self.MEMORY:
            self.words, missing = {}, distinct
        encoded, path = self.words, b""
        # For each depth of the current path: the last token and where it starts.
        last, start = [b""], [0]
        for word in sorted(missing):
            depth, most = 0, min(len(path), len(word))
            while depth < most and path[depth] == word[depth]:
                depth += 1
            del last[depth + 1:], start[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                begin = end - longest(word[end - 4:end], 3) if end > 3 else 0
                if begin < 0:
                    begin = 0
                # Most pairs are known, and looking them up here saves a call for each.
                while (token := word[begin:end]) not in codes or not (
                    fits(last[begin], token) if (fit := known((last[begin], token))) is None else fit
                ):
                    begin += 1
                last.append(token)
                start.append(begin)
            path, at, found = word, len(word), []
            while at:
                found.append(codes[last[at]])
                at = start[at]
            encoded[word] = b"".join(reversed(found))
        return encoded

    def encode_units(self, units: Iterable[str]) -> dict[str, bytes]:
        """The ids of each unit, after splitting it into the tokenizer's words."""
        # One list for all words: a list for each unit would keep the garbage collector busy.
        words, sizes = [], {}
        for unit in units:
            found = WORDS.findall(unit)
            words += found
            sizes[unit] = len(found)
        words = [w.encode("utf-8", "replace") for w in words]
        ids = map(self.encode_words(words).__getitem__, words)
        return {unit: b"".join(islice(ids, size)) for unit, size in sizes.items()}

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as lists of int.

        Where another Python function takes the ids, Spark asks for those of each batch
        once more, so the latest batch is kept.
        """
        if self.latest is None or not self.latest[0].equals(texts):
            self.latest = None
            ids, ends = bytearray(), [0]
            for group in in_slices(x.as_py() for x in texts):
                for encoded in self.encode(group):
                    ids += encoded
                    ends.append(len(ids) // 4)
            self.latest = texts, pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(ids, "<i4"))
        return self.latest[1]


def encode_texts(df: DataFrame, definition: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as ``output`` (array of int).

    A null or empty text has no tokens (an empty array); repeated rows stay, and
    a column that is already called ``output`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return kept(BpeCodec, definition).encode_array(texts)

    return df.withColumn(output, ids(F.col(text)))


def decode_ids(df: DataFrame, definition: bytes, ids: str = "token_ids", output: str = "text") -> DataFrame:
    """Add the text of each array of token ids as ``output``; null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        coder = kept(BpeDecoder, definition)
        return pa.array([coder.decode(a.values.to_numpy()) if a.is_valid else "" for a in arrays], pa.string())

    return df.withColumn(output, texts(F.col(ids)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests.

    Columns: doc_id, n_tokens, the SHA-256 of the decimal ids joined by commas,
    and the SHA-256 of the decoded text.
    """
    definition = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(read_documents(spark, data_dir, "doc_id", "text"), definition)
    decoded = decode_ids(encoded.select("doc_id", "token_ids"), definition, output="decoded")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
