"""Token counts by a finite-state transducer compiled from a sentence-piece BPE model."""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import SLICE_CHARS, in_slices, kept, read_documents, tokenizer_file
from ordertrail.llm.merges import MergeRules

# The model writes a blank as this character, and no piece has one after another
# character, so each run of them starts a new unit.
BLANK = "▁"
UNITS = re.compile(f"{BLANK}+[^{BLANK}]*")
START = re.compile(f"(?<=[^{BLANK}]){BLANK}")


class State:
    """A state of the transducer: the token starts that are still open.

    Each entry is the text since such a start, the last token before it, and how
    many fewer tokens there were at that point.  ``next`` has the transitions
    compiled so far: character -> (state, tokens emitted).
    """

    __slots__ = ("entries", "next")

    def __init__(self, entries: tuple):
        self.entries, self.next = entries, {}


class ChunkMap(NamedTuple):
    """What a chunk of text does to the state in which it is entered.

    ``lead`` is the text before the first unit start; only it depends on that
    state.  From there on the chunk always emits ``count`` tokens and ends in
    ``end``, which is None for a chunk without a unit start.
    """

    lead: str
    count: int
    end: State | None


class TokenCounter:
    """A deterministic transducer whose transitions carry emitted-token counts.

    The count of a prefix's encoding follows from the counts at the places where
    its last token may start, so a state needs only those; states and
    transitions are compiled when a text first reaches them.
    """

    MEMORY = 1_000_000

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        marked = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not marked(i)}
        self.pieces = scores.keys()
        self.prefixes = {p[:k] for p in scores for k in range(1, len(p))}
        self.rules = MergeRules({(p[:k], p[k:]): -s for p, s in scores.items() for k in range(1, len(p))})
        self.reset()

    def reset(self) -> None:
        self.start = State((("", "", 0),))
        self.states = {self.start.entries: self.start}
        self.units: dict[str, int] = {}

    def compile(self, state: State, character: str) -> tuple[State, int]:
        """The transition of ``state`` for ``character``."""
        emitted, token = None, ""
        for text, before, behind in state.entries:
            token = text + character
            if (token in self.pieces or not text) and self.rules.fits(before, token):
                # A character without a piece is written as its bytes.
                emitted = (1 if token in self.pieces else len(character.encode("utf-8", "replace"))) - behind
                break
        new_unit = character == BLANK and not state.entries[-1][1].endswith(BLANK)
        open_starts = [
            (text + character, "" if new_unit else before, behind + emitted)
            for text, before, behind in state.entries
            if text + character in self.prefixes
        ]
        entries = (*open_starts, ("", token, 0))
        step = state.next[character] = (self.states.setdefault(entries, State(entries)), emitted)
        return step

    def run(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and the tokens emitted on the way."""
        total = 0
        for character in text:
            state, emitted = state.next.get(character) or self.compile(state, character)
            total += emitted
        return state, total

    def chunk(self, text: str) -> ChunkMap:
        """The state map of a chunk."""
        first = START.search(text)
        if not first:
            return ChunkMap(text, 0, None)
        *units, last = UNITS.findall(text, first.start())
        known = self.units
        for unit in set(units).difference(known):
            known[unit] = self.run(self.start, unit)[1]
        end, count = self.run(self.start, last)
        return ChunkMap(text[:first.start()], count + sum(map(known.__getitem__, units)), end)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The state map of two neighbouring chunks (associative)."""
        if left.end is None:
            return ChunkMap(left.lead + right.lead, right.count, right.end)
        end, between = self.run(left.end, right.lead)
        return ChunkMap(left.lead, left.count + between + right.count, right.end or end)

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if not text:
            return 0
        if len(self.states) + len(self.units) > self.MEMORY:
            self.reset()
        text = BLANK + text.replace(" ", BLANK)
        maps = [self.chunk(text[i:i + SLICE_CHARS]) for i in range(0, len(text), SLICE_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(maps) - len(maps) % 2:]
        return self.run(self.start, maps[0].lead)[1] + maps[0].count


def count_tokens(df: DataFrame, definition: bytes, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text as ``output`` (long).

    A null or empty text has 0 tokens; repeated rows stay, and a column that is
    already called ``output`` is replaced.
    """

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        groups = in_slices(x.as_py() for x in texts)
        return pa.array(map(kept(TokenCounter, definition).count, chain.from_iterable(groups)), pa.int64())

    return df.withColumn(output, counts(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = count_tokens(read_documents(spark, data_dir, "doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
