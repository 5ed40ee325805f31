"""Packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertrail.llm.bpe import UnitCache
from ordertrail.llm.common import in_slices, kept, read_documents, tokenizer_file

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
ARROW_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def tokenizer(definition: bytes, memory: int = 1_000_000) -> UnitCache:
    """The tokenizer library behind a cache of ``memory`` units."""
    # Each core has a Python worker of its own; threads in it would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(definition.decode())

    # Byte-level vocabularies write every byte as one character.
    size = np.zeros(library.get_vocab_size(), np.int64)
    for token, i in library.get_vocab().items():
        size[i] = len(token)

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(units: set[str]) -> dict[str, bytes]:
        # Units between white space have the same ids in a row as alone, and the library takes a row much faster.
        inner = {u for u in units if u[0] in " \n" and not u[-1].isspace()}
        known = {}
        for batch in batched(inner, 10_000):
            ids = encode(["".join(batch)])[0]
            token_ends = np.cumsum(size[np.frombuffer(ids, "<u4")])
            ends = 4 + 4 * np.searchsorted(token_ends, np.cumsum([len(u.encode()) for u in batch]))
            known.update((u, ids[a:b]) for u, a, b in zip(batch, [0, *ends.tolist()], ends.tolist()))
        for batch in batched(units - inner, 10_000):
            known.update(zip(batch, encode(list(batch))))
        return known

    special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
    return UnitCache(learn, special, memory)


def token_pieces(df: DataFrame, definition: bytes, capacity: int, end_id: int = 0, text: str = "text", memory: int = 1_000_000) -> DataFrame:
    """One row per piece of each text: its columns without ``text``, and piece, start, length, ids_crc32.

    A text's tokens are its ids and ``end_id``.  Only a text of more than
    ``capacity`` tokens is cut; its first piece takes what the full ones leave.
    A null or empty text is the end token alone.  Columns of the pieces' names are
    replaced.  Each Python worker keeps the ids of up to ``memory`` units of text
    (about 200 bytes each); fewer take more time and give the same result.
    """

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        rows, end = [], end_id.to_bytes(4, "little")
        coder = kept(tokenizer, definition, memory)
        for group in in_slices(x.as_py() for x in texts):
            for ids in coder.encode(group):
                ids, cuts = ids + end, [0]
                n = len(ids) // 4
                cuts += range(n % capacity or capacity, n + 1, capacity)
                rows.append([
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ])
        return pa.array(rows, ARROW_PIECES)

    rest = [c for c in df.columns if c not in (text, "piece", "start", "length", "ids_crc32")]
    return df.select(*rest, F.inline(pieces(F.col(text))))


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each length, placed in the given order.

    Every length goes where the sum of the squared numbers of open sequences per
    remaining gap becomes smallest.  That keeps all gaps available in small
    numbers, so that coming lengths find one that they fill.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    # For each gap: how many open sequences have it, at 0 none (a full one costs nothing).
    counts = np.zeros(capacity + 1, np.int64)
    gain = np.full(capacity + 1, np.iinfo(np.int64).max // 4)  # change when one of that gap goes
    cost = np.ones(capacity + 1, np.int64)  # change when one of that gap comes
    cost[0] = gain[capacity] = 0
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gap = length + int(np.argmin(gain[length:] + cost[:capacity + 1 - length]))
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_at[gap].pop()
            counts[gap] -= 1
        left = gap - length
        if left:
            open_at[left].append(number)
            counts[left] += 1
        for g in (gap, left):
            if 0 < g < capacity:
                n = int(counts[g])
                gain[g] = 1 - 2 * n if n else np.iinfo(np.int64).max // 4
                cost[g] = 2 * n + 1
        sequence[i], offset[i] = number, capacity - gap
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece stands in a sequence of ``capacity``.

    Pieces are dealt out at random over as few tasks as adaptive execution finds
    right for their bytes (only lengths and keys move, no tokens), and each task
    packs its own, the longest first; ``order`` makes that order the same in a
    repeated task.  All pieces need a length from 1 to ``capacity``.  An empty
    table gives an empty one; columns of the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        found = pd.concat(rows, ignore_index=True).sort_values([length, *order], ascending=False, kind="stable")
        sequence, offset = sum_of_squares_fit(found[length].to_numpy(), capacity)
        yield found.assign(sequence_id=(TaskContext.get().partitionId() << 40) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(F.xxhash64(*order))
    return dealt.mapInPandas(packed, f"{schema}, sequence_id long, offset long")


def packed_documents(df: DataFrame, definition: bytes, capacity: int = 2048, memory: int = 1_000_000) -> DataFrame:
    """Where each piece of the documents ``df`` (doc_id, text) stands in the packed sequences.

    ``memory`` is the number of units of text whose ids a Python worker keeps.
    """
    pieces = token_pieces(df.select("doc_id", "text"), definition, capacity, memory=memory)
    return pack_pieces(pieces, capacity, ["doc_id", "piece", "ids_crc32"])


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_documents(spark, data_dir, "doc_id", "text"), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
