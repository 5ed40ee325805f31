"""Secrets in texts: credential patterns, and windows of high entropy."""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import read_documents

SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Bits per character from which a window counts as random, by character class: a
# random window of 20 has about 3.4 bits in hex digits and 4.1 in base 64.
HEX_BITS, BASE64_BITS = 3.0, 3.7
# Hex digits come in small or in capital letters, not mixed.
HEX_CLASSES = frozenset("0123456789abcdef"), frozenset("0123456789ABCDEF")
# High-entropy strings that are no secrets: UUIDs, and names, paths or sentences
# joined by separators whose parts are plain words or numbers.
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
SEPARATORS = re.compile(r"[+/_=-]+")
PLAIN = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]+|[0-9]{1,8}")
# n * log2(n) for every count a window can have.
WEIGHT = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def random_windows(text: str) -> tuple[int, int] | None:
    """First start and last end of the windows in ``text`` that look random.

    The Shannon entropy of each window follows from the counts of its
    characters, which change by one character in and one out per step.  A window
    of hex digits needs ``HEX_BITS``; any other needs ``BASE64_BITS`` and a digit
    as well as a letter.
    """
    counts: dict[str, int] = {}
    weight, small, capital, digits, first, last = 0.0, 0, 0, 0, None, 0
    for end, new in enumerate(text, 1):
        if end > WINDOW:
            old = text[end - WINDOW - 1]
            n = counts[old] = counts[old] - 1
            weight -= WEIGHT[n + 1] - WEIGHT[n]
            small -= old in HEX_CLASSES[0]
            capital -= old in HEX_CLASSES[1]
            digits -= old.isdigit()
        n = counts[new] = counts.get(new, 0) + 1
        weight += WEIGHT[n] - WEIGHT[n - 1]
        small += new in HEX_CLASSES[0]
        capital += new in HEX_CLASSES[1]
        digits += new.isdigit()
        needed = HEX_BITS if WINDOW in (small, capital) else BASE64_BITS
        if end >= WINDOW and 0 < digits < WINDOW and log2(WINDOW) - weight / WINDOW >= needed:
            first = end - WINDOW if first is None else first
            last = end
    return None if first is None else (first, last)


def is_allowed(text: str) -> bool:
    """Whether a string of high entropy is a UUID or plain words and numbers with separators."""
    return bool(UUID.fullmatch(text)) or all(PLAIN.fullmatch(part) for part in SEPARATORS.split(text))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end), by start, then in the order of ``KINDS``.

    An entropy span is left out where a pattern has found all of it already.
    """
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_DIGITS.finditer(text)]
    patterns = list(spans)
    for m in CANDIDATE.finditer(text):
        if is_allowed(m[0]) or not (found := random_windows(m[0])):
            continue
        start, end = m.start() + found[0], m.start() + found[1]
        if not any(a <= start and end <= b for _, a, b in patterns):
            spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add the secrets of each text as ``output``: kind, start and end in code points.

    A null or empty text has none (an empty array); repeated rows stay, and a
    column that is already called ``output`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = (secret_spans(x.as_py() or "") for x in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], ARROW_SPANS)

    return df.withColumn(output, spans(F.col(text)))


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; a null text stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        def clean(value: str | None) -> str | None:
            parts, at = [], 0
            for _, start, end in secret_spans(value or ""):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            return "".join([*parts, value[at:]]) if parts else value

        return pa.array([clean(x.as_py()) for x in texts], pa.string())

    return df.withColumn(text, redacted(F.col(text)))


def span_list(spans: str) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of secret in every document, and where they stand.

    ``base_sha256`` is a digest of the pattern spans alone, so that results can be
    compared without the entropy spans.
    """
    found = find_secrets(read_documents(spark, data_dir, "doc_id", "text")).drop("text")
    found = found.withColumn("patterns", F.filter("secrets", lambda s: s.kind != "entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list("patterns"), 256).alias("base_sha256"),
        span_list("secrets").alias("spans"),
        count("entropy"),
    )
