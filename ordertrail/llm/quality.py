"""Document quality by weak supervision: rules vote, and a model weighs their votes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import in_slices, read_documents, stored

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_sentence_ends", "n_distinct_words",
)
# What the model expects before it has seen any vote: the share of good documents,
# how often a rule's vote goes against a good one, against the kind of junk it is
# made for and against other junk, and after how many votes its own findings outweigh that.
GOOD, WRONG, RIGHT, OTHERS, WEIGHT = 0.9, 0.01, 0.95, 0.3, 20


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= repeated
    return int(covered.sum())


def text_signals(text: str) -> tuple[int, ...]:
    """The values of ``SIGNALS`` for one text; words are separated by ASCII white space."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    letters = sum(map(str.isalpha, text)) if words else 0
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        letters,
        sum(map(str.isupper, text)) if letters else 0,
        sum(w.endswith((b".", b"!", b"?")) for w in words),
        len(set(words)),
    )


def add_signals(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``SIGNALS`` of each text (long); a null text counts as empty, so all are 0."""
    fields = [(name, pa.int64()) for name in SIGNALS]

    @F.arrow_udf(f"struct<{', '.join(f'{n}:long' for n in SIGNALS)}>")
    def signals(texts: pa.Array) -> pa.Array:
        rows = [text_signals(t) for group in in_slices(x.as_py() for x in texts) for t in group]
        columns = zip(*rows) if rows else [[] for _ in SIGNALS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=[pa.field(*f) for f in fields])

    rest = [c for c in df.columns if c not in SIGNALS]
    found = df.select(*rest, signals(F.col(text)).alias("_signals"))
    return found.select(*rest, "_signals.*")


def quality_rules() -> dict[str, Column]:
    """The rules, over the columns of ``SIGNALS``: each votes for a document (1), against it (-1) or abstains (0)."""
    some, many = F.col("n_words") >= 20, F.col("n_words") >= 50

    def rule(part: str, whole: str, judges: Column, good: tuple[float, float], junk: tuple[float, float]) -> Column:
        """For shares inside ``good``, against those outside ``junk``."""
        share = F.try_divide(F.col(part), F.col(whole))
        vote = F.when(share.between(*good), 1).when(~share.between(*junk), -1)
        return F.coalesce(F.when(judges, vote), F.lit(0))

    return {
        "symbols": rule("n_symbols", "word_chars", F.lit(True), (0, 0.005), (0, 0.02)),
        "capitals": rule("n_capitals", "n_letters", some, (0, 0.05), (0, 0.1)),
        "letters": rule("n_letters", "word_chars", some, (0.9, 1), (0.85, 1)),
        "repeated_words": rule("n_repeat_words", "n_words", many, (0, 0.075), (0, 0.15)),
        "repeated_lines": rule("n_dup_lines", "n_lines", F.col("n_lines") >= 4, (0, 0.1), (0, 0.3)),
        "word_length": rule("word_chars", "n_words", some, (4, 6.5), (3.5, 8)),
        "vocabulary": rule("n_distinct_words", "n_words", many, (0.5, 1), (0.3, 1)),
        "sentences": rule("n_sentence_ends", "n_words", many, (0.03, 0.2), (0.01, 0.4)),
    }


def estimate_quality(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each pattern of votes (a row of ``votes``) are good.

    Expectation-maximisation over the patterns and how many documents have them.
    Junk comes in kinds, one for each rule that is made to see it, and how the other
    rules vote on a kind is learned.  So a vote against a document weighs much where
    others tend to confirm it, and little where the rule often stands alone; votes for
    the document weigh against it.  A document that no rule votes against is good.
    """
    against, favour = (votes < 0).astype(float), (votes > 0).astype(float)
    n_rules = votes.shape[1]
    expected = np.vstack([np.full(n_rules, WRONG), np.where(np.eye(n_rules) > 0, RIGHT, OTHERS)])
    rates, shares = expected, np.r_[GOOD, np.full(n_rules, (1 - GOOD) / n_rules)]
    for _ in range(rounds):
        fit = against @ np.log(rates).T + favour @ np.log(1 - rates).T + np.log(shares)
        kinds = np.exp(fit - fit.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
        kinds[~against.any(axis=1)] = np.eye(n_rules + 1)[0]
        weighed = (kinds * counts[:, None]).T
        rates = (weighed @ against + WEIGHT * expected) / (weighed @ (against + favour) + WEIGHT)
        shares = (weighed.sum(axis=1) + 1) / (counts.sum() + n_rules + 1)
    return kinds[:, 0]


def with_quality(voted: DataFrame, votes: Sequence[str]) -> DataFrame:
    """Add ``quality``, the posterior probability of a good document, given the columns ``votes``.

    The model is fitted on the number of documents per pattern of votes, of which
    there are at most three to the power of the number of rules, whatever the table's size.
    """
    voted = voted.withColumn("_pattern", F.concat_ws(",", *(F.col(v).cast("string") for v in votes)))
    patterns = voted.groupBy("_pattern").count().collect()
    found = np.array([p[0].split(",") for p in patterns], int).reshape(-1, len(votes))
    quality = estimate_quality(found, np.array([p[1] for p in patterns], float))
    judged = voted.sparkSession.createDataFrame(
        [(p[0], float(q)) for p, q in zip(patterns, quality)], "_pattern string, quality double")
    return voted.drop("quality").join(F.broadcast(judged), "_pattern").drop("_pattern")


def judge_quality(df: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the ``SIGNALS`` of each text, the rules' votes and ``quality``, the posterior probability.

    ``text`` itself is dropped unless ``keep_text``.  The rest is written once to
    the checkpoint folder, since the model needs all documents' votes before it can
    judge one.  On a null or empty text every rule abstains, so it counts as good.
    An empty table gives an empty one; repeated rows stay.
    """
    signals = add_signals(df, text)
    signals = stored(signals if keep_text else signals.drop(text), "quality-signals")
    votes = {f"vote_{name}": rule for name, rule in quality_rules().items()}
    return with_quality(signals.withColumns(votes), list(votes))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, with the counts behind it.

    A document fails outright with fewer than 50 words or with more than half of
    them in repeated three-word windows; of the others those are kept that are
    more probably good than bad.
    """
    judged = judge_quality(read_documents(spark, data_dir, "doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
