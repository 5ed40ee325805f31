"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
changed where it changes them; the last one returns where each piece of a
document stands in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import read_documents, stored, tokenizer_file
from ordertrail.llm.language import UNKNOWN, identify_language, learn_languages
from ordertrail.llm.near_duplicates import without_near_duplicates
from ordertrail.llm.packing import packed_documents
from ordertrail.llm.quality import judge_quality
from ordertrail.llm.secrets import redact_secrets

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language; ``lang`` becomes the language found in the text.

    A document without any letter has none and goes.
    """
    learned = learn_languages(docs)
    found = identify_language(docs, learned, output="_lang", score="_score")
    # Without any labelled document there is no language to tell apart.
    known = found.where(F.col("_lang") != UNKNOWN) if learned else found.where(F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.col("_lang") if learned else F.col("lang")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more probably good than bad.

    Short ones are judged by the few rules that apply to them: a clean short text is
    worth keeping, and packing puts it beside others.
    """
    return judge_quality(docs, keep_text=True).where("quality >= 0.5").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, "doc_id").select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in them replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    # The earlier stages have filled the executors, so the Python workers keep less here.
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), memory=200_000)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each one's result is written before the next reads it."""
    docs = read_documents(spark, data_dir, *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
