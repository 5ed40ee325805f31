"""Licence texts and notices in documents, found through their rarest words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import read_documents

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What stands between words: all ASCII characters but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A licence notice in lower-case words, and what of it must stand in a document.

    ``phrase`` is searched for; ``proof``, the version or what else tells the notice
    from that of a similar licence, must then stand in its place relative to it.
    """

    label: str
    words: str
    phrase: str
    proof: str = ""


def versions(label: str, words: str, phrase: str, *forms: str) -> list[Template]:
    """A notice that ends with a version, in each form of it; the minor number may be missing."""
    return [Template(label, f"{words} {form}", phrase, form.removesuffix(" 0")) for form in forms]


# At least this share of a notice's words must stand in their place: a bare
# "MIT License" has two of five.
LEAST_SHARE = 0.4


# Short phrases that name a licence by themselves.
PHRASES = [
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
]
NOTICES = [
    *versions("apache-2.0", "licensed under the apache license", "apache license", "version 2 0", "v 2 0", "v2 0", "2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    *versions("cc-by-nc-4.0", "licensed under cc by nc", "cc by nc", "4 0"),
    *versions("cc-by-sa-4.0", "licensed under cc by sa", "cc by sa", "4 0"),
    *versions("gpl-3.0", "this work is licensed under the gnu general public license", "gnu general public license", "version 3", "v 3", "v3", "3"),
    Template("gpl-3.0", "version 3 of the gnu general public license", "gnu general public license", "version 3"),
    Template("gpl-3.0", "gnu general public license as published by the free software foundation either version 3", "gnu general public license", "version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted", "obtaining a copy"),
    *versions("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license", "version 2 0", "v 2 0", "v2 0", "2 0"),
]


def document_words(text: str) -> Column:
    """The words of a text (empty for null) as they are written, without their case changed."""
    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BETWEEN, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def lowered(words: Column) -> Column:
    """The words with A to Z in lower case."""
    return F.transform(words, lambda w: F.translate(w, CAPITALS, SMALL))


def anywhere(words: Sequence[str]) -> str:
    """A pattern for texts in which one of the words occurs, in either case."""
    return rf"(?i)(?<![0-9a-z\x{{80}}-\x{{10FFFF}}])(?:{'|'.join(sorted(words))})(?![0-9a-z\x{{80}}-\x{{10FFFF}}])"


def document_frequencies(df: DataFrame, words: Sequence[str], text: str = "text") -> dict[str, int]:
    """In how many texts each of the words (a fixed, small vocabulary) occurs."""
    wanted = F.array(*map(F.lit, sorted(words)))
    found = df.where(F.col(text).rlike(anywhere(words))).select(
        F.explode(F.array_intersect(lowered(document_words(text)), wanted)).alias("word")
    )
    return dict.fromkeys(words, 0) | {r[0]: r[1] for r in found.groupBy("word").count().collect()}


def find_licenses(
    df: DataFrame, templates: Sequence[Template], frequencies: Mapping[str, int], text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``: label, start (of the phrase, in words) and share of each match.

    Only the places of each phrase's rarest word (the one with the highest inverse
    document frequency) are looked at.  There the phrase must stand in full, and
    the share is that of the template's words which stand in their place relative
    to it.  A match needs ``LEAST_SHARE`` and the template's proof.  A null or empty text has no words and no match; columns that are
    already called so are replaced.
    """
    anchors = {t: min(t.phrase.split(), key=lambda w: (frequencies.get(w, 0), w)) for t in templates}
    rare = sorted(set(anchors.values()))

    def matches(template: Template, words: Column, places: Column) -> Column:
        whole, phrase = template.words.split(), template.phrase.split()
        anchor = phrase.index(anchors[template])
        place = lambda part: next(i for i in range(len(whole)) if whole[i:i + len(part)] == part)
        lead, proof = place(phrase), template.proof.split()
        needed = [*enumerate(phrase), *enumerate(proof, place(proof) - lead)]
        at = lambda start, k, word: F.coalesce(F.get(words, start + k) == word, F.lit(False))
        starts = F.filter(
            F.transform(places, lambda p: p - anchor),
            lambda s: reduce(lambda x, y: x & y, [(s >= 0) & at(s, anchor, phrase[anchor]), *(at(s, k, w) for k, w in needed)]),
        )
        in_place = lambda s: reduce(add, [F.when((s + k >= lead) & at(s, k - lead, w), 1).otherwise(0) for k, w in enumerate(whole)])
        found = F.transform(starts, lambda s: F.struct(
            F.lit(template.label).alias("label"), s.cast("long").alias("start"), (in_place(s) / len(whole)).alias("share")
        ))
        return F.filter(found, lambda m: m.share >= LEAST_SHARE)

    rest = [c for c in df.columns if c not in ("n_words", "licenses")]
    split = df.select(*rest, document_words(text).alias("_words"), F.coalesce(F.col(text).rlike(anywhere(rare)), F.lit(False)).alias("_any"))
    split = split.select(*rest, F.size("_words").cast("long").alias("n_words"), F.when(F.col("_any"), lowered(F.col("_words"))).alias("_words"))
    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    placed = split.select(*rest, "n_words", "_words", places.alias("_places"))
    found = F.concat(*(matches(t, F.col("_words"), F.col("_places")) for t in templates))
    none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")
    return placed.select(*rest, "n_words", F.coalesce(found, none).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = read_documents(spark, data_dir, "doc_id", "text")
    templates = [*PHRASES, *NOTICES]
    frequencies = document_frequencies(documents, {w for t in templates for w in t.phrase.split()})
    found = find_licenses(documents, templates, frequencies).drop("text")
    found = found.withColumn("phrases", F.filter("licenses", lambda m: m.label.isin([t.label for t in PHRASES])))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.col(matches).label)), ",")
    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases").start).alias("first_word"),
        F.array_max(F.col("phrases").start).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.col("licenses").share), F.lit(0.0)).alias("score"),
    )
