"""Language identification by cross-parsing: how well each language's text explains a document."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.common import in_slices, kept, read_documents

UNKNOWN = "und"
# Characters after which a text's parse starts anew; all stretches are parsed side by side.
STRETCH = 256
# Codes before those of the learned letters; FILL fills stretches up and changes nothing.
BLANK, OTHER, FILL = 0, 1, 2
# Transitions by this many codes, those of the most frequent letters, are kept as a
# full table, the others as a sorted list.
FREQUENT = 200


class SuffixAutomaton:
    """All substrings of a text as states, with a transition for each next character.

    A step is twice the next state, plus one where no substring of the text goes on
    so: a phrase ends there and the next one begins with this character.  ``steps``
    holds those of all states for each frequent character, ``rare`` (state and
    character in one number) and ``rare_steps`` the others that go on.
    """

    def __init__(self, text: np.ndarray, alphabet: int):
        following, link, length, last = [{}], [-1], [0], 0
        for c in text.tolist():
            new, p = len(following), last
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in following[p]:
                following[p][c] = new
                p = link[p]
            if p >= 0:
                q = following[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(following)
                    following.append(dict(following[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and following[p].get(c) == q:
                        following[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        self.alphabet, self.width = alphabet, min(alphabet, FREQUENT)
        self.restart = np.array([2 * following[0].get(c, 0) + 1 for c in range(alphabet)], np.int32)
        state = np.repeat(np.arange(len(following)), [len(f) for f in following])
        character = np.array([c for f in following for c in f], np.int64)
        step = np.array([2 * s for f in following for s in f.values()], np.int32)
        steps = np.tile(self.restart[:self.width], (len(following), 1))
        frequent = character < self.width
        steps[state[frequent], character[frequent]] = step[frequent]
        steps[:, FILL] = 2 * np.arange(len(following))
        self.steps = steps.ravel()
        rare = (state * alphabet + character)[~frequent]
        order = np.argsort(rare)
        self.rare, self.rare_steps = rare[order], step[~frequent][order]

    def rare_step(self, state: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The steps from each state by a character that has no column in ``steps``."""
        wanted = state.astype(np.int64) * self.alphabet + characters
        at = np.minimum(np.searchsorted(self.rare, wanted), len(self.rare) - 1)
        if not len(self.rare):
            return self.restart[characters]
        return np.where(self.rare[at] == wanted, self.rare_steps[at], self.restart[characters])

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """The number of phrases in each column of ``stretches``."""
        state = np.zeros(stretches.shape[1], np.int32)
        ended = np.ones(stretches.shape[1], np.int32)
        for characters in stretches:
            rare = np.flatnonzero(characters >= self.width)
            if len(rare):
                step = self.steps[state * self.width + np.where(characters < self.width, characters, FILL)]
                step[rare] = self.rare_step(state[rare], characters[rare])
            else:
                step = self.steps[state * self.width + characters]
            ended += step & 1
            state = step >> 1
        return ended


class LanguageModel:
    """Suffix automata of a learned text per language.

    Texts are compared in lower case, with every run of other characters than
    letters as one blank.
    """

    def __init__(self, *texts: tuple[str, str]):
        learned = dict(texts)
        self.languages = sorted(learned)
        self.code = np.fromiter((OTHER if chr(i).isalpha() else BLANK for i in range(0x110000)), np.int32, 0x110000)
        letters, times = np.unique(self.points("".join(learned.values())), return_counts=True)
        is_letter = self.code[letters] == OTHER
        letters = letters[is_letter][np.argsort(-times[is_letter], kind="stable")]
        self.code[letters] = np.arange(FILL + 1, FILL + 1 + len(letters))
        self.alphabet = FILL + 1 + len(letters)
        texts = [self.characters(learned[lang]) for lang in self.languages]
        self.scale = np.array([log2(len(t) + 2) for t in texts])
        self.automata = [SuffixAutomaton(t, self.alphabet) for t in texts]

    @staticmethod
    def points(text: str) -> np.ndarray:
        return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)

    def characters(self, text: str) -> np.ndarray:
        codes = self.code[self.points(text)]
        return codes[(codes != BLANK) | (np.roll(codes, 1) != BLANK)]

    def identify(self, texts: Iterable[str]) -> list[tuple[str, float]]:
        """The language of each text, and by what share it needs fewer phrases than the next one."""
        texts = [self.characters(t) for t in texts]
        sizes = np.array([-(-len(t) // STRETCH) for t in texts])
        stretches = np.full((sizes.sum(), STRETCH), FILL, np.int32)
        flat, at = stretches.ravel(), 0
        for t, n in zip(texts, sizes):
            flat[at:at + len(t)] = t
            at += n * STRETCH
        stretches, owner = np.ascontiguousarray(stretches.T), np.repeat(np.arange(len(texts)), sizes)
        entropy = np.array([
            scale * np.bincount(owner, automaton.phrases(stretches), len(texts))
            for scale, automaton in zip(self.scale, self.automata)
        ])
        result = []
        for text, parsed in zip(texts, entropy.T if len(self.languages) else [()] * len(texts)):
            if len(parsed) == 0 or not (text != BLANK).any():
                result.append((UNKNOWN, 0.0))
                continue
            order = np.argsort(parsed, kind="stable")
            second = parsed[order[1]] if len(order) > 1 else 2 * parsed[order[0]]
            result.append((self.languages[order[0]], float(1 - parsed[order[0]] / second)))
        return result


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 100, chars: int = 600
) -> dict[str, str]:
    """A text to learn from for each language: the starts of a bounded sample of its documents.

    At most ``texts`` distinct texts of ``chars`` characters are taken per
    language, chosen by a hash of the text so that copies count once and a rerun
    learns the same; the share to choose follows from the number of distinct texts.  Rows without language or text are left out.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    distinct = F.approx_count_distinct(F.xxhash64(text), 0.02)
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).agg(distinct).collect()}
    if not counts:
        return {}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, min(1.0, 5 * texts / count)).otherwise(share)
    chosen = (
        labelled.withColumn("_order", F.xxhash64(text))
        .where(F.pmod("_order", F.lit(1_000_000)) < 1_000_000 * share)
        .groupBy(lang, "_order")
        .agg(F.min(F.substring(text, 1, chars)).alias("_start"))
        .collect()
    )
    starts: dict[str, list] = {name: [] for name in counts}
    for name, order, start in sorted(chosen):
        starts[name].append(start)
    return {name: "\n".join(found[:texts]) for name, found in starts.items() if found}


def identify_language(
    df: DataFrame, learned: Mapping[str, str], text: str = "text", output: str = "lang_pred", score: str = "lang_score"
) -> DataFrame:
    """Add the language of each text and a score from 0 (a tie) to 1.

    A text that is null, empty or without a letter gets ``und`` with score 0, as
    does every text if nothing was learned; on a tie the first language by name
    wins.  Repeated rows stay; columns that are already called so are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        model = kept(LanguageModel, *learned.items())
        found = [r for group in in_slices(x.as_py() for x in texts) for r in model.identify(group)]
        return pa.array([{"lang": a, "score": b} for a, b in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    rest = [c for c in df.columns if c not in (output, score)]
    # So marked, Spark does not compute it once more for a filter on the result.
    identified = identified.asNondeterministic()
    found = df.select(*rest, identified(F.col(text)).alias("_identified"))
    return found.select(*rest, F.col("_identified.lang").alias(output), F.col("_identified.score").alias(score))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learned = learn_languages(documents.where(~held_out))
    return identify_language(documents.drop("lang"), learned).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
