"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ordertrail.session import written as stored

# Python's string objects take many times the bytes of the text they come from,
# so a batch of rows is worked on in slices of about this many characters.
SLICE_CHARS = 2_000_000

Model = TypeVar("Model")
_KEPT: dict[tuple, tuple[int, object]] = {}


def kept(build: Callable[..., Model], *given: object) -> Model:
    """``build(*given)``, kept between the tasks of one Python worker.

    A worker lives on through the stages of a job.  When it builds something new,
    what only earlier stages used goes, so that it never holds all their models.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else -1
    key = (build, *given)
    if key not in _KEPT:
        for other in [k for k, (last, _) in _KEPT.items() if last != stage]:
            del _KEPT[other]
    found = _KEPT[key][1] if key in _KEPT else build(*given)
    _KEPT[key] = stage, found
    return found


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the documents table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``.

    It is read once where the job is planned and travels to the executors with
    the function that uses it (a few megabytes at most).
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def in_slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts (null as empty), grouped to about ``SLICE_CHARS`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= SLICE_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group
