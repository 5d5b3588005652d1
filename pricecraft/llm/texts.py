"""Small helpers that the text operators share inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text handled at once in a task; one longer document is a group of its own.
GROUP_BYTES = 4 << 20


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) of ``docs``, nothing else."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called that."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_groups(batch: pa.RecordBatch, limit: int = GROUP_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """The (ids, UTF-8 texts) of a batch of two columns, in groups of about ``limit`` bytes."""
    ids, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
        text = text.as_py()
        if ids and size + len(text) > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def map_texts(
    docs: DataFrame,
    function: Callable[[list[int], list[bytes]], dict],
    schema: str,
    limit: int = GROUP_BYTES,
) -> DataFrame:
    """Apply ``function`` to groups of (ids, texts); it returns columns by name in the order of ``schema``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_groups(batch, limit):
                out = function(ids, texts)
                if len(next(iter(out.values()))):
                    yield pa.RecordBatch.from_pydict(out)

    return ids_and_texts(docs).mapInArrow(run, schema)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs of these lengths starts when they are laid end to end."""
    return np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64) if len(lengths) else np.zeros(0, np.int64)
