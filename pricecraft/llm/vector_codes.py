"""Compress embeddings to a few bytes each: product quantization in whole numbers.

Vectors are cut into equal parts, and each part is stored as the number of the
nearest entry in that part's codebook. Components are scaled and floored to
integers first. Integers recur, so a task keeps a dictionary of each
dimension's distinct values and tabulates their squared differences to all
entries once; the distance of a part is then a few table lookups, added up.
All sums are exact, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Rows whose distances are added up at once, so that they stay in the processor's cache.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``: integer components."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _largest_component(dimensions: int) -> int:
    """Components up to this size keep a vector's squared distances within 64 bits."""
    return math.isqrt(2**62 // dimensions) // 2


def integer_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``values``: the components times ``SCALE``, floored.

    Left out are rows without a ``vec_id``, vectors that are null, empty or
    hold a null, NaN or infinite component, and vectors of another length
    than most have (the longer on a tie) or that ``parts`` does not divide.
    Components too large for exact 64-bit distances (half a million and more
    for vectors of 64) count as the largest that is not.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.size("embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (size > 0) & (size % parts == 0) & finite)
    lengths = usable.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = lengths["size"] if lengths else parts
    limit = float(_largest_component(dimensions))

    def whole(x: Column) -> Column:
        scaled = F.least(F.greatest(x.cast("double") * SCALE, F.lit(-limit)), F.lit(limit))
        return F.floor(scaled)

    return usable.where(size == dimensions).select("vec_id", "label", F.transform("embedding", whole).alias("values"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part (ties: the lower number) and its squared distance."""
    n_parts, _, width = entries.shape
    tables, codes = [], []
    for dimension in range(values.shape[1]):
        distinct, code = np.unique(values[:, dimension], return_inverse=True)
        part, position = divmod(dimension, width)
        tables.append((distinct[:, None] - entries[part, :, position]) ** 2)
        codes.append(code)
    chosen = np.empty((len(values), n_parts), np.int64)
    distance = np.empty((len(values), n_parts), np.int64)
    for start in range(0, len(values), BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        for part in range(n_parts):
            first = part * width
            total = tables[first][codes[first][rows]]
            for dimension in range(first + 1, first + width):
                total += tables[dimension][codes[dimension][rows]]
            best = total.argmin(axis=1)
            chosen[rows, part] = best
            distance[rows, part] = np.take_along_axis(total, best[:, None], axis=1)[:, 0]
    return chosen, distance


def _improve(integers: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Entries moved to the floored mean of the parts that are nearest to them."""
    n_parts, n_entries, width = entries.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_parts, n_entries), np.int64)
        totals = np.zeros(entries.shape, np.int64)
        for batch in batches:
            values = _matrix(batch.column(0))
            chosen, _ = nearest(values, entries)
            for part in range(n_parts):
                counts[part] += np.bincount(chosen[:, part], minlength=n_entries)
                for position in range(width):
                    # Exact: a batch's sums stay far below 2^53.
                    added = np.bincount(chosen[:, part], values[:, part * width + position], n_entries)
                    totals[part, :, position] += added.astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "part": np.repeat(part, width),
                "entry": np.repeat(entry, width),
                "position": np.tile(np.arange(width), len(part)),
                "n": np.repeat(counts[part, entry], width),
                "total": totals[part, entry].ravel(),
            }
        )

    summed = integers.select("values").mapInArrow(sums, "part long, entry long, position long, n long, total long")
    improved = entries.copy()
    # At most one row for each component of the codebooks.
    for row in summed.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        improved[row["part"], row["entry"], row["position"]] = row["total"] // row["n"]
    return improved


def fit(integers: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for :func:`integer_vectors`.

    They start as the parts of the vectors with the ``entries`` smallest ids,
    and each round moves every entry to the floored mean of the parts nearest
    to it; an entry that no part is nearest to stays. A table with fewer
    vectors gives fewer entries, an empty one none.
    """
    first = [row["values"] for row in integers.select("vec_id", "values").orderBy("vec_id", "values").limit(entries).collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 1), np.int64))
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _improve(integers, books)
    return Codebooks(books)


def encode(integers: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``, the squared distance
    of the integers to what the code stands for."""
    books = codebooks.entries
    if books.shape[1] > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds at most 256 entries")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen, distance = nearest(_matrix(batch.column(2)), books)
                codes = pa.array([row.tobytes() for row in chosen.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), codes, pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"]
                )

    kinds = {field.name: field.dataType.simpleString() for field in integers.schema}
    columns = integers.select("vec_id", "label", "values")
    return columns.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode(code: bytes, codebooks: Codebooks) -> np.ndarray:
    """The components that a code stands for, on the scale of the original vectors."""
    return codebooks.entries[np.arange(len(code)), np.frombuffer(code, np.uint8)].ravel() / SCALE


def add_label_errors(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label, nulls together.

    Sums are formed before rows are shuffled and joined back to them, so a
    label that most rows share is no single task's work. A sum beyond 64 bits is null.
    """
    totals = encoded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
