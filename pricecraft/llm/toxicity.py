"""Toxicity classifier on averaged subword embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of
its words, and a linear softmax turns that into a probability. Vectors and
softmax are trained together, so a spelling that training never saw still
gets its meaning from the n-grams it shares.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.texts import ids_and_texts, map_texts, starts_of

# Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 2500
BUCKETS = 1 << 16
DIMENSIONS = 6
NGRAMS = (3, 4, 5)
STEPS = 80
# Words in fewer sample documents teach only which document they are from.
MIN_DOCUMENTS = 4
RATE = 0.5
# Words a worker remembers the value of; then it starts afresh.
MEMORY_WORDS = 1_000_000


def subwords(word: bytes) -> list[int]:
    """Buckets of the n-grams of ``<word>``, lower-cased, and of the whole word."""
    text = f"<{word.decode('utf-8', 'replace').lower().strip('.,;:!?')}>"
    grams = {text[i : i + n] for n in NGRAMS for i in range(len(text) - n + 1)} | {text}
    return [xxhash.xxh32_intdigest(g) % BUCKETS for g in grams]


def mean_rows(values: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of consecutive rows; every run that ``starts`` begins has a row."""
    return np.add.reduceat(values * weights[:, None], starts, axis=0)


class Links:
    """A sparse matrix that is applied in both directions."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, shape: tuple[int, int]) -> None:
        self.forth = self._sorted(rows, columns, weights, shape[0])
        self.back = self._sorted(columns, rows, weights, shape[1])

    @staticmethod
    def _sorted(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n: int) -> tuple:
        order = np.argsort(rows, kind="stable")
        present, starts = np.unique(rows[order], return_index=True)
        return columns[order], weights[order].astype(np.float32), starts, present, n

    @staticmethod
    def _apply(side: tuple, values: np.ndarray) -> np.ndarray:
        columns, weights, starts, present, n = side
        out = np.zeros((n, values.shape[1]), np.float32)
        if len(columns):
            out[present] = mean_rows(values[columns], starts, weights)
        return out

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        return self._apply(self.forth, values)

    def transposed(self, values: np.ndarray) -> np.ndarray:
        return self._apply(self.back, values)


def train(texts: Iterable[bytes], labels: np.ndarray, seed: int = 42) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax together by Adam on the whole sample.

    Returns what is left of them for scoring, as every step from n-gram to
    log-odds is linear: a value per bucket and a constant.
    """
    number = defaultdict(count().__next__)
    bags = [Counter(text.split()) for text in texts]
    held = Counter(w for b in bags for w in b)
    totals = np.array([max(sum(b.values()), 1) for b in bags], np.float32)
    bags = [{number[w]: n for w, n in b.items() if held[w] >= MIN_DOCUMENTS} for b in bags]
    sizes = np.array([len(b) for b in bags])
    rows = np.repeat(np.arange(len(bags)), sizes)
    columns = np.array([w for b in bags for w in b], np.int64)
    counts = np.array([n for b in bags for n in b.values()], np.float32)
    documents = Links(rows, columns, counts / totals[rows], (len(bags), len(number)))
    grams = [subwords(w) for w in number]
    lengths = np.array([len(g) for g in grams], np.int64)
    spread = np.repeat(np.arange(len(grams)), lengths)
    words = Links(
        spread, np.array([g for part in grams for g in part], np.int64), 1 / lengths[spread], (len(grams), BUCKETS)
    )
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros((1, 2), np.float32)
    target = np.eye(2, dtype=np.float32)[labels]
    weight = (1 / np.maximum(np.bincount(labels, minlength=2), 1))[labels][:, None] / 2
    parameters = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        means = documents @ (words @ vectors)
        logits = means @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * weight
        slopes = [
            words.transposed(documents.transposed(error.astype(np.float32) @ softmax.T)),
            means.T @ error,
            error.sum(0, keepdims=True),
        ]
        for p, g, (m, v) in zip(parameters, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    turn = softmax[:, 1] - softmax[:, 0]
    return (vectors @ turn).astype(np.float64), float(bias[0, 1] - bias[0, 0])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    The constant is shifted from the sample's share of toxic documents to the
    share among all labels. Without documents of both classes every score is
    that share.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    prior = float(np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)))
    if len(shares) < 2:
        return np.zeros(BUCKETS), prior
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample) for y in (0, 1)]
    # At most 2 x sample ids, so this side is small enough to send to every task.
    picked = F.broadcast(chosen[0].union(chosen[1]))
    found = ids_and_texts(docs).join(picked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")
    rows = found.toArrow().sort_by("doc_id")
    labels_ = rows["toxic"].to_numpy()
    if len(np.unique(labels_)) < 2:
        return np.zeros(BUCKETS), prior
    values, constant = train([t.as_py() for t in rows["text"].cast(pa.binary())], labels_)
    return values, constant + prior


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of every document.

    A null, empty or blank text gets the score of a text about which nothing is known.
    Rows without a ``doc_id`` are left out.
    """
    values, constant = model
    session = docs.sparkSession.sparkContext.broadcast(values)  # one number for each of BUCKETS
    table: list[float] = []
    known: dict[bytes, float] = {}

    def value(word: bytes) -> float:
        grams = subwords(word)
        return sum(map(table.__getitem__, grams)) / len(grams)

    def function(ids: list[int], texts: list[bytes]) -> dict:
        table[:] = table or session.value.tolist()
        odds = []
        for text in texts:
            words = text.split()
            if new := set(words).difference(known):
                if len(known) + len(new) > MEMORY_WORDS:
                    known.clear()
                    new = set(words)
                known.update((w, value(w)) for w in new)
            odds.append(constant + sum(map(known.__getitem__, words)) / max(len(words), 1))
        return {"doc_id": ids, "score": 1 / (1 + np.exp(-np.clip(odds, -500, 500)))}

    return map_texts(docs, function, "doc_id long, score double")
