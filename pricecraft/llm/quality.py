"""Quality classifier: how surprising a text is to a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters. Its
n-grams run across word ends, so it also notices words that do not follow each
other in trusted text. Every n-gram of the documents is counted in trusted
text, rare and unseen ones too, and every order is joined with the counts of
its contexts and with the order below. The resulting probabilities are joined
with the documents in shards, and a document's perplexity per character is
compared with what trusted text in its language shows. Trusted documents are
scored without the n-grams that only they have, or the model would know them
better than any other text and the limits would be too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricecraft.llm.texts import map_texts, text_groups

ORDER = 5
# Text whose n-grams a task spells out at once; they take 100 times its size. To count, larger
# groups leave fewer rows to add up; to score, they gain nothing.
SPELL_BYTES = 1 << 20
SCORE_BYTES = 1 << 18
# Probabilities that a task holds at once; more take further passes over the documents.
SHARD_GRAMS = 8_000_000
# Above this quantile of trusted documents in its language, times a margin, a text is rejected.
QUANTILE = 0.99
MARGIN = 1.1
MIN_TRUSTED = 20
# So many trusted ids at most are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def spell(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that end at each character of each text, white space being one blank.

    Returns the characters of all texts, where each n-gram starts in them, a
    64-bit hash of it, and the number of its text. Blanks before a text stand
    for its start; a text without words has no n-grams.
    """
    words = [text.decode("utf-8", "replace").encode().split() for text in texts]
    marked = [" " * (ORDER - 1) + b" ".join(w).decode() + " " if w else "" for w in words]
    characters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    # NumPy drops zeros at the end of strings.
    characters = np.where(characters == 0, np.uint32(0xFFFD), characters)
    lengths = np.array([len(m) for m in marked], np.int64)
    sizes = np.maximum(lengths - ORDER + 1, 0)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    starts = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes, sizes)
    starts += np.arange(len(owner))
    hashes = np.zeros(max(len(characters) - ORDER + 1, 0), np.uint64)
    for i in range(ORDER):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += characters[i : i + len(hashes)]
    return characters, starts, hashes[starts].view(np.int64), owner


def count_grams(docs: DataFrame) -> DataFrame:
    """Every n-gram of ``docs``, which has ``text`` and ``source``, a trusted text's own number or else 0.

    Returns ``gram``, its hash ``key``, ``a``, how often trusted texts have
    it, and the lowest and highest of their sources, ``low`` and ``high``.
    """

    def function(sources: list[int], texts: list[bytes]) -> dict:
        characters, starts, hashes, owner = spell(texts)
        codes, keys = pd.factorize(hashes)
        first = np.zeros(len(keys), np.int64)
        first[codes[::-1]] = starts[::-1]
        grams = np.ascontiguousarray(characters[first[:, None] + np.arange(ORDER)]).view(f"<U{ORDER}")[:, 0]
        source = np.array(sources, np.int64)
        trusted = source[owner] != 0
        codes, owner = codes[trusted], owner[trusted]
        counts = np.bincount(codes, minlength=len(keys))
        low, high = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, codes, source[owner])
        np.maximum.at(high, codes, source[owner])
        low, high = (pa.array(x, mask=counts == 0) for x in (low, high))
        return {"gram": pa.array(grams, pa.string()), "key": keys, "a": counts, "low": low, "high": high}

    # The source takes the place of the id, which counting does not need.
    found = map_texts(
        docs.select(F.col("source").alias("doc_id"), "text"), function,
        "gram string, key long, a long, low long, high long", limit=SPELL_BYTES,
    )
    return found.groupBy("gram", "key").agg(F.sum("a").alias("a"), F.min("low").alias("low"), F.max("high").alias("high"))


def train(docs: DataFrame) -> DataFrame:
    """Fit the model to the trusted texts of ``docs``, which has ``text`` and ``source`` as in ``count_grams``.

    Returns for every n-gram of all texts its hash ``key`` and ``p``, the log
    probability of its last character after the others. ``held`` is the same
    for a trusted text: what no other trusted text has counts as never seen.
    """
    ends = F.min("low").alias("low"), F.max("high").alias("high")
    levels = [count_grams(docs).checkpoint()]
    for size in range(ORDER - 1, 0, -1):
        # Shorter n-grams count the different characters seen before them.
        tail = F.substring("gram", 2, size).alias("gram")
        levels.append(levels[-1].groupBy(tail).agg(F.count_if(F.col("a") > 0).alias("a"), *ends).checkpoint())
    below = None
    for size, level in enumerate(reversed(levels), 1):
        seen = {r["a"]: r["n"] for r in level.where("a between 1 and 4").groupBy("a").agg(F.count("*").alias("n")).collect()}
        one, two, more = _discounts([seen.get(k, 0) for k in (1, 2, 3, 4)])
        off = F.when(F.col("a") == 0, 0.0).when(F.col("a") == 1, one).when(F.col("a") == 2, two).otherwise(more)
        cut = level.withColumn("off", off).withColumn("context", F.substring("gram", 1, size - 1))
        contexts = cut.groupBy("context").agg(
            F.sum("a").alias("total"), F.sum("off").alias("spare"), (F.min("low") == F.max("high")).alias("lone")
        )
        here = cut.join(contexts, "context").withColumn("tail", F.substring("gram", 2, size))
        if below is None:
            # One more than the known characters, for all that were never seen.
            rest = F.lit(1 / (level.where("a > 0").count() + 1))
            here = here.withColumn("q", rest).withColumn("held_q", rest)
        else:
            here = here.join(below.select(F.col("gram").alias("tail"), F.col("p").alias("q"), F.col("held").alias("held_q")), "tail")
        p = F.when(F.col("total") > 0, (F.col("a") - F.col("off") + F.col("spare") * F.col("q")) / F.col("total")).otherwise(F.col("q"))
        others = (F.col("spare") - F.col("off")) / (F.col("total") - F.col("a")) * F.col("held_q")
        held = (
            F.when((F.col("total") == 0) | F.col("lone"), F.col("held_q"))
            .when(F.col("low") == F.col("high"), others)
            .otherwise((F.col("a") - F.col("off") + F.col("spare") * F.col("held_q")) / F.col("total"))
        )
        below = here.select("gram", *(["key"] if size == ORDER else []), p.alias("p"), held.alias("held"))
    return below.select("key", F.log("p").cast("float").alias("p"), F.log("held").cast("float").alias("held")).checkpoint()


def _discounts(n: list[int]) -> list[float]:
    """Discounts for counts of one, two and more, from how many grams have counts 1 to 4."""
    if not all(n):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def perplexities(docs: DataFrame, model: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` per character of each text; null if it has no words.

    Each shard of the model adds its n-grams' part in a pass over ``docs``.
    """
    shards = max(-(-model.count() // shard_grams), 1)
    trusted = F.coalesce(F.col("source") != 0, F.lit(False)).alias("trusted")
    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("_text"), trusted, F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([*texts.schema.fields[:3], StructField("part", DoubleType())])
    parts = []
    for shard in range(shards):
        add = _add_mean_log_probability(model.where(F.pmod("key", F.lit(shards)) == shard))
        parts.append(texts.mapInArrow(add, schema))
    summed = reduce(DataFrame.union, parts).groupBy("doc_id", "lang", "_text").agg(F.sum("part") / F.count("*") * shards)
    return summed.toDF("doc_id", "lang", "_text", "mean").select("doc_id", "lang", F.exp(-F.col("mean")).alias("perplexity"))


def _add_mean_log_probability(shard: DataFrame):
    """A function that puts a number in the place of the last two columns, whether a text is trusted and
    the text: the log probabilities that ``shard`` has, summed and divided by the text's characters."""
    table = shard.toArrow()
    keys, values = table.column("key").to_numpy(), np.stack([table.column(n).to_numpy() for n in ("p", "held")], axis=1)
    order = np.argsort(keys)
    shared = shard.sparkSession.sparkContext.broadcast((keys[order], values[order]))

    def means(batch: pa.RecordBatch) -> Iterator[float | None]:
        keys, values = shared.value
        column = batch.column("trusted").to_numpy(zero_copy_only=False).astype(np.int64)
        numbered = pa.record_batch([pa.array(range(len(column))), batch.column("text")], ["id", "text"])
        for rows, group in text_groups(numbered, SCORE_BYTES):
            _, _, hashes, owner = spell(group)
            codes, own = pd.factorize(hashes)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found = np.where((keys[at] == own)[:, None], values[at], 0.0) if len(keys) else np.zeros((len(own), 2))
            sizes = np.bincount(owner, minlength=len(group))
            sums = np.bincount(owner, found[codes, column[rows][owner]], len(group))
            yield from (s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = pa.array(means(batch), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], part], names=[*batch.schema.names[:3], "part"])

    return add


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Whether each document reads like trusted text in its language.

    ``docs`` has ``doc_id`` (unique, not null), ``text`` and ``lang``; other
    columns are ignored. Documents whose row in ``labels`` has ``quality`` 1
    are trusted: all of them train the model, and the ``quantile`` of their
    perplexities in a language, times ``margin``, is that language's limit.
    Languages with under ``MIN_TRUSTED`` trusted documents share the limit of
    all trusted text. Returns ``doc_id``, ``perplexity``, ``threshold`` and
    ``kept``. A text without words has no perplexity and is not kept; without
    trusted documents everything else is.
    """
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    side = F.broadcast(trusted) if trusted.count() <= BROADCAST_IDS else trusted
    plain = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    flagged = plain.join(side, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "source", F.when(F.col("_id").isNull(), F.lit(0)).otherwise(F.xxhash64("_id"))
    )
    scored = perplexities(flagged, train(flagged)).checkpoint()
    examples = scored.join(trusted, F.col("doc_id") == F.col("_id"), "left_semi").where("perplexity is not null")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold")
    overall = examples.agg(limit).first()[0]
    by_language = examples.groupBy("lang").agg(limit, F.count("*").alias("n")).where(F.col("n") >= MIN_TRUSTED)
    default = F.lit(overall if overall is not None else float("inf")).cast("double")
    judged = scored.join(by_language.drop("n").checkpoint(), "lang", "left").withColumn("threshold", F.coalesce("threshold", default))
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return judged.select("doc_id", "perplexity", "threshold", kept.alias("kept"))
