"""Removal of byte strings that occur elsewhere in a corpus.

A string of ``length`` bytes is looked for everywhere, but only its
surroundings travel. Each window of that length has one anchor, the 32 bytes
in it with the smallest hash, which depends on the window's content alone; so
equal windows have equal anchors at the same place. Consecutive windows with
one anchor form a context. Contexts with nothing else at their anchor are
unique and need no text at all, equal contexts are repeated as a whole, and
only different contexts around one anchor go on to suffix arrays. Each array
is built from the contexts of whole anchors, so none has to be merged with
another. An anchor with very many occurrences would be too much for one array;
its contexts are taken apart into windows that are dealt by content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm import suffixes
from pricecraft.llm.texts import ids_and_texts, map_texts
from pricecraft.plans.workspace import new_run_dir

LENGTH = 200

ANCHOR_BYTES = 32
# Bits of a position inside a group of texts; the others order anchors.
PLACE_BITS = 28
# Occurrences of an anchor beyond which its windows are dealt one by one.
MANY = 4096
# What each symbol of a suffix array covers.
STEP = 8
# Text whose hashes or suffixes a task holds at once, some 100 bytes for each byte of text.
GROUP_BYTES = 1 << 20
PRIME = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each position on, by doubling."""
    hashes, power, width = data.astype(np.uint64) + np.uint64(1), PRIME, 1
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power & MASK, width * 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The contexts of several texts: text number, start, size, anchor hash and content hash.

    A text too long for ``PLACE_BITS`` is taken in parts that overlap by all but one byte of a window.
    """
    most = 1 << PLACE_BITS
    if sum(map(len, texts)) > most:
        found = []
        for number, text in enumerate(texts):
            for first in range(0, max(len(text) - length, 0) + 1, most - length + 1):
                part = _contexts([text[first : first + most]], length)
                found.append((part[0] + number, part[1] + first, *part[2:]))
        return tuple(map(np.concatenate, zip(*found)))
    return _contexts(texts, length)


def _contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = anchor_hashes(np.frombuffer(data, np.uint8))
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(data) - length + 1], least[span - width :])
    anchor = (least & places).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[: len(anchor)] == text[length - 1 :]
    begins = inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1 : len(anchor)] != text[: len(anchor) - 1])))
    start = np.flatnonzero(begins)
    windows = np.add.reduceat(inside, start) if len(start) else start
    end = start + windows + length - 1
    content = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
    begin_of = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    number = text[start]
    return number, start - begin_of[number], end - start, hashes[anchor[start]].view(np.int64), content.view(np.int64)


def _repeats(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the spans covered by strings of ``length`` bytes that also start elsewhere in ``texts``."""
    data = np.frombuffer(b"".join(texts) + bytes(STEP), np.uint8)
    n, sizes = len(data) - STEP, np.array([len(t) for t in texts], np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    symbols = np.zeros(n, np.uint64)
    for i in range(STEP):
        inside = np.arange(i, n + i) < ends
        symbols = symbols << np.uint64(8) | np.where(inside, data[i : n + i], 0).astype(np.uint64)
    order, ranks = suffixes.suffix_order(symbols, ends, length, STEP)
    longest = suffixes.repeated_lengths(order, suffixes.common_prefixes(order, ranks, ends, STEP))
    starts = np.flatnonzero(longest >= length)
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins, starts, side="right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(owner) > 0)))) if len(starts) else starts
    for a, b in zip(first, [*first[1:], len(starts)]):
        spans[owner[a]].append((int(starts[a] - begins[owner[a]]), int(starts[b - 1] - starts[a]) + length))
    return spans


PARTS = "key long, doc_id long, start long, size long, open boolean, data binary"


def _parts(batches: Iterable[pa.RecordBatch], length: int, many: int) -> Iterator[pa.RecordBatch]:
    """Cut the wanted contexts out of texts.

    Rows with ``data`` are contexts to compare with others of their ``key``.
    Rows without are single windows, equal if their keys are; ``open`` ones
    still need a partner. A null ``key`` marks a span that has found one.
    """
    names = ["key", "doc_id", "start", "size", "open", "data"]
    kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
    for batch in batches:
        rows, windows = [], []
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"].cast(pa.binary()), batch["wanted"]):
            doc_id, text = doc_id.as_py(), text.as_py()
            for w in wanted.as_py():
                part = text[w["start"] : w["start"] + w["size"]]
                if w["uses"] <= many:
                    rows.append((w["anchor"], doc_id, w["start"], w["size"], w["single"], part))
                    continue
                for at in range(len(part) - length + 1):
                    key = xxhash.xxh3_64_intdigest(part[at : at + length]) - (1 << 63)
                    windows.append((key, doc_id, w["start"] + at, length, w["single"]))
        # Windows that meet here are settled; one of them stands for all elsewhere.
        here, sent = Counter(w[0] for w in windows), set()
        for key, doc_id, start, size, single in windows:
            if here[key] > 1 and single:
                rows.append((None, doc_id, start, size, False, None))
            if key not in sent:
                rows.append((key, doc_id, start, size, single and here[key] == 1, None))
                sent.add(key)
        for at in range(0, len(rows), 20_000):
            columns = zip(*rows[at : at + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _settle(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated spans of parts that arrive in the order of their keys."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = [(r[1], r[2], r[3]) for r in rows if r[0] is None]
        texts = [r for r in rows if r[5] is not None]
        if texts:
            for row, inside in zip(texts, _repeats([r[5] for r in texts], length)):
                found += [(row[1], row[2] + start, size) for start, size in inside if row[4]]
        windows = [r for r in rows if r[0] is not None and r[5] is None]
        here = Counter(r[0] for r in windows)
        found += [(r[1], r[2], r[3]) for r in windows if r[4] and here[r[0]] > 1]
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "size"])

    waiting, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > GROUP_BYTES and row[0] != waiting[-1][0]:
                yield spans(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += 100 + len(row[5] or b"")
    if waiting:
        yield spans(waiting)


def repeated_spans(docs: DataFrame, length: int = LENGTH, many: int = MANY) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of byte spans covered by strings of
    ``length`` bytes (a multiple of 8, at least 40) that also start elsewhere.
    Spans of a document may overlap."""
    if length % STEP or length < ANCHOR_BYTES + STEP:
        raise ValueError(f"length must be a multiple of {STEP} and at least {ANCHOR_BYTES + STEP}")
    spark = docs.sparkSession

    def find(ids: list[int], texts: list[bytes]) -> dict:
        number, start, size, anchor, content = contexts(texts, length)
        return {"doc_id": np.array(ids, np.int64)[number], "start": start, "size": size, "anchor": anchor, "content": content}

    folder = new_run_dir(spark, "contexts")
    schema = "doc_id long, start long, size long, anchor long, content long"
    map_texts(docs, find, schema, GROUP_BYTES).write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("uses"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("uses > 1")
    )
    # Stored, so that the join can split a very common anchor over tasks.
    anchors.write.parquet(f"{folder}/anchors")
    found.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/shared")
    near = spark.read.parquet(f"{folder}/shared")
    near.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "size", "uses", "mixed")).alias("one")
    ).write.parquet(f"{folder}/same")
    # Stored for the same reason: very many contexts may be equal.
    same = spark.read.parquet(f"{folder}/same")
    copies = same.where("n > 1").select("anchor", "content")
    whole = near.join(copies, ["anchor", "content"]).select("doc_id", "start", "size")
    wanted = (
        same.where("one.mixed")
        .select("one.doc_id", F.struct("anchor", "one.start", "one.size", "one.uses", (F.col("n") == 1).alias("single")).alias("w"))
        .groupBy("doc_id")
        .agg(F.collect_list("w").alias("wanted"))
    )
    texts = ids_and_texts(docs).join(wanted, "doc_id")
    parts = texts.mapInArrow(lambda batches: _parts(batches, length, many), PARTS)
    dealt = parts.repartition(F.coalesce("key", F.xxhash64("doc_id", "start"))).sortWithinPartitions("key")
    settled = dealt.mapInArrow(lambda batches: _settle(batches, length), "doc_id long, start long, size long")
    return whole.union(settled)


def remove_repeats(docs: DataFrame, length: int = LENGTH, many: int = MANY) -> DataFrame:
    """Documents without the bytes that lie in a repeated string of ``length`` bytes.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Texts are taken as UTF-8, and repeats are judged on the input,
    within a document too, so all copies go, not all but one. Returns
    ``doc_id``, ``kept`` (the other bytes, which may start or end inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). A
    null text is empty, and texts shorter than ``length`` stay whole. The
    result does not depend on ``many`` (see ``MANY``).
    Rows without a ``doc_id`` are left out.
    """
    spans = repeated_spans(docs, length, many).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"].cast(pa.binary()), batch["spans"]):
                text, kept, end, runs = text.as_py(), [], 0, 0
                for span in found.as_py() or []:
                    if span["start"] > end or not runs:
                        kept.append(text[end : span["start"]])
                        runs += 1
                    end = max(end, span["end"])
                left = b"".join(kept) + text[end:]
                rows.append((doc_id.as_py(), left, len(text), len(text) - len(left), runs))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return (
        ids_and_texts(docs)
        .join(spans, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    )
