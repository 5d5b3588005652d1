"""Search for benchmark passages in documents.

A window as long as a benchmark item slides over the words of a document. Its
SimHash is looked up in tables of the items' fingerprints, one for each byte:
fingerprints that differ in at most ``RADIUS`` bits agree up to two bits in
some byte, so none within the radius is missed. What is found is compared
exactly. A window without a single shingle of an item can't be similar to it,
so only stretches around a shared shingle get windows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.texts import map_texts, starts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BYTES, FLIPS = 8, 2
# Eight bytes with at most two flips each: 8 * 2 + 7 bits at most.
RADIUS = BYTES * FLIPS + BYTES - 1
# Items that are sent to every task at once; more take further passes.
BLOCK_ITEMS = 20_000
MEMORY_WORDS = 500_000
EDGES = b".,;:!?\"'()[]{}<>|*_-"


class WordHashes(dict):
    """64-bit hashes of words, without case and punctuation at their ends; 0 if nothing is left."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMORY_WORDS:
            self.clear()
        plain = word.decode("utf-8", "replace").lower().encode().strip(EDGES)
        self[word] = value = xxhash.xxh3_64_intdigest(plain) if plain else 0
        return value


def word_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    words = text.split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return hashes[hashes > 0]


def shingle_hashes(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every ``n`` consecutive words; of all words if there are fewer."""
    n = min(n, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    count = len(words) - n + 1
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(30))


def window_fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHashes of every ``size`` consecutive shingles, from running sums of their bits."""
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1, bitorder="little").view(np.uint64)[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each as often as it occurs."""
    values, counts = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(values)) for part in (counts[: len(a)], counts[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass
class Item:
    item_id: int
    shingles: np.ndarray
    n_words: int


class ItemTable:
    """Items of one number of shingles, by the bytes of their fingerprints."""

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        self.prints = np.array([window_fingerprints(x.shingles, len(x.shingles))[0] for x in items], np.uint64)
        own = self.prints.view(np.uint8).reshape(-1, BYTES)
        values = np.arange(256, dtype=np.uint8)
        # near[b, v]: the items whose byte b is within FLIPS bits of v.
        self.near = np.bitwise_count(own.T[:, None, :] ^ values[None, :, None]) <= FLIPS

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item) whose fingerprints differ in at most ``RADIUS`` bits."""
        parts = prints.view(np.uint8).reshape(-1, BYTES)
        found = np.zeros((len(prints), len(self.items)), bool)
        for b in range(BYTES):
            found |= self.near[b, parts[:, b]]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]


def search(words: np.ndarray, hits: np.ndarray, tables: list[ItemTable], similarity: float) -> dict[int, float]:
    """The items that some window of a document is similar to, with the highest similarity.

    ``hits`` are the places of shingles that items have too.
    """
    best: dict[int, float] = {}
    shingles = shingle_hashes(words)
    for table in tables:
        size = min(len(table.items[0].shingles), len(shingles))
        # Stretches of shingles that windows around hits cover.
        begin, end = np.maximum(hits - size + 1, 0), np.minimum(hits + size, len(shingles))
        fresh = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
        for a, b in zip(begin[fresh], end[np.append(fresh[1:] - 1, len(end) - 1)]):
            if b - a < size:
                continue
            for window, i in zip(*table.within(window_fingerprints(shingles[a:b], size))):
                item = table.items[i]
                value = weighted_similarity(shingles[a + window : a + window + size], item.shingles)
                if value >= max(similarity, best.get(item.item_id, 0)):
                    best[item.item_id] = value
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id`` and ``similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are compared without case and
    punctuation at their ends. An item is held if a window of its length
    shares at least ``similarity`` of the weighted five-word shingles; an item
    of fewer words is held if they follow each other in the document. Items
    without words, and null or empty texts, match nothing; a document shorter
    than an item is compared as a whole. Repeated items are reported each
    under its own id. The benchmark is searched for in blocks of
    ``BLOCK_ITEMS`` items, each in one pass over the documents.
    Rows without a ``doc_id`` are left out.
    """
    known, items = WordHashes(), []
    out = None
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator()
    for row in rows:
        words = word_hashes(row["text"].encode(), known)
        if len(words):
            items.append(Item(row["item_id"], shingle_hashes(words), len(words)))
        if len(items) == BLOCK_ITEMS:
            found, items = _search_block(docs, items, similarity), []
            out = found if out is None else out.union(found)
    if items or out is None:
        found = _search_block(docs, items, similarity)
        out = found if out is None else out.union(found)
    return out


def _search_block(docs: DataFrame, items: list[Item], similarity: float) -> DataFrame:
    # Items shorter than a shingle, by their number of words and their hash.
    brief = defaultdict(lambda: defaultdict(list))
    for item in items:
        if item.n_words < SHINGLE_WORDS:
            brief[item.n_words][int(item.shingles[0])].append(item.item_id)
    brief = {n: dict(same) for n, same in brief.items()}
    items = [item for item in items if item.n_words >= SHINGLE_WORDS]
    by_size = defaultdict(list)
    for item in items:
        by_size[len(item.shingles)].append(item)
    shared = docs.sparkSession.sparkContext.broadcast([ItemTable(x) for x in by_size.values()])
    sizes_of = defaultdict(set)
    for number, same in enumerate(by_size.values()):
        for item in same:
            for shingle in item.shingles.tolist():
                sizes_of[shingle].add(number)
    lookup = docs.sparkSession.sparkContext.broadcast((dict(sizes_of), brief))
    known = WordHashes()

    def function(ids: list[int], texts: list[bytes]) -> dict:
        tables, (shingle_tables, brief) = shared.value, lookup.value
        wanted = np.sort(np.fromiter(shingle_tables, np.uint64, len(shingle_tables)))
        out = {"doc_id": [], "item_id": [], "similarity": []}
        words = [word_hashes(text, known) for text in texts]
        shingles = [shingle_hashes(w) for w in words]
        starts = starts_of(np.array([len(s) for s in shingles]))
        flat = np.concatenate(shingles) if shingles else np.zeros(0, np.uint64)
        at = np.searchsorted(wanted, flat)
        hits = np.flatnonzero(wanted[np.minimum(at, len(wanted) - 1)] == flat) if len(wanted) else at[:0]
        owner = np.searchsorted(starts, hits, side="right") - 1
        for number in np.unique(owner):
            own = hits[owner == number]
            near = set().union(*(shingle_tables[s] for s in flat[own].tolist()))
            found = search(words[number], own - starts[number], [tables[k] for k in sorted(near)], similarity)
            for item_id, value in sorted(found.items()):
                out["doc_id"].append(ids[number])
                out["item_id"].append(item_id)
                out["similarity"].append(value)
        for n, same in brief.items():
            for doc_id, own in zip(ids, words):
                for shingle in same.keys() & set(shingle_hashes(own, n).tolist() if len(own) >= n else ()):
                    for item_id in same[shingle]:
                        out["doc_id"].append(doc_id)
                        out["item_id"].append(item_id)
                        out["similarity"].append(1.0)
        return out

    return map_texts(docs, function, "doc_id long, item_id long, similarity double")
