"""SimHash near-duplicate detection by multi-index hashing.

Two fingerprints of 64 bits that differ in at most three bits differ in at
most one bit of one of their halves. So each fingerprint looks up, in a table
of halves, every value within one bit of its own half (33 of them), and the
rows found are compared in full. Only different fingerprints are looked up:
copies share one, and are counted with it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.components import connected_components
from pricecraft.llm.texts import map_texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF = 0xFFFFFFFF


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text over its ``n``-word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every document."""

    def function(ids: list[int], texts: list[bytes]) -> dict:
        return {"doc_id": ids, "fp": np.array([fingerprint(t, n) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, function, "doc_id long, fp long")


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints within ``max_bits`` (at most 3) bits.

    ``distinct`` has one column ``fp`` without repeats.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("one flipped bit in a half covers distances of at most 3")
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("fp", 32).alias("half")),
        F.struct(F.lit(1).alias("side"), F.col("fp").bitwiseAND(F.lit(HALF)).alias("half")),
    )
    table = distinct.select("fp", F.inline(halves))
    ball = F.concat(F.array(F.lit(0).cast("long")), F.array(*(F.lit(1 << i).cast("long") for i in range(32))))
    wanted = table.select(F.col("fp").alias("a"), "side", "half", F.explode(ball).alias("flip")).select(
        "a", "side", F.col("half").bitwiseXOR(F.col("flip")).alias("half")
    )
    close = (F.col("a") < F.col("fp")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fp"))) <= max_bits)
    found = wanted.alias("w").join(
        table.alias("t"), (F.col("w.side") == F.col("t.side")) & (F.col("w.half") == F.col("t.half")) & close
    )
    return found.select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it is in.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have fingerprint
    zero and link like any other; an empty table gives an empty result.
    Rows without a ``doc_id`` are left out.
    """
    marked = fingerprints(docs, n).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    pairs = links(classes.select("fp"), max_bits)
    groups = connected_components(pairs)
    linked = groups.join(classes, groups.node == classes.fp).select("fp", "first", "component")
    lowest = linked.groupBy("component").agg(F.min("first").alias("low"))
    moved = linked.join(lowest, "component").select("fp", "low")
    known = classes.join(moved, "fp", "left").select("fp", F.coalesce("low", "first").alias("component_id"))
    # Stored, so that the join can split a fingerprint that very many copies share over tasks.
    return marked.join(known.checkpoint(), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
