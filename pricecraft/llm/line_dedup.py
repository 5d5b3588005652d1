"""Removal of lines that many documents share, in DataFrame functions only.

Each document hands over the hashes of its long lines, not their text. The
hashes are range-partitioned together with the blocks of documents they come
from and read in order of document and position, so the occurrence to keep
is the first one of its run and a line that a third of all documents hold is
spread over many tasks. What comes back for a document is a sparse bitmap of
dropped lines: 64-line words that have a bit set, nothing for the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.llm.texts import unused_name

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
# Runs of one line are cut into this many blocks of documents.
BLOCKS = 256

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(BLANKS)), UPPER, LOWER)


def shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop: ``doc_id`` and ``dropped``, a map from the number of a
    64-line word to its bits. Documents that keep every line have no row."""
    keyed = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(i.alias("pos"), line_key(line).alias("key")),
    )
    long_lines = F.filter(keyed, lambda x: F.char_length(x["key"]) >= min_length)
    hashed = F.transform(
        long_lines,
        lambda x: F.struct(
            F.xxhash64(x["key"]).alias("h1"), F.xxhash64(F.lit("2"), x["key"]).alias("h2"), x["pos"].alias("pos")
        ),
    )
    lines = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.inline(hashed)
    )
    lines = lines.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")).checkpoint()
    run = Window.partitionBy("h1", "h2", "block").orderBy(F.desc("doc_id"), "pos")
    ordered = lines.repartitionByRange("h1", "h2", "block").withColumn(
        "new_document", F.coalesce(F.lag("doc_id").over(run) != F.col("doc_id"), F.lit(True))
    )
    totals = (
        ordered.where("new_document")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
        .checkpoint()  # a stored side lets the join below split a very common line over tasks
    )
    dropped = lines.join(totals, ["h1", "h2"]).where("doc_id <> keeper")
    words = dropped.groupBy("doc_id", F.shiftright("pos", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits")
    )
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def is_kept(dropped: Column, position: Column) -> Column:
    """Whether the bitmap leaves the line at ``position`` in."""
    bits = F.coalesce(F.try_element_at(dropped, F.shiftright(position, 6)), F.lit(0).cast("long"))
    return F.getbit(bits, position.bitwiseAND(F.lit(63))) == 0


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that many documents share.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    A key of at least ``min_length`` code points that at least
    ``min_documents`` documents hold loses all its lines except those of the
    largest ``doc_id`` with it. ``text`` becomes the other lines joined by
    newlines; ``n_lines`` and ``n_dropped`` are added (replacing columns of
    these names). Other names never clash. A null or empty text is one empty line; a text that loses
    all its lines becomes empty. Other columns pass through. ``doc_id`` must
    be unique and not null.
    """
    owner, dropped = unused_name(docs, "_doc_id"), unused_name(docs, "_dropped")
    bitmaps = shared_lines(docs, min_length, min_documents).select(F.col("doc_id").alias(owner), F.col("dropped").alias(dropped))
    joined = docs.join(bitmaps, F.col("doc_id") == F.col(owner), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.filter(lines, lambda _, i: is_kept(F.col(dropped), i))
    count = F.aggregate(
        F.map_values(dropped), F.lit(0).cast("long"), lambda total, bits: total + F.bit_count(bits)
    )
    return joined.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(count, F.lit(0).cast("long")),
            "text": F.when(F.col(dropped).isNull(), F.coalesce("text", F.lit(""))).otherwise(
                F.array_join(kept, "\n")
            ),
        }
    ).drop(owner, dropped)
