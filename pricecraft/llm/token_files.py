"""Token id files of byte planes.

A file is a Parquet table with one row per block of ``BLOCK_IDS`` ids:
``first`` and ``n_ids`` (where the block lies in its shard's stream of ids),
``planes`` (one zstandard frame for each plane) and ``docs`` (which documents
have ids in the block, and where); together these are the index for random
access. A plane holds one byte of every id in the
block, so the planes above the vocabulary size are all zeros and vanish.
Being rows of a table, blocks can lie in any store Spark writes to, and a
task that is lost and repeated leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecraft.llm.texts import ids_and_texts, text_groups
from pricecraft.llm.tokens import ID_BYTES, word_encoder

BLOCK_IDS = 1 << 18
END_ID = 2
DOCS = "array<struct<doc_id: long, at: long, skipped: long, n_tokens: long>>"
SCHEMA = f"shard int, block int, first long, n_ids long, planes array<binary>, docs {DOCS}"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, lowest byte first."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    decompressor = zstandard.ZstdDecompressor()
    rows = np.frombuffer(b"".join(map(decompressor.decompress, planes)), np.uint8).reshape(ID_BYTES, -1)
    return np.ascontiguousarray(rows.T).reshape(-1).view("<u4")


def write_token_files(
    docs: DataFrame, folder: str, path: str, keeps_blanks: bool = True, end_id: int = END_ID, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize ``docs`` in ascending ``doc_id`` order into ``folder``.

    Every document's ids end with ``end_id``; a null or empty text is that id
    alone. Documents are range-partitioned by id, each partition is one shard
    of the stream, and a document may span several blocks.
    Rows without a ``doc_id`` are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, full = word_encoder(path, keeps_blanks), end_id.to_bytes(ID_BYTES, "little"), block_ids * ID_BYTES
        shard, block, waiting, inside = 0, 0, bytearray(), []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(bytes(waiting), "<u4")
            row = {
                "shard": shard,
                "block": block,
                "first": block * block_ids,
                "n_ids": len(ids),
                "planes": to_planes(ids),
                "docs": inside,
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            shard = batch.column("shard")[0].as_py()
            for doc_ids, texts in text_groups(batch):
                for doc_id, text in zip(doc_ids, texts):
                    ids = encoder.encode(text) + end
                    done = 0
                    while done < len(ids):
                        part = ids[done : done + full - len(waiting)]
                        inside.append(
                            {
                                "doc_id": doc_id,
                                "at": len(waiting) // ID_BYTES,
                                "skipped": done // ID_BYTES,
                                "n_tokens": len(ids) // ID_BYTES,
                            }
                        )
                        waiting += part
                        done += len(part)
                        if len(waiting) == full:
                            yield flush()
                            block, waiting, inside = block + 1, bytearray(), []
        if waiting:
            yield flush()

    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    ordered = ids_and_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SCHEMA).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: per document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(SCHEMA).parquet(folder)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").toArrow().to_pydict()
    # One number for each shard.
    starts = dict(zip(sizes["shard"], np.cumsum([0, *sizes["n"]]).tolist()))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, _, first, n_ids, planes, docs = (column[row].as_py() for column in batch.columns)
                ids = from_planes(planes)
                out = []
                for doc, end in zip(docs, [*(d["at"] for d in docs[1:]), n_ids]):
                    part = ids[doc["at"] : end].tobytes()
                    whole = len(part) == doc["n_tokens"] * ID_BYTES
                    start = starts[shard] + first + doc["at"] - doc["skipped"]
                    crc, part = (zlib.crc32(part), None) if whole else (None, part)
                    out.append((doc["doc_id"], start, doc["n_tokens"], crc, doc["skipped"], part))
                kinds = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "start", "n_tokens", "crc", "skipped", "part"]
    found = blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, crc long, skipped long, part binary")
    # Only documents that cross the end of a block come in parts.
    parts = F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("skipped", "part"))))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["part"]))
    return (
        found.groupBy("doc_id", "start", "n_tokens")
        .agg(F.max("crc").alias("crc"), parts.alias("parts"))
        .select("doc_id", "start", "n_tokens", F.coalesce("crc", F.crc32(joined)).alias("ids_crc32"))
    )
