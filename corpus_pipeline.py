"""From raw documents to packed training sequences.

Five stages, each over everything the one before it kept: drop documents that
do not read like trusted text, drop lines that many documents share, keep one
document of each group of near-duplicates, drop documents that hold benchmark
items, and pack the rest. Every stage's result is written as Parquet and read
back, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm import decontamination, line_dedup, packing, quality, simhash
from pricecraft.llm.tokens import tokenizer_path
from pricecraft.plans.workspace import new_run_dir
from pricecraft.sources.tables import table_path

SHINGLE_WORDS, MAX_BITS = 3, 3


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` whose ``doc_id`` is among ``ids``, or is not with ``left_anti``."""
    return docs.join(ids.select("doc_id"), "doc_id", how).select(docs.columns)


def keep_trusted_style(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, by the trusted texts that ``labels`` marks."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _only(docs, quality.classify(docs, labels).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars`` follows the shorter text."""
    kept = line_dedup.drop_shared_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document that was delivered more than once, under the same ``doc_id``, is kept once."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    return _only(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _only(docs, decontamination.contaminated(docs, benchmark), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    folder = new_run_dir(spark, "pieces")
    packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")).write.parquet(folder)
    return packing.pack(spark.read.parquet(folder))


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
