"""Ready-to-run jobs over a folder of ``<table>.parquet`` text tables.

Each takes a ``SparkSession`` and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm import (
    decontamination,
    fill_middle,
    licences,
    line_dedup,
    packing,
    quality,
    repetition,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
    vector_codes,
)
from pricecraft.llm.tokens import tokenizer_path
from pricecraft.plans.workspace import new_run_dir
from pricecraft.sources.tables import table_path

# One in this many documents is held out of training the toxicity classifier.
FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition statistics and verdict."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of held-out documents are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score(documents, toxicity.fit(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once lines that many documents share are gone."""
    kept = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    folder = new_run_dir(spark, "pieces")
    documents = _table(spark, data_dir, "documents")
    packing.token_pieces(documents, tokenizer_path("word_bpe_49k.json")).write.parquet(folder)
    return packing.pack(spark.read.parquet(folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under the model of trusted text, and the verdict."""
    return quality.classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each lies."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_documents(spark, folder)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once repeated strings of 200 bytes are gone."""
    kept = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, one row for each pair."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as 16 codes, with the error that this leaves."""
    integers = vector_codes.integer_vectors(_table(spark, data_dir, "embeddings"))
    codebooks = vector_codes.fit(integers)
    folder = new_run_dir(spark, "codes")
    vector_codes.encode(integers, codebooks).write.parquet(folder)
    return vector_codes.add_label_errors(spark.read.parquet(folder)).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle, with digests of the result and of the text rebuilt from it."""
    moved = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text(), 256).alias("restored_sha256"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names them."""
    found = licences.scan_licences(_table(spark, data_dir, "documents"))
    joined = {name: F.concat_ws(",", name) for name in ("base_labels", "labels")}
    return found.withColumns(joined).drop("spans")
