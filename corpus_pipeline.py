"""From raw web documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is what the stage before it
kept, and returns a DataFrame. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm import byte_bpe, decontamination, line_runs, near_duplicates, quality
from prodlytics.llm.components import stored
from prodlytics.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    scored = quality.score_quality(docs, quality.trained_model(docs, labels), name="verdict")
    verdict = scored.columns[-1]
    return scored.where(F.col(verdict)["score"] >= quality.THRESHOLD).select(*docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete line runs of 50 words or more that an earlier document holds.

    Documents that have no other text go; those without text from the start stay.
    """
    left = line_runs.delete_repeated_runs(docs)
    deleted = left.columns[-1]
    left = left.where((F.size(deleted) == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Near copies have at least 80% of their shingles in common.
    """
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in benchmark items."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    found = decontamination.find_benchmark_passages(docs, items)
    clean = ~decontamination.contamination(found, found.columns[-1])["contaminated"]
    return found.where(clean).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, base_dir: str,
                tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / byte_bpe.RANK_FILE
    docs = docs.select("doc_id", "lang", "source", "text")
    words = byte_bpe.vocabulary(docs, byte_bpe.read_ranks(str(path)))
    tokens = byte_bpe.encode_documents(docs, words).select(*docs.columns, "tokens.*")
    return byte_bpe.decode_documents(tokens, words).select(
        "doc_id", "lang", "source", "n_tokens", "ids",
        (F.col("decoded.bytes") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level encoding", encode_text),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
