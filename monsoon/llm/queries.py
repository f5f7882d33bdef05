"""Jobs over the landed tables of a text corpus, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import (
    bpe,
    exact_copies,
    language,
    licenses,
    near_vectors,
    packing,
    pii,
    quality_model,
    quality_rules,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ranks_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in every document."""
    return pii.find_personal_data(documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores from labels of three quarters of the documents; the others are held out."""
    docs, held_out = documents(spark, data_dir), _fold(4) == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, related documents together."""
    return packing.pack_documents(documents(spark, data_dir), ranks_path())


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules for every document."""
    return quality_rules.judge_texts(documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(documents(spark, data_dir), ranks_path())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.label_copies(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; the others are held out."""
    docs, held_out = documents(spark, data_dir), _fold(5) == 0
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
