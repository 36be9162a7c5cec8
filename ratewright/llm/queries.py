"""Predefined reports over a directory of corpus tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from ratewright.llm.decontamination import find_contamination
from ratewright.llm.language_model import (
    count_words,
    score_ppm,
    score_unigrams,
    train_ppm,
)
from ratewright.llm.mixing import allocate_budget, assign_cyclic_weights
from ratewright.llm.near_duplicates import group_near_duplicates
from ratewright.llm.personal_data import BASE_KINDS, find_personal_data
from ratewright.llm.secret_scan import SECRET_PATTERNS, find_secrets
from ratewright.llm.shingles import SimilarityConfig
from ratewright.llm.spans import audit_columns
from ratewright.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from ratewright.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILENAME = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts by kind, a digest, and all spans."""
    detections = find_personal_data(read_corpus_table(spark, data_dir))
    top_score = array_max("spans.score").alias("top_score")
    return detections.select(
        "doc_id", *audit_columns(detections.spans, BASE_KINDS), top_score
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log10 probability of each document's words under the PPM and unigram models.

    Both models are trained with one seventh of the documents held out to measure generalisation.
    """
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    train_docs = documents.filter(~is_held_out)
    baseline = score_unigrams(documents, count_words(train_docs))
    scores = score_ppm(documents, train_ppm(train_docs, words_only=True))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 80% Jaccard similarity of 4-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with a corpus-sized budget."""
    documents = read_corpus_table(spark, data_dir)
    allocation = allocate_budget(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document's token count and how many code points fit within the token limit.

    If ``tokenizer_file`` is omitted, the tokenizer is read from the local directory given by the
    TOKENIZER_DIR environment variable.
    """
    path = (
        tokenizer_file
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILENAME).absolute()}"
    )
    return count_prefix_tokens(read_corpus_table(spark, data_dir), path).select(
        "doc_id",
        "n_bytes",
        tokens_in_prefix().alias("n_tokens"),
        (tokens_in_prefix() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score using a lexicon trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = score_toxicity(documents, learn_lexicon(documents, train_labels))
    predicted = (scores.score >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts by known pattern, a digest, and all spans."""
    detections = find_secrets(read_corpus_table(spark, data_dir))
    return detections.select(
        "doc_id", *audit_columns(detections.spans, list(SECRET_PATTERNS))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item IDs."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(
        sort_array(contamination.item_ids.cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
