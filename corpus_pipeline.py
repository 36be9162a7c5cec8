"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor recomputes at most part of one stage.

Stages pass extra columns through and return empty output for empty input. Null or empty text is
never flagged as toxic, duplicate or contaminated, and has size 0 in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.decontamination import remove_contaminated
from ratewright.llm.mixing import mix_sources, assign_cyclic_weights
from ratewright.llm.near_duplicates import remove_near_duplicates
from ratewright.llm.personal_data import redact_personal_data
from ratewright.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from ratewright.llm.toxicity import learn_lexicon, remove_toxic
from ratewright.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    training_tables = read_corpus_table(spark, sf_dir), read_corpus_table(
        spark, sf_dir, "labels"
    )
    return remove_toxic(docs, learn_lexicon(*training_tables))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle similarity)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders without dropping any documents."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; ``epoch`` indexes a document's copies."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
