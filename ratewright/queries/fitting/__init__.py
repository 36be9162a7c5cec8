"""Queries that fit the pricing models and validate them and their assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.hashing import is_train
from ratewright.models.band_edges import search_band_edges
from ratewright.models.bootstrap import bootstrap_factor_intervals
from ratewright.models.challenger import compare_with_tariff, train_challenger
from ratewright.models.glm import Glm
from ratewright.models.influence import compute_row_influence
from ratewright.models.regional import fit_by_region
from ratewright.models.tariff_models import (
    FREQUENCY,
    PURE_PREMIUM,
    SEVERITY,
    TARIFF_MODELS,
    fit_on_training_rows,
    build_model_set,
)
from ratewright.models.tweedie import profile_powers
from ratewright.operators.model_points import sort_partitions_by_risk
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.operators.scoring import PREDICTION_COLUMNS, score
from ratewright.plans.rate_review import run_rate_review
from ratewright.queries.book import Book, open_result_store
from ratewright.sources.model_store import (
    MODELS_TABLE,
    load_models,
    models_to_dataframe,
    save_models,
)
from ratewright.sources.sizing import sized_for
from ratewright.sources.store import VersionedStore

REFIT_VERSION = "refit"


def tweedie_power_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pure premium model's likelihood over variance powers from 1.3 to 1.7."""
    return profile_powers(Book(spark, data_dir).model_points())


def regional_frequency_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of bonus-malus and density on claim frequency in each region."""
    return fit_by_region(Book(spark, data_dir).risks())


def frequency_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout predictions from the tariff model and a challenger model.

    The challenger adds make, region and interactions.
    """
    return compare_with_tariff(Book(spark, data_dir).risks())


def challenger_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the challenger's per-cell corrections to the tariff frequency model."""
    return train_challenger(Book(spark, data_dir).risks().filter(is_train())).findings(
        spark
    )


def band_edge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn band edges from claims experience, and report their gain on the holdout set."""
    book = Book(spark, data_dir)
    return search_band_edges(book.model_points(), book.risks())


def rating_factor_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the models and compute bootstrap intervals for their rating factors."""
    return bootstrap_factor_intervals(Book(spark, data_dir).reusable_points())


def rate_review_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the book, refit, and split premium movement by level into mix and refit effects."""
    book = Book(spark, data_dir)
    inputs = (
        book[name]
        for name in ("policies", "claims", "policy_amendments", "late_claims")
    )
    return run_rate_review(open_result_store(spark, out).root, *inputs)
