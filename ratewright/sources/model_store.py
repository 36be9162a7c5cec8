"""The model store: a table of coefficients keyed by model version, model name and term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.functions.literals import literal_list
from ratewright.models.design import TARIFF_DESIGN
from ratewright.models.tariff_models import MODEL_NAMES, ModelSet
from ratewright.sources.schemas import STORED_MODEL_SCHEMA
from ratewright.sources.store import VersionedStore
from ratewright.sources.tables import create_small_dataframe

CURRENT_VERSION = "current"
PROPOSED_VERSION = "proposed"

MODELS_TABLE = "stored_models"


def load_models(models_df: DataFrame, version: str = CURRENT_VERSION) -> ModelSet:
    """Load the three models for ``version`` from the model store."""
    return collect_models(models_df.filter(col("model_version") == version))


def collect_models(coefficients_df: DataFrame) -> ModelSet:
    """Build models from ``model_name``, ``term`` and ``coefficient`` rows, treating NaN as missing.

    Only known terms of the three models are collected to the driver, regardless of table size.
    """
    known_terms_df = (
        coefficients_df.filter(f"model_name IN ({literal_list(MODEL_NAMES)})")
        .filter(
            f"term IN ({literal_list(TARIFF_DESIGN.terms)}) AND NOT isnan(coefficient)"
        )
        .select("model_name", "term", "coefficient")
    )
    models: dict[str, dict[str, float]] = {name: {} for name in MODEL_NAMES}
    for name, term, coefficient in known_terms_df.take(
        len(MODEL_NAMES) * len(TARIFF_DESIGN.terms) + 1
    ):
        if term in models[name]:
            raise ValueError(
                f"the {name} model has more than one coefficient for {term}"
            )
        models[name][term] = coefficient
    return models


def models_to_dataframe(
    spark: SparkSession, version: str, models: ModelSet
) -> DataFrame:
    """Convert ``models`` to a DataFrame with the model store schema."""
    rows = [
        (version, name, term, coefficient)
        for name, coefficients in models.items()
        for term, coefficient in coefficients.items()
    ]
    return create_small_dataframe(spark, rows, STORED_MODEL_SCHEMA)


def save_models(store: VersionedStore, version: str, models: ModelSet) -> None:
    """Atomically save ``models`` as ``version``, replacing any existing version with that name."""
    models_df = models_to_dataframe(store.spark, version, models)
    with store.commit() as txn:
        if MODELS_TABLE in txn:
            models_df = (
                txn.read(MODELS_TABLE)
                .filter(col("model_version") != version)
                .union(models_df)
            )
        txn.replace(MODELS_TABLE, models_df.coalesce(1))
