"""Periodic rate review: update the book, refit, and decompose premium movement by rating level.

Scoring the closing book with the opening models gives an *interim* premium. The change from opening
to interim is the business mix effect, and the change from interim to closing is the refit effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratewright.functions.numeric import safe_divide, sum_columns
from ratewright.models.inference import convergence_report
from ratewright.models.tariff_models import (
    ModelSet,
    fit_on_training_rows,
    build_model_set,
)
from ratewright.operators.model_points import is_ratable
from ratewright.operators.reshaping import (
    LEVEL_KEYS,
    unpivot_rating_variables,
    union_by_name,
)
from ratewright.operators.scoring import score
from ratewright.plans.incremental import ModelPointTable
from ratewright.settings import RATING_COLUMNS
from ratewright.sources.model_store import MODELS_TABLE, models_to_dataframe
from ratewright.sources.store import VersionedStore
from ratewright.sources.workspace import materialize

_TOTAL_COLUMNS = (
    "opening_exposure",
    "closing_exposure",
    "opening_loss",
    "interim_loss",
    "closing_loss",
)


def run_rate_review(
    root: str,
    policies: DataFrame,
    claims: DataFrame,
    amendments: DataFrame,
    late_claims: DataFrame,
) -> DataFrame:
    """Apply the change feeds to the extracts, refit, and return the premium movement report.

    A single commit to the ``<root>/review`` store overwrites ``movement``, ``convergence`` and the
    ``opening`` and ``closing`` model versions.
    """
    spark = policies.sparkSession
    table = ModelPointTable(VersionedStore(spark, f"{root}/review_book"))
    table.open(policies, claims)
    books = {"opening": table.read()}
    table.refresh(amendments, late_claims)
    books["closing"] = table.read()

    fits = {version: fit_on_training_rows(points) for version, points in books.items()}
    models = {
        version: build_model_set(version_fits) for version, version_fits in fits.items()
    }
    convergence = [
        convergence_report(spark, version_fits).withColumn(
            "model_version", lit(version)
        )
        for version, version_fits in fits.items()
    ]
    with VersionedStore(spark, f"{root}/review").commit() as draft:
        draft.replace(
            MODELS_TABLE,
            union_by_name(
                *(models_to_dataframe(spark, *item) for item in models.items())
            ),
        )
        draft.replace("convergence", union_by_name(*convergence))
        return draft.replace(
            "movement", decompose_premium_movement(*books.values(), *models.values())
        )


def decompose_premium_movement(
    opening: DataFrame,
    closing: DataFrame,
    opening_models: ModelSet,
    closing_models: ModelSet,
) -> DataFrame:
    """Compute the mean opening, interim and closing pure premiums, and the mix and refit ratios.

    Returns one row per rating level, plus a ``book`` row for the whole portfolio.
    """

    def aggregate_cells(
        points: DataFrame, exposure_column: str, **models_by_column: ModelSet
    ) -> DataFrame:
        df = points.filter(is_ratable()).withColumn(exposure_column, col("exposure"))
        for loss_column, models in models_by_column.items():
            df = score(df, models).withColumn(
                loss_column, expr("exposure * selected_pure_premium")
            )
        return df.groupBy(*RATING_COLUMNS).agg(
            *sum_columns(exposure_column, *models_by_column)
        )

    opening_cells = aggregate_cells(
        opening, "opening_exposure", opening_loss=opening_models
    )
    closing_cells = aggregate_cells(
        closing,
        "closing_exposure",
        interim_loss=opening_models,
        closing_loss=closing_models,
    )
    cells = materialize(union_by_name(opening_cells, closing_cells), "cells")
    level_totals = (
        unpivot_rating_variables(cells, RATING_COLUMNS)
        .groupBy(*LEVEL_KEYS)
        .agg(*sum_columns(*_TOTAL_COLUMNS))
    )
    book_totals = cells.agg(
        lit("book").alias("rating_variable"), *sum_columns(*_TOTAL_COLUMNS)
    )
    return union_by_name(level_totals, book_totals).select(
        *LEVEL_KEYS,
        "opening_exposure",
        "closing_exposure",
        safe_divide("opening_loss", "opening_exposure").alias("opening_pure_premium"),
        safe_divide("interim_loss", "closing_exposure").alias("interim_pure_premium"),
        safe_divide("closing_loss", "closing_exposure").alias("closing_pure_premium"),
        safe_divide("interim_pure_premium", "opening_pure_premium").alias("mix_ratio"),
        safe_divide("closing_pure_premium", "interim_pure_premium").alias(
            "refit_ratio"
        ),
    )
