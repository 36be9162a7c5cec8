"""Reports on the scored portfolio: summary, segment indications, rating factors and chart data.

Observed measures cover all rows of a group. Predictions are exposure-weighted means over its
ratable rows. Every report gives the same result for scored policies and for the output of
``preaggregate_scored``, so a job that writes many reports only needs to scan the portfolio once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from ratewright.functions.literals import literal
from ratewright.functions.numeric import safe_divide, sum_columns, total, weighted_mean
from ratewright.operators.ranking import (
    descending_order,
    with_sort_position_single_partition,
)
from ratewright.operators.reshaping import LEVEL_KEYS, unpivot_rating_variables
from ratewright.operators.scoring import PREDICTION_COLUMNS
from ratewright.settings import (
    AREA,
    DRIV_AGE,
    RATING_COLUMNS,
    SEGMENT_KEYS,
    RatingVariable,
)

SUMMARY_NOTE = (
    "The book holds no charged premiums. The technical premium comes from the models"
    " and the pricing assumptions."
)

TOP_SEGMENT_COUNT = 500

_OBSERVED_MEASURES = {
    "exposure": "sum(exposure)",
    "claim_count": "sum(claim_nb)",
    "observed_frequency": "sum(claim_nb) / sum(exposure)",
    "observed_pure_premium": "sum(claim_amount) / sum(exposure)",
}
PREDICTED_MEASURES = {
    "predicted_frequency": "pred_frequency",
    "predicted_severity": "pred_severity",
    "selected_pure_premium": "selected_pure_premium",
    "technical_premium": "technical_premium",
}
SEGMENT_MEASURES = ("policies", *_OBSERVED_MEASURES, *PREDICTED_MEASURES)
FACTOR_MEASURES = (
    "policies",
    "exposure",
    "observed_frequency",
    "observed_pure_premium",
    "selected_pure_premium",
)


def preaggregate_scored(
    scored: DataFrame, keys: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Pre-aggregate scored rows by ``keys``, recording each group's policy count in ``policies``.

    Ratable and unratable rows are grouped separately, so the summed exposure remains the correct
    weight for the averaged predictions.
    """
    input_columns = scored.columns
    additive_columns = [
        name
        for name in ("exposure", "claim_nb", "claim_amount")
        if name in input_columns
    ]
    means = [
        weighted_mean(name, "exposure").alias(name)
        for name in PREDICTION_COLUMNS
        if name in input_columns
    ]
    return (
        scored.groupBy(*keys, expr("selected_pure_premium IS NULL AS unrated"))
        .agg(
            _policy_count(scored).alias("policies"),
            *sum_columns(*additive_columns),
            *means,
        )
        .drop("unrated")
    )


def summarise_segments(
    scored: DataFrame, keys: Sequence[str], measures: Sequence[str] = SEGMENT_MEASURES
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``; null key values form their own groups."""

    def build_measure(name: str) -> Column:
        if name == "policies":
            return _policy_count(scored)
        if name == "rated_exposure":
            return total("IF(selected_pure_premium IS NULL, 0, exposure)")
        if name in PREDICTED_MEASURES:
            return weighted_mean(PREDICTED_MEASURES[name], "exposure")
        return expr(_OBSERVED_MEASURES[name])

    return scored.groupBy(*keys).agg(
        *(build_measure(name).alias(name) for name in measures)
    )


def get_largest_segments(
    scored: DataFrame, keys: Sequence[str], top_n: int = TOP_SEGMENT_COUNT
) -> DataFrame:
    """Return the ``top_n`` segments by exposure, ranked in ``sort_position``."""
    order = descending_order("exposure", keys)
    return with_sort_position_single_partition(
        summarise_segments(scored, keys).orderBy(*order).limit(top_n), order
    )


def compute_segment_indications(scored: DataFrame) -> DataFrame:
    """Summarise by age band, area and power band (at most 336 rows), largest exposure first."""
    segments = summarise_segments(scored, SEGMENT_KEYS)
    return with_sort_position_single_partition(
        segments, descending_order("exposure", SEGMENT_KEYS)
    )


def compute_one_way_relativities(
    scored: DataFrame, measures: Sequence[str] = FACTOR_MEASURES
) -> DataFrame:
    """Compute rating factors: each level's mean selected pure premium over the portfolio mean."""
    levels = summarise_segments(
        unpivot_rating_variables(preaggregate_scored(scored), RATING_COLUMNS),
        LEVEL_KEYS,
        [*measures, "rated_exposure"],
    )
    variable_window = Window.partitionBy("rating_variable")
    portfolio_loss = F.sum(expr("rated_exposure * selected_pure_premium")).over(
        variable_window
    )
    portfolio_pure_premium = try_divide(
        portfolio_loss, F.sum("rated_exposure").over(variable_window)
    )
    relativity = try_divide("selected_pure_premium", portfolio_pure_premium)
    return levels.withColumn("relativity", relativity).drop("rated_exposure")


def summarise_portfolio(scored: DataFrame) -> DataFrame:
    """Return a single row of portfolio-level metrics."""
    pure_premium = weighted_mean("selected_pure_premium", "exposure")
    return scored.agg(
        _policy_count(scored).alias("rows_modelled"),
        total("exposure").alias("total_exposure"),
        total("claim_nb").alias("total_claims_recorded"),
        total("claim_amount").alias("total_claim_amount"),
        safe_divide("sum(claim_nb)", "sum(exposure)").alias(
            "portfolio_observed_frequency"
        ),
        safe_divide("sum(claim_amount)", "sum(exposure)").alias(
            "portfolio_observed_pure_premium"
        ),
        pure_premium.alias("portfolio_selected_pure_premium"),
        weighted_mean("technical_premium", "exposure").alias(
            "portfolio_technical_premium"
        ),
        lit(SUMMARY_NOTE).alias("note"),
    )


def build_area_chart(scored: DataFrame) -> DataFrame:
    """Return the mean selected pure premium by area, ordered from rural to urban."""
    return _build_chart(scored, AREA, ["exposure", "selected_pure_premium"])


def build_age_chart(scored: DataFrame) -> DataFrame:
    """Return observed and predicted claim frequency by age band, from youngest to oldest."""
    return _build_chart(
        scored, DRIV_AGE, ["exposure", "observed_frequency", "predicted_frequency"]
    )


def _build_chart(
    scored: DataFrame, variable: RatingVariable, measures: Sequence[str]
) -> DataFrame:
    levels = summarise_segments(scored, [variable.name], measures)
    level_order = expr(f"array_position({literal(variable.levels)}, {variable.name})")
    return with_sort_position_single_partition(levels, [level_order.asc_nulls_last()])


def _policy_count(scored: DataFrame) -> Column:
    return total("policies") if "policies" in scored.columns else count("*")
