"""Observed claims experience, independent of any model. All rates are ratios of sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from ratewright.functions.numeric import safe_divide, sum_columns
from ratewright.operators.model_points import BAND_COLUMNS
from ratewright.operators.ranking import descending_order, with_sort_position
from ratewright.operators.reshaping import LEVEL_KEYS, unpivot_rating_variables
from ratewright.settings import CATEGORICAL_VARIABLES, RATING_COLUMNS, SEGMENT_KEYS
from ratewright.sources.workspace import materialize

EXPERIENCE_TOTALS = (
    "policy_count",
    "total_exposure",
    "total_claims",
    "total_claim_amount",
)
ONE_WAY_VARIABLES = (*RATING_COLUMNS, "veh_brand", "region_code")


def aggregate_experience(model_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate policy count, exposure, claim count and claim amount by ``keys``."""
    return model_points.groupBy(*keys).agg(
        expr("count(*) AS policy_count"),
        expr("sum(exposure) AS total_exposure"),
        expr("sum(claim_nb) AS total_claims"),
        expr("sum(claim_amount) AS total_claim_amount"),
    )


def with_experience_rates(totals: DataFrame) -> DataFrame:
    """Add frequency, pure premium and severity to the output of ``aggregate_experience``."""
    return totals.withColumns(
        {
            "observed_frequency": safe_divide("total_claims", "total_exposure"),
            "observed_pure_premium": safe_divide(
                "total_claim_amount", "total_exposure"
            ),
            "average_severity": safe_divide("total_claim_amount", "total_claims"),
        }
    )


def compute_area_experience(model_points: DataFrame) -> DataFrame:
    """Compute experience by area, ranked by descending observed pure premium."""
    report = with_experience_rates(aggregate_experience(model_points, ["area"]))
    return with_sort_position(
        report, descending_order("observed_pure_premium", ["area"])
    )


def compute_segment_experience(
    model_points: DataFrame, keys: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute experience by segment, ranked by descending exposure."""
    report = with_experience_rates(aggregate_experience(model_points, keys))
    return with_sort_position(report, descending_order("total_exposure", keys))


def compute_experience_cube(model_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute experience for every subset of ``keys``; ``rolled_up`` is the grouping id bitmask.

    The input is pre-aggregated by all keys, so the cube expands groups rather than policy rows.
    """
    cube = aggregate_experience(model_points, keys).cube(*keys)
    subtotals = cube.agg(
        expr("int(grouping_id()) AS rolled_up"), *sum_columns(*EXPERIENCE_TOTALS)
    )
    return with_experience_rates(
        subtotals.select("rolled_up", *keys, *EXPERIENCE_TOTALS)
    )


def build_one_way_tables(
    model_points: DataFrame, variables: Sequence[str] = ONE_WAY_VARIABLES
) -> DataFrame:
    """Compute experience and relativity to the portfolio for each variable's levels in one pass."""
    unpivoted = unpivot_rating_variables(
        model_points.select(*variables, "exposure", "claim_nb", "claim_amount"),
        variables,
    )
    totals = unpivoted.groupBy(*LEVEL_KEYS).agg(
        expr("count(*) AS policies"),
        expr("sum(exposure) AS exposure"),
        expr("sum(claim_nb) AS claim_count"),
        expr("sum(claim_amount) AS claim_amount"),
    )
    levels = materialize(totals, "levels")
    # Each variable counts every policy once, so the ratio over all levels is the portfolio ratio.
    portfolio_pure_premium = levels.agg(
        safe_divide("sum(claim_amount)", "sum(exposure)")
    ).scalar()
    pure_premium = safe_divide("claim_amount", "exposure")
    return levels.withColumns(
        {
            "observed_frequency": safe_divide("claim_count", "exposure"),
            "observed_pure_premium": pure_premium,
            "observed_relativity": try_divide(pure_premium, portfolio_pure_premium),
        }
    )


def aggregate_tariff_cells(model_points: DataFrame) -> DataFrame:
    """Aggregate to one row per observed combination of the seven rating variables."""
    return model_points.groupBy(
        *(variable.name for variable in CATEGORICAL_VARIABLES), *BAND_COLUMNS
    ).agg(
        expr("count(*) AS policies"),
        expr("count_if(claim_nb > 0) AS claiming_policies"),
        expr("sum(exposure) AS exposure"),
        expr("sum(claim_nb) AS claim_count"),
        expr("sum(claim_amount) AS claim_amount"),
    )
