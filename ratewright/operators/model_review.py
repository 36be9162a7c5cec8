"""Identify where current models, proposed models or the calculator misprice the portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.bands import has_level, level_index_sql
from ratewright.functions.literals import literal
from ratewright.functions.numeric import safe_divide, sum_columns, weighted_mean
from ratewright.models.tariff_models import ModelSet
from ratewright.operators.indications import compute_one_way_relativities
from ratewright.operators.model_points import is_ratable
from ratewright.operators.scoring import score
from ratewright.settings import ADEQUACY_TOLERANCE, DENSITY, RATING_VARIABLES

CHANGE_STEPS_PER_UNIT = 20

# Floating-point tolerance (half a unit in the ninth decimal), so a change of exactly 5% is in step 1.
_STEP_TOLERANCE = 5e-10


def compare_actual_to_expected(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare actual and expected claim counts and losses per group, using ratable rows only."""
    return (
        scored.filter(is_ratable())
        .groupBy(*keys)
        .agg(
            expr("count(*) AS policies"),
            expr("sum(exposure) AS exposure"),
            expr("sum(claim_nb) AS actual_claims"),
            expr("sum(exposure * pred_frequency) AS expected_claims"),
            expr("sum(claim_amount) AS actual_loss"),
            expr("sum(exposure * selected_pure_premium) AS expected_loss"),
        )
        .withColumns(
            {
                "claim_ratio": safe_divide("actual_claims", "expected_claims"),
                "cost_ratio": safe_divide("actual_loss", "expected_loss"),
            }
        )
    )


def compute_change_impact(
    points: DataFrame, current: ModelSet, proposed: ModelSet
) -> DataFrame:
    """Aggregate the portfolio into 5% bins of the change from current to proposed pure premium."""
    scored_current = score(points.filter(is_ratable()), current)
    scored_both = score(
        scored_current.withColumnRenamed("selected_pure_premium", "current"), proposed
    )
    change_sql = "try_divide(selected_pure_premium, current) - 1"
    step_sql = (
        f"floor({CHANGE_STEPS_PER_UNIT} * ({change_sql}) + {literal(_STEP_TOLERANCE)})"
    )
    return scored_both.groupBy(expr(f"{step_sql} AS change_step")).agg(
        expr("count(*) AS policies"),
        *sum_columns("exposure"),
        weighted_mean("current", "exposure").alias("current_pure_premium"),
        weighted_mean("selected_pure_premium", "exposure").alias(
            "proposed_pure_premium"
        ),
        safe_divide("sum(claim_amount)", "sum(exposure)").alias(
            "observed_pure_premium"
        ),
    )


def compare_calculator_to_models(
    scored: DataFrame, keys: Sequence[str], tolerance: float = ADEQUACY_TOLERANCE
) -> DataFrame:
    """Compare the premium from multiplying one-way relativities with the modelled premium.

    The two differ where rating variables are correlated, because one-way relativities then count
    the same effect more than once.
    """
    # Safe to collect: at most one row per declared level of the seven variables.
    levels = (
        compute_one_way_relativities(scored, ["selected_pure_premium"])
        .dropna()
        .collect()
    )
    relativities = {
        (row.rating_variable, row.rating_level): row.relativity for row in levels
    }
    base_premium = (
        levels[0].selected_pure_premium / levels[0].relativity if levels else 0.0
    )
    factors = [
        f"{literal(relativities.get((v.name, level), 0.0) for level in v.levels)}[{level_index_sql(v)}]"
        for v in RATING_VARIABLES
    ]
    upper = literal(1 + tolerance)
    lower = literal(1 - tolerance)
    return (
        scored.filter(is_ratable())
        .filter(has_level(DENSITY))
        .withColumnRenamed("selected_pure_premium", "modelled")
        .withColumn("calculated", expr(" * ".join([literal(base_premium), *factors])))
        .groupBy(*keys)
        .agg(
            expr("count(*) AS policies"),
            *sum_columns("exposure"),
            weighted_mean("modelled", "exposure").alias("model_pure_premium"),
            weighted_mean("calculated", "exposure").alias("calculator_pure_premium"),
            safe_divide("sum(calculated * exposure)", "sum(modelled * exposure)").alias(
                "gap_ratio"
            ),
            expr(f"count_if(calculated > {upper} * modelled) AS overpriced_policies"),
            expr(f"count_if(calculated < {lower} * modelled) AS underpriced_policies"),
        )
    )
