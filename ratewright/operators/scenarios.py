"""Compute the portfolio's required premium under each scenario (a named set of pricing assumptions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
)

from ratewright.functions.literals import literal
from ratewright.functions.numeric import safe_divide, sum_columns, total, weighted_mean
from ratewright.functions.premiums import apply_loadings, apply_loss_trend
from ratewright.operators.model_points import is_ratable
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.settings import BASE_SCENARIO, SEGMENT_KEYS

# 1-based position of a scenario in its file. Reports pass it through when present in their input.
POSITION_COLUMN = "scenario_position"


def with_multipliers(scenarios: DataFrame) -> DataFrame:
    """Add each scenario's multiplier from pure to technical premium, or null if it is undefined."""
    return replace_nan_with_null(scenarios).withColumns(
        {
            "description": expr("coalesce(description, '')"),
            "multiplier": apply_loadings("1 + loss_trend"),
        }
    )


def get_base_multiplier(scenarios: DataFrame) -> float:
    """Return the base scenario's multiplier, used for every policy's technical premium.

    Raises ``ValueError`` if there is no base scenario with a valid multiplier.
    """
    base_row = (
        _get_valid_multipliers(scenarios)
        .filter(col("scenario") == BASE_SCENARIO)
        .first()
    )
    if base_row is None:
        raise ValueError(f"there is no scenario '{BASE_SCENARIO}' with usable loadings")
    return base_row.multiplier


def cross_join_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join ``df`` with the valid scenarios, adding ``scenario`` and ``multiplier``."""
    multipliers = map_from_entries(collect_list(struct("scenario", "multiplier")))
    with_map = df.withColumn(
        "_scenarios", _get_valid_multipliers(scenarios).agg(multipliers).scalar()
    )
    return with_map.select(
        *df.columns, explode("_scenarios").alias("scenario", "multiplier")
    )


def summarise_portfolio_by_scenario(
    scored: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compute the mean technical premium per scenario by scaling the portfolio's mean pure premium."""
    mean_pure_premium = scored.agg(
        weighted_mean("selected_pure_premium", "exposure")
    ).scalar()
    return (
        with_multipliers(scenarios)
        .withColumn("portfolio_selected_pure_premium", mean_pure_premium)
        .withColumn(
            "trended_premium", apply_loss_trend("portfolio_selected_pure_premium")
        )
        .select(
            *({POSITION_COLUMN} & set(scenarios.columns)),
            "scenario",
            "description",
            "expense_load",
            "target_loss_ratio",
            "profit_load",
            "loss_trend",
            "portfolio_selected_pure_premium",
            apply_loadings("trended_premium").alias("portfolio_technical_premium"),
        )
    )


def compute_premium_buildup(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute the portfolio's expected loss and the subtotal after each loading, per scenario."""
    expected_loss = scored.agg(total("exposure * selected_pure_premium")).scalar()
    return (
        with_multipliers(scenarios)
        .withColumn("expected_loss", expected_loss)
        .selectExpr(
            *({POSITION_COLUMN} & set(scenarios.columns)),
            "scenario",
            "description",
            "expected_loss",
            "IF(multiplier IS NULL, NULL, expected_loss * (1 + loss_trend)) AS after_trend",
            "after_trend * (1 + expense_load) AS after_expenses",
            "try_divide(after_expenses, target_loss_ratio) AS after_loss_ratio",
            "after_loss_ratio * (1 + profit_load) AS premium_total",
        )
    )


def summarise_segments_by_scenario(
    scored: DataFrame, scenarios: DataFrame, keys: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute the required premium and implied loss ratio per segment and valid scenario."""
    base_multiplier = literal(get_base_multiplier(scenarios))
    expected_loss = expr("sum(exposure * selected_pure_premium) AS expected_loss")
    ratable = scored.filter(is_ratable())
    segments = ratable.groupBy(*keys).agg(
        *sum_columns("exposure", "claim_amount"), expected_loss
    )
    return (
        cross_join_scenarios(segments, scenarios)
        .withColumn("premium_total", expr("expected_loss * multiplier"))
        .select(
            "scenario",
            *keys,
            "exposure",
            "premium_total",
            safe_divide("premium_total", "exposure").alias("technical_premium"),
            safe_divide("multiplier", base_multiplier).alias("ratio_to_base"),
            safe_divide("claim_amount", "premium_total").alias("loss_ratio"),
        )
    )


def _get_valid_multipliers(scenarios: DataFrame) -> DataFrame:
    return with_multipliers(scenarios).select("scenario", "multiplier").dropna()
