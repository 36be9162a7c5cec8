"""Cap each customer's rate change while preserving the total technical premium."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratewright.functions.literals import literal
from ratewright.functions.numeric import sum_columns
from ratewright.operators.quotes import comparable_quotes
from ratewright.sources.workspace import materialize

MAX_RATE_CHANGE = 0.15

_RELATIVE_TOLERANCE = 1e-12
_GRID_POINTS = 17
_ZOOM_LEVELS = 8


def rebalance_capped_rates(
    priced: DataFrame, max_change: float = MAX_RATE_CHANGE
) -> DataFrame:
    """Scale technical premiums by a common factor, clipping each offer to its rate change bounds.

    The factor is chosen so that the offers sum to the total technical premium. If the bounds make
    that infeasible, every quote is set to the bound that brings the total closest.
    """
    columns = ("quote_id", "current_premium", "technical_premium")
    quotes = materialize(
        comparable_quotes(priced).select(*columns), "quotes"
    ).withColumns(
        {
            "lowest": col("current_premium") * (1 - max_change),
            "highest": col("current_premium") * (1 + max_change),
        }
    )
    offer_sql = _build_offer_expr(literal(_solve_balancing_factor(quotes)))
    return quotes.selectExpr(*columns, f"{offer_sql} AS offered_premium")


def _build_offer_expr(factor: str) -> str:
    return f"least(greatest({factor} * technical_premium, lowest), highest)"


def _solve_balancing_factor(quotes: DataFrame) -> float:
    """Find the factor at which the total offered premium equals the total technical premium.

    The offered total is non-decreasing in the factor. Each pass evaluates many candidates at once:
    a grid, which always narrows the bracket, and points clustered around the linear interpolation
    estimate, which usually give convergence within four passes.
    """
    target, low_total, high_total, low, high = quotes.agg(
        *sum_columns("technical_premium", "lowest", "highest"),
        expr("min(lowest / technical_premium)"),
        expr("max(highest / technical_premium)"),
    ).first()
    if target <= low_total:
        return 0.0
    if target >= high_total:
        return np.inf

    while high - low > _RELATIVE_TOLERANCE * low:
        estimate = low + (high - low) * (target - low_total) / (high_total - low_total)
        step_scales = 8.0 ** -np.arange(1, _ZOOM_LEVELS + 1)
        candidates = {
            estimate,
            *np.geomspace(low, high, _GRID_POINTS)[1:-1],
            *(estimate - (estimate - low) * step_scales),
            *(estimate + (high - estimate) * step_scales),
        }
        exploded = quotes.withColumn(
            "factor", expr(f"explode({literal(sorted(candidates))})")
        )
        totals = (
            exploded.groupBy("factor")
            .agg(expr(f"sum({_build_offer_expr('factor')})"))
            .collect()
        )
        for factor, offered_total in totals:
            if abs(offered_total - target) <= _RELATIVE_TOLERANCE * target:
                return factor
            if offered_total < target and factor > low:
                low, low_total = factor, offered_total
            elif offered_total > target and factor < high:
                high, high_total = factor, offered_total
    return low
