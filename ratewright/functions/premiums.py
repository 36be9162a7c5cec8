"""Derive technical premiums from pure premiums and recommend rate actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratewright.functions.literals import literal
from ratewright.settings import ADEQUACY_TOLERANCE

# The calculator's four recommendations.
NOT_SUPPLIED = "No current premium supplied"
INCREASE = "Consider increase"
DECREASE = "Consider decrease"
ADEQUATE = "Near adequate"

# Half a unit in the 12th decimal place. In floating point, 105 / 100 - 1 is just above 5%.
_ROUNDING_TOLERANCE = 5e-13


def apply_loss_trend(pure_premium: str) -> Column:
    """Apply the row's ``loss_trend`` to the pure premium."""
    return expr(f"({pure_premium}) * (1 + loss_trend)")


def apply_loadings(trended_premium: str) -> Column:
    """Return the loaded technical premium, or null unless ``target_loss_ratio`` is positive."""
    premium = f"({trended_premium}) * (1 + expense_load) / target_loss_ratio * (1 + profit_load)"
    return expr(f"IF(target_loss_ratio > 0, {premium}, NULL)")


def rate_change(technical_premium: str) -> Column:
    """Return the relative change from current to technical premium; null unless current is > 0."""
    return expr(
        f"IF(current_premium > 0, ({technical_premium}) / current_premium - 1, NULL)"
    )


def recommend_rate_action(change: str, tolerance: float = ADEQUACY_TOLERANCE) -> Column:
    """Recommend a rate action for ``current_premium``; null if the rate change is unknown."""
    threshold = literal(tolerance + _ROUNDING_TOLERANCE)
    return expr(f"""CASE WHEN current_premium <= 0 THEN {literal(NOT_SUPPLIED)}
                 WHEN {change} >= {threshold} THEN {literal(INCREASE)}
                 WHEN {change} <= -{threshold} THEN {literal(DECREASE)}
                 WHEN {change} IS NOT NULL THEN {literal(ADEQUATE)} END""")
