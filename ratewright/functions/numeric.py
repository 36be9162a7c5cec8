"""Null-aware arithmetic and weighted aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

from ratewright.functions.literals import literal

# Coefficients of 1/z, 1/z^3, 1/z^5 and so on in Stirling's series for log-gamma.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_SHIFT = 10


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return expr(f"nanvl({value}, NULL)")


def is_positive(value: str) -> Column:
    """Return whether ``value`` is a positive number, in a form that supports Parquet pushdown."""
    return expr(f"{value} IS NOT NULL AND {value} > 0 AND NOT isnan({value})")


def clip(value: str, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower = literal(float(low))
    upper = literal(float(high))
    return expr(
        f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper}"
        f" ELSE {value} END"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return expr(f"try_divide({numerator}, {denominator})")


def log_factorial(value: str) -> Column:
    """Compute ln Gamma(value + 1) for any real ``value`` >= 0, accurate to about 1e-14."""
    z = f"({value} + {_STIRLING_SHIFT + 1})"
    series = " + ".join(
        f"{literal(coefficient)} / pow({z}, {2 * order + 1})"
        for order, coefficient in enumerate(_STIRLING_SERIES)
    )
    shift_product = " * ".join(
        f"({value} + {step})" for step in range(1, _STIRLING_SHIFT + 1)
    )
    stirling = f"({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series}"
    return expr(f"IF({value} IN (0, 1), 0D, {stirling} - ln({shift_product}))")


def total(value: str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return expr(f"coalesce(sum({value}), 0)")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, defaulting to 0 and keeping the original column name."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean of ``value``, ignoring the weights of null values."""
    return safe_divide(
        f"sum(({value}) * ({weight}))", f"sum(IF(({value}) IS NULL, NULL, {weight}))"
    )


def weighted_mae(observed: str, predicted: str, weight: str) -> Column:
    """Compute the weighted mean absolute error."""
    return weighted_mean(f"abs({observed} - ({predicted}))", weight)


def weighted_rmse(observed: str, predicted: str, weight: str) -> Column:
    """Compute the weighted root mean squared error."""
    error = f"({observed} - ({predicted}))"
    return sqrt(weighted_mean(f"{error} * {error}", weight))
