"""Band raw risk features into rating levels using the modelling or database rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, log1p

from ratewright.functions.literals import literal, literal_list
from ratewright.functions.numeric import clip
from ratewright.settings import Banding, RatingVariable

UNKNOWN_LEVEL = "Unknown"


def assign_band(banding: Banding) -> Column:
    """Return the level whose interval (lower edge, upper edge] contains the feature, or null.

    The first interval also includes its lower edge.
    """
    return expr(_interval_case_sql(banding, banding.levels))


def level_index_sql(variable: RatingVariable) -> str:
    """Build SQL for the zero-based index of a model point's level, or null if it has none.

    Band indices are computed from the raw feature. Comparing labels instead would make Spark's
    generated scoring code too large for the JVM to compile, and ten times slower.
    """
    if isinstance(variable, Banding):
        return _interval_case_sql(variable, range(len(variable.levels)))
    return f"array(NULL, {literal_list(range(len(variable.levels)))})[{_level_position_sql(variable)}]"


def has_level(variable: RatingVariable) -> str:
    """Build a SQL predicate for whether a model point has a level; supports Parquet pushdown."""
    if isinstance(variable, Banding):
        feature, edges = variable.feature, variable.edges
        return f"{feature} >= {edges[0]} AND {feature} <= {edges[-1]}"
    return f"{variable.name} IS NOT NULL"


def assign_database_band(banding: Banding) -> Column:
    """Return the level whose inclusive integer range contains the feature, or ``Unknown``.

    The top level has no upper bound. Fractional values between two ranges match neither.
    """
    feature = banding.feature
    inner_edges = banding.edges[1:-1]
    lower_bounds = (banding.database_floor, *(edge + 1 for edge in inner_edges))
    conditions = [
        (
            f"{feature} <= {high}"
            if low is None
            else f"{feature} >= {low} AND {feature} <= {high}"
        )
        for low, high in zip(lower_bounds, inner_edges)
    ]
    conditions.append(f"{feature} > {inner_edges[-1]}")
    branches = " ".join(
        f"WHEN {condition} THEN {literal(level)}"
        for condition, level in zip(conditions, banding.levels)
    )
    return expr(f"CASE {branches} ELSE {literal(UNKNOWN_LEVEL)} END")


def valid_level_or_null(variable: RatingVariable) -> Column:
    """Return the column value if it exactly matches one of the variable's levels, else null."""
    return expr(f"IF({_level_position_sql(variable)} > 0, {variable.name}, NULL)")


def log_density() -> Column:
    """Return ln(1 + density), treating negative density as 0."""
    return log1p(clip("density", low=0))


def database_log_density() -> Column:
    """Return log10(1 + density), or null for negative density."""
    return expr("IF(density >= 0, log10(1 + density), NULL)")


def _level_position_sql(variable: RatingVariable) -> str:
    """Build SQL for the one-based position of the column value in the levels, or 0 if absent."""
    return f"find_in_set({variable.name}, {literal(','.join(variable.levels))})"


def _interval_case_sql(banding: Banding, results: Sequence[str | int]) -> str:
    feature = banding.feature
    branches = " ".join(
        f"WHEN {feature} <= {edge} THEN {literal(result)}"
        for result, edge in zip(results, banding.edges[1:])
    )
    return f"CASE WHEN {feature} < {banding.edges[0]} THEN NULL {branches} END"
