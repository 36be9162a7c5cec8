"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ratewright.functions.literals import literal
from ratewright.functions.numeric import nan_to_null

LEVEL_KEYS = ("rating_variable", "rating_level")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since both represent a missing value."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_rating_variables(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot ``variables`` into ``rating_variable`` and ``rating_level``, one row per variable."""
    pairs = ", ".join(f"{literal(name)}, {name}" for name in variables)
    other_cols = [name for name in df.columns if name not in variables]
    return df.selectExpr(
        f"stack({len(variables)}, {pairs}) AS ({', '.join(LEVEL_KEYS)})", *other_cols
    )
