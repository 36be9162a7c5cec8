"""Approximate distinct counts for the portfolio using mergeable HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ratewright.functions.bands import level_index_sql
from ratewright.functions.numeric import total
from ratewright.operators.reshaping import union_by_name
from ratewright.settings import RATING_VARIABLES

# 2^14 registers give a standard error of 0.8% from a sketch of at most 16 kB.
_REGISTER_BITS = 14


def estimate_distinct_risks(points: DataFrame, key: str = "region_code") -> DataFrame:
    """Estimate distinct policies and tariff cells per ``key`` value and for the whole portfolio.

    The input is scanned once; the portfolio row is computed by merging the per-group sketches.
    """
    # xxhash64 skips nulls, so coalesce them to stop different level combinations from colliding.
    levels = ", ".join(
        f"coalesce({level_index_sql(variable)}, -1)" for variable in RATING_VARIABLES
    )
    sketches = points.groupBy(key).agg(
        expr("count(*) AS policy_rows"),
        expr(f"hll_sketch_agg(policy_id, {_REGISTER_BITS}) AS policies"),
        expr(f"hll_sketch_agg(xxhash64({levels}), {_REGISTER_BITS}) AS cells"),
    )
    aggregates = [
        total("policy_rows").alias("policy_rows"),
        _estimate_cardinality("policies").alias("distinct_policies"),
        _estimate_cardinality("cells").alias("distinct_cells"),
    ]
    return union_by_name(
        sketches.groupBy(lit(False).alias("whole_book"), key).agg(*aggregates),
        sketches.agg(lit(True).alias("whole_book"), *aggregates),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the cardinality of the union of the sketches in ``sketch_col``.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    merged = f"hll_union_agg({sketch_col})"
    return expr(f"hll_sketch_estimate(hll_union({merged}, {merged}))")
