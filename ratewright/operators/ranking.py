"""Compute exact ranks at scale, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from ratewright.functions.literals import literal
from ratewright.operators.joins import join_groups_null_safe
from ratewright.sources.workspace import materialize

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 100_000

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above them.
_PARTITION_ID_SHIFT = 33

SortOrder = Sequence[Column | str]


def add_row_number(
    df: DataFrame, order: SortOrder, name: str, total: str | None = None
) -> DataFrame:
    """Add a 1-based global row number column ``name``, sorted by ``order``.

    The rows are range-partitioned, sorted and materialized; a row's number is its position in its
    partition plus the sizes of the preceding partitions. ``total`` optionally names a column for
    the total row count.

    Ties are broken by source partition id. This spreads a heavily skewed sort key over many
    partitions and, unlike a random salt, is deterministic across task retries.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
        .withColumn(name, monotonically_increasing_id())
    )
    materialized = materialize(sorted_df, "sorted")
    partition_id = f"int(shiftright({name}, {_PARTITION_ID_SHIFT}))"
    partition_sizes = dict(materialized.groupBy(expr(partition_id)).count().collect())
    partitions = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(index, 0) for index in partitions), initial=0)
    )
    columns = {
        name: expr(
            f"{literal(offsets)}[{partition_id}] + {name} % {1 << _PARTITION_ID_SHIFT} + 1"
        )
    }
    if total:
        columns[total] = expr(f"bigint({offsets[-1]})")
    return materialized.withColumns(columns)


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str, max_group_size: int
) -> DataFrame:
    """Add a 1-based row number column ``name`` within each group, sorted by ``order``.

    Uses a window function if the caller-supplied ``max_group_size`` fits in one task, and a
    distributed sort otherwise.
    """
    if max_group_size <= ROWS_PER_TASK:
        return df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    numbered = add_row_number(df, [*keys, *order], name)
    offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    ranked = join_groups_null_safe(numbered, offsets, keys).withColumn(
        name, expr(f"{name} - _start + 1")
    )
    return ranked.drop("_start")


def rank_to_decile(rank: str, count: str) -> Column:
    """Convert a rank among ``count`` rows to a decile: 10 (rank - 1) / (count - 1), rounded up.

    This is quantile binning of the ranks. It differs from ``ntile``, which assigns the remainder
    rows to the first bins.
    """
    rounded_up = f"(10 * ({rank} - 1) + {count} - 2) div greatest({count} - 1, 1)"
    return expr(f"int(greatest({rounded_up}, 1))")


def ascending(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last; strings sort by code point."""
    return [asc_nulls_last(column) for column in columns]


def descending_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Order by ``measure`` descending, then ``keys``; rounding stops float error from breaking ties."""
    return [F.round(measure, 6).desc(), *ascending(*keys)]


def with_sort_position(report: DataFrame, order: SortOrder) -> DataFrame:
    """Add a ``sort_position`` row number using a distributed sort, for reports of any size."""
    numbered = add_row_number(report, order, "sort_position")
    return numbered.withColumn("sort_position", expr("int(sort_position)"))


def with_sort_position_single_partition(
    report: DataFrame, order: SortOrder
) -> DataFrame:
    """Add ``sort_position`` in a single partition, for reports bounded by the tariff or a row limit."""
    return report.withColumn("sort_position", row_number().over(Window.orderBy(*order)))
