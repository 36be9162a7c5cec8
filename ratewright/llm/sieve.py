"""Join wide rows, such as full texts, to a small set of keys without shuffling every row.

A Bloom filter of the join keys is broadcast; its size is capped at 2^20 64-bit words regardless of
the key count. Only rows that pass the filter take part in the exact join. Beyond roughly ten
million keys the false positive rate grows, which increases shuffle volume but does not affect the
result. Joins are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ratewright.operators.joins import join_groups_null_safe

FILTER_WORDS = 1 << 20


def bloom_inner_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` with ``lookup_df``. The join keys must have the same types in both."""
    return join_groups_null_safe(
        _apply_bloom_filter(df, lookup_df, keys, passing=True), lookup_df, keys
    )


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``lookup_df``."""
    # Use a left join because the optimizer would push an anti-join below the Bloom filter.
    flagged_keys = lookup_df.selectExpr(*keys, "true AS _listed")
    joined = join_groups_null_safe(
        _apply_bloom_filter(df, lookup_df, keys, passing=True),
        flagged_keys,
        keys,
        "left",
    )
    false_positives = joined.filter("_listed IS NULL").drop("_listed")
    return _apply_bloom_filter(df, lookup_df, keys, passing=False).unionByName(
        false_positives
    )


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], passing: bool
) -> DataFrame:
    """Return the rows that pass the Bloom filter, or those that fail it if ``passing`` is false.

    Each key sets three bits in a single word.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS}) AS _word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    might_contain = expr(f"(({bitmask_sql}) & ~coalesce(_bits, 0)) = 0")
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    return joined.filter(might_contain if passing else ~might_contain).drop(
        "_word", "_bits"
    )
