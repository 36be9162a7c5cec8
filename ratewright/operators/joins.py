"""Join helpers that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr

from ratewright.sources.sizing import get_broadcast_threshold, get_input_size_bytes
from ratewright.sources.workspace import materialize

# The Bloom filter is a table of blocks of 64-bit words, capped at 64 MB. Beyond the cap, it only
# passes more false positives to the exact join.
_WORDS_PER_BLOCK = 16
MAX_FILTER_BLOCKS = 1 << 19

# For tables up to this size on disk, building a Bloom filter costs more than it saves.
MIN_SIFTED_BYTES = 256 << 10


def look_up(
    rows: DataFrame, summary: DataFrame, how: str = "left", key: str = "policy_id"
) -> DataFrame:
    """Join ``rows`` to a lookup table, ``summary``, with few rows per key. Null keys never match.

    Spark broadcasts ``summary`` if it is small enough. Otherwise AQE splits skewed partitions of
    ``rows`` across tasks, but only if no adjacent aggregate or join shares this join's
    partitioning. The key is therefore wrapped in a no-op expression that hides the partitioning of
    both ``summary`` and the result from the optimizer.
    """
    opaque_key = expr(f"greatest({key}, {key})")
    return rows.join(summary.withColumn(key, opaque_key), key, how).withColumn(
        key, opaque_key
    )


def join_sparse_lookup(
    rows: DataFrame, summary: DataFrame, key: str = "policy_id"
) -> DataFrame:
    """Left-join a ``summary`` that matches few ``rows``, shuffling only the likely matches."""
    if not _should_use_bloom_filter(summary):
        return look_up(rows, summary, key=key)
    candidates, unmatched = _split_by_bloom_filter(rows, summary, key)
    return look_up(candidates, summary, key=key).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, key: str = "policy_id"
) -> DataFrame:
    """Filter ``rows`` to the keys in ``other`` without a shuffle; false positives may remain."""
    return (
        _split_by_bloom_filter(rows, other, key)[0]
        if _should_use_bloom_filter(other)
        else rows
    )


def join_groups_null_safe(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per group, using null-safe equality on ``keys``."""
    renamed = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    join_condition = " AND ".join(f"{key} <=> _group_{key}" for key in keys)
    return rows.join(renamed, expr(join_condition), how).drop(
        *(f"_group_{key}" for key in keys)
    )


def _should_use_bloom_filter(other: DataFrame) -> bool:
    return get_input_size_bytes(other) > max(
        get_broadcast_threshold(other.sparkSession), MIN_SIFTED_BYTES
    )


def _split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter.

    The filter has one bit per stored byte of ``other``, whose keys each set three bits of one word.
    """
    if rows.schema[key].dataType != other.schema[key].dataType:
        return rows, rows.limit(0)
    num_blocks = min(
        get_input_size_bytes(other) // (64 * _WORDS_PER_BLOCK) + 1, MAX_FILTER_BLOCKS
    )
    key_hash = f"xxhash64({key})"
    block_index = expr(f"shiftrightunsigned({key_hash}, 32) % {num_blocks}")
    word_index = f"int(shiftrightunsigned({key_hash}, 18) % {_WORDS_PER_BLOCK})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    words = (
        expr(f"bit_or(IF(word = {index}, bits, 0L))")
        for index in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = materialize(
        other.select(key, block_index.alias("_block"))
        .repartition("_block")
        .selectExpr("_block", f"{word_index} AS word", f"{bitmask} AS bits")
        .groupBy("_block")
        .agg(array(*words).alias("_words")),
        "filter",
    )
    probed = rows.join(broadcast(bloom_filter), block_index == col("_block"), "left")
    might_match = expr(f"(({bitmask}) & ~coalesce(_words[{word_index}], 0L)) = 0")
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)
