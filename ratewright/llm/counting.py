"""Count keys, such as words, across a corpus and sum per-key values for each document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from ratewright.llm.batches import (
    to_list_array,
    doc_id_ddl,
    iter_chunks,
    map_chunks,
    small_arrow_batches,
)
from ratewright.llm.columns import sanitize_text
from ratewright.sources.workspace import materialize

# Together, these limits on key count and key length keep the broadcast under 50 MB.
MAX_BROADCAST_KEYS = 500_000
_MAX_BROADCAST_KEY_LENGTH = 64


@dataclass(frozen=True)
class KeyExtractor:
    """A ``split`` function that extracts one or more keys per text, and the keys' SQL type."""

    split: Callable[[pa.Array], pa.ListArray]
    sql_type: str


def count_keys(documents: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return materialized (key, count) rows, pre-aggregated in each task before the shuffle."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        counts = extractor.split(chunk["text"]).flatten().value_counts()
        return {"key": counts.field("values"), "count": counts.field("counts")}

    texts = documents.select(sanitize_text())
    partial_counts = map_chunks(
        texts, count_chunk, f"key {extractor.sql_type}, count long"
    )
    return _materialize_small_batches(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "counts"
    )


def sum_key_values(
    documents: DataFrame,
    extractor: KeyExtractor,
    lookup_df: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's doc_id, n_keys, and each ``lookup_df`` value column summed over its keys.

    ``lookup_df`` has columns (key, count, values...) and may be any size. Its most frequent keys
    would skew a join, so they are broadcast and summed during the scan. Only the remaining keys
    are shuffled: ``with_values`` adds the value columns to rows with a ``key``, including keys
    missing from ``lookup_df``.
    """
    value_columns = [name for name in lookup_df.columns if name not in ("key", "count")]
    frequent_keys = (
        _most_frequent_keys(lookup_df, max_broadcast_keys).drop("count").toArrow()
    )
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(frequent_keys)

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_lookup.value["key"].to_numpy())
        # Missing keys get index -1, which selects the appended zero.
        values = {
            name: np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_columns
        }
        for chunk in iter_chunks(batches):
            key_lists = extractor.split(chunk["text"])
            offsets = key_lists.offsets.to_numpy()
            encoded = key_lists.flatten().dictionary_encode()
            codes = encoded.indices.to_numpy()
            lookup_indices = index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            rare_positions = np.flatnonzero((lookup_indices < 0)[codes])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_keys": np.diff(offsets).astype(np.int64),
                "rare": to_list_array(
                    key_lists.flatten().take(rare_positions),
                    np.searchsorted(rare_positions, offsets),
                ),
            }
            for name in value_columns:
                columns[name] = np.add.reduceat(
                    values[name][lookup_indices][codes], offsets[:-1]
                )
            yield pa.record_batch(columns)

    fields = [doc_id_ddl(documents), "n_keys long", f"rare array<{extractor.sql_type}>"]
    schema = ", ".join([*fields, *(f"{name} double" for name in value_columns)])
    scanned_df = documents.select("doc_id", sanitize_text()).mapInArrow(
        sum_frequent_keys, schema
    )
    partial_sums = _materialize_small_batches(
        scanned_df.withColumn("row", monotonically_increasing_id()), "totals"
    )
    broadcast_lookup.unpersist()

    rare_values = with_values(partial_sums.select("row", explode("rare").alias("key")))
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_columns)
    )
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id",
        "n_keys",
        *(f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_columns),
    )


def _materialize_small_batches(df: DataFrame, label: str) -> DataFrame:
    with small_arrow_batches(df.sparkSession):
        return materialize(df, label)


def _most_frequent_keys(lookup_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` short keys, taking whole frequency buckets from highest to lowest."""
    short_keys = lookup_df.where(
        octet_length(col("key").cast("string")) <= _MAX_BROADCAST_KEY_LENGTH
    )
    bucket = floor(4 * log2("count"))
    histogram = sorted(short_keys.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    return short_keys.where(bucket.isin(top_buckets))
