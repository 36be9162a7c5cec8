"""Distributed sums of small NumPy arrays, the building block of the iterative fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import ratewright
from ratewright.session import overridden

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(ratewright)

# Collect up to this many partial sums (48 MB) directly; above that, aggregate in Spark first.
MAX_COLLECTED_VALUES = 4_000_000

# Checking the Arrow batch size in bytes after every row takes three quarters of a pass. These rows
# hold only a few numbers each, so the row count limit is sufficient.
NO_BYTE_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

Batch = dict[str, np.ndarray]


def to_numpy(rows: pa.RecordBatch | pa.Table) -> Batch:
    """Convert Arrow data to a dict of NumPy arrays keyed by column name."""
    return {
        name: rows[name].to_numpy(zero_copy_only=False) for name in rows.schema.names
    }


def sum_batches(
    rows: DataFrame, aggregate_fn: Callable[[Batch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``aggregate_fn(batch)``, an array of ``shape``, over the batches of numeric ``rows``."""

    def aggregate_partition(batches: Iterator[Batch]) -> np.ndarray:
        partial_sum = np.zeros(math.prod(shape))
        for batch in batches:
            partial_sum += aggregate_fn(batch).ravel()
        return partial_sum

    return sum_partitions(rows, aggregate_partition, shape)


def sum_partitions(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[Batch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_batches``, but ``aggregate_fn`` receives all batches of one partition."""
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = aggregate_fn(map(to_numpy, batches)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum).astype(np.int32)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    partials_df = rows.mapInArrow(sum_partition, "slot int, value double")
    if size * rows.rdd.getNumPartitions() > MAX_COLLECTED_VALUES:
        partials_df = partials_df.groupBy("slot").agg(F.sum("value").alias("value"))
    with overridden(rows.sparkSession, NO_BYTE_LIMIT_CONF):
        collected = to_numpy(partials_df.toArrow())
    result = np.zeros(size)
    np.add.at(result, collected["slot"], collected["value"])
    return result.reshape(shape)
