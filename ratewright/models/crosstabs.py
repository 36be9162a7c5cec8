"""Repeated aggregation of actual and expected claims into many small crosstabs over the same rows.

Rows are dictionary-encoded and materialized once, thousands per record. Each pass does lookups and
aggregation on only a few higher-dimensional tables (``carriers``), then derives every small table
from their marginal sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from ratewright.models.batches import NO_BYTE_LIMIT_CONF, Batch, sum_partitions
from ratewright.session import overridden
from ratewright.sources.workspace import materialize

_PACK_CONF = {
    **NO_BYTE_LIMIT_CONF,
    # Each batch is packed into one record, and its dictionary indices must fit in 16 bits.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.parquet.compression.codec": "zstd",
}

# A packed record is almost 0.5 MB, so keep read batches small.
_UNPACK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
}

# The axis indices that identify a table.
Axes = tuple[int, ...]


def pack_crosstab_rows(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Pack and materialize the ``axes``, ``actual`` and ``expected`` for ``Crosstabs.tally``.

    Each record stores a dictionary of distinct values per axis column, and ``codes`` holds each
    row's indices into them. The bins need not be known yet and can be read from the dictionaries.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [
                batch[name].dictionary_encode(null_encoding="encode") for name in axes
            ]
            dictionaries = [
                pa.ListArray.from_arrays([0, len(e.dictionary)], e.dictionary)
                for e in encoded
            ]
            codes = b"".join(
                e.indices.to_numpy().astype("<i2").tobytes() for e in encoded
            )
            claims = np.array([batch["actual"], batch["expected"]], "<f8").tobytes()
            yield pa.record_batch(
                [*dictionaries, [codes], [claims]], [*axes, "codes", "claims"]
            )

    selected_df = df.select(*axes, "actual", "expected")
    axes_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in selected_df.dtypes[:-2]
    )
    packed_df = selected_df.mapInArrow(
        pack_batches, f"{axes_ddl}, codes binary, claims binary"
    )
    with overridden(df.sparkSession, _PACK_CONF):
        return materialize(packed_df, "packed")


@dataclass(frozen=True)
class Crosstabs:
    """A set of crosstabs over binned ``columns``.

    ``bins`` holds the ``xxhash64`` of each column's values, in ascending order. The axes of each
    of the ``tables`` must be a subset of one of the ``carriers``. Per-cell vectors store the
    flattened tables concatenated in order.
    """

    columns: Sequence[str]
    bins: Sequence[Sequence[int]]
    tables: Sequence[Axes]
    carriers: Sequence[Axes]

    @property
    def size(self) -> int:
        return sum(math.prod(self._shape(table)) for table in self.tables)

    def split(self, cell_values: np.ndarray) -> list[np.ndarray]:
        """Split a per-cell vector into one view per table, with one dimension per axis."""
        shapes = [self._shape(table) for table in self.tables]
        parts = np.split(
            cell_values, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def tally(
        self, packed_df: DataFrame, effects: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Sum actual and expected claims per cell, and row squared errors, under ``effects``."""
        axes = packed_df.columns[:-2]

        def aggregate_partition(batches: Iterator[Batch]) -> np.ndarray:
            carrier_effects = {
                carrier: self._carried(effects, carrier) for carrier in self.carriers
            }
            actual_sums, expected_sums = (
                {c: np.zeros(len(carrier_effects[c])) for c in carrier_effects}
                for _ in range(2)
            )
            squared_error = 0.0
            for codes, actual, expected in self._unpack(batches, axes):
                flat_indices = {
                    carrier: self._places(codes, carrier) for carrier in self.carriers
                }
                for carrier, indices in flat_indices.items():
                    expected *= carrier_effects[carrier].take(indices)
                claim_rows = np.flatnonzero(actual)
                for carrier, indices in flat_indices.items():
                    np.add.at(
                        actual_sums[carrier], indices[claim_rows], actual[claim_rows]
                    )
                    np.add.at(expected_sums[carrier], indices, expected)
                squared_error += np.square(actual - expected).sum()
            return np.hstack(
                [
                    *self._margins(actual_sums),
                    *self._margins(expected_sums),
                    squared_error,
                ]
            )

        hashed_cols = {
            name: expr(f"transform({name}, value -> xxhash64(value))") for name in axes
        }
        with overridden(packed_df.sparkSession, _UNPACK_CONF):
            sums = sum_partitions(
                packed_df.withColumns(hashed_cols),
                aggregate_partition,
                (2 * self.size + 1,),
            )
        return sums[: self.size], sums[self.size : -1], float(sums[-1])

    def product(self, effects: np.ndarray) -> Column:
        """Return the product of each row's ``effects`` across tables, using 1 for unknown bins."""
        padded_tables = [
            (table, np.pad(table_effects, (0, 1), constant_values=1))
            for table, table_effects in zip(self.tables, self.split(effects))
            if (table_effects != 1).any()
        ]

        @arrow_udf("double")
        def multiply_effects(bins: pa.Array) -> pa.Array:
            codes = self._codes(pa.RecordBatch.from_struct_array(bins))
            result = np.ones(len(bins))
            for table, table_effects in padded_tables:
                result *= table_effects[tuple(codes[axis] for axis in table)]
            return pa.array(result)

        return multiply_effects(struct(*self.columns))

    def _shape(self, axes: Axes) -> tuple[int, ...]:
        return tuple(len(self.bins[axis]) for axis in axes)

    def _carrier_of(self, table: Axes) -> Axes:
        return min(
            (carrier for carrier in self.carriers if set(table) <= set(carrier)),
            key=len,
        )

    def _codes(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            pc.index_in(batch[name], pa.array(bins, pa.int64()))
            .fill_null(-1)
            .to_numpy()
            for name, bins in zip(self.columns, self.bins)
        ]

    def _unpack(
        self, batches: Iterator[Batch], axes: Sequence[str]
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """Decode each record into its rows' ``bins`` indices, actual claims and expected claims."""
        bin_arrays = [np.array(bins, np.int64) for bins in self.bins]
        for batch in batches:
            for codes, claims, *dictionaries in zip(
                *(batch[name] for name in ("codes", "claims", *axes))
            ):
                dictionary_indices = np.frombuffer(codes, "<i2").reshape(len(axes), -1)
                bin_indices = [
                    bins.searchsorted(dictionary).astype(np.int32).take(indices)
                    for bins, dictionary, indices in zip(
                        bin_arrays, dictionaries, dictionary_indices
                    )
                ]
                yield bin_indices, *np.frombuffer(claims, "<f8").reshape(2, -1).astype(
                    float
                )

    def _places(self, codes: Sequence[np.ndarray], carrier: Axes) -> np.ndarray:
        flat_indices = codes[carrier[0]].astype(np.int32)
        for axis in carrier[1:]:
            flat_indices *= len(self.bins[axis])
            flat_indices += codes[axis]
        return flat_indices.astype(np.intp)

    def _carried(self, effects: np.ndarray, carrier: Axes) -> np.ndarray:
        combined = np.ones(())
        for table, table_effects in zip(self.tables, self.split(effects)):
            if self._carrier_of(table) == carrier:
                missing_dims = [
                    dim for dim, axis in enumerate(carrier) if axis not in table
                ]
                transposed = np.einsum(
                    table_effects, table, [axis for axis in carrier if axis in table]
                )
                combined = combined * np.expand_dims(transposed, missing_dims)
        return np.broadcast_to(combined, self._shape(carrier)).ravel()

    def _margins(self, totals: dict[Axes, np.ndarray]) -> Iterator[np.ndarray]:
        for table in self.tables:
            carrier = self._carrier_of(table)
            yield np.einsum(
                totals[carrier].reshape(self._shape(carrier)), carrier, table
            ).ravel()
