"""Process Arrow text batches within a task, in chunks that bound NumPy memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import ratewright
from ratewright.session import overridden

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(ratewright)

MAX_CHUNK_BYTES = 1 << 21


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the Arrow batch size to leave more memory for shuffles."""
    return overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks containing at most ``chunk_bytes`` of ``text`` plus one document."""
    for batch in batches:
        chunk_ids = lengths_to_offsets(byte_lengths(batch["text"]))[:-1] // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_chunks(
    texts: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk. It must return a dict of columns in ``schema`` order."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(transform(chunk))

    return texts.mapInArrow(transform_partition, schema)


def doc_id_ddl(documents: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``, using its type in ``documents``."""
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets that delimit each text."""
    utf32_bytes = concat_bytes(texts).tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is many times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
