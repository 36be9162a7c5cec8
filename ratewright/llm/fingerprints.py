"""Compute and compare text fingerprints built from phrase hashes, without a shuffle.

A fingerprint has the format ``root:hash,hash,...``. The root is the hash of the whole text. The
remaining hashes are a bottom-k sample of its phrase hashes, independent of phrase position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    size,
    sort_array,
    split,
    substring_index,
)

from ratewright.llm.batches import doc_id_ddl, iter_chunks, sorted_distinct
from ratewright.llm.columns import bind_once, sanitize_text
from ratewright.llm.parsing import parse_phrases

SAMPLE_SIZE = 128

# Shorter phrases also occur in unrelated texts of the same language.
MIN_PHRASE_CHARS = 12

# Chunks of this size keep each parse level's arrays in the CPU cache.
_MAX_CHUNK_BYTES = 1 << 17
_PHRASE_HASH_BYTES = 5


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids.

    Identical texts have identical fingerprints. Null text is treated as an empty string.
    """
    return fingerprint_columns(
        documents.select("doc_id", "text"), {"text": "fingerprint"}
    )


def fingerprint_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Replace text columns with fingerprints. ``column_mapping`` maps input to output names.

    Other columns pass through unless an output column overwrites them. A text that occurs in
    several rows or columns of a batch is parsed only once.
    """
    passthrough_cols = df.drop(*column_mapping, *column_mapping.values()).columns
    text_cols = (sanitize_text(old).alias(new) for old, new in column_mapping.items())
    texts = df.select(*(f"`{name}`" for name in passthrough_cols), *text_cols)
    output_cols = list(column_mapping.values())

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encoded = pa.chunked_array(
                [batch[name] for name in output_cols]
            ).dictionary_encode()
            distinct_texts = pa.record_batch({"text": encoded.chunks[0].dictionary})
            chunks = iter_chunks([distinct_texts], _MAX_CHUNK_BYTES)
            fingerprints = pa.array(
                [fp for chunk in chunks for fp in _compute_fingerprints(chunk["text"])]
            )
            output_arrays = [
                fingerprints.take(column.indices) for column in encoded.chunks
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *output_arrays],
                batch.schema.names,
            )

    return texts.mapInArrow(fingerprint_batches, texts.schema)


def phrase_signatures(documents: DataFrame, min_chars: int = 100) -> DataFrame:
    """Return (doc_id, level, start, end, signature) per phrase of at least ``min_chars`` code points.

    Documents that share a passage share the signatures inside it, so grouping by signature finds
    the passage at any offset. A null or empty text produces no rows.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _MAX_CHUNK_BYTES):
            for level, (text_idx, start, end, phrase_hash) in enumerate(
                parse_phrases(chunk["text"]), 1
            ):
                selected = np.flatnonzero(end - start >= min_chars)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_idx[selected]),
                        "level": np.full(len(selected), level, np.int32),
                        "start": start[selected],
                        "end": end[selected],
                        "signature": phrase_hash[selected].view(np.int64),
                    }
                )

    schema = f"{doc_id_ddl(documents)}, level int, start long, end long, signature long"
    return documents.select("doc_id", sanitize_text()).mapInArrow(
        extract_phrases, schema
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints."""

    def parse_hashes(fingerprint: Column | str) -> Column:
        return split(substring_index(fingerprint, ":", -1), ",")

    def jaccard(left: Column, right: Column) -> Column:
        return bind_once(
            F.slice(sort_array(array_union(left, right)), 1, SAMPLE_SIZE),
            lambda sample: size(array_intersect(array_intersect(sample, left), right))
            / size(sample),
        )

    return bind_once(
        parse_hashes(first),
        lambda left: bind_once(
            parse_hashes(second), lambda right: jaccard(left, right)
        ),
    )


def _compute_fingerprints(texts: pa.Array) -> Iterator[str]:
    roots = np.zeros(len(texts), np.uint64)
    text_indices = [np.arange(len(texts))]
    hashes = [roots]
    for text_idx, start, end, phrase_hash in parse_phrases(texts):
        first_phrases = np.flatnonzero(start == 0)
        roots[text_idx[first_phrases]] = phrase_hash[first_phrases]
        long_enough = np.flatnonzero(end - start >= MIN_PHRASE_CHARS)
        text_indices.append(text_idx[long_enough])
        hashes.append(phrase_hash[long_enough])
    hash_bits = 8 * _PHRASE_HASH_BYTES
    keys = np.concatenate(text_indices).astype(np.uint64) << hash_bits
    keys = sorted_distinct(keys | np.concatenate(hashes) >> 64 - hash_bits)
    bounds = (keys >> hash_bits).searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint64)
    )
    truncated_hashes = (
        keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -_PHRASE_HASH_BYTES:]
    )
    for root, (lo, hi) in zip(roots.tolist(), pairwise(bounds), strict=True):
        sample = truncated_hashes[lo:hi][:SAMPLE_SIZE]
        yield f"{root:016x}:{sample.tobytes().hex(',', _PHRASE_HASH_BYTES)}"
