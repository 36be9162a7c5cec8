"""Compute the exact token count of every prefix of a text, for token budget queries.

The tokenizer is a ``tokenizers`` JSON file for byte-pair encoding (BPE) with an end-of-word suffix,
which lowercases and drops whitespace. A longer prefix can have fewer tokens, so truncating at a
token boundary may exceed a budget; the prefix counts give the true count after truncation.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer, normalizers

from ratewright.llm.batches import (
    to_list_array,
    decode_code_points,
    doc_id_ddl,
    iter_chunks,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from ratewright.llm.columns import sanitize_text
from ratewright.llm.prefix_bpe import BpeMerges
from ratewright.sources.filesystem import FileSystem

# Normalization and pre-tokenization settings of the supported tokenizers.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)

_MAX_CHUNK_BYTES = 3 << 20


def count_prefix_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return doc_id, n_bytes, text and prefix_tokens for every row, regardless of its id.

    ``prefix_tokens[i]`` is the token count of the first i code points of ``text``, which is the
    NFC-normalized document that the tokenizer sees; ``n_bytes`` is the size of the original.
    No special tokens are added, and one that appears in the text counts as a single token. Null or
    empty text yields [0]. The tokenizer file is read only on the driver, and there is no shuffle.
    """
    spark = documents.sparkSession
    config = json.loads(FileSystem(spark, tokenizer_path).read_text(tokenizer_path))
    merges = _read_merges(config)
    empty_model_json = json.dumps(
        {**config, "model": {"type": "BPE", "vocab": {}, "merges": []}}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _PrefixTokenCounter(Tokenizer.from_str(empty_model_json), merges)
        for chunk in iter_chunks(batches, _MAX_CHUNK_BYTES):
            texts = pa.array(
                map(counter.composed, chunk["text"].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "text": texts,
                    "prefix_tokens": counter.tables(texts),
                }
            )

    schema = (
        f"{doc_id_ddl(documents)}, n_bytes long, text string, prefix_tokens array<int>"
    )
    return documents.select("doc_id", sanitize_text()).mapInArrow(
        count_partition, schema
    )


def tokens_in_prefix(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``num_chars`` code points, or of the whole text."""
    last_index = size("prefix_tokens") - 1
    return get("prefix_tokens", least(lit(num_chars).cast("int"), last_index)).cast(
        "long"
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    # Counts can skip the exact budget value, so search for any count at or below it.
    within_budget = transform("prefix_tokens", lambda count: count <= budget)
    position_from_end = when(tokens_in_prefix() <= budget, 1).otherwise(
        nullif(array_position(reverse(within_budget), True), lit(0))
    )
    return coalesce(size("prefix_tokens") - position_from_end, lit(0)).cast("int")


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return left("text", longest_prefix_within(budget))


def _read_merges(config: dict) -> BpeMerges:
    model = config["model"]
    normalizer_steps = (config["normalizer"] or {}).get("normalizers", [])
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        not model.get("end_of_word_suffix")
        or [step["type"] for step in normalizer_steps] != _NORMALIZERS
        or pretokenizers[0].get("pattern") != {"Regex": _PRETOKENIZER_PATTERN}
    ):
        raise ValueError(
            "the tokenizer must be a lower-casing byte-pair encoding with word ends"
        )
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return BpeMerges(pairs, model["end_of_word_suffix"])


class _PrefixTokenCounter:
    """Counts prefix tokens by replicating the tokenizer's splits, with cached character lookups."""

    def __init__(self, tokenizer: Tokenizer, merges: BpeMerges) -> None:
        self._tokenizer, self._merges = tokenizer, merges
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._readings: dict[int, tuple[bytes, bytes]] = {}

    def composed(self, text: str) -> str:
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(normalizers.NFC().normalize_str, self._special.split(text)))

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the prefix token counts of NFC texts, processing each distinct chunk only once.

        Chunks are delimited by spaces and newlines, which tokens never span. A space is prepended
        to each text to represent its empty prefix.
        """
        padded = pc.binary_join_element_wise("", texts, " ")
        data = concat_bytes(padded)
        boundaries = np.append(
            np.flatnonzero((data == ord(" ")) | (data == ord("\n"))), len(data)
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        code_points, offsets = decode_code_points(chunks.dictionary)
        chunk_ids = chunks.indices.to_numpy()
        deltas = self._steps(code_points)[
            concat_ranges(offsets[chunk_ids], np.diff(offsets)[chunk_ids])
        ]
        text_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        deltas[text_offsets[1:-1]] -= np.add.reduceat(deltas, text_offsets[:-1])[:-1]
        return to_list_array(np.cumsum(deltas, dtype=np.int32), text_offsets)

    def _steps(self, code_points: np.ndarray) -> np.ndarray:
        """Return the change in the prefix token count caused by each code point."""
        data, char_class, char_offsets = self._lower_case_bytes(code_points)
        special_matches = self._special.finditer(
            code_points.tobytes().decode("utf-32-le")
        )
        special_spans = np.array(
            [match.span() for match in special_matches], np.int64
        ).reshape(-1, 2)

        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = char_class[1:] != char_class[:-1]
        is_start[:-1] |= (char_class == _NUMBER) & (data & 0xC0 != 0x80)
        is_start[char_offsets[special_spans[:, 1]]] = True
        contraction_matches = _CONTRACTION.finditer(data.tobytes())
        contractions = [
            match.span() for match in contraction_matches if is_start[match.start()]
        ]
        for start, end in contractions:
            is_start[start + 1], is_start[end] = False, True

        boundaries = np.flatnonzero(is_start)
        is_word = char_class[boundaries[:-1]] != _SPACE
        counts = self._merges.prefix_counts(
            data, boundaries[:-1][is_word], boundaries[1:][is_word]
        )
        # A truncated contraction is two tokens: an apostrophe and a letter.
        counts[[start + 1 for start, end in contractions if end - start > 2]] = 2

        totals = lengths_to_offsets(
            counts - np.where(is_start[:-1], 0, np.roll(counts, 1))
        )[char_offsets]
        deltas = np.diff(totals).astype(np.int32)
        # A special token is tokenized as plain text until its last character makes it one token.
        deltas[special_spans[:, 1] - 1] += 1 - (
            totals[special_spans[:, 1]] - totals[special_spans[:, 0]]
        )
        return deltas

    def _lower_case_bytes(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized bytes, their character classes and each code point's offset."""
        codes, uniques = pd.factorize(code_points)
        encoded_chars, classes = zip(*map(self._reading, uniques.tolist()), strict=True)
        lengths = np.array([len(encoded) for encoded in encoded_chars])
        indices = concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        data, char_class = (
            np.frombuffer(b"".join(part), np.uint8) for part in (encoded_chars, classes)
        )
        return data[indices], char_class[indices], lengths_to_offsets(lengths[codes])

    def _reading(self, code_point: int) -> tuple[bytes, bytes]:
        if code_point not in self._readings:
            normalized = self._tokenizer.normalizer.normalize_str(chr(code_point))
            classes = bytes(
                self._kind(char) for char in normalized for _ in char.encode()
            )
            self._readings[code_point] = normalized.encode(), classes
        return self._readings[code_point]

    def _kind(self, char: str) -> int:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not pre_tokenize(char):
            return _SPACE
        if len(pre_tokenize(f"a{char}")) == 1:
            return _LETTER
        return _OTHER if len(pre_tokenize(f"#{char}")) == 1 else _NUMBER
