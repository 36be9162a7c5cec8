"""Score documents with prediction by partial matching (PPM) and a unigram baseline.

The model is a trie of byte contexts, stored in Spark tables so it can grow to any size. A context
followed n times by t distinct bytes assigns each byte probability count / (n + t), and escapes to
the next shorter context with probability t / (n + t) (method C of Moffat, 1990). After an escape,
the bytes that the longer context would have predicted are excluded. Escaping from the empty
context falls back to a uniform distribution over bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    when,
)

from ratewright.llm.batches import (
    to_list_array,
    byte_lengths,
    concat_bytes,
    split_lowercase_words,
    lengths_to_offsets,
)
from ratewright.llm.counting import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    count_keys,
    sum_key_values,
)
from ratewright.operators.joins import look_up
from ratewright.sources.workspace import materialize

DEFAULT_ORDER = 4

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie. Byte strings are encoded as base-256 integers with a leading 1 digit.

    ``symbols`` holds (key, count, log_probability) for each context and next byte. ``contexts``
    holds (context, log_escape), where the escape includes renormalization for the excluded bytes.
    """

    order: int
    words_only: bool
    symbols: DataFrame
    contexts: DataFrame


def train_ppm(
    documents: DataFrame, order: int = DEFAULT_ORDER, words_only: bool = False
) -> PpmModel:
    """Train a PPM model by counting bytes and end markers in contexts of up to ``order`` bytes.

    With ``words_only``, ASCII letters are lowercased and words are joined by single spaces.
    Duplicate rows are counted each time they occur. Null text is treated as an empty string.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must lie between 0 and 6")
    max_order_counts = count_keys(documents, _byte_ngram_extractor(order, words_only))
    counts = (
        max_order_counts.select(explode(_suffix_keys(order)).alias("key"), "count")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", shiftright("key", 8))
        .withColumn("mass", F.sum(col("count") + 1).over(Window.partitionBy("context")))
    )
    trie = materialize(counts, "trie")

    # Every byte seen after a context is also seen after its backoff context, so exclusion removes
    # a fixed probability mass from the latter.
    backoff_counts = trie.selectExpr(
        "key AS shorter", "count AS excluded", "mass AS shorter_mass"
    )
    contexts = (
        trie.withColumn("shorter", _backoff_key(order))
        .join(backoff_counts, "shorter", "left")
        .fillna({"excluded": 1, "shorter_mass": _ALPHABET_SIZE})
        .groupBy("context", "mass", "shorter_mass")
        .agg(count("*").alias("escapes"), F.sum("excluded").alias("excluded"))
        .selectExpr(
            "context",
            "log10(escapes / mass * shorter_mass / (shorter_mass - excluded)) AS log_escape",
        )
    )
    symbols = trie.selectExpr("key", "count", "log10(count / mass) AS log_probability")
    return PpmModel(order, words_only, symbols, contexts)


def score_ppm(
    documents: DataFrame, model: PpmModel, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return (doc_id, n_symbols, score, bits_per_symbol) per row, including null and duplicate ids.

    The score is the log10 probability of the text's bytes and end marker; a null or empty text has
    only the end marker. A model trained on no rows assigns 8 bits to every symbol.
    """
    max_order_ngrams = model.symbols.filter(
        col("key") >= _length_prefix(model.order + 1)
    )

    def add_log_probability(df: DataFrame) -> DataFrame:
        unseen = df.select("key").distinct().join(max_order_ngrams, "key", "anti")
        ngram_scores = max_order_ngrams.drop("count").union(
            _score_with_backoff(unseen, model)
        )
        return look_up(df, ngram_scores, key="key")

    extractor = _byte_ngram_extractor(model.order, model.words_only)
    return sum_key_values(
        documents, extractor, max_order_ngrams, add_log_probability, broadcast_keys
    ).selectExpr(
        "doc_id",
        "n_keys AS n_symbols",
        "log_probability AS score",
        "-log_probability * log2(10) / n_keys AS bits_per_symbol",
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return (key, count) per ASCII-lowercased word. The empty key is the end-of-text marker."""
    return count_keys(documents, _WORD_EXTRACTOR)


def score_unigrams(
    documents: DataFrame, counts: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score) for every row.

    Tokens are the words plus the end marker. ``base_score`` is the sum of their log10
    probabilities, with add-one smoothing over the ``count_words`` counts and the unknown word.
    """
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    vocab = counts.withColumns(
        {"log_count": expr("log10(count + 1)"), "known": lit(1.0)}
    )
    totals = sum_key_values(
        documents,
        _WORD_EXTRACTOR,
        vocab,
        lambda df: look_up(df, vocab, "inner", "key"),
        broadcast_keys,
    )
    return totals.selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"bigint({train_tokens}) AS train_tokens",
        f"log_count - n_keys * log10({train_tokens + vocab_size + 1}) AS base_score",
    )


def _score_with_backoff(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Score each n-gram's last byte by summing the log escapes and the longest match's log_probability."""
    backoff_steps = (
        ngrams.select(
            col("key").alias("gram"), explode(_suffix_keys(model.order)).alias("key")
        )
        .withColumn("context", shiftright("key", 8))
        .transform(look_up, model.symbols, key="key")
        .transform(look_up, model.contexts, key="context")
    )
    escapes = "coalesce(sum(log_escape) FILTER (WHERE count IS NULL), 0)"
    longest_match = "max_by(log_probability, key) FILTER (WHERE count IS NOT NULL)"
    log_probability = expr(
        f"{escapes} + coalesce({longest_match}, -log10({_ALPHABET_SIZE}))"
    )
    return (
        backoff_steps.groupBy("gram")
        .agg(log_probability)
        .toDF("key", "log_probability")
    )


def _length_prefix(length: int) -> int:
    return 1 << 8 * length


def _suffix_key(length: int) -> Column:
    return col("key") % _length_prefix(length) + _length_prefix(length)


def _suffix_keys(order: int) -> Column:
    return array(*(_suffix_key(length) for length in range(1, order + 2)))


def _backoff_key(order: int) -> Column:
    lengths = range(order, -1, -1)
    return coalesce(
        *(when(col("key") >= _length_prefix(n + 1), _suffix_key(n)) for n in lengths)
    )


def _byte_ngram_extractor(order: int, words_only: bool) -> KeyExtractor:
    def extract_ngrams(texts: pa.Array) -> pa.ListArray:
        if words_only:
            texts = pc.binary_join(split_lowercase_words(texts), " ")
        padded = pc.binary_join_element_wise(
            _BOUNDARY_BYTE * order, texts.cast(pa.binary()), _BOUNDARY_BYTE, b""
        )
        data = concat_bytes(padded)
        lengths = byte_lengths(padded)
        byte_windows = np.ndarray(
            len(data), ">u8", data.tobytes() + bytes(7), strides=1
        )
        in_bounds = np.ones(len(data), bool)
        in_bounds[np.cumsum(lengths)[:, None] - np.arange(1, order + 1)] = False
        ngrams = (byte_windows >> 8 * (7 - order))[in_bounds] | _length_prefix(
            order + 1
        )
        return to_list_array(ngrams.view(np.int64), lengths_to_offsets(lengths - order))

    return KeyExtractor(extract_ngrams, "long")


def _tokenize_with_end_marker(texts: pa.Array) -> pa.ListArray:
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


_WORD_EXTRACTOR = KeyExtractor(_tokenize_with_end_marker, "string")
