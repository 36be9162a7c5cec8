"""Score toxicity with a weighted lexicon, and learn such a lexicon from labelled documents.

A text's score is 1 - exp(-density), where density is the total weight of its lexicon hits per 100
words. The word count is padded so that a single hit cannot give a very short text an extreme score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    expr,
    xxhash64,
)

from ratewright.llm.batches import map_chunks
from ratewright.llm.columns import pack_rows, sanitize_text
from ratewright.llm.lexicon import EXCEPTIONS, TextNormalizer, Lexicon, LexiconMatcher
from ratewright.sources.workspace import scratch_tables

THRESHOLD = 0.7
PADDING_WORDS = 50

# Limits on the number of labelled documents and candidate terms used in training.
MAX_EXAMPLES = 100_000
MAX_TERMS = 20_000

_STEM_LENGTHS = (4, 5)
_MIN_TOXIC_EXAMPLES = 2
_MIN_WEIGHT = 0.01
# Prior standard deviation of a term's weight, per toxic example that contains the term.
_PRIOR_SPREAD = 0.5
# Baseline probability that a text is toxic without matching any term.
_BACKGROUND_RATE = 0.01
_FIT_ITERATIONS = 300

_MATCHES_SCHEMA = "struct<n_words:bigint,weight:double,hits:map<string,bigint>>"


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id, score (0 to 1), n_words and hits by term for every row, regardless of its id.

    The score depends only on the text. Null text, empty text and text without hits score 0.
    """
    matched_df = documents.select("doc_id", _match_lexicon(lexicon))
    return matched_df.select(
        "doc_id", _toxicity_score().alias("score"), "matches.n_words", "matches.hits"
    )


def remove_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return (
        pack_rows(documents, _match_lexicon(lexicon))
        .where(_toxicity_score() < threshold)
        .select("row.*")
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn a weighted lexicon of words and stems from labelled documents.

    ``labels`` has columns (doc_id, toxic). Training samples the ``max_examples`` labelled ids with
    the lowest hashes. Null ids and labels are ignored, and an id with conflicting labels is toxic.
    Without toxic examples the lexicon is empty. The terms most over-represented in toxic examples
    are fitted jointly, so a word that merely co-occurs with insults gets little weight.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_tables(documents.sparkSession, "lexicon") as materialize:
        texts = documents.select("doc_id", sanitize_text())
        examples = texts.join(broadcast(materialize(sampled_labels)), "doc_id")
        candidates = Lexicon(
            dict.fromkeys(_select_candidate_terms(examples, max_terms), 1.0), exceptions
        )
        rates = materialize(
            examples.select("doc_id", "toxic", _match_lexicon(candidates))
            .select(
                "doc_id",
                "toxic",
                _length_normalizer().alias("rate"),
                explode("matches.hits"),
            )
            .groupBy("doc_id", "toxic", col("key").alias("term"))
            .agg(F.max(expr("value * rate")).alias("rate"))
        )
        toxic_rates = rates.where("toxic").toArrow().to_pandas()
        clean_rate_totals = dict(
            rates.where("NOT toxic").groupBy("term").sum("rate").collect()
        )
    return Lexicon(_fit_weights(toxic_rates, clean_rate_totals), exceptions)


def _match_lexicon(lexicon: Lexicon) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            hits, word_counts = zip(
                *(matcher.match(text.as_py()) for text in texts), strict=True
            )
            weights = [
                sum(lexicon.weights[term] * n for term, n in doc_hits.items())
                for doc_hits in hits
            ]
            fields = {
                "n_words": pa.array(word_counts, pa.int64()),
                "weight": pa.array(weights, pa.float64()),
                "hits": pa.array(hits, pa.map_(pa.string(), pa.int64())),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return match.asNondeterministic()(sanitize_text()).alias("matches")


def _length_normalizer() -> Column:
    return 100 / (col("matches.n_words") + PADDING_WORDS)


def _toxicity_score() -> Column:
    return 1 - exp(-col("matches.weight") * _length_normalizer())


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms with the highest smoothed ratio of toxic to clean examples."""

    def count_terms(chunk: pa.RecordBatch) -> dict:
        normalizer = TextNormalizer()
        total_counts = Counter()
        toxic_counts = Counter()
        for text, is_toxic in zip(
            chunk["text"].to_pylist(), chunk["toxic"].to_pylist(), strict=True
        ):
            terms = set(normalizer.readings(text)[0])
            terms |= _extract_stems(terms)
            total_counts.update(terms)
            toxic_counts.update(terms if is_toxic else ())
        return {
            "term": pa.array(list(total_counts), pa.string()),
            "total": pa.array(list(total_counts.values()), pa.int64()),
            "toxic": pa.array(
                [toxic_counts.get(term, 0) for term in total_counts], pa.int64()
            ),
        }

    counts_df = map_chunks(examples, count_terms, "term string, total long, toxic long")
    ranked_df = (
        counts_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(expr("total - toxic")).alias("clean"))
        .where(f"toxic >= {_MIN_TOXIC_EXAMPLES} AND toxic > clean")
        .orderBy(expr("toxic / (clean + 1)").desc(), "term")
    )
    return _prune_redundant_stems(
        dict(ranked_df.select("term", "toxic").limit(max_terms).collect())
    )


def _extract_stems(words: Collection[str]) -> set[str]:
    stems = {word[:n] for n in _STEM_LENGTHS for word in words if len(word) >= n}
    return {f"{stem}*" for stem in stems}


def _prune_redundant_stems(toxic_counts: dict[str, int]) -> list[str]:
    """Drop stems that match no more toxic examples than a narrower term, to limit false positives."""
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in _extract_stems([term.removesuffix("*")])
        if stem != term and toxic_counts.get(stem) == count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _fit_weights(
    toxic_rates: pd.DataFrame, clean_rate_totals: dict[str, float]
) -> dict[str, float]:
    """Fit non-negative term weights that maximize the penalized likelihood of the labels.

    The log-likelihood is concave and depends on clean examples only through each term's total rate.
    A weight increases while its gain on toxic examples exceeds its penalty from clean examples and
    its normal prior. The prior spreads weight across co-occurring insults and shrinks rare terms.
    """
    sorted_rates = toxic_rates.sort_values(["term", "doc_id"])
    example_idx = pd.factorize(sorted_rates["doc_id"])[0]
    term_idx, terms = pd.factorize(sorted_rates["term"])
    rate = sorted_rates["rate"].to_numpy()
    cost = np.array([clean_rate_totals.get(term, 0) for term in terms])
    prior_variance = (_PRIOR_SPREAD * np.bincount(term_idx)) ** 2
    weights = np.full(len(terms), _MIN_WEIGHT)
    for _ in range(_FIT_ITERATIONS):
        density = np.minimum(
            np.bincount(example_idx, rate * weights[term_idx]) + _BACKGROUND_RATE, 50
        )
        gain = np.bincount(term_idx, rate / np.expm1(density)[example_idx])
        weights = (weights * (gain / (cost + weights / prior_variance)) ** 0.1).clip(
            1e-9
        )
    term_weights = zip(terms, weights.round(4).tolist(), strict=True)
    return {term: weight for term, weight in term_weights if weight > _MIN_WEIGHT}
