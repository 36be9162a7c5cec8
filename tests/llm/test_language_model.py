"""Test the distributed models against sequential unigram and PPM (escape, exclusion) references."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from ratewright.llm.language_model import (
    count_words,
    score_ppm,
    score_unigrams,
    train_ppm,
)
from ratewright.llm.queries import language_model_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    reference_tokenize,
    generate_text,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "abracadabra",
    "abracadabra",
    *(generate_text(seed, 60) for seed in range(20)),
]
UNSEEN_TEXTS = [
    "abracadabrx Zq",
    "Ω" * 70,
    generate_text(99, 80),
    generate_text(98, 30_000),
]


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][symbol] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(self.order + 1):
            if counts := self.followers.get(context[backoff:]):
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*reference_tokenize(text), None]
    )
    for text in texts:
        token_counts = [counts[token] for token in [*reference_tokenize(text), None]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        yield pytest.approx(
            (len(token_counts), sum(map(bool, token_counts)), counts.total(), score),
            rel=1e-10,
        )


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"\xff\xff\xff", b"???"])
def test_conditional_probabilities_sum_to_one(context):
    model = ReferencePpm(TRAINING_TEXTS, 3)
    assert sum(
        model.probability(context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 1000), (4, 100), (6, 0)])
def test_ppm_scores_match_reference_for_any_broadcast_size(
    spark, order, broadcast_keys
):
    model = train_ppm(make_documents(spark, TRAINING_TEXTS), order)
    reference = ReferencePpm(TRAINING_TEXTS, order)
    rows = collect_sorted_by_id(
        score_ppm(
            make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model, broadcast_keys
        )
    )
    expected = [reference.score(text) for text in TRAINING_TEXTS + UNSEEN_TEXTS]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-10)
    assert rows[-2].bits_per_symbol < rows[-3].bits_per_symbol


@pytest.mark.parametrize("broadcast_keys", [0, 50, 10_000])
def test_unigram_scores_match_reference_for_any_broadcast_size(spark, broadcast_keys):
    counts = count_words(make_documents(spark, TRAINING_TEXTS))
    rows = collect_sorted_by_id(
        score_unigrams(
            make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), counts, broadcast_keys
        )
    )
    assert [row[1:] for row in rows] == list(
        reference_unigram_scores(TRAINING_TEXTS, TRAINING_TEXTS + UNSEEN_TEXTS)
    )


def test_models_handle_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    documents = make_documents(spark, ["two words"])
    assert score_ppm(
        documents, train_ppm(empty_df)
    ).first().bits_per_symbol == pytest.approx(8)
    assert score_unigrams(documents, count_words(empty_df)).first() == (0, 3, 0, 0, 0.0)


def test_report_excludes_held_out_documents_from_training(
    spark, corpus_dir, corpus_texts
):
    held_out_ids = {i for i in corpus_texts if zlib.crc32(str(i).encode()) % 7 == 2}
    texts = {
        i: " ".join(reference_tokenize(text))
        for i, text in sorted(corpus_texts.items())
    }
    training_texts = [text for i, text in texts.items() if i not in held_out_ids]
    rows = collect_sorted_by_id(language_model_report(spark, corpus_dir))
    reference = ReferencePpm(training_texts, 4)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert [row[2:6] for row in rows] == list(
        reference_unigram_scores(training_texts, texts.values())
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts.values()))
    )
