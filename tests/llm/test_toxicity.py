"""Test lexicon matching and learning. The insults and their obfuscations are synthetic."""

import math
import random

import pytest

from ratewright.llm.lexicon import Lexicon, LexiconMatcher
from ratewright.llm.queries import read_corpus_table, toxicity_report
from ratewright.llm.toxicity import learn_lexicon, remove_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    generate_words,
)

LEXICON = Lexicon(
    {"idiot": 2.0, "loser": 2.0, "trash": 1.0, "shut up": 1.5, "moron*": 2.0}
)
INSULTS = ["grobnix", "zwarkle", "fuzzwit"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("IDIOT! idiot, idiot$$$", {"idiot": 3}),
        ("1d10t and 1o$er, !d!ot!", {"idiot": 2, "loser": 1}),
        ("іdіоt ｌｏｓｅｒ trásh id​iot", {"idiot": 2, "loser": 1, "trash": 1}),
        ("shut\n  UP, morons", {"shut up": 1, "moron*": 1}),
        ("closer idiotic oxymoron 10537", {}),
        ("the trash can is full, you trash", {"trash": 1}),
        ("idiot-proof tr4sh can", {}),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, hits):
    assert LexiconMatcher(LEXICON).match(text)[0] == hits


def test_score_decreases_with_document_length(spark):
    texts = [f"{generate_text(1, n - 2)} idiot trash" for n in (50, 950, 299_950)]
    rows = collect_sorted_by_id(
        score_toxicity(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), LEXICON)
    )
    expected = [1 - math.exp(-density) for density in (3, 0.3, 0.001)] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert [row.score for row in rows] == pytest.approx(expected)
    filtered_df = remove_toxic(make_documents(spark, texts), LEXICON)
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [1, 2]


def test_learns_insults_but_not_co_occurring_words(spark):
    rng = random.Random(7)

    def make_text(seed, toxic):
        return " ".join(generate_words(seed, 100) + rng.choices(INSULTS, k=3 * toxic))

    labels = [int(i % 5 == 0) for i in range(300)] + [1] * 30
    texts = [make_text(i, label) for i, label in enumerate(labels[:300])]
    texts += [f"{make_text(999, 1)} bystander"] * 30
    labels_df = make_labels_df(
        spark, [*enumerate(labels), (0, 0), (1, None), (None, 1)]
    )
    lexicon = learn_lexicon(make_documents(spark, texts), labels_df)
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == set(
        INSULTS
    )

    holdout_df = make_documents(
        spark, [f"{make_text(1000 + i, i % 2)} bystander" for i in range(100)]
    )
    assert [
        row.doc_id for row in collect_sorted_by_id(remove_toxic(holdout_df, lexicon))
    ] == [*range(0, 100, 2)]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_lexicon_is_empty_without_toxic_examples(spark, labels):
    docs_df = make_documents(spark, ["an idiot", None])
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels), exceptions=())
    assert lexicon.weights == {}
    assert remove_toxic(docs_df, lexicon).count() == 2


def test_report_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    rows = (
        toxicity_report(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    # About 5% of texts labelled toxic contain no detectable insult, which limits recall.
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.98 * sum(row.predicted for row in rows)
