"""Test source budget allocation and sampling against hand-calculated targets."""

from collections import Counter

import pytest

from ratewright.llm.mixing import (
    allocate_budget,
    allocate_capped_targets,
    mix_sources,
    assign_cyclic_weights,
)
from ratewright.llm.queries import source_mix_report
from tests.llm.corpus import (
    collect_as_multiset,
    make_documents,
    reference_tokenize,
    generate_text,
    has_python_operator,
)


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def sources(spark):
    """Build sources of 8,000, 1,400, 500, 100 and 0 words, split into ten-word documents."""
    names = ["web"] * 800 + [None] * 140 + ["books"] * 50 + ["code"] * 10
    texts = [generate_text(seed, 10) for seed in range(len(names))]
    return make_documents(spark, [*texts, None], source=[*names, "blank"])


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (12, [2, 4, 6, 0]),
        (60, [20, 30, 10, 0]),
        (500, [100, 30, 10, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_budget_within_source_caps(spark, budget, expected):
    df = spark.createDataFrame(
        [(1, 100), (2, 30), (3, 10), (0, 50)], "weight int, cap int"
    )
    assert [
        row.target for row in allocate_capped_targets(df, budget).collect()
    ] == pytest.approx(expected)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["b", None, "😀", "B", "ｚ", "b"]
    weights = assign_cyclic_weights(
        make_documents(spark, names, source=names), (1, 2, 3)
    )
    assert dict(weights.collect()) == {"B": 1, "b": 2, "ｚ": 3, "😀": 1, None: 2}


def test_allocations_are_within_half_a_document_of_targets(spark, sources):
    weights = make_weights_df(
        spark, {"web": 2.0, None: 1.0, "books": 3.0, "code": 1.0, "blank": 1.0}
    )
    rows = allocate_budget(sources, weights).collect()
    targets = {
        "web": 8200 * 2 / 3,
        None: 8200 / 3,
        "books": 1500,
        "code": 300,
        "blank": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 5
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )

    mixed_df = mix_sources(sources.repartition(5), weights).select("doc_id", "epoch")
    expected_copies = Counter(
        (row.doc_id, epoch + 1) for row in rows for epoch in range(row.copies)
    )
    assert collect_as_multiset(mixed_df) == expected_copies
    assert collect_as_multiset(allocate_budget(sources, weights, seed=1)) != Counter(
        map(tuple, rows)
    )


def test_excludes_sources_with_missing_or_invalid_weights(spark, sources):
    weights = make_weights_df(
        spark, {"web": -1.0, "books": float("nan"), "code": 1.0, "blank": None}
    )
    mixed_df = mix_sources(
        sources.selectExpr("*", "'own' AS epoch"), weights, max_epochs=1.5
    )
    assert collect_as_multiset(mixed_df.select("source", "epoch", "epoch_")) == {
        ("code", "own", 1): 10,
        ("code", "own", 2): 5,
    }


def test_report_allocates_total_word_count_of_stored_corpus(
    spark, corpus_dir, corpus_texts
):
    report = source_mix_report(spark, corpus_dir)
    assert not has_python_operator(report)
    rows = report.collect()
    word_counts = {
        doc_id: len(reference_tokenize(text)) for doc_id, text in corpus_texts.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
