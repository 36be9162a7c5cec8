"""Test winnowing-based decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ratewright.llm.decontamination import find_contamination, remove_contaminated
from ratewright.llm.queries import contamination_report, read_corpus_table
from ratewright.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    has_python_operator,
)


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_find_overlaps(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(split(text)) - 12, 1)):
            ngram_index[split(text)[start : start + 13]].add(item_id)
    for words in map(split, texts):
        hit_positions, item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:end] in ngram_index:
                    hit_positions.update(range(start, end))
                    item_ids.update(ngram_index[words[start:end]])
        yield len(words), hit_positions, sorted(item_ids)


def make_benchmark_df(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("lengths", [(13, 14, 30), (1, 3, 6, 7, 9, 12, 20)])
def test_finds_all_ngram_overlaps_in_repetitive_texts(spark, lengths):
    rng = random.Random(3)

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B,", "É", "é"], [30, 12, 1, 1], k=num_words))

    items = [
        None,
        "",
        "...",
        *(make_repetitive_text(n) if n > 3 else "é " * n for n in lengths * 4),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *(make_repetitive_text(rng.randrange(80)) for _ in range(200)),
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = collect_sorted_by_id(
            find_contamination(
                make_documents(spark, texts), make_benchmark_df(spark, items)
            )
        )
    assert 20 < sum(row.n_hit > 0 for row in rows) < len(rows) - 10
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, reference_find_overlaps(texts, enumerate(items)), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            pos for passage in row.passages for pos in range(*passage)
        } == hit_positions


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(0, 13)
    texts = [f"{generate_text(1, n)} {item}" for n in (247, 248, 200_000)]
    benchmark_df = make_benchmark_df(spark, [item], ids=[None])
    rows = collect_sorted_by_id(
        find_contamination(make_documents(spark, texts), benchmark_df)
    )
    assert [(row.n_hit, row.item_ids) for row in rows] == [(13, [])] * 3
    assert [row.contaminated for row in rows] == [True, False, False]
    clean_df = remove_contaminated(
        make_documents(spark, texts[:2] * 2, [5, 5, None, None]), benchmark_df
    )
    assert [row.text for row in clean_df.collect()] == [texts[1]] * 2


def test_matching_is_case_insensitive_for_ascii_only(spark):
    benchmark_df = make_benchmark_df(spark, ["ΟΔΟΣ", "Élan vital"])
    texts = ["ΟΔΟΣ.x", "οδος", "οδοσ", "ÉLAN VITAL", "élan vital"]
    rows = collect_sorted_by_id(
        find_contamination(make_documents(spark, texts), benchmark_df)
    )
    assert [row.item_ids for row in rows] == [[0], [], [], [1], []]


def test_empty_benchmark_has_no_matches(spark):
    [row] = find_contamination(
        make_documents(spark, ["two words"]), make_benchmark_df(spark, [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [], False)


def test_report_matches_reference_on_stored_corpus(spark, corpus_dir, corpus_texts):
    report = contamination_report(spark, corpus_dir)
    assert not has_python_operator(report)
    rows = report.collect()
    items = read_corpus_table(spark, corpus_dir, "benchmark").collect()
    expected = reference_find_overlaps(
        [corpus_texts[row.doc_id] for row in rows], items
    )
    assert any(row.contaminated for row in rows)
    for row, (n_words, hit_positions, item_ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        assert row[1:] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            contaminated,
        )
