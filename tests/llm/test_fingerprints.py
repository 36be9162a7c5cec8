"""Test locally consistent parsing against a sequential reference parser."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.fingerprints import (
    fingerprint_columns,
    fingerprint_documents,
    estimate_similarity,
    phrase_signatures,
)
from ratewright.llm.parsing import parse_phrases, hash_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)


def reference_phrase_boundaries(symbols):
    """Return the start index of each phrase in one level's symbols."""
    run_starts = [
        next(run) for _, run in groupby(range(len(symbols)), symbols.__getitem__)
    ]
    run_symbols = np.array(symbols, np.uint64)[run_starts]
    run_lengths = np.diff([*run_starts, len(symbols)])
    labels = np.where(
        run_lengths > 1, hash_runs(run_symbols, run_lengths), run_symbols
    ).tolist()
    for _ in range(4):
        differences = [1, *(a ^ b for a, b in pairwise(labels))]
        bits = [
            (difference & -difference).bit_length() - 1 for difference in differences
        ]
        labels = [
            2 * bit + (label >> bit & 1)
            for label, bit in zip(labels, bits, strict=True)
        ]
    assert max(labels) < 6 and all(a != b for a, b in pairwise(labels))
    local_maxima = (
        i
        for i in range(2, len(labels) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    )
    return [0, *(run_starts[i] for i in local_maxima)]


def test_boundaries_match_reference_and_signatures_identify_substrings():
    rng = random.Random(8)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a" * 500,
        "ab" * 300,
        generate_text(1, 400),
    ]
    texts += ["".join(rng.choices("ab", k=length)) for length in range(60)]
    previous_level = {
        i: list(enumerate(map(ord, text))) for i, text in enumerate(texts) if text
    }
    text_by_signature = {}
    for level in parse_phrases(pa.array(texts)):
        phrases = zip(*(column.tolist() for column in level), strict=True)
        for i, doc_phrases in groupby(phrases, lambda phrase: phrase[0]):
            _, starts, ends, signatures = zip(*doc_phrases, strict=True)
            boundaries = reference_phrase_boundaries(
                [symbol for _, symbol in previous_level[i]]
            )
            assert list(starts) == [
                previous_level[i][boundary][0] for boundary in boundaries
            ]
            assert ends == (*starts[1:], len(texts[i]))
            for start, end, signature in zip(starts, ends, signatures, strict=True):
                assert (
                    text_by_signature.setdefault(signature, texts[i][start:end])
                    == texts[i][start:end]
                )
            previous_level[i] = list(zip(starts, signatures, strict=True))
    assert all(len(top_level) == 1 for top_level in previous_level.values())


def test_interior_signatures_are_independent_of_passage_offset(spark):
    passage = generate_text(0, 300)
    texts = [
        generate_text(n, 50)[:n] + passage + generate_text(n + 50, 20)
        for n in range(1, 30)
    ]
    phrases = phrase_signatures(
        make_documents(spark, [*texts, generate_text(99, 300)]), min_chars=20
    )
    common_signatures = (
        phrases.groupBy("signature").count().filter(f"count = {len(texts)}")
    )
    shared_phrases = phrases.join(common_signatures, "signature").collect()
    assert {row.doc_id for row in shared_phrases} == set(range(len(texts)))
    covered_positions = {
        pos
        for row in shared_phrases
        if row.doc_id == 0
        for pos in range(row.start, row.end)
    }
    assert len(covered_positions) > 0.8 * len(passage)


def test_only_equal_texts_have_equal_fingerprints(spark):
    long_text = generate_text(1, 200_000)
    distinct_texts = [
        *EDGE_CASE_TEXTS[1:],
        "a",
        "aa",
        "aaa",
        "ab",
        "ba",
        "\x00",
        long_text,
        long_text[:-1] + "?",
    ]
    rows = collect_sorted_by_id(
        fingerprint_documents(make_documents(spark, [*distinct_texts, None]))
    )
    reversed_rows = collect_sorted_by_id(
        fingerprint_documents(make_documents(spark, distinct_texts[::-1]).coalesce(1))
    )
    fingerprints = [row.fingerprint for row in rows]
    assert (
        len(set(fingerprints)) == len(distinct_texts)
        and fingerprints[-1] == fingerprints[0]
    )
    assert [row.fingerprint for row in reversed_rows] == fingerprints[-2::-1]


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 1000) for seed in range(3))
    other_texts = [first + second, second + first, first + third, third, None]
    pairs = make_documents(
        spark, [first + second] * len(other_texts), other=other_texts
    )
    fingerprints = fingerprint_columns(pairs, {"text": "a", "other": "b"})
    similarities = [
        row[1]
        for row in collect_sorted_by_id(
            fingerprints.select("doc_id", estimate_similarity("a", "b"))
        )
    ]
    assert similarities == pytest.approx([1, 1, 1 / 3, 0, 0], abs=0.12)
    assert (similarities[0], similarities[-1]) == (1, 0)
