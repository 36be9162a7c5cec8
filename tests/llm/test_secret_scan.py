"""Test secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from ratewright.llm.queries import secret_report
from ratewright.llm.secret_scan import (
    ENCODINGS,
    SECRET_PATTERNS,
    select_discoveries,
    local_false_discovery_rate,
    find_secrets,
    infer_encoding,
    randomness_p_values,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, collect_sorted_by_id

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization_settings_v2",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/editor",
    "THE_QUICK_BROWN_FOX_JUMPS_OVER",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "Ab1" * 12,
    "x" * 40,
    "-" * 60,
    "word" * 100_000,
]


def reference_find_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_tokens(encoding, length, count):
    rng = random.Random(length)
    alphabet = "".join(ENCODINGS[encoding][1])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def collect_spans(spark, texts):
    return [
        row.spans
        for row in collect_sorted_by_id(find_secrets(make_documents(spark, texts)))
    ]


def test_known_pattern_spans_match_reference_regexes(spark):
    fragments = [*"= :'\"é😀\n", "Token=", "API_KEY", "passwd: ", "ſecret="]
    fragments += ["AKIA", "ABCDEFG7", "0badf00d"]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    actual = [
        [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in SECRET_PATTERNS
        ]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_find_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(RULES)


def test_detects_unlabelled_keys_and_ignores_non_secrets(spark):
    keys = [
        key
        for encoding in ("base64", "base62", "base32")
        for key in generate_random_tokens(encoding, 40, 100)
    ]
    spans_per_doc = collect_spans(
        spark, [f"é {token} end" for token in keys + NON_SECRET_TEXTS]
    )
    assert not any(spans_per_doc[len(keys) :])
    hits = [spans[0] for spans in spans_per_doc[: len(keys)] if spans]
    assert len(hits) >= 0.9 * len(keys)
    assert {(span.start, span.end, span.kind[:7]) for span in hits} == {
        (2, 42, "random_")
    }


def test_key_inside_known_pattern_is_not_reported_twice(spark):
    [spans] = collect_spans(
        spark, [f"token = {generate_random_tokens('base62', 40, 1)[0]}"]
    )
    assert [span.kind for span in spans] == ["assign"]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_randomness_rejection_rates_match_significance_level(encoding):
    assert infer_encoding(generate_random_tokens(encoding, 400, 1)[0]) == encoding
    tokens = generate_random_tokens(encoding, 48, 1500)
    p_values = np.array(
        [list(randomness_p_values(token, encoding).values()) for token in tokens]
    )
    np.testing.assert_allclose((p_values < 0.05).mean(axis=0), 0.05, atol=0.025)


def test_local_fdr_decreases_with_token_length():
    median_fdrs = [
        np.median(
            [
                local_false_discovery_rate(key, "base62")
                for key in generate_random_tokens("base62", n, 200)
            ]
        )
        for n in (20, 32, 64)
    ]
    assert median_fdrs == sorted(median_fdrs, reverse=True)


def test_discoveries_keep_mean_local_fdr_within_target():
    assert select_discoveries([0.3, 0.0, 0.12, 0.01], 0.05).tolist() == [1, 3, 2]
    assert select_discoveries([0.0] * 50 + [0.9], 0.05).tolist() == list(range(50))
    assert select_discoveries([], 0.05).tolist() == []


def test_report_hashes_spans(spark, corpus_dir, corpus_texts):
    for row in secret_report(spark, corpus_dir).collect():
        spans = reference_find_spans(corpus_texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in RULES)
