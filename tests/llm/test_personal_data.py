"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from ratewright.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from ratewright.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    has_python_operator,
)
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    total = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and total % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_find_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    return [
        row.spans
        for row in collect_sorted_by_id(
            find_personal_data(make_documents(spark, texts))
        )
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"aZ_.@-+ (é😀\n",
        "1",
        "255",
        "256",
        "007",
        "1.2.",
        "x@y.z",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010", "0000", "3.4", "99999999999"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
    ]
    actual = [
        [(span.kind, span.start, span.end) for span in spans if span.kind in BASE_KINDS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_find_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(RULES)


def test_detection_and_scoring_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "my SSN is 123-45-6789": [("ssn", 0.65)],
        "my SSN is 666-45-6789": [],
        "part 123-45-6789": [],
        "Call (555) 010-4477": [("local_phone", 0.75)],
        "call +1 (555) 010-4477": [("phone", 0.95)],
        "server 10.0.0.1": [("ip", 0.95)],
        "version 10.0.0.1": [("ip", 0.25)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_redaction_merges_overlaps_and_updates_length(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "﻿😀 ann@example.org, 10.0.0.1﻿": "﻿😀 <EMAIL>, <IP>﻿",
        "root@10.0.0.1 and 4111-1111-1111-1111": "<EMAIL> and <CARD>",
        "1.2.3.4+1 555 010 4477": "<IP><PHONE>",
    }
    docs_df = make_documents(spark, list(cases)).selectExpr("*", "-1L AS n_chars")
    redacted = collect_sorted_by_id(redact_personal_data(docs_df))
    assert [row.text for row in redacted] == list(cases.values())
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in redacted
    )


def test_very_long_texts_with_long_runs_and_many_spans(spark):
    texts = [
        "a" * 10**6 + " @",
        "7" * 10**6,
        "x@y" + ".z" * 10**5,
        "é 10.0.0.1 " * 20_000,
    ]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [0, 0, 1, 20_000]
    assert (
        redact_personal_data(make_documents(spark, texts[3:])).first().text
        == "é <IP> " * 20_000
    )


def test_report_hashes_spans_without_python_udf_or_shuffle(
    spark, corpus_dir, corpus_texts
):
    report_df = personal_data_report(spark, corpus_dir)
    assert not has_python_operator(report_df) and "Exchange" not in get_physical_plan(
        report_df
    )
    for row in report_df.collect():
        spans = reference_find_spans(corpus_texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in RULES)
