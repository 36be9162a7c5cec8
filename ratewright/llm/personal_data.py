"""Detect and redact personal data (PII) using only built-in functions, without a shuffle.

A regex finds candidate spans, a checksum or range validator filters them, and context words raise
or lower the score. Validated spans of the base kinds are always reported. The other kinds are prone
to false positives on ordinary numbers, so they must also reach a minimum score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ratewright.llm.columns import bind_once, sanitize_text, with_text
from ratewright.llm.spans import find_matches, replace_spans

MIN_SCORE = 0.5
CONTEXT_SCORE_STEP = 0.35

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(char: Column, index_from_right: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(12, 19) & (total % 10 == 0)

    return bind_once(_extract_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN has a valid length and valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
        remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
        return length(iban).between(15, 34) & (remainder == 1)

    return bind_once(replace(value, lit(" ")), is_valid)


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``clue`` is a cheap prefilter regex that every match contains; texts without it are skipped.
    ``score`` is the score of a validated match before context adjustment. ``base`` kinds are
    reported regardless of score.
    """

    kind: str
    clue: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    base: bool = False


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# Possessive quantifiers and leading anchors keep matching linear and avoid JVM stack overflows.
# They do not change what is matched.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        ("contact", "e-mail", "email", "mail"),
        base=True,
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.6,
        ("address", "client", "host", "ip", "server"),
        base=True,
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        passes_luhn,
        0.6,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        base=True,
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _has_phone_length,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        0.9,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        r"(?<![\w(+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _has_phone_length,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of (start, order, kind, end, score), sorted by start and recognizer order."""
    spans_by_prefilter: dict[str, list[Column]] = {}
    for order, recognizer in enumerate(recognizers):
        spans = _apply_recognizer(
            text, recognizer, order, 0.0 if recognizer.base else min_score
        )
        spans_by_prefilter.setdefault(recognizer.clue, []).append(spans)
    span_arrays = [
        when(text.rlike(prefilter), concat(*spans)).otherwise(array())
        for prefilter, spans in spans_by_prefilter.items()
    ]
    return sort_array(concat(*span_arrays))


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including null and duplicate IDs.

    Null or empty text has no spans. Spans of different kinds may overlap; ties on start offset
    are broken by recognizer order.
    """
    texts = documents.select("doc_id", sanitize_text())
    return texts.select(
        "doc_id", find_pii_spans(texts.text, min_score, recognizers).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the PII in every row with placeholders such as ``<EMAIL>``.

    Null text stays null. ``n_chars`` is updated to match the text; other columns are unchanged.
    """

    def redact(text: Column) -> Column:
        return replace_spans(text, find_pii_spans(text, min_score, recognizers))

    return with_text(
        documents, when(col("text").isNotNull(), bind_once(sanitize_text(), redact))
    )


def _apply_recognizer(
    text: Column, recognizer: Recognizer, order: int, min_score: float
) -> Column:
    def to_scored_span(match: Column) -> Column:
        context = concat_ws(" ", match.before, match.after)
        context_sign = _context_word_flag(
            context, recognizer.context_words
        ) - _context_word_flag(context, NEGATIVE_CONTEXT_WORDS)
        score = least(
            greatest(recognizer.score + CONTEXT_SCORE_STEP * context_sign, lit(0.0)),
            lit(1.0),
        )
        return struct(
            match.start.alias("start"),
            lit(order).alias("order"),
            lit(recognizer.kind).alias("kind"),
            match.end.alias("end"),
            F.round(score, 6).alias("score"),
        )

    candidates = find_matches(text, recognizer.pattern)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.validator(match.value)
    )
    return F.filter(
        transform(valid_matches, to_scored_span), lambda span: span.score >= min_score
    )


def _context_word_flag(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the words (case-insensitive), otherwise 0."""
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return (
        context.rlike(rf"(?i)\b(?:{alternatives})\b").cast("int") if words else lit(0)
    )
