"""Detect credentials with known patterns, and unlabelled keys with statistical randomness tests.

Built-in functions match the known patterns and extract long tokens, so the full text never reaches
Python. Each token's encoding is inferred from its characters before the randomness tests are run.
Within a document, the most random tokens are reported as long as the expected proportion of false
positives stays within the false discovery rate (FDR). No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, sort_array, struct, transform

from ratewright.llm.batches import doc_id_ddl
from ratewright.llm.columns import sanitize_text
from ratewright.llm.spans import find_matches

FALSE_DISCOVERY_RATE = 0.05

# Patterns that are reported without randomness testing, listed in tie-break order.
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
SECRET_PATTERNS = {
    "assign": f"{_LABEL_PATTERN}{_VALUE_CHAR_PATTERN}+",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
_LONG_ASSIGNMENT_PATTERN = f"^{_LABEL_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}"

# The tests have too little statistical power on shorter tokens.
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"

# Maps each encoding to its token regex and the character classes of its alphabet; the first match
# is used. Single-case letters with no digit are treated as a word and tested against base62.
ENCODINGS = {
    "hex": ("[0-9a-f]+", (digits, "abcdef")),
    "upper_hex": ("[0-9A-F]+", (digits, "ABCDEF")),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", (ascii_uppercase, "234567")),
    "base36": ("(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    "base62": ("[A-Za-z0-9]+", (ascii_uppercase, ascii_lowercase, digits)),
    "base64": ("[A-Za-z0-9+/]+", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    "base64url": ("[A-Za-z0-9_-]+", (ascii_uppercase, ascii_lowercase, digits + "-_")),
}

# Minimum evidence against randomness, in nats, added by each character of a word, name or path.
STRUCTURE_PER_CHARACTER = 0.4
# Prior probability that a long token is random.
PRIOR_RANDOM = 0.25

_SPAN_SCHEMA = "struct<start:int,order:int,kind:string,end:int,false_alarm:double>"


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for every row, including null and duplicate IDs.

    Null or empty text has no spans. A span is (start, order, kind, end, false_alarm), sorted by
    start and then by ``SECRET_PATTERNS`` order; an assignment span includes its label. A token that
    passes the randomness tests and is not contained in a pattern match has the kind
    ``random_<encoding>``, with its false positive probability in ``false_alarm``.
    """
    texts = documents.select("doc_id", sanitize_text())
    tokens = transform(
        find_matches(texts.text, TOKEN_PATTERN),
        lambda match: struct(match.start.alias("start"), match.value.alias("value")),
    )
    candidates = texts.select(
        "doc_id", _find_pattern_spans(texts.text).alias("spans"), tokens.alias("tokens")
    )

    def add_random_token_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["spans"].to_pylist(), batch["tokens"].to_pylist(), strict=True
            )
            spans = [
                pattern_spans + _find_random_token_spans(tokens, pattern_spans, rate)
                for pattern_spans, tokens in rows
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, batch["spans"].type),
                }
            )

    detections = candidates.mapInArrow(
        add_random_token_spans, f"{doc_id_ddl(texts)}, spans array<{_SPAN_SCHEMA}>"
    )
    return detections.withColumn("spans", sort_array("spans"))


def infer_encoding(token: str) -> str | None:
    """Return the name of the first encoding that matches the token, or None."""
    matching = (
        name for name, (pattern, _) in ENCODINGS.items() if re.fullmatch(pattern, token)
    )
    return next(matching, None)


def randomness_p_values(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis of independent, uniform symbols."""
    char_classes = ENCODINGS[encoding][1]
    alphabet = "".join(char_classes).encode()
    symbol_bytes = token.encode().translate(
        bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    )
    symbols = np.frombuffer(symbol_bytes, np.uint8)
    class_sizes = np.array([len(chars) for chars in char_classes])
    symbol_classes = np.repeat(np.arange(len(char_classes)), class_sizes)[symbols]
    return {
        "symbol_uniformity": _uniformity_p_value(
            symbols, np.full(len(alphabet), 1 / len(alphabet))
        ),
        "class_uniformity": _uniformity_p_value(
            symbol_classes, class_sizes / len(alphabet)
        ),
        "runs": _runs_p_value(symbol_classes, class_sizes / len(alphabet)),
        "serial_correlation": _serial_correlation_p_value(symbols),
    }


def local_false_discovery_rate(token: str, encoding: str) -> float:
    """Return the local FDR, the posterior probability that the token is not random.

    Fisher's statistic, the sum of -ln p over m tests, follows Gamma(m) for a random token.
    Structured text is modelled as Gamma(m + STRUCTURE_PER_CHARACTER * length), so passing the tests
    is stronger evidence for a longer token.
    """
    p_values = randomness_p_values(token, encoding).values()
    fisher_statistic = max(-sum(math.log(max(p, 1e-300)) for p in p_values), 1e-9)
    # Cap at 40 nats: random tokens never reach that, so it indicates structure at any length.
    shape_shift = min(STRUCTURE_PER_CHARACTER * len(token), 40.0)
    n_tests = len(p_values)
    log_likelihood_ratio = (
        shape_shift * math.log(fisher_statistic)
        + math.lgamma(n_tests)
        - math.lgamma(n_tests + shape_shift)
    )
    log_odds = log_likelihood_ratio + math.log((1 - PRIOR_RANDOM) / PRIOR_RANDOM)
    return (1 + math.tanh(log_odds / 2)) / 2


def select_discoveries(local_fdrs: Sequence[float], rate: float) -> np.ndarray:
    """Return the indices of the largest set of tokens whose mean local FDR is at most ``rate``.

    Tokens with a local FDR of 0.5 or more are never selected, even if the mean would allow it.
    """
    order = np.argsort(local_fdrs, kind="stable")
    sorted_fdrs = np.asarray(local_fdrs)[order]
    running_means = np.cumsum(sorted_fdrs) / np.arange(1, len(order) + 1)
    return order[(running_means <= rate) & (sorted_fdrs < 0.5)]


def _find_pattern_spans(text: Column) -> Column:
    def match_pattern(order: int, kind: str) -> Column:
        matches = find_matches(text, SECRET_PATTERNS[kind])
        if kind == "assign":
            matches = F.filter(
                matches, lambda match: match.value.rlike(_LONG_ASSIGNMENT_PATTERN)
            )
        spans = transform(
            matches, lambda m: struct(m.start, lit(order), lit(kind), m.end, lit(None))
        )
        return spans.cast(f"array<{_SPAN_SCHEMA}>")

    return sort_array(
        concat(
            *(match_pattern(order, kind) for order, kind in enumerate(SECRET_PATTERNS))
        )
    )


def _find_random_token_spans(
    tokens: list[dict], pattern_spans: list[dict], rate: float
) -> list[dict]:
    """Return the spans of one document's random tokens, excluding those inside a pattern span."""
    if not tokens:
        return []
    starts = np.array([span["start"] for span in pattern_spans])
    running_max_end = np.maximum.accumulate(
        [0, *(span["end"] for span in pattern_spans)]
    )
    spans = []
    for token in tokens:
        start = token["start"]
        unpadded = token["value"].rstrip("=")
        encoding = infer_encoding(unpadded)
        if encoding and running_max_end[
            np.searchsorted(starts, start, "right")
        ] < start + len(unpadded):
            spans.append(
                {
                    "start": start,
                    "order": len(SECRET_PATTERNS),
                    "kind": f"random_{encoding}",
                    "end": start + len(token["value"]),
                    "false_alarm": local_false_discovery_rate(unpadded, encoding),
                }
            )
    return [
        spans[i]
        for i in select_discoveries([span["false_alarm"] for span in spans], rate)
    ]


def _uniformity_p_value(values: np.ndarray, expected_probs: np.ndarray) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    expected = len(values) * expected_probs
    statistic = (
        (np.bincount(values, minlength=len(expected_probs)) - expected) ** 2 / expected
    ).sum()
    dof = len(expected_probs) - 1
    variance = 2 / (9 * dof)
    return _normal_tail(
        ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


def _runs_p_value(classes: np.ndarray, class_probs: np.ndarray) -> float:
    """Return the p-value of a runs test on character classes, assuming independent draws."""
    n_pairs = len(classes) - 1
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    n_changes = np.count_nonzero(np.diff(classes))
    return 2 * _normal_tail(
        abs(n_changes - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def _serial_correlation_p_value(symbols: np.ndarray) -> float:
    """Return the p-value of a circular lag-1 autocorrelation test, or 0 for a constant token."""
    centred = symbols - symbols.mean()
    n = len(symbols)
    if not centred.any():
        return 0.0
    correlation = centred @ np.roll(centred, 1) / (centred @ centred)
    std_dev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return 2 * _normal_tail(abs(correlation + 1 / (n - 1)) / std_dev)


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
