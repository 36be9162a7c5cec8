"""Find, format and replace text spans within each row, using built-in functions.

A span is a struct with ``start``, ``end`` and ``kind``. Offsets are zero-based code point positions
and the end is exclusive. No step rescans the text per span, so texts with many spans scale well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from ratewright.llm.columns import bind_once, indices, prefix_sums

CONTEXT_CHARS = 40

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, before, after).

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters of context, truncated at the
    adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return bind_once(
            prefix_sums(segment_lengths),
            lambda ends: transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ).otherwise(array()),
    )


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def audit_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a SHA-256 digest of the base spans, and all formatted spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span, in start order, with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, which takes the kind of the first span.
    """

    def rebuild_text(utf32_text: Column, boundaries: Column) -> Column:
        def build_segment(i: Column) -> Column:
            start = coalesce(get(boundaries, 2 * i - 1).at, lit(0))
            next_boundary = get(boundaries, 2 * i)
            n_bytes = coalesce(4 * (next_boundary.at - start), length(utf32_text))
            gap_bytes = concat(
                lit(_UTF32_BOM), substring(utf32_text, 4 * start + 1, n_bytes)
            )
            placeholder = concat(lit("<"), upper(next_boundary.kind), lit(">"))
            return concat_ws("", decode(gap_bytes, "UTF-32"), placeholder)

        return array_join(
            transform(indices(shiftright(size(boundaries), 1) + 1), build_segment), ""
        )

    def apply_replacements(bound_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing at an offset needs no scan.
        return bind_once(
            encode(text, "UTF-32"),
            lambda utf32_text: bind_once(
                _merged_span_boundaries(bound_spans),
                lambda boundaries: rebuild_text(utf32_text, boundaries),
            ),
        )

    return bind_once(
        spans,
        lambda bound_spans: when(
            size(bound_spans) > 0, apply_replacements(bound_spans)
        ).otherwise(text),
    )


def _merged_span_boundaries(spans: Column) -> Column:
    """Merge overlapping spans with a sweep line and return alternating start and end boundaries."""

    def to_events(field: str, delta: int) -> Column:
        return transform(
            spans,
            lambda span, i: struct(
                span[field].alias("at"),
                lit(delta).alias("step"),
                i.alias("order"),
                span.kind.alias("kind"),
            ),
        )

    return bind_once(
        sort_array(concat(to_events("start", 1), to_events("end", -1))),
        lambda events: bind_once(
            prefix_sums(events.step),
            lambda depth: F.filter(
                events, lambda _, i: (depth[i] == 0) | (depth[i + 1] == 0)
            ),
        ),
    )
