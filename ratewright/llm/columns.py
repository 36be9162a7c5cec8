"""String and array column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    element_at,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of an array function inside ``body``.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(values: Column) -> Column:
    """Return the n + 1 prefix sums of an integer array, starting with 0.

    Appending to an array copies it, so the sums are computed in blocks of sqrt(n) values.
    """

    def cumulative_sums(start: Column, items: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        return transform(
            indices(block_size),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        block_prefix_sums = zip_with(
            F.slice(cumulative_sums(lit(0), block_totals), 1, size(blocks)),
            blocks,
            lambda start, block: F.slice(cumulative_sums(start, block), 2, size(block)),
        )
        return array_prepend(flatten(block_prefix_sums), 0)

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def pack_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(*keys, struct("*").alias("row"))


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated_df = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("long"))
