"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_physical_plan

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ré", "ta", "vo", "ün", "pe", "da", "ri")

# Null, empty and blank texts, non-Latin scripts, control characters and a non-BMP letter.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "One",
    "İẞ ΣΑΣ é",
    "a\x00b\x1c\x85c\xa0d",
    "𝒳 😀 漢字",
    "﻿x",
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "spans",
    "kept",
    "count",
    "text_hash",
    "size",
    "draw",
    "Matches",
    "a.b",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: Sequence[str | None],
) -> DataFrame:
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def collect_as_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def has_python_operator(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
