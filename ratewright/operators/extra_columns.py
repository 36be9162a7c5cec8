"""Policy file columns that are not in the declared schema.

They are stored in a single array column of (name, value) pairs to avoid name collisions with
computed columns, and are expanded only on export.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get

EXTRAS_COLUMN = "extras"


def expand_extra_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the extras column with one string column per name, null where a row has no value.

    A name that is empty or already used (case-insensitive) is prefixed with ``extra_`` until unique.
    """
    base_columns = [name for name in df.columns if name != EXTRAS_COLUMN]
    used_names = {"", *(name.lower() for name in base_columns)}
    extra_columns = []
    for name in names:
        alias = name
        while alias.lower() in used_names:
            alias = f"extra_{alias}"
        used_names.add(alias.lower())
        extra_columns.append(_get_extra_value(name).alias(alias))
    return df.select(*base_columns, *extra_columns)


def _get_extra_value(name: str) -> Column:
    pairs = col(EXTRAS_COLUMN)
    return get(pairs, array_position(pairs["name"], name).cast("int") - 1)["value"]
