"""Format constants as SQL literals so long generated expressions reach Spark in a single call."""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Integral


def literal(value: str | float | Iterable) -> str:
    """Format a string, number or (nested) sequence of them as a Spark SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, Iterable):
        return f"array({literal_list(value)})"
    if not math.isfinite(value):
        return f"double('{float(value)}')"
    # Without the D suffix, Spark would parse 0.7 as DECIMAL instead of DOUBLE.
    number = str(value) if isinstance(value, Integral) else f"{float(value)!r}D"
    return f"({number})" if number.startswith("-") else number


def literal_list(values: Iterable) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)
