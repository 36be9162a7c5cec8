"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.queries import (
    deliveries,
    experience,
    fitting,
    preparation,
    pricing,
    quality,
    quoting,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        preparation,
        deliveries,
        quality,
        experience,
        fitting,
        pricing,
        quoting,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
