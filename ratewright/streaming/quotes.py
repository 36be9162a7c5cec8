"""Price and monitor quote requests as they arrive. The tariff is reloaded for every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratewright.operators.quotes import PRICE_COLUMNS, daily_quotes, price_quotes
from ratewright.streaming.plumbing import StreamDestination

_DAILY_QUOTES_TABLE = "daily_quotes"


def start_quote_pricing(
    requests: DataFrame, factors: DataFrame, destination: StreamDestination
) -> StreamingQuery:
    """Append one price per quote, deduplicating resubmitted requests."""
    return destination.append(price_quotes(requests, factors).select(*PRICE_COLUMNS))


def start_daily_quotes(
    requests: DataFrame, factors: DataFrame, destination: StreamDestination
) -> StreamingQuery:
    """Maintain quote metrics by day and recommendation (at most five rows per day)."""
    return destination.commit_batches(
        daily_quotes(price_quotes(requests, factors)),
        "complete",
        lambda txn, daily_metrics: txn.replace(_DAILY_QUOTES_TABLE, daily_metrics),
    )


def read_daily_quotes(spark: SparkSession, destination: StreamDestination) -> DataFrame:
    """Read the daily quote metrics as of the last committed batch."""
    return destination.store(spark).read(_DAILY_QUOTES_TABLE)
