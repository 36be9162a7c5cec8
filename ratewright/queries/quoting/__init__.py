"""Price quote requests with the manually maintained rating factor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ratewright.operators.monitoring import compute_mix_drift
from ratewright.operators.rebalancing import rebalance_capped_rates
from ratewright.queries.book import Book, open_result_store
from ratewright.settings import QUOTE_DEFAULTS
