"""Tests for filtering out policies without claims before the shuffle join."""

import pytest

from ratewright.operators import joins
from ratewright.sources.workspace import materialize


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    ids_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS policy_id", "id % 10 = 0 AS claims"
    )
    filtered_df = joins.prefilter_by_keys(
        ids_df, materialize(ids_df.filter("claims"), "claims")
    )
    counts = dict(filtered_df.groupBy("claims").count().collect())
    assert counts[True] == 5_000 and counts[False] < 3_000
