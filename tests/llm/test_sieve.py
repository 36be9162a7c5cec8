"""Test that Bloom-filtered joins are exact, even when the filter is far too small."""

import pytest

from ratewright.llm import sieve
from tests.llm.corpus import collect_as_multiset


@pytest.mark.parametrize("words", [1, 16, sieve.FILTER_WORDS])
def test_join_results_are_independent_of_bloom_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    predicate = "key IS NULL OR key % 5 = 0"
    keys_df = df.filter(predicate).select("key").distinct()
    assert collect_as_multiset(
        sieve.bloom_inner_join(df, keys_df, ["key"])
    ) == collect_as_multiset(df.filter(predicate))
    assert collect_as_multiset(
        sieve.bloom_anti_join(df, keys_df, ["key"])
    ) == collect_as_multiset(df.filter(f"NOT ({predicate})"))
