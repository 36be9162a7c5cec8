"""Tests that scoring output for a large portfolio is clustered by prediction."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from ratewright.queries.catalog import QUERIES


@pytest.mark.parametrize("name", ["scored_policies"])
def test_equal_premiums_are_contiguous_within_each_file(plain_book, as_if_large, name):
    scored_df = QUERIES[name](plain_book.spark, plain_book.data_dir)
    assert scored_df.count() == plain_book.risks().count()
    for path in scored_df.inputFiles():
        premiums = pq.read_table(path)["selected_pure_premium"].drop_null().to_pylist()
        assert len(list(groupby(premiums))) == len(set(premiums))
