"""Test that stored tables compress well and round-trip without data loss."""

import pyarrow.parquet as pq

from ratewright.sources.sizing import get_input_size_bytes
from ratewright.sources.store import VersionedStore
from tests.support import assert_same_rows


def test_sorted_ids_are_stored_compactly(spark, tmp_path):
    quotes_df = spark.range(200_000).selectExpr("nullif(3 * id, 0) AS quote_id")
    stored_df = VersionedStore(spark, str(tmp_path)).replace("quotes", quotes_df)
    assert get_input_size_bytes(stored_df) < 20_000
    assert_same_rows(pq.read_table(next(tmp_path.glob("quotes/v*"))), quotes_df)


def test_bucketed_table_is_stored_compactly(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr("nullif(3 * id, 0) AS policy_id")
    with VersionedStore(spark, str(tmp_path)).commit() as transaction:
        stored_df = transaction.replace("ids", ids_df, key="policy_id")
    assert get_input_size_bytes(stored_df) < 200_000
    assert_same_rows(stored_df, ids_df)
