"""Tests for the pricing run's output files on a large portfolio."""

from ratewright.operators.scenarios import get_base_multiplier
from ratewright.operators.scoring import score
from ratewright.plans.pricing_run import FULL_BOOK, run_pricing
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.text_files import read_extract, write_book_csv
from ratewright.sources.workspace import materialize
from tests.books import EDGE_CASE_STRINGS, policies, make_policy
from tests.support import assert_same_rows


def test_compressed_extract_round_trips_edge_case_strings(spark, as_if_large, tmp_path):
    policies_df = policies(
        spark, *(make_policy(1, veh_brand=text) for text in EDGE_CASE_STRINGS)
    )
    write_book_csv(materialize(policies_df, "made up"), str(tmp_path / "extract"))
    assert list(tmp_path.glob("extract/*.csv.gz"))
    extract_df = read_extract(spark, str(tmp_path / "extract"), POLICY_SCHEMA)
    assert_same_rows(extract_df, policies_df)
