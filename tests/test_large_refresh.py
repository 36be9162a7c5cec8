"""Tests for refreshing the stored model points of a large portfolio."""

from ratewright.operators.amendments import apply_amendments, deduplicate_notices
from ratewright.operators.model_points import build_model_points
from ratewright.queries.preparation import model_points_refresh
from ratewright.sources import sizing
from ratewright.sources.store import VersionedStore
from tests.support import assert_same_rows


def test_bucket_count_scales_with_input_size(
    odd_book, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        sizing, "TASK_BYTES", sizing.get_input_size_bytes(odd_book["policies"]) // 6
    )
    points_df = model_points_refresh(odd_book.spark, odd_book.data_dir, str(tmp_path))
    amended_df = apply_amendments(odd_book["policies"], odd_book["policy_amendments"])
    late_claims_df = deduplicate_notices(odd_book["late_claims"]).select(
        "policy_id", "claim_amount"
    )
    assert_same_rows(
        points_df,
        build_model_points(amended_df, odd_book["claims"].unionByName(late_claims_df)),
    )
    assert (
        VersionedStore(odd_book.spark, str(tmp_path))
        .latest()
        .buckets["model_points"][1]
        >= 6
    )
