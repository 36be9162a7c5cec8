"""Test that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from ratewright.operators.sketches import estimate_distinct_risks
from ratewright.queries import experience, quality
from ratewright.settings import RATING_COLUMNS
from tests.support import assert_same_rows, to_pandas


def test_claim_quantiles_are_within_rank_error_bound(odd_book):
    result = experience.approx_claim_quantiles(
        odd_book.spark, odd_book.data_dir
    ).collect()
    areas_pdf = to_pandas(
        odd_book.risks().select("policy_id", "area").distinct().fillna("none")
    )
    claims_pdf = (
        to_pandas(odd_book["claims"])
        .dropna()
        .query("claim_amount > 0")
        .merge(areas_pdf)
    )
    assert len(result) == 6 * claims_pdf["area"].nunique()
    for row in result:
        amounts = claims_pdf["claim_amount"][claims_pdf["area"] == (row.area or "none")]
        rank = len(amounts) * row.per_mille / 1000
        tolerance = 0.0005 * len(amounts) + 1
        assert row.claim_rows == len(amounts) and (amounts == row.claim_amount).any()
        assert (amounts < row.claim_amount).sum() <= rank + tolerance
        assert (amounts <= row.claim_amount).sum() >= rank - tolerance


def test_distinct_counts_are_within_five_percent(odd_book):
    result = quality.approx_distinct_risks(odd_book.spark, odd_book.data_dir).collect()
    points = (
        odd_book.risks().select("region_code", "policy_id", *RATING_COLUMNS).collect()
    )
    assert len(result) == len({point.region_code for point in points}) + 1
    for row in result:
        group_points = [
            point for point in points if row.whole_book or point[0] == row.region_code
        ]
        ids = {point[1] for point in group_points} - {None}
        cells = {point[2:] for point in group_points}
        assert row.policy_rows == len(group_points)
        assert row.distinct_policies == pytest.approx(len(ids), rel=0.05, abs=2)
        assert row.distinct_cells == pytest.approx(len(cells), rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(plain_book):
    risks_df = plain_book.risks()
    duplicated_df = risks_df.union(risks_df).repartition(7)
    assert_same_rows(
        *(
            estimate_distinct_risks(df).drop("policy_rows")
            for df in (risks_df, duplicated_df)
        )
    )


def test_region_with_only_null_ids_has_zero_distinct_policies(plain_book):
    null_ids_df = (
        plain_book.risks()
        .drop("policy_id")
        .selectExpr("*", "bigint(NULL) AS policy_id")
    )
    assert {
        row.distinct_policies for row in estimate_distinct_risks(null_ids_df).collect()
    } == {0}
