"""Tests for clustering similar risks in a large portfolio, regardless of input order."""

import pytest

from ratewright.operators.model_points import risk_sort_key
from ratewright.plans.pricing_run import FULL_BOOK, run_pricing
from ratewright.sources import sizing
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.sizing import stored_in_groups
from ratewright.sources.workspace import materialize
from tests.books import claims, policies, make_policy
from tests.support import assert_same_rows, get_physical_plan

SCENARIOS_YAML = (
    "base: {loss_trend: 0, expense_load: 0.1, target_loss_ratio: 0.7, profit_load: 0}"
)


def make_ten_risk_groups_df(spark):
    return policies(spark, *(make_policy(n, density=float(n % 10)) for n in range(200)))


@pytest.fixture
def in_groups(monkeypatch):
    monkeypatch.setattr(sizing, "GROUP_BYTES", 1)
    monkeypatch.setattr(sizing, "MAX_GROUPS", 3)


def test_grouping_preserves_duplicates_and_unratable_rows_without_shuffle(
    spark, in_groups, tmp_path
):
    edge_cases = [
        make_policy(1),
        make_policy(1),
        make_policy(None, area=None),
        make_policy(2, density=None),
        {},
    ]
    policies_df = materialize(policies(spark, *edge_cases), "records")
    with stored_in_groups(
        policies_df, str(tmp_path / "all"), risk_sort_key()
    ) as grouped_df:
        assert "Exchange" not in get_physical_plan(grouped_df)
        assert_same_rows(grouped_df, policies_df)
    with stored_in_groups(
        policies_df.filter("veh_age < -9"), str(tmp_path / "no"), risk_sort_key()
    ) as empty_df:
        assert empty_df.columns == POLICY_SCHEMA.names and empty_df.isEmpty()
