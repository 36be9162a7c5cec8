"""Tests that incremental merges match a full rebuild regardless of batching, order, replays and failures."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from ratewright.operators.model_points import build_model_points, clean_policies
from ratewright.operators.monitoring import compute_premium_movement
from ratewright.operators.reshaping import union_by_name
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.operators.scoring import score
from ratewright.plans.incremental import ClaimTotalsTable, ModelPointTable, PolicyTable
from ratewright.queries.duckdb_sql import build_duckdb_sql
from ratewright.queries.preparation import model_points_refresh
from ratewright.queries.pricing import amendment_premium_movement
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.schemas import (
    CLAIM_SCHEMA,
    LATE_CLAIM_SCHEMA,
    POLICY_AMENDMENT_SCHEMA,
)
from ratewright.sources.store import VersionedStore
from ratewright.sources.tables import create_small_dataframe
from tests.books import claims, make_dataframe, policies, make_policy
from tests.support import assert_same_rows, run_duckdb


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path))


def make_late_claims_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(notice_id, None, *claim) for notice_id, *claim in rows],
        LATE_CLAIM_SCHEMA,
    )


def make_amendments_df(spark, *rows):
    """Build amendments from (amendment id, day of change, policy id, new age or None to cancel) tuples."""
    records = [
        make_policy(policy_id, driv_age=age)
        | {
            "amendment_id": amendment_id,
            "changed_at": datetime(2025, 1, day),
            "cancelled": age is None,
        }
        for amendment_id, day, policy_id, age in rows
    ]
    return make_dataframe(spark, POLICY_AMENDMENT_SCHEMA, records)


def test_claim_notices_are_merged_exactly_once(spark, store, monkeypatch):
    def fail_update(*args):
        raise InterruptedError("made to fail by the test")

    totals = ClaimTotalsTable(store)
    totals.open(claims(spark, (1, 100), (1, None), (2, 5), (None, 9)))
    first_batch_df = make_late_claims_df(
        spark, (1, 1, -30), (1, 1, -30), (2, 1, -30), (3, None, 7)
    )
    second_batch_df = make_late_claims_df(spark, (2, 1, -30), (4, 3, float("nan")))
    totals.merge(first_batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "update", fail_update)
        totals.merge(second_batch_df)
    assert sorted(totals.read().collect()) == [(1, 4, 2, 40), (2, 1, 0, 5)]

    totals.merge(second_batch_df)
    totals.compact()
    totals.merge(first_batch_df)
    assert sorted(totals.read().collect()) == [
        (1, 4, 2, 40),
        (2, 1, 0, 5),
        (3, 1, 1, 0),
    ]


def test_stale_amendment_does_not_overwrite_or_reinstate_policy(spark, store):
    table = PolicyTable(store)
    table.open(
        policies(
            spark,
            make_policy(1),
            make_policy(1),
            make_policy(2),
            make_policy(3),
            make_policy(None),
        )
    )
    table.merge(
        make_amendments_df(
            spark, (1, 9, 1, 41), (2, 9, 2, None), (3, 9, 3, None), (4, 9, 4, 44)
        )
    )
    table.compact()
    table.merge(
        make_amendments_df(
            spark, (5, 2, 1, 51), (6, 2, 2, 52), (7, 9, 3, 53), (8, 9, None, 58)
        )
    )
    rows = (
        table.read()
        .select("policy_id", "driv_age", "amendment_id")
        .sort("policy_id")
        .collect()
    )
    assert rows == [(None, 35, None), (1, 41, 1), (3, 53, 7), (4, 44, 4)]


def test_amendment_merge_is_order_independent_and_idempotent(odd_book, store):
    table = PolicyTable(store)
    amendments_df = odd_book["policy_amendments"]
    table.open(odd_book["policies"])
    for batch_id in (2, 0, 1, 2):
        table.merge(amendments_df.filter(pmod(F.hash("amendment_id"), 3) == batch_id))
    assert_same_rows(
        table.read(),
        run_duckdb(build_duckdb_sql("amended_policies"), odd_book.data_dir),
    )
    replay_path = store.latest().paths("policy_records_changes")[-1]
    assert store.spark.read.schema(amendments_df.schema).parquet(replay_path).isEmpty()


def test_premium_movement_matches_hand_computed_values(spark):
    policies_df = policies(
        spark,
        make_policy(1),
        make_policy(1),
        make_policy(2),
        make_policy(3),
        make_policy(5, exposure=0),
    )
    amendments_df = make_amendments_df(
        spark, (1, 1, 1, 20), (2, 1, 2, None), (3, 1, 4, 35), (4, 1, 5, 999)
    )
    coefficients = {"driv_age_band=18-24": math.log(11)}
    models = {"frequency": {}, "severity": {}, "pure_premium": coefficients}
    assert {
        row[0]: row[1:]
        for row in compute_premium_movement(
            policies_df, amendments_df, models, 2.0
        ).collect()
    } == {
        "changed": pytest.approx((1, 1, 0.5, 2, 4, 2)),
        "removed": pytest.approx((1, 0.5, 0, 1, 0, -1)),
        "added": pytest.approx((2, 0, 1, 0, 1, 1)),
    }


def test_premium_movements_sum_to_total_premium_change(odd_book):
    def compute_total_premium(policies_df):
        multiplier = get_base_multiplier(odd_book["scenarios"])
        scored_df = score(clean_policies(policies_df), odd_book.models(), multiplier)
        return scored_df.selectExpr("sum(exposure * technical_premium)").first()[0]

    spark = odd_book.spark
    data_dir = odd_book.data_dir
    amended_df = spark.createDataFrame(
        run_duckdb(build_duckdb_sql("amended_policies"), data_dir)
    )
    total_change = sum(
        row.premium_change
        for row in amendment_premium_movement(spark, data_dir).collect()
    )
    assert total_change == pytest.approx(
        compute_total_premium(amended_df) - compute_total_premium(odd_book["policies"])
    )


def test_model_point_refresh_matches_full_rebuild(odd_book, store):
    spark, book = odd_book.spark, odd_book
    amended_df = spark.createDataFrame(
        run_duckdb(build_duckdb_sql("amended_policies"), book.data_dir)
    )
    all_claims_df = book["claims"].union(
        book["late_claims"].distinct().select(CLAIM_SCHEMA.names)
    )
    expected = build_model_points(amended_df, all_claims_df).toArrow()
    assert_same_rows(model_points_refresh(spark, book.data_dir, store.root), expected)

    table = ModelPointTable(store)
    table.refresh(book["policy_amendments"], book["late_claims"])
    assert_same_rows(table.read(), expected)
    affected_ids_df = union_by_name(
        book["policy_amendments"], book["late_claims"]
    ).select("policy_id")
    assert (
        store.read("model_points_changes")
        .select("policy_id")
        .subtract(affected_ids_df)
        .isEmpty()
    )
