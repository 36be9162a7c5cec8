"""Tests for the modelling and database preparation rules on hand-computed edge cases."""

import math

import pytest

from ratewright.operators.model_points import (
    build_database_points,
    build_model_points,
    is_ratable,
)
from ratewright.operators.reconciliation import compare_rules, reconcile_losses
from ratewright.settings import Banding, Caps
from tests.books import claims, policies, make_policy
from tests.support import collect_by_key

BAND_COLUMNS = (
    "driv_age_band",
    "veh_age_band",
    "bonus_malus_band",
    "veh_power_band",
    "density_band",
)


@pytest.fixture(scope="module")
def book(spark):
    policies_df = policies(
        spark,
        make_policy(1),
        make_policy(2, claim_nb=2),
        make_policy(3, claim_nb=2),
        make_policy(4, claim_nb=1),
        make_policy(5, claim_nb=6, exposure=2),
        make_policy(6, claim_nb=1),
        make_policy(7, claim_nb=1),
        make_policy(8),
        make_policy(9, claim_nb=1, exposure=0),
        make_policy(10, exposure=None),
        make_policy(11, exposure=1e-9),
        make_policy(
            12, driv_age=17, veh_age=-1, bonus_malus=-1, veh_power=0, density=100.5
        ),
        make_policy(
            13,
            driv_age=121,
            veh_age=121,
            bonus_malus=401,
            veh_power=100,
            density=100001,
        ),
        make_policy(14, area="G", veh_gas="Electric", density=-5),
        make_policy(15, claim_nb=1),
        make_policy(15, claim_nb=1),
    )
    claims_df = claims(
        spark,
        *[(2, 150_000), (2, 150_000), (3, 500), (3, -200), (4, 250_000), (5, 1200)],
        *[(6, None), (8, 400), (9, 100), (15, 700), (99, 50), (99, 60)],
    )
    return policies_df, claims_df


@pytest.fixture(scope="module")
def modelled(book):
    return collect_by_key(build_model_points(*book), "policy_id")


@pytest.fixture(scope="module")
def in_database(book):
    return collect_by_key(build_database_points(*book), "policy_id")


@pytest.mark.parametrize(
    "policy_id, column, by_modelling_rules, by_database_rules",
    [
        (1, "claim_amount", 0, 0),
        (1, "avg_claim_amount", 0, None),
        (1, "log_density", math.log(1000), 3),
        (2, "claim_amount", 200_000, 300_000),
        (2, "avg_claim_amount", 100_000, 150_000),
        (3, "claim_amount", 300, 500),
        (4, "claim_amount", 200_000, 200_000),
        (5, "claim_nb", 4, 4),
        (5, "exposure", 1, 1),
        (5, "frequency", 4, 3),
        (5, "avg_claim_amount", 300, 200),
        (5, "pure_premium", 1200, 600),
        (5, "count_mismatch", True, 1),
        (6, "claim_rows", 1, 1),
        (6, "count_mismatch", False, 0),
        (6, "zero_amount_claim", True, 1),
        (7, "count_mismatch", True, 1),
        (8, "avg_claim_amount", 400, None),
        (11, "exposure", 1e-6, 1e-9),
        (14, "area", None, "G"),
        (14, "veh_gas", None, "Electric"),
        (14, "density_band", None, "Unknown"),
        (14, "log_density", 0, None),
        (15, "claim_amount", 700, 700),
    ],
)
def test_edge_case(
    modelled, in_database, policy_id, column, by_modelling_rules, by_database_rules
):
    assert modelled[policy_id][column] == pytest.approx(by_modelling_rules)
    assert in_database[policy_id][column] == pytest.approx(by_database_rules)


def test_banding_of_boundary_and_out_of_range_values(modelled, in_database):
    assert [modelled[12][band] for band in BAND_COLUMNS] == [
        "18-24",
        "0-1",
        None,
        "1-5",
        "101-500",
    ]
    assert [in_database[12][band] for band in BAND_COLUMNS] == ["Unknown"] * 2 + [
        "<50"
    ] + ["Unknown"] * 2
    assert [modelled[13][band] for band in BAND_COLUMNS] == [None] * 5
    assert [in_database[13][band] for band in BAND_COLUMNS] == [
        "70+",
        "31+",
        "160+",
        "13+",
        "5001+",
    ]


def test_is_ratable_requires_all_predictors_but_not_density_band(spark):
    policies_df = policies(
        spark,
        make_policy(1, density=-5),
        make_policy(2, density=1e6),
        make_policy(3, density=math.nan),
        make_policy(4, area="A,B"),
        make_policy(5, veh_age=-2),
    )
    ratable_df = build_model_points(policies_df, claims(spark)).filter(is_ratable())
    assert set(collect_by_key(ratable_df, "policy_id")) == {1, 2}


def test_handles_missing_and_out_of_range_values(spark):
    policies_df = policies(
        spark,
        make_policy(None, claim_nb=math.nan),
        make_policy(0, claim_nb=1e300),
        make_policy(2, claim_nb=-0.5),
        make_policy(3, exposure=math.nan),
    )
    points = collect_by_key(
        build_model_points(policies_df, claims(spark, (None, 100))), "policy_id"
    )
    assert set(points) == {None, 0, 2}
    assert [points[None].claim_nb, points[None].claim_nb_recorded] == [0, None]
    assert [points[policy_id].claim_amount for policy_id in (None, 0)] == [0, 0]
    assert [points[policy_id].count_mismatch for policy_id in (None, 0, 2)] == [
        False,
        True,
        False,
    ]


def test_caps_are_configurable(book):
    points = collect_by_key(
        build_model_points(*book, Caps(max_loss=1000, max_exposure=3)), "policy_id"
    )
    assert (points[5].claim_amount, points[5].exposure) == (1000, 2)


def test_banding_requires_one_more_edge_than_levels():
    with pytest.raises(ValueError, match="3 strictly rising edges"):
        Banding("age_band", ("young", "old"), (0, 50), 0)


def test_compare_rules_flags_expected_differences(book):
    differences = collect_by_key(compare_rules(*book), "policy_id")
    ids_by_flag = {
        flag: {policy_id for policy_id, row in differences.items() if row[flag]}
        for flag in (
            "amount_differs",
            "exposure_differs",
            "frequency_differs",
            "levels_differ",
        )
    }
    assert list(ids_by_flag.values()) == [{2, 3}, {11}, {5}, {12, 13, 14}]


def test_loss_reconciliation_balances(book):
    assert reconcile_losses(*book).first() == (
        552_810,
        110,
        100,
        700,
        0,
        150_000,
        403_300,
    )
