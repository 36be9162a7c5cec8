"""End-to-end tests for the pricing run, the calculator and the full refresh."""

import csv
import json
import os
import shutil

import pytest
import yaml

from ratewright.models.tariff_models import fit_on_training_rows, build_model_set
from ratewright.operators.scenarios import (
    get_base_multiplier,
    summarise_portfolio_by_scenario,
)
from ratewright.operators.scoring import score
from ratewright.plans.buildup import publish_premium_buildup
from ratewright.plans.pricing_run import parse_sample_size, run_pricing
from ratewright.plans.results import read_report, read_summary
from tests.books import policies, make_policy


@pytest.fixture(scope="module")
def models(odd_book):
    return build_model_set(fit_on_training_rows(odd_book.model_points()))


@pytest.fixture(scope="module")
def scored(odd_book, models):
    return score(
        odd_book.model_points(), models, get_base_multiplier(odd_book["scenarios"])
    )


def raise_injected_failure(*args, **kwargs):
    raise InterruptedError("made to fail by the test")


def read_csv_rows(path):
    with open(path, newline="") as file:
        return list(csv.DictReader(file))


def test_premium_buildup_overwrites_previous_output_and_preserves_scenario_order(
    spark, tmp_path
):
    loadings = dict(
        loss_trend=0.1, expense_load=0.5, target_loss_ratio=0.5, profit_load=0.2
    )
    scenarios = {
        "zero": {**loadings, "target_loss_ratio": 0},
        "base": {**loadings, "owner": "me"},
    }
    policies_df = policies(
        spark, make_policy(1), make_policy(1), make_policy(2, area="?")
    )
    models = {"frequency": {}, "severity": {}, "pure_premium": {}}
    (tmp_path / "input").mkdir()
    for config in ({"stale": loadings, "base": loadings}, scenarios):
        (tmp_path / "input/scenarios.yaml").write_text(
            yaml.safe_dump(config, sort_keys=False)
        )
        zero_row, base_row = publish_premium_buildup(
            str(tmp_path), policies_df, models
        ).collect()
    assert zero_row == (1, "zero", "", 1, None, None, None, None)
    assert base_row == pytest.approx((2, "base", "", 1, 1.1, 1.65, 3.3, 3.96))
    csv_rows = read_csv_rows(tmp_path / "buildup/premium_buildup.csv")
    assert [row["scenario"] for row in csv_rows] == list(scenarios)


@pytest.mark.parametrize("size", ["all", "1e5", "", 2.5, 0, -3, True, None])
def test_parse_sample_size_rejects_invalid_values(size):
    with pytest.raises(ValueError, match="sample size"):
        parse_sample_size(size)
