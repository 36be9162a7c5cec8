"""Tests for mix drift, loss development and the rate review on hand-computed cases."""

import math

import pytest

from ratewright.models.tariff_models import fit_on_training_rows, build_model_set
from ratewright.operators.model_points import clean_policies
from ratewright.operators.monitoring import compute_loss_development, compute_mix_drift
from ratewright.operators.scoring import score
from ratewright.plans.rate_review import decompose_premium_movement
from ratewright.queries.fitting import rate_review_run
from ratewright.queries.preparation import model_points_refresh
from ratewright.sources.model_store import MODELS_TABLE, load_models
from ratewright.sources.schemas import LATE_CLAIM_SCHEMA, QUOTE_REQUEST_SCHEMA
from ratewright.sources.store import VersionedStore
from ratewright.sources.tables import create_small_dataframe
from tests.books import claims, make_dataframe, policies, make_policy
from tests.support import collect_by_key


def make_portfolio_df(spark, areas):
    return clean_policies(
        policies(spark, *(make_policy(i, area=area) for i, area in enumerate(areas, 1)))
    )


@pytest.mark.parametrize(
    "in_book, quoted, index",
    [
        ("AAAB", "aAab", 0),
        ("AAAB", "ABBB", 2 * 0.5 * math.log(3)),
        ("A" * 50, "AAB", math.log(1.5) / 3 + (1 / 3 - 0.01) * math.log(100 / 3)),
        ("AB", "A" * 10, 0.5 * math.log(2) + 0.45 * math.log(10)),
    ],
    ids=["lower case", "shifted", "only quoted", "only in the book"],
)
def test_population_stability_index(spark, in_book, quoted, index):
    quotes_df = make_dataframe(
        spark, QUOTE_REQUEST_SCHEMA, ({"area": area} for area in quoted)
    )
    drift_df = compute_mix_drift(make_portfolio_df(spark, in_book), quotes_df).filter(
        "rating_variable = 'area'"
    )
    psi_by_level = dict(drift_df.select("rating_level", "variable_drift").collect())
    assert psi_by_level == pytest.approx({"A": index, "B": index})


def test_loss_development_deduplicates_late_claims_and_caps_losses(spark):
    known_claims_df = claims(spark, (1, 100), (2, 150_000), (3, 50))
    late_rows = [
        (1, 1, 60),
        (1, 1, 60),
        (2, 2, 90_000),
        (3, 3, -80),
        (4, 9, 7),
        (5, 4, 10),
    ]
    notices_df = create_small_dataframe(
        spark,
        [(notice_id, None, *claim) for notice_id, *claim in late_rows],
        LATE_CLAIM_SCHEMA,
    )
    rows = compute_loss_development(
        make_portfolio_df(spark, "ABBC"), known_claims_df, notices_df, ["area"]
    ).collect()
    assert {row.area: row[1:] for row in rows} == {
        "A": (0.5, 100, 160, 320, 1.6),
        "B": (1, 150_050, 200_000, 200_000, 200_000 / 150_050),
        "C": (0.5, 0, 10, 20, None),
    }


def test_premium_movement_decomposes_into_mix_and_refit_effects(spark):
    def make_models(area_b_relativity):
        coefficients = {"area=B": math.log(area_b_relativity)}
        return {"frequency": coefficients, "severity": {}, "pure_premium": coefficients}

    report_df = decompose_premium_movement(
        make_portfolio_df(spark, "AABC?"),
        make_portfolio_df(spark, "AB"),
        make_models(3),
        make_models(5),
    )
    rows_by_level = collect_by_key(
        report_df.filter("rating_variable IN ('area', 'book')"), "rating_level"
    )
    assert rows_by_level[None][2:] == pytest.approx((2, 1, 1.5, 2, 3, 4 / 3, 1.5))
    assert rows_by_level["B"][2:] == pytest.approx((0.5, 0.5, 3, 3, 5, 1, 5 / 3))
    assert rows_by_level["C"][2:] == (0.5, 0, 1, None, None, None, None)


def test_rate_review_refits_on_updated_portfolio_and_saves_both_versions(
    odd_book, tmp_path
):
    spark = odd_book.spark
    data_dir = odd_book.data_dir
    summary_row = (
        rate_review_run(spark, data_dir, str(tmp_path))
        .filter("rating_variable = 'book'")
        .first()
    )
    store = VersionedStore(spark, str(tmp_path / "review"))
    points_by_version = {
        "opening": odd_book.model_points(),
        "closing": model_points_refresh(spark, data_dir),
    }
    for version, points_df in points_by_version.items():
        saved_models = load_models(store.read(MODELS_TABLE), version)
        expected_models = build_model_set(fit_on_training_rows(points_df))
        assert saved_models == {
            name: pytest.approx(model, abs=1e-8)
            for name, model in expected_models.items()
        }
        scored_df = score(points_df, saved_models).dropna(
            subset="selected_pure_premium"
        )
        (mean_premium,) = scored_df.selectExpr(
            "sum(exposure * selected_pure_premium) / sum(exposure)"
        ).first()
        assert summary_row[f"{version}_pure_premium"] == pytest.approx(mean_premium)
    assert [row.converged for row in store.read("convergence").collect()] == [True] * 6
