"""Test holdout metrics and model comparisons against brute-force reference implementations."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from ratewright.functions.numeric import weighted_mae, weighted_rmse
from ratewright.models import regional
from ratewright.models.regional import fit_by_region
from ratewright.models.tweedie import evaluate_claim_count_series
from ratewright.queries import fitting
from tests.support import (
    collect_by_key,
    build_dense_design_matrix,
    fit_reference_glm,
    fit_reference_model,
    predict_reference_glm,
    get_model_inputs,
    to_pandas_with_folds,
)

MODEL_LABELS = {
    "frequency": "Frequency - Poisson GLM",
    "severity": "Severity - Gamma GLM",
    "pure_premium": "Aggregate Pure Premium - Tweedie GLM",
}


@pytest.fixture(scope="module")
def rows(odd_book):
    return to_pandas_with_folds(odd_book.model_points())


def compute_error_metrics(observed, predicted, weight):
    residuals = observed - predicted
    return np.average(residuals.abs(), weights=weight), math.sqrt(
        np.average(residuals**2, weights=weight)
    )


def compute_fold_metrics(points_pdf, fold, model_name):
    coefficients = fit_reference_model(
        points_pdf[points_pdf["fold"] != fold], model_name
    )
    test_pdf, observed, weight, _ = get_model_inputs(
        points_pdf[points_pdf["fold"] == fold], model_name
    )
    return len(test_pdf), *compute_error_metrics(
        observed, predict_reference_glm(test_pdf, coefficients), weight
    )


def tweedie_log_density(y, mean, scale, power, terms=400):
    """Compute the Tweedie log density directly from its compound Poisson-Gamma definition."""
    poisson_rate = mean ** (2 - power) / (scale * (2 - power))
    gamma_scale = scale * (power - 1) * mean ** (power - 1)
    counts = np.arange(1, terms)[:, None]
    shapes = counts * (2 - power) / (power - 1)
    log_gamma = np.vectorize(math.lgamma)
    loss = np.where(y > 0, y, 1)
    poisson_logpmf = (
        counts * np.log(poisson_rate) - poisson_rate - log_gamma(counts + 1)
    )
    gamma_logpdf = (
        shapes * np.log(loss / gamma_scale)
        - loss / gamma_scale
        - np.log(loss)
        - log_gamma(shapes)
    )
    return np.where(
        y > 0, np.logaddexp.reduce(poisson_logpmf + gamma_logpdf), -poisson_rate
    )


def test_weighted_mae_and_rmse(spark):
    df = spark.sql(
        "VALUES (0D, 1D, 3D), (4D, 1D, 1D), (9D, NULL, 5D) AS cases(y, mean, w)"
    )
    result = df.agg(
        weighted_mae("y", "mean", "w"), weighted_rmse("y", "mean", "w")
    ).first()
    assert result == pytest.approx((1.5, math.sqrt(3)))


@pytest.mark.parametrize("cells_per_task", [250_000, 150])
def test_single_task_and_distributed_regional_fits_match_reference(
    odd_book, rows, cells_per_task
):
    result = collect_by_key(
        fit_by_region(odd_book.risks(), cells_per_task), "region_code"
    )
    regions = rows.groupby("region_code", dropna=False)
    assert len(result) == regions.ngroups
    for region, region_pdf in regions:
        num_with_claims = (region_pdf["claim_nb"] > 0).sum()
        x = pd.DataFrame(
            {
                "one": 1.0,
                "score": region_pdf["bonus_malus"] / 100,
                "log": region_pdf["log_density"],
            }
        )
        beta = (
            fit_reference_glm(x, region_pdf["frequency"], region_pdf["exposure"], 1)
            if num_with_claims >= 20
            else [None] * 3
        )
        actual = result[None if pd.isna(region) else region][1:]
        assert actual == pytest.approx(
            (len(region_pdf), num_with_claims, *beta), abs=1e-9
        )


def test_unconverged_regional_fits_are_logged(odd_book, monkeypatch, caplog):
    monkeypatch.setattr(
        regional, "minimise", partial(regional.minimise, max_iterations=1)
    )
    num_fitted = (
        fit_by_region(odd_book.risks(), 150).where("intercept IS NOT NULL").count()
    )
    assert (
        num_fitted
        and f"the fits of {num_fitted} regions did not converge" in caplog.text
    )


@pytest.mark.parametrize("power", [1.1, 1.3, 1.7, 1.9])
def test_tweedie_series_matches_reference_for_small_and_large_claim_counts(power):
    y, scale = (
        grid.ravel() for grid in np.meshgrid([0.01, 1, 30, 900], [0.1, 0.5, 4, 1e8])
    )
    series, _, _ = evaluate_claim_count_series(y, scale, power)
    exponent = (
        y * 20 ** (1 - power) / (1 - power) - 20 ** (2 - power) / (2 - power)
    ) / scale
    expected = tweedie_log_density(y, 20, scale, power, terms=8000)
    np.testing.assert_allclose(series + exponent, expected, rtol=1e-11, atol=1e-11)


def test_tweedie_dispersion_maximises_exact_likelihood(odd_book, rows):
    result = fitting.tweedie_power_search(odd_book.spark, odd_book.data_dir).collect()
    train_pdf = rows.query("fold < 4")
    x = build_dense_design_matrix(train_pdf)
    y = train_pdf["pure_premium"]
    w = train_pdf["exposure"]
    for row in result:
        power = row.power_tenths / 10
        mean = np.exp(x @ fit_reference_glm(x, y, w, power)).to_numpy()
        loglik_below, loglik_max, loglik_above = (
            tweedie_log_density(
                y.to_numpy(), mean, dispersion / w.to_numpy(), power, 120
            ).sum()
            for dispersion in row.dispersion * np.exp([-1e-4, 0, 1e-4])
        )
        assert row.log_likelihood == pytest.approx(loglik_max, rel=1e-10)
        assert (
            loglik_max - loglik_below
            == pytest.approx(loglik_max - loglik_above, rel=0.01)
            and loglik_max > loglik_above
        )
    best_fit = max(result, key=lambda row: row.log_likelihood)
    assert [row for row in result if row.is_best] == [best_fit]
