"""Tests for influence, warm starts and the loss distribution against dense and simulated references."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, create_map, explode, lit, pmod, xxhash64

from ratewright.models.glm import aggregate_training_rows, fit_aggregated
from ratewright.models.tariff_models import TARIFF_MODELS
from ratewright.models.total_loss import compute_loss_distribution
from ratewright.operators.model_points import clean_policies
from ratewright.queries.pricing import annual_loss_distribution
from tests.books import policies, make_policy
from tests.support import get_model_inputs, to_pandas


def test_warm_start_with_reused_hessians_matches_cold_start(odd_book):
    weights = np.random.default_rng(1).poisson(1, (3, 16)).astype(float).tolist()
    glms = [
        replace(glm, group_weights=tuple(w)) for w in weights for glm in TARIFF_MODELS
    ]
    aggregated = aggregate_training_rows(
        odd_book.model_points(), glms, group=pmod(xxhash64("policy_id"), lit(16))
    )
    full_fits = fit_aggregated(
        aggregated, [replace(glm, group_weights=(1,) * 16) for glm in TARIFF_MODELS]
    )
    for warm_fit, cold_fit in zip(
        fit_aggregated(aggregated, glms, near=full_fits),
        fit_aggregated(aggregated, glms),
    ):
        assert warm_fit.converged and warm_fit.loss == pytest.approx(
            cold_fit.loss, rel=1e-9
        )
        assert cold_fit.unbounded or warm_fit.coefficients == pytest.approx(
            cold_fit.coefficients, abs=1e-5
        )


@pytest.mark.parametrize("dispersion", [0.01, 1.0, 40.0])
def test_loss_quantiles_match_monte_carlo_simulation(spark, dispersion):
    expected_claims = {
        "rare": 0.004,
        "tiny": 0.45,
        "small": 4.0,
        "large": 300.0,
        "huge": 30_000.0,
    }
    severities = np.array([500.0, 4000.0])
    records = [make_policy(1, region_code=name, claim_nb=1) for name in expected_claims]
    frequency_map = create_map(
        *(lit(item) for pair in expected_claims.items() for item in pair)
    )
    scored_df = (
        clean_policies(policies(spark, *records))
        .withColumn("pred_severity", explode(lit(severities.tolist())))
        .withColumn("pred_frequency", 2 * frequency_map[col("region_code")])
        .withColumn("claim_amount", col("pred_severity") * (1 + math.sqrt(dispersion)))
        .withColumn("avg_claim_amount", col("claim_amount"))
    )
    rng = np.random.default_rng(2)
    result_pdf = to_pandas(compute_loss_distribution(scored_df))
    for region, region_pdf in result_pdf.groupby("region_code"):
        claim_counts = rng.poisson(expected_claims[region], (1_000_000, 2))
        annual_losses = rng.gamma(
            claim_counts / dispersion, dispersion * severities
        ).sum(axis=1)
        for row in region_pdf.itertuples():
            level = row.per_mille / 1000
            tolerance = 4 * math.sqrt(level * (1 - level) / len(annual_losses))
            assert (annual_losses < row.loss_quantile).mean() <= level + tolerance
            assert (annual_losses <= row.loss_quantile).mean() >= level - tolerance


def test_regional_and_portfolio_moments_match_closed_form(odd_book):
    scored_pdf = to_pandas(odd_book.scored()).dropna(subset="pred_severity")
    severity_pdf, severity, weight, _ = get_model_inputs(scored_pdf, "severity")
    dispersion = np.average(
        (severity / severity_pdf["pred_severity"] - 1) ** 2, weights=weight
    )
    mean = scored_pdf.eval("exposure * pred_frequency * pred_severity")
    variance = mean * scored_pdf["pred_severity"] * (1 + dispersion)
    moments = pd.DataFrame({"mean": mean, "variance": variance})
    region_moments = moments.groupby(scored_pdf["region_code"].fillna("(null)")).sum()

    result = annual_loss_distribution(odd_book.spark, odd_book.data_dir).collect()
    assert len(result) == 4 * (len(region_moments) + 1)
    for row in result:
        region = "(null)" if row.region_code is None else row.region_code
        expected = moments.sum() if row.whole_book else region_moments.loc[region]
        assert row[3:6] == pytest.approx(
            (dispersion, expected["mean"], math.sqrt(expected["variance"]))
        )
