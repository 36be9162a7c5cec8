"""Tests for distributed GLM fitting against closed forms, a dense single-machine fit and MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, log

from ratewright.functions.hashing import is_train
from ratewright.functions.numeric import log_factorial
from ratewright.models import batches
from ratewright.models.design import TARIFF_DESIGN, Design
from ratewright.models.glm import Glm, aggregate_training_rows, fit_aggregated, fit_glms
from ratewright.models.tariff_models import (
    FREQUENCY,
    MODEL_NAMES,
    PURE_PREMIUM,
    TARIFF_MODELS,
    fit_on_training_rows,
)
from ratewright.operators.model_points import build_model_points, is_ratable
from ratewright.settings import VEH_GAS
from tests.books import claims, policies, make_policy
from tests.support import (
    fit_reference_model,
    to_pandas,
    to_pandas_with_folds,
)

log_gamma = np.vectorize(math.lgamma)


@pytest.fixture(scope="module")
def training(odd_book):
    return to_pandas_with_folds(odd_book.model_points()).query("fold < 4")


@pytest.fixture(scope="module")
def dense_models(training):
    return {name: fit_reference_model(training, name) for name in MODEL_NAMES}


def make_model_points_df(spark, *rows):
    """Build model points from (loss, overrides of the default policy) pairs."""
    records = [
        make_policy(policy_id, **overrides)
        for policy_id, (_, overrides) in enumerate(rows)
    ]
    losses = [(policy_id, loss) for policy_id, (loss, _) in enumerate(rows)]
    return build_model_points(policies(spark, *records), claims(spark, *losses))


def collect_predictions(points_df, fit, design=TARIFF_DESIGN):
    rows = (
        points_df.sort("policy_id").select(design.predict(fit.coefficients)).collect()
    )
    return [row[0] for row in rows]


def test_frequency_model_matches_mllib(plain_book):
    (fit,) = fit_on_training_rows(plain_book.risks(), [FREQUENCY])
    levels = [term.split("=") for term in fit.coefficients if "=" in term]
    indicators = {
        f"x{i}": (col(name) == level) for i, (name, level) in enumerate(levels)
    }
    train_df = (
        plain_book.risks().where(is_ratable() & is_train()).withColumns(indicators)
    )
    assembler = VectorAssembler(
        inputCols=["log_density", *indicators], outputCol="features"
    )
    mllib_model = GeneralizedLinearRegression(
        family="poisson", labelCol="claim_nb", offsetCol="offset", tol=1e-10
    ).fit(assembler.transform(train_df.withColumn("offset", log("exposure"))))
    expected = [mllib_model.intercept, *mllib_model.coefficients]
    assert list(fit.coefficients.values()) == pytest.approx(expected, abs=1e-8)


def test_single_factor_model_predicts_weighted_mean_per_level(spark):
    points_df = make_model_points_df(
        spark,
        (100, {"exposure": 1, "claim_nb": 1}),
        (0, {"exposure": 1}),
        (200, {"veh_gas": "Diesel", "claim_nb": 1}),
        (1000, {"veh_gas": "Diesel", "exposure": 1, "claim_nb": 2}),
    )
    design = Design((VEH_GAS,))
    means = [
        collect_predictions(points_df, f, design)[1:3]
        for f in fit_glms(points_df, TARIFF_MODELS, design)
    ]
    np.testing.assert_allclose(means, [[0.5, 2], [100, 400], [50, 800]])


def test_base_level_is_first_observed_level_and_fallback_for_unseen_levels(spark):
    points_df = make_model_points_df(
        spark, (1, {"area": "C", "claim_nb": 1}), (1, {"area": "E", "claim_nb": 3})
    )
    (fit,) = fit_glms(points_df, [FREQUENCY])
    assert list(fit.coefficients) == ["intercept", "log_density", "area=E"]
    assert collect_predictions(points_df, fit) == pytest.approx([2, 6])
    assert collect_predictions(
        make_model_points_df(spark, (0, {"area": "A"})), fit
    ) == pytest.approx([2])


@pytest.mark.parametrize("glm, mean", [(FREQUENCY, 2), (PURE_PREMIUM, 200)])
def test_base_level_without_claims_is_flagged_unbounded_and_predicts_near_zero(
    spark, glm, mean
):
    points_df = make_model_points_df(
        spark, (0, {"area": "A"}), (100, {"area": "B", "claim_nb": 1})
    )
    (fit,) = fit_glms(points_df, [glm])
    assert fit.converged and fit.unbounded == ("area=A",)
    assert collect_predictions(points_df, fit) == pytest.approx([0, mean], abs=1e-9)


def test_fit_converges_when_level_combination_has_no_finite_optimum(spark):
    points_df = make_model_points_df(
        spark,
        (100, {"area": "A", "claim_nb": 1}),
        (0, {"area": "A", "veh_gas": "Diesel"}),
        (300, {"area": "B", "veh_gas": "Diesel", "claim_nb": 2}),
    )
    frequency_fit, pure_premium_fit = fit_glms(points_df, [FREQUENCY, PURE_PREMIUM])
    assert frequency_fit.converged and pure_premium_fit.converged
    assert collect_predictions(points_df, frequency_fit) == pytest.approx(
        [2, 0, 4], abs=1e-7
    )
    assert collect_predictions(points_df, pure_premium_fit) == pytest.approx(
        [200, 0, 600], abs=1e-6
    )


def test_fit_converges_with_extreme_rates_from_tiny_exposures(spark):
    typical_rows = [
        (50 * (i % 3), {"density": 10.0 * i, "claim_nb": i % 3}) for i in range(1, 40)
    ]
    points_df = make_model_points_df(
        spark,
        *typical_rows,
        (200_000, {"exposure": 1e-9, "claim_nb": 4, "density": 9e4}),
    )
    (fit,) = fit_glms(points_df, [PURE_PREMIUM])
    points_pdf = to_pandas(points_df.sort("policy_id"))
    sqrt_mu = np.sqrt(collect_predictions(points_df, fit))
    residual = points_pdf["exposure"] * (points_pdf["pure_premium"] / sqrt_mu - sqrt_mu)
    assert fit.converged
    assert [residual.sum(), residual @ points_pdf["log_density"]] == pytest.approx(
        [0, 0], abs=1e-6
    )


def test_fit_reports_non_convergence_at_max_iterations(plain_book):
    aggregated = aggregate_training_rows(plain_book.risks(), [FREQUENCY])
    (fit,) = fit_aggregated(aggregated, [FREQUENCY], max_iterations=1)
    assert (fit.iterations, fit.converged) == (1, False)


def test_reducing_partial_sums_in_spark_matches_dense_fit(
    odd_book, dense_models, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_COLLECTED_VALUES", 0)
    (fit,) = fit_on_training_rows(odd_book.risks(), [FREQUENCY])
    assert fit.coefficients == pytest.approx(
        dense_models["frequency"].to_dict(), abs=1e-9
    )


def test_rejects_power_with_non_convex_loss():
    with pytest.raises(ValueError, match="from 1 to 2"):
        Glm(PURE_PREMIUM.target, power=3)


def test_log_factorial(spark):
    values = [0, 1e-9, 0.5, 1, 2.75, 4, 170]
    result = (
        spark.range(1).select(*(log_factorial(f"double({v})") for v in values)).first()
    )
    assert list(result) == pytest.approx(
        [math.lgamma(v + 1) for v in values], rel=1e-13, abs=1e-13
    )
