"""Estimate the uncertainty of the rating factors by refitting the models on bootstrap samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.hashing import is_train
from ratewright.models.batches import Batch, sum_batches
from ratewright.models.design import TARIFF_DESIGN, Design, level_terms
from ratewright.models.glm import FittedGlm, fit_aggregated, store_unaggregated_rows
from ratewright.models.inference import NORMAL_95
from ratewright.models.tariff_models import TARIFF_MODELS, fit_on_training_rows
from ratewright.settings import (
    DENSITY,
    FREQ_SEV_WEIGHT,
    RATING_VARIABLES,
    SEED,
    TWEEDIE_WEIGHT,
    RatingVariable,
)
from ratewright.sources.schemas import DOUBLE, INT, STRING, build_schema
from ratewright.sources.tables import create_small_dataframe

REPLICATES = 40
RANDOM_GROUPS = 512

# A coefficient accuracy of about 1e-4 is sufficient given a sampling error of several percent.
_STEP_TOLERANCE = 1e-3

FACTOR_INTERVALS_SCHEMA = build_schema(
    rating_variable=STRING,
    rating_level=STRING,
    relativity=DOUBLE,
    std_error=DOUBLE,
    ci_low=DOUBLE,
    ci_high=DOUBLE,
    replicates=INT,
)

# The model terms followed by the density band, which can be null for a ratable policy.
_NO_BAND = "none"
_REPORT_DESIGN = Design(
    (*TARIFF_DESIGN.factors, RatingVariable(DENSITY.name, (*DENSITY.levels, _NO_BAND))),
    TARIFF_DESIGN.numerics,
)


def bootstrap_factor_intervals(
    model_points: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Return each fitted rating factor with its bootstrap standard error and 95% interval.

    Policies are hashed into random groups, and each replicate samples groups with replacement, so
    a replicate is a short weight vector rather than a copy of the data. Replicates are warm-started
    from the original fits and share the same passes. Intervals are normal on the log scale.
    """
    uniform_probs = np.full(RANDOM_GROUPS, 1 / RANDOM_GROUPS)
    draws = np.random.default_rng(seed).multinomial(
        RANDOM_GROUPS, uniform_probs, replicates
    )
    group_weights = np.vstack([np.ones(RANDOM_GROUPS), draws])
    glms = [
        replace(glm, group_weights=tuple(w))
        for w in draws.tolist()
        for glm in TARIFF_MODELS
    ]
    group_id = expr(f"pmod(xxhash64('bootstrap', {seed}, policy_id), {RANDOM_GROUPS})")
    train_data = store_unaggregated_rows(
        model_points.filter(is_train()), glms, group_id
    )
    fits = [
        replace(fit, glm=replace(fit.glm, group_weights=tuple(group_weights[0])))
        for fit in fit_on_training_rows(model_points)
    ]
    fits += fit_aggregated(train_data, glms, final_step=_STEP_TOLERANCE, near=fits)
    relativities = _resampled_relativities(
        model_points.withColumn("group", group_id), fits, group_weights
    )
    by_term = dict(zip(_REPORT_DESIGN.terms, relativities))
    rows = [
        (
            variable.name,
            level,
            *_confidence_interval(by_term[term][0], by_term[term][1:]),
        )
        for variable in RATING_VARIABLES
        for level, term in zip(variable.levels, level_terms(variable))
        if np.isfinite(by_term[term][0])
    ]
    return create_small_dataframe(
        model_points.sparkSession, rows, FACTOR_INTERVALS_SCHEMA
    )


def _resampled_relativities(
    model_points: DataFrame, fits: Sequence[FittedGlm], group_weights: np.ndarray
) -> np.ndarray:
    """Return each level's one-way relativity in each sample, or NaN where the level has no rows."""
    coefficients = np.column_stack(
        [_REPORT_DESIGN.vector(fit.coefficients) for fit in fits]
    )

    def aggregate_batch(batch: Batch) -> np.ndarray:
        x = _REPORT_DESIGN.matrix(batch)
        means = np.exp(x @ coefficients).reshape(
            len(x), len(group_weights), len(TARIFF_MODELS)
        )
        frequency, severity, tweedie = np.moveaxis(means, -1, 0)
        premium = FREQ_SEV_WEIGHT * frequency * severity + TWEEDIE_WEIGHT * tweedie
        exposure = batch["exposure"][:, None] * group_weights.T[batch["group"]]
        return np.array([x.T @ (exposure * premium), x.T @ exposure])

    encoded_df = (
        model_points.filter(TARIFF_DESIGN.covers())
        .fillna(_NO_BAND, [DENSITY.name])
        .select(_REPORT_DESIGN.cell().alias("cell"), "log_density", "exposure", "group")
    )
    premium, exposure = sum_batches(
        encoded_df, aggregate_batch, (2, len(_REPORT_DESIGN.terms), len(group_weights))
    )
    means = premium / np.where(exposure > 0, exposure, np.nan)
    return means / means[0]


def _confidence_interval(estimate: float, resampled: np.ndarray) -> tuple:
    values = resampled[np.isfinite(resampled)]
    if len(values) < 2:
        return estimate, None, None, None, len(values)
    margin = np.exp(NORMAL_95 * np.log(values).std(ddof=1))
    return (
        estimate,
        values.std(ddof=1),
        estimate / margin,
        estimate * margin,
        len(values),
    )
