"""Learn band edges for the numeric features from claims experience."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from ratewright.functions.hashing import is_train
from ratewright.functions.numeric import sum_columns
from ratewright.models.design import INTERCEPT, TARIFF_DESIGN, Design
from ratewright.models.partitioning import find_optimal_partition, range_sum_matrix
from ratewright.models.tariff_models import FREQUENCY, fit_on_training_rows
from ratewright.settings import BANDINGS, DENSITY, Banding
from ratewright.sources.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

# Minimum share of total exposure per band, so that every band has enough data to rate.
MIN_EXPOSURE_SHARE = 0.01

PROPOSED_BANDS_SCHEMA = build_schema(
    feature=STRING,
    band=INT,
    lower_edge=DOUBLE,
    upper_edge=DOUBLE,
    policies=BIGINT,
    exposure=DOUBLE,
    observed_frequency=DOUBLE,
    observed_pure_premium=DOUBLE,
    relativity=DOUBLE,
    train_deviance_gain=DOUBLE,
    test_deviance_gain=DOUBLE,
)

_MEASURES = ("policies", "exposure", "claim_nb", "claim_amount", "expected")

# A pseudo-count of half a claim keeps a band without training claims from predicting zero.
_PRIOR_CLAIMS = 0.5


def search_band_edges(
    model_points: DataFrame, risks: DataFrame | None = None
) -> DataFrame:
    """Find the edges of each banded feature that best explain claim frequency in the training rows.

    A feature gets at most its current number of bands; each covers (lower edge, upper edge]. Actual
    claims are compared with those the frequency model expects from the *other* features, to control
    for correlated features. The gain columns give the reduction in Poisson deviance from the current
    edges to the proposed ones; adopt the proposed edges if the test gain is positive.

    Spark aggregates a portfolio of any size to a histogram of a few hundred values per feature.
    Pass the same rows without their losses as ``risks`` to skip the claims join during the fit.
    """
    (fit,) = fit_on_training_rows(model_points if risks is None else risks, [FREQUENCY])
    effects = {**fit.coefficients, INTERCEPT: 0.0}
    feature_structs = [
        struct(
            lit(banding.feature).alias("feature"),
            _candidate_edge(banding).alias("value"),
            (col("modelled") / _feature_design(banding).predict(effects)).alias(
                "expected"
            ),
        )
        for banding in BANDINGS
    ]
    modelled_claims = col("exposure") * TARIFF_DESIGN.predict(fit.coefficients)
    histograms = (
        model_points.where(TARIFF_DESIGN.covers())
        .withColumns(
            {"modelled": modelled_claims, "is_train": is_train(), "policies": lit(1)}
        )
        .select("*", inline(array(*feature_structs)))
        .groupBy("feature", "value", "is_train")
        .agg(*sum_columns(*_MEASURES))
    )
    return histograms.groupBy("feature").applyInPandas(
        _propose_bands, PROPOSED_BANDS_SCHEMA
    )


def _feature_design(banding: Banding) -> Design:
    return (
        Design((), TARIFF_DESIGN.numerics) if banding == DENSITY else Design((banding,))
    )


def _candidate_edge(banding: Banding) -> Column:
    """Round the value up to the nearest candidate edge (two significant digits for density)."""
    if banding != DENSITY:
        return col(banding.feature).cast("double")
    value = f"least(greatest(density, 1), {banding.edges[-1]})"
    unit = f"pow(10, greatest(floor(log10({value})) - 1, 0))"
    return expr(f"ceil({value} / {unit}) * {unit}")


def _propose_bands(histogram: pd.DataFrame) -> pd.DataFrame:
    (banding,) = (b for b in BANDINGS if b.feature == histogram["feature"].iloc[0])
    current_edges = np.array(banding.edges[1:-1], float)
    train_histogram = histogram[histogram["is_train"]].sort_values("value")
    edges = (
        _find_best_edges(train_histogram, len(banding.levels))
        if len(train_histogram)
        else current_edges
    )

    band_indices = np.searchsorted(edges, histogram["value"])
    bands = histogram.groupby(band_indices)[list(_MEASURES)].sum()
    bounds = np.array([banding.edges[0], *edges, banding.edges[-1]], float)
    effect = bands["claim_nb"] / bands["expected"]
    gains = _deviance(histogram, current_edges) - _deviance(histogram, edges)
    return bands.assign(
        feature=banding.feature,
        band=bands.index + 1,
        lower_edge=bounds[bands.index],
        upper_edge=bounds[bands.index + 1],
        observed_frequency=bands["claim_nb"] / bands["exposure"],
        observed_pure_premium=bands["claim_amount"] / bands["exposure"],
        relativity=effect / np.average(effect, weights=bands["exposure"]),
        train_deviance_gain=gains[histogram["is_train"]].sum(),
        test_deviance_gain=gains[~histogram["is_train"]].sum(),
    )[PROPOSED_BANDS_SCHEMA.names]


def _find_best_edges(train_histogram: pd.DataFrame, max_bands: int) -> np.ndarray:
    actual, expected, exposure = (
        range_sum_matrix(train_histogram[name].to_numpy())
        for name in ("claim_nb", "expected", "exposure")
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where(actual > 0, -actual * np.log(actual / expected), 0)
    has_min_exposure = exposure >= MIN_EXPOSURE_SHARE * exposure[0, -1]
    band_indices = find_optimal_partition(
        np.where(has_min_exposure, cost, np.inf), max_bands
    )
    return train_histogram["value"].to_numpy()[np.flatnonzero(np.diff(band_indices))]


def _deviance(histogram: pd.DataFrame, edges: np.ndarray) -> pd.Series:
    """Return each row's Poisson deviance, up to a constant, with bands fitted on training rows."""
    band_indices = np.searchsorted(edges, histogram["value"])
    train_claims = histogram[["claim_nb", "expected"]].mul(
        histogram["is_train"], axis=0
    )
    totals = train_claims.groupby(band_indices).transform("sum") + _PRIOR_CLAIMS
    effect = totals["claim_nb"] / totals["expected"]
    return 2 * (effect * histogram["expected"] - histogram["claim_nb"] * np.log(effect))
