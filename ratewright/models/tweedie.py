"""Select the Tweedie variance power by profile likelihood.

The compound Poisson-Gamma density is a series over the unobserved claim count (Dunn and Smyth
2005). The series does not depend on the mean, so only rows with a positive loss are rescanned; the
rest of the likelihood is the fitted model's loss function value divided by the dispersion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from ratewright.functions.hashing import is_train
from ratewright.models.batches import Batch, sum_batches
from ratewright.models.design import TARIFF_DESIGN
from ratewright.models.newton import MAX_ITERATIONS
from ratewright.models.tariff_models import PURE_PREMIUM, fit_on_training_rows
from ratewright.sources.schemas import BOOLEAN, DOUBLE, INT, build_schema
from ratewright.sources.tables import create_small_dataframe
from ratewright.sources.workspace import materialize

POWER_PROFILE_SCHEMA = build_schema(
    power_tenths=INT, dispersion=DOUBLE, log_likelihood=DOUBLE, is_best=BOOLEAN
)

_STEP_TOLERANCE = 1e-7
_MIN_SLOPE = 0.02


def profile_powers(
    model_points: DataFrame, power_tenths: Sequence[int] = (13, 14, 15, 16, 17)
) -> DataFrame:
    """Refit the pure premium model at each power and maximise the likelihood over dispersion."""
    losses = model_points.filter("pure_premium > 0").filter(
        TARIFF_DESIGN.covers() & is_train()
    )
    losses = materialize(losses.select("pure_premium", "exposure"), "losses")
    if loss_count := losses.count():
        powers = np.array(power_tenths) / 10
        fits = fit_on_training_rows(
            model_points, [replace(PURE_PREMIUM, power=p) for p in powers]
        )
        fit_losses = np.array([fit.loss for fit in fits])
        dispersions, log_likelihoods = _maximise_likelihood(
            losses, loss_count, powers, fit_losses
        )
        best_power = min(
            t
            for t, value in zip(power_tenths, log_likelihoods)
            if value == max(log_likelihoods)
        )
    else:
        dispersions = log_likelihoods = [None] * len(power_tenths)
        best_power = min(power_tenths)
    rows = zip(
        power_tenths,
        dispersions,
        log_likelihoods,
        (power == best_power for power in power_tenths),
    )
    return create_small_dataframe(model_points.sparkSession, rows, POWER_PROFILE_SCHEMA)


def evaluate_claim_count_series(
    response: np.ndarray, scale: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log(series / response) and the claim count mean and variance for positive responses.

    ``scale`` is each row's dispersion divided by its weight. The terms are unimodal and are summed
    until they fall below floating-point precision. A wide peak is smooth enough that three terms
    per standard deviation reach the same precision, so the cost per row is bounded for any loss.
    """
    shape = (2 - power) / (power - 1)
    mode = np.maximum(np.round(response ** (2 - power) / (scale * (2 - power))), 1)
    unique_modes, mode_index = np.unique(mode, return_inverse=True)
    std_dev = np.sqrt(unique_modes / (1 + shape))
    stride = np.maximum(np.floor(std_dev / 3), 1)
    half_width = np.ceil(9 * std_dev) + 16
    start = np.maximum(unique_modes - half_width, 1)
    steps = np.arange(
        math.ceil(((unique_modes + half_width - start) / stride).max()) + 1
    )
    counts = start[:, None] + stride[:, None] * steps
    log_gamma = np.vectorize(math.lgamma)
    log_denominators = (
        log_gamma(counts + 1) + log_gamma(counts * shape) - np.log(stride)[:, None]
    )

    counts = counts[mode_index]
    log_denominators = log_denominators[mode_index]
    log_base = shape * np.log(response / (power - 1)) - (1 + shape) * np.log(scale)
    log_terms = counts * (log_base - math.log(2 - power))[:, None] - log_denominators
    max_log_term = log_terms.max(axis=1)
    terms = np.exp(log_terms - max_log_term[:, None])
    mean = np.average(counts, weights=terms, axis=1)
    variance = np.average((counts - mean[:, None]) ** 2, weights=terms, axis=1)
    return max_log_term + np.log(terms.sum(axis=1) / response), mean, variance


def _maximise_likelihood(
    losses: DataFrame, loss_count: int, powers: np.ndarray, fit_losses: np.ndarray
) -> tuple[list[float], list[float]]:
    """Return the optimal dispersion and its log-likelihood per power; all powers share each scan.

    At the optimum, dispersion = (power - 1) * fit loss / expected claim count. Newton's method
    solves this equation in log space, starting from one claim per row of ``losses``.
    """
    dispersions = (powers - 1) * fit_losses / loss_count
    for _ in range(MAX_ITERATIONS):
        log_series, expected_claims, variance = _compute_series_totals(
            losses, powers, dispersions
        )
        log_likelihoods = log_series - fit_losses / dispersions
        residual = np.log((powers - 1) * fit_losses / (expected_claims * dispersions))
        step = residual / np.maximum(
            1 - variance / ((powers - 1) * expected_claims), _MIN_SLOPE
        )
        dispersions = dispersions * np.exp(np.clip(step, -1, 1))
        if np.abs(step).max() < _STEP_TOLERANCE:
            return dispersions.tolist(), log_likelihoods.tolist()
    raise ArithmeticError(
        "the likelihood has no maximum; the model may fit the losses exactly"
    )


def _compute_series_totals(
    losses: DataFrame, powers: np.ndarray, dispersions: np.ndarray
) -> np.ndarray:
    def summarise_batch(batch: Batch) -> np.ndarray:
        per_row = [
            evaluate_claim_count_series(
                batch["pure_premium"], dispersion / batch["exposure"], power
            )
            for power, dispersion in zip(powers, dispersions)
        ]
        return np.sum(per_row, axis=2).T

    return sum_batches(losses, summarise_batch, (3, len(powers)))
