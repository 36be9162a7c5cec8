"""Unpenalised log-link generalized linear models, fitted together in shared passes over the data.

The portfolio is scanned once and aggregated to one row per distinct combination of predictors,
which does not change the fit. Each Newton iteration is then a single pass over the aggregated
rows that returns only a gradient and a Hessian per model.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from ratewright.models.batches import Batch, sum_batches
from ratewright.models.design import INTERCEPT, TARIFF_DESIGN, Design
from ratewright.models.newton import (
    STEP_TOLERANCE,
    MAX_ITERATIONS,
    NewtonSolver,
    loss_derivatives,
    exponential_sums,
    minimise,
    with_rescaled_hessian,
)
from ratewright.sources.workspace import materialize

log = logging.getLogger(__name__)

# exp(-36) is roughly machine epsilon for a double.
_ZERO_RESPONSE_EXPONENT = -36.0

# Solvers that have not converged after this many warm-start passes switch to exact Hessians.
_WARM_START_ITERATIONS = 6


@dataclass(frozen=True)
class Target:
    """SQL expressions for a model's response and weight. Rows with weight 0 are excluded."""

    name: str
    response: str
    weight: str


@dataclass(frozen=True)
class Glm:
    """A GLM specification with variance proportional to ``mean ** power``.

    ``without`` lists design predictors to exclude. ``group_weights`` scales the row weights in
    each group, for example by 0 for a holdout fold.
    """

    target: Target
    power: float
    without: tuple[str, ...] = ()
    group_weights: tuple[float, ...] = (1.0,)

    def __post_init__(self) -> None:
        if not 1 <= self.power <= 2:
            raise ValueError(
                f"the variance power must be from 1 to 2, not {self.power}"
            )

    def observations(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return this model's weights and weighted responses for a batch of aggregated rows."""
        multipliers = np.asarray(self.group_weights)[batch["group"]]
        name = self.target.name
        return (
            multipliers * batch[f"{name}_weight"],
            multipliers * batch[f"{name}_response"],
        )


@dataclass(frozen=True)
class _GlmGroup:
    """Models with the same target and power, evaluated together by matrix multiplication."""

    target: Target
    power: float
    members: list[int]
    group_weights: np.ndarray

    def observations(
        self, batch: Batch, x: np.ndarray, measure: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of ``x`` with nonzero ``measure`` and its group-weighted values per model.

        ``measure`` is either "weight" or "response".
        """
        values = batch[f"{self.target.name}_{measure}"]
        nonzero_rows = slice(None) if values.all() else np.flatnonzero(values)
        weighted_values = self.group_weights.take(batch["group"][nonzero_rows], axis=1)
        weighted_values *= values[nonzero_rows]
        return x[nonzero_rows], weighted_values


@dataclass(frozen=True)
class FittedGlm:
    """The coefficients and diagnostics of a fitted GLM.

    ``null_mean`` is the weighted mean response. ``loss`` is the negative log-likelihood at
    dispersion 1, excluding terms that do not depend on the means. ``level_weights`` holds the total
    weight of each observed level, and ``unbounded`` lists the observed levels with zero response,
    which have no finite estimate. ``rows_left_out`` counts rows excluded for an infinite predictor.
    """

    glm: Glm
    coefficients: dict[str, float]
    iterations: int
    converged: bool
    null_mean: float
    loss: float
    level_weights: dict[str, float]
    unbounded: tuple[str, ...]
    rows_left_out: int


def fit_glms(
    points_df: DataFrame,
    glms: Sequence[Glm],
    design: Design = TARIFF_DESIGN,
    group: Column | None = None,
) -> list[FittedGlm]:
    """Fit ``glms`` on the rows of ``points_df`` that ``design`` covers.

    ``group`` is each row's index into ``Glm.group_weights``. A factor's base level is its first
    level observed in that model. Base and unobserved levels get no coefficient.
    """
    return fit_aggregated(
        aggregate_training_rows(points_df, glms, design, group), glms, design
    )


def aggregate_training_rows(
    points_df: DataFrame,
    glms: Sequence[Glm],
    design: Design = TARIFF_DESIGN,
    group: Column | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Sum weights and weighted responses by predictors and group, and materialize the result.

    Rows with an infinite predictor are zeroed out and counted in ``left_out``.
    """
    aggs = list(extra_aggs)
    for target in dict.fromkeys(glm.target for glm in glms):
        weighted_response = f"({target.weight}) * ({target.response})"
        aggs.append(expr(f"double(sum({target.weight})) AS {target.name}_weight"))
        aggs.append(expr(f"double(sum({weighted_response})) AS {target.name}_response"))
    key_cols = {"cell": design.cell(), "group": lit(0) if group is None else group}
    covered_df = points_df.filter(design.covers()).withColumns(key_cols)
    excluded_count = count_if(~design.is_finite()).alias("left_out")
    aggregated_df = covered_df.groupBy(*key_cols, *design.numerics).agg(
        *aggs, excluded_count
    )
    value_cols = aggregated_df.drop(*key_cols, "left_out").columns
    masked_cols = {
        name: when(design.is_finite(), col(name)).otherwise(0) for name in value_cols
    }
    return materialize(aggregated_df.withColumns(masked_cols), "fit")


def store_unaggregated_rows(
    points_df: DataFrame,
    glms: Sequence[Glm],
    group: Column,
    design: Design = TARIFF_DESIGN,
) -> DataFrame:
    """Materialize the ``aggregate_training_rows`` columns at row level, avoiding a shuffle.

    With hundreds of groups few rows share a key, so aggregating costs more than it saves.
    """
    value_exprs = {name: name for name in design.numerics}
    for target in dict.fromkeys(glm.target for glm in glms):
        value_exprs[f"{target.name}_weight"] = target.weight
        value_exprs[f"{target.name}_response"] = (
            f"({target.weight}) * ({target.response})"
        )
    is_finite = design.is_finite()
    training_df = points_df.filter(design.covers()).select(
        design.cell().alias("cell"),
        group.alias("group"),
        *(
            when(is_finite, expr(sql)).otherwise(0.0).alias(name)
            for name, sql in value_exprs.items()
        ),
        (~is_finite).cast("bigint").alias("left_out"),
    )
    return materialize(training_df, "fit")


def fit_aggregated(
    rows: DataFrame,
    glms: Sequence[Glm],
    design: Design = TARIFF_DESIGN,
    max_iterations: int = MAX_ITERATIONS,
    final_step: float = STEP_TOLERANCE,
    near: Sequence[FittedGlm] = (),
) -> list[FittedGlm]:
    """Fit ``glms`` on the output of ``aggregate_training_rows``.

    ``near`` optionally provides warm starts: a fit of each target on the same rows with different
    group weights. The solvers start from those fits and initially reuse their Hessians, which
    avoids computing a full Hessian on each pass.
    """
    measure_cols = {
        f"{glm.target.name}_{measure}"
        for glm in glms
        for measure in ("weight", "response")
    }
    rows = rows.select(
        "cell", "group", *design.numerics, *sorted(measure_cols), "left_out"
    )
    totals = _term_totals(rows, glms, design)
    rows = rows.drop("left_out")
    solvers = [_start(glm, design, *sums[:2]) for glm, sums in zip(glms, totals)]
    if near:
        evaluate_approximate = _warm_start(rows, glms, design, solvers, near)
        minimise(solvers, evaluate_approximate, _WARM_START_ITERATIONS, final_step)
    minimise(
        solvers,
        partial(_evaluate_derivatives, rows, glms, design),
        max_iterations,
        final_step,
    )
    fits = [
        _build_fitted_glm(glm, design, s, sums)
        for glm, s, sums in zip(glms, solvers, totals)
    ]
    if excluded_count := max((fit.rows_left_out for fit in fits), default=0):
        log.warning(
            "%d rows with an infinite predictor are left out of the fit", excluded_count
        )
    for fit in fits:
        if not fit.converged:
            log.warning(
                "%s did not converge in %d iterations",
                fit.glm.target.name,
                fit.iterations,
            )
        if fit.unbounded:
            log.warning(
                "%s has no finite estimate for %s", fit.glm.target.name, fit.unbounded
            )
    return fits


def _group_glms(glms: Sequence[Glm]) -> list[_GlmGroup]:
    indices_by_key: dict[tuple[Target, float], list[int]] = {}
    for index, glm in enumerate(glms):
        indices_by_key.setdefault((glm.target, glm.power), []).append(index)
    return [
        _GlmGroup(
            *key, members, np.array([glms[i].group_weights for i in members], float)
        )
        for key, members in indices_by_key.items()
    ]


def _term_totals(rows: DataFrame, glms: Sequence[Glm], design: Design) -> np.ndarray:
    """Sum each model's weight, weighted response and excluded row count, overall and by level."""
    glm_groups = _group_glms(glms)
    shape = (len(glms), 3, len(design.terms))

    def aggregate_batch(batch: Batch) -> np.ndarray:
        x, totals = design.matrix(batch), np.empty(shape)
        for glm_group in glm_groups:
            for measure_index, measure in enumerate(("weight", "response")):
                x_subset, weighted_values = glm_group.observations(batch, x, measure)
                totals[glm_group.members, measure_index] = weighted_values @ x_subset
        totals[:, 2] = batch["left_out"] @ x
        return totals

    return sum_batches(rows, aggregate_batch, shape)


def _observed_levels(glm: Glm, design: Design, weights: np.ndarray) -> list[list[int]]:
    """Return the term indices of the levels with positive weight, for each factor in the model."""
    factor_names = [
        factor.name for factor in design.factors if factor.name not in glm.without
    ]
    levels_by_factor = [
        [i for i in design.positions(name) if weights[i] > 0] for name in factor_names
    ]
    return [levels for levels in levels_by_factor if levels]


def _zero_response_coefficient(glm: Glm) -> float:
    return _ZERO_RESPONSE_EXPONENT / max(2 - glm.power, 0.25)


def _start(
    glm: Glm, design: Design, weights: np.ndarray, responses: np.ndarray
) -> NewtonSolver:
    """Initialise a solver from the one-way relativities.

    Each factor's reference level is the one with the largest total response. The coefficient of a
    zero-response level would diverge towards minus infinity by one step per pass, so it is fixed
    up front at a value where its contribution to the loss is negligible.
    """
    zero_response_coef = _zero_response_coefficient(glm)
    initial_coefs = np.zeros(len(design.terms))
    if responses[0] == 0:
        initial_coefs[0] = zero_response_coef if weights[0] else 0.0
        return NewtonSolver(initial_coefs, free=[])

    initial_coefs[0] = overall_log_mean = math.log(responses[0] / weights[0])
    free_indices = [
        0,
        *(
            design.terms.index(name)
            for name in design.numerics
            if name not in glm.without
        ),
    ]
    for levels in _observed_levels(glm, design, weights):
        nonzero_levels = [i for i in levels if responses[i] > 0]
        ref_level = max(nonzero_levels, key=lambda i: responses[i])
        ref_log_mean = math.log(responses[ref_level] / weights[ref_level])
        initial_coefs[levels] = zero_response_coef
        initial_coefs[nonzero_levels] = (
            np.log(responses[nonzero_levels] / weights[nonzero_levels]) - ref_log_mean
        )
        initial_coefs[0] += ref_log_mean - overall_log_mean
        free_indices += [i for i in nonzero_levels if i != ref_level]
    return NewtonSolver(initial_coefs, free_indices)


def _evaluate_derivatives(
    rows: DataFrame, glms: Sequence[Glm], design: Design, trials: dict[int, np.ndarray]
) -> np.ndarray:
    def aggregate_batch(batch: Batch) -> np.ndarray:
        x = design.matrix(batch)
        results = []
        for index, coefficients in trials.items():
            glm = glms[index]
            weight, response = glm.observations(batch)
            nonzero_rows = slice(None) if weight.all() else np.flatnonzero(weight)
            observations = (
                x[nonzero_rows],
                weight[nonzero_rows],
                response[nonzero_rows],
            )
            results.append(loss_derivatives(*observations, coefficients, glm.power))
        return np.array(results)

    size = len(design.terms) + 1
    return sum_batches(rows, aggregate_batch, (len(trials), size, size))


def _warm_start(
    rows: DataFrame,
    glms: Sequence[Glm],
    design: Design,
    solvers: Sequence[NewtonSolver],
    near: Sequence[FittedGlm],
) -> Callable[[dict[int, np.ndarray]], list[np.ndarray]]:
    """Initialise ``solvers`` from the ``near`` fits and return an evaluator using their Hessians."""
    optima = dict(enumerate(design.vector(fit.coefficients) for fit in near))
    hessians = _evaluate_derivatives(rows, [fit.glm for fit in near], design, optima)[
        :, :-1, :-1
    ]
    source_indices = [
        [fit.glm.target for fit in near].index(glm.target) for glm in glms
    ]
    for glm, solver, source_index in zip(glms, solvers, source_indices, strict=True):
        zero_response_offsets = np.where(
            solver.coefficients == _zero_response_coefficient(glm),
            _zero_response_coefficient(glm),
            0,
        )
        solver.coefficients = optima[source_index] + zero_response_offsets

    def evaluate(trials: dict[int, np.ndarray]) -> list[np.ndarray]:
        glm_groups = _group_glms([glms[i] for i in trials])
        trial_coefs = np.array(list(trials.values()))
        num_terms = len(design.terms)
        shape = (len(trials), 2 * num_terms + 1)

        def aggregate_batch(batch: Batch) -> np.ndarray:
            x, sums = design.matrix(batch), np.empty(shape)
            for glm_group in glm_groups:
                coefs = trial_coefs[glm_group.members]
                power = glm_group.power
                weight_term = exponential_sums(
                    *glm_group.observations(batch, x, "weight"), coefs, 2 - power
                )
                response_term = exponential_sums(
                    *glm_group.observations(batch, x, "response"), coefs, 1 - power
                )
                sums[glm_group.members] = weight_term - response_term
            return sums

        totals = sum_batches(rows, aggregate_batch, shape)
        return [
            with_rescaled_hessian(
                hessians[source_indices[i]], *np.split(sums, [num_terms, 2 * num_terms])
            )
            for i, sums in zip(trials, totals, strict=True)
        ]

    return evaluate


def _build_fitted_glm(
    glm: Glm, design: Design, solver: NewtonSolver, totals: np.ndarray
) -> FittedGlm:
    """Build the fit result, with coefficients expressed relative to each factor's base level."""
    weights, responses, excluded_counts = totals
    terms = design.terms
    raw_coefs = solver.coefficients.tolist()
    numerics = [name for name in design.numerics if name not in glm.without]
    coefficients = {
        term: raw_coefs[terms.index(term)] for term in (INTERCEPT, *numerics)
    }
    levels = []
    for base_level, *other_levels in _observed_levels(glm, design, weights):
        coefficients[INTERCEPT] += raw_coefs[base_level]
        coefficients |= {
            terms[i]: raw_coefs[i] - raw_coefs[base_level] for i in other_levels
        }
        levels += [base_level, *other_levels]
    return FittedGlm(
        glm,
        coefficients,
        solver.iterations,
        solver.converged,
        null_mean=float(responses[0] / weights[0]) if weights[0] else 0.0,
        loss=solver.loss,
        level_weights={terms[i]: float(weights[i]) for i in levels},
        unbounded=tuple(terms[i] for i in levels if responses[i] == 0),
        rows_left_out=round(excluded_counts[0]),
    )
