"""Tests for the Newton solver on small, sparse and heavy-tailed problems."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.models.newton import (
    NewtonSolver,
    loss_derivatives,
    exponential_sums,
    minimise,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.integers(3, 300), st.sampled_from([1, 1.3, 1.5, 1.7, 2])
)
def test_solver_converges_to_stationary_point(seed, n_rows, power):
    rng = np.random.default_rng(seed)
    factors = [np.eye(5)[rng.geometric(0.5, n_rows).clip(max=5) - 1] for _ in range(4)]
    x = np.column_stack([np.ones(n_rows), rng.uniform(0, 11, n_rows), *factors])
    weight = (
        rng.choice([1e-6, 0.1, 1], n_rows, p=[0.02, 0.3, 0.68])
        if power < 2
        else np.ones(n_rows)
    )
    severities = (
        rng.lognormal(7, 2, n_rows).clip(max=200_000) if power > 1 else np.ones(n_rows)
    )
    response = severities if power == 2 else severities * (rng.random(n_rows) < 0.2)
    initial_coefficients = np.zeros(x.shape[1])
    initial_coefficients[0] = np.log(max(response.sum(), 1) / weight.sum())

    def evaluate(trials):
        return [loss_derivatives(x, weight, response, trials[0], power)]

    solver = NewtonSolver(
        initial_coefficients, free=list(range(len(initial_coefficients)))
    )
    minimise([solver], evaluate)
    (derivatives,) = evaluate([solver.coefficients])
    assert solver.converged
    assert np.abs(derivatives[-1, :-1]).max() < 1e-7 * max(derivatives[0, 0], 1)


@pytest.mark.parametrize("power", [1, 1.5, 2])
def test_batched_exponential_sums_match_per_model_derivatives(power):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 4))
    coefficients = rng.normal(size=(3, 4))
    weights, responses = rng.poisson(1, (2, 3, 50)).astype(float)
    batched_sums = exponential_sums(x, weights, coefficients, 2 - power)
    batched_sums -= exponential_sums(x, responses, coefficients, 1 - power)
    for sums, *model_args in zip(
        batched_sums, weights, responses, coefficients, strict=True
    ):
        derivatives = loss_derivatives(x, *model_args, power)
        assert sums == pytest.approx([*derivatives[-1, :-1], *np.diag(derivatives)])
