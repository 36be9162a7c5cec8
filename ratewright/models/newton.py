"""Damped Newton solver for log-link models with a power variance function.

Power 1 is the Poisson family, power 2 the Gamma family, and powers in between are compound
Poisson-Gamma (Nelder and Wedderburn 1972; Jorgensen 1987). In all cases the loss is convex in the
coefficients, so step halving converges from any starting point. Undamped iteratively reweighted
least squares does not: it overflows on the extreme rates produced by very short exposures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100

# Stop once the step is below this size. The remaining error is of the order of its square.
STEP_TOLERANCE = 1e-6
# Without a finite optimum the step size never shrinks, but the predicted loss reduction does.
_GAIN_TOLERANCE = 1e-12
# A step may exceed this size only if the last accepted step was at least half as large.
_MAX_STEP_SIZE = 5.0
_ROUNDING_TOLERANCE = 1e-12
# Directions with an eigenvalue below this fraction of the largest are treated as collinear.
_RANK_TOLERANCE = 1e-11
# exp(700) is still finite, so a zero-weight row contributes 0 rather than NaN.
_MAX_EXPONENT = 700.0


def loss_derivatives(
    x: np.ndarray,
    weight: np.ndarray,
    weighted_response: np.ndarray,
    coefficients: np.ndarray,
    power: float,
) -> np.ndarray:
    """Return a batch's loss and derivatives as [[Hessian, gradient], [gradient, loss]].

    All three are linear in the weight and the weighted response, so they can be summed across
    batches, and rows with identical predictors can be pre-aggregated.
    """
    eta = x @ coefficients
    with np.errstate(over="ignore", invalid="ignore"):
        expected = weight * np.exp((2 - power) * eta)
        observed = np.where(
            weighted_response > 0, weighted_response * np.exp((1 - power) * eta), 0
        )
        weight_term = weight @ eta if power == 2 else expected.sum() / (2 - power)
        response_term = (
            weighted_response @ eta if power == 1 else observed.sum() / (1 - power)
        )
        weighted_x = (
            x * np.sqrt((2 - power) * expected + (power - 1) * observed)[:, None]
        )
        gradient = (expected - observed) @ x
        return np.block(
            [
                [weighted_x.T @ weighted_x, gradient[:, None]],
                [gradient, weight_term - response_term],
            ]
        )


def exponential_sums(
    x: np.ndarray, measures: np.ndarray, coefficients: np.ndarray, rate: float
) -> np.ndarray:
    """Return [gradient, Hessian diagonal, value] of ``sum(measure * exp(rate * eta) / rate)``.

    ``measures``, ``coefficients`` and the result have one row per model. A model's loss is this
    sum over its weights at rate ``2 - power``, minus the sum over its weighted responses at rate
    ``1 - power``. At rate 0, ``sum(measure * eta)`` is used instead.
    """
    if rate == 0:
        gradients = measures @ x
        values = (gradients * coefficients).sum(axis=1)
        return np.column_stack([gradients, np.zeros_like(gradients), values])
    with np.errstate(over="ignore", invalid="ignore"):
        terms = (rate * coefficients) @ x.T
        np.exp(np.minimum(terms, _MAX_EXPONENT, out=terms), out=terms)
        terms *= measures
        return np.column_stack(
            [terms @ x, rate * (terms @ x**2), terms.sum(axis=1) / rate]
        )


def with_rescaled_hessian(
    hessian: np.ndarray, gradient: np.ndarray, diagonal: np.ndarray, loss: np.ndarray
) -> np.ndarray:
    """Approximate ``loss_derivatives`` by scaling a similar fit's Hessian to the true diagonal."""
    source_diagonal = np.diag(hessian)
    with np.errstate(over="ignore", invalid="ignore"):
        scale = np.sqrt(diagonal / np.where(source_diagonal > 0, source_diagonal, 1))
        return np.block(
            [[hessian * np.outer(scale, scale), gradient[:, None]], [gradient, loss]]
        )


def pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Return the pseudo-inverse of a Hessian or information matrix, dropping collinear directions."""
    diagonal = np.diag(matrix)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(matrix / scale_matrix, rcond=_RANK_TOLERANCE, hermitian=True)
        / scale_matrix
    )


@dataclass
class NewtonSolver:
    """State of one minimisation. ``coefficients`` holds the next iterate, or the final solution."""

    coefficients: np.ndarray
    free: Sequence[int]
    loss: float = np.inf
    step: np.ndarray | float = 0.0
    iterations: int = 0
    converged: bool = False

    def advance(self, derivatives: np.ndarray, final_step: float) -> None:
        """Take a Newton step or backtrack, given full-data ``loss_derivatives`` at ``coefficients``."""
        self.iterations += 1
        loss = derivatives[-1, -1]
        loss_tolerance = _ROUNDING_TOLERANCE * (abs(loss) + derivatives[0, 0])
        if not np.isfinite(derivatives).all() or loss > self.loss + loss_tolerance:
            self.step = self.step / 2
            self.coefficients[self.free] -= self.step
            return
        gradient = derivatives[-1, self.free]
        step = -pseudo_inverse(derivatives[np.ix_(self.free, self.free)]) @ gradient
        step_size = np.abs(step).max(initial=0)
        self.loss = float(loss)
        step_limit = max(_MAX_STEP_SIZE, 2 * np.abs(self.step).max(initial=0))
        self.step = step * step_limit / max(step_size, step_limit)
        self.coefficients[self.free] += self.step
        self.converged = bool(
            step_size < final_step or -gradient @ step < _GAIN_TOLERANCE
        )


def minimise(
    searches: Sequence[NewtonSolver],
    evaluate: Callable[[dict[int, np.ndarray]], Sequence[np.ndarray]],
    max_iterations: int = MAX_ITERATIONS,
    final_step: float = STEP_TOLERANCE,
) -> None:
    """Run the solvers in lockstep so that they share each pass over the data.

    ``evaluate`` takes the coefficients of the unconverged solvers, keyed by index, and returns
    their ``loss_derivatives`` in the same order.
    """
    for _ in range(max_iterations):
        trials = {i: s.coefficients for i, s in enumerate(searches) if not s.converged}
        if not trials:
            return
        for index, derivatives in zip(trials, evaluate(trials), strict=True):
            searches[index].advance(derivatives, final_step)
