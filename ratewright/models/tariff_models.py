"""The three pricing models: claim frequency, claim severity and pure premium."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from ratewright.functions.hashing import is_train
from ratewright.models.design import Coefficients
from ratewright.models.glm import FittedGlm, Glm, Target, fit_glms

# Exposure-weighted claims per year, equivalent to fitting the count with offset ln(exposure).
FREQUENCY = Glm(Target("frequency", response="frequency", weight="exposure"), power=1.0)

# Only policies with a positive claim count and amount are informative about severity.
SEVERITY = Glm(
    Target(
        "severity",
        response="avg_claim_amount",
        weight="IF(claim_amount > 0 AND claim_nb > 0, greatest(claim_nb, 1), 0)",
    ),
    power=2.0,
)

PURE_PREMIUM = Glm(
    Target("pure_premium", response="pure_premium", weight="exposure"), power=1.5
)

TARIFF_MODELS = (FREQUENCY, SEVERITY, PURE_PREMIUM)
MODEL_NAMES = tuple(glm.target.name for glm in TARIFF_MODELS)

# Coefficients of the three models, keyed by model name.
ModelSet = Mapping[str, Coefficients]


def fit_on_training_rows(
    model_points: DataFrame, glms: Sequence[Glm] = TARIFF_MODELS
) -> list[FittedGlm]:
    """Fit ``glms`` on the ratable training rows of the model points."""
    return fit_glms(model_points.filter(is_train()), glms)


def build_model_set(fits: Iterable[FittedGlm]) -> ModelSet:
    """Map each fitted model's name to its coefficients for scoring."""
    return {fit.glm.target.name: fit.coefficients for fit in fits}
