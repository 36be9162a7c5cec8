"""Compute balanced rating factors for the calculator using the method of marginal totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ratewright.models.design import INTERCEPT, Design, level_terms
from ratewright.models.glm import Glm, Target, fit_glms
from ratewright.operators.model_points import is_ratable
from ratewright.settings import RATING_VARIABLES
from ratewright.sources.schemas import DOUBLE, STRING, build_schema
from ratewright.sources.tables import create_small_dataframe

BALANCED_FACTORS_SCHEMA = build_schema(
    rating_variable=STRING,
    rating_level=STRING,
    exposure=DOUBLE,
    relativity=DOUBLE,
    base_pure_premium=DOUBLE,
)

# The likelihood equations of a Poisson GLM are exactly the marginal totals conditions.
_MARGINAL_TOTALS_GLM = Glm(
    Target("premium", "selected_pure_premium", "exposure"), power=1.0
)


def balance_relativities(scored_df: DataFrame) -> DataFrame:
    """Return a base premium and factors that reproduce the total modelled premium of every level.

    Unlike one-way relativities, these factors don't double-count effects of correlated variables.
    Within each variable, the factors have an exposure-weighted mean of 1.
    """
    (fit,) = fit_glms(
        scored_df.filter(is_ratable()), [_MARGINAL_TOTALS_GLM], Design(RATING_VARIABLES)
    )
    base_premium = math.exp(fit.coefficients[INTERCEPT])
    rows = []
    for variable in RATING_VARIABLES:
        levels = [
            (level, fit.level_weights[term], math.exp(fit.coefficients.get(term, 0)))
            for level, term in zip(variable.levels, level_terms(variable))
            if term in fit.level_weights
        ]
        total_exposure = sum(exposure for _, exposure, _ in levels)
        mean_factor = sum(
            exposure / total_exposure * factor for _, exposure, factor in levels
        )
        base_premium *= mean_factor
        rows += [
            (variable.name, name, weight, factor / mean_factor)
            for name, weight, factor in levels
        ]
    rows_with_base = [(*row, base_premium) for row in rows]
    return create_small_dataframe(
        scored_df.sparkSession, rows_with_base, BALANCED_FACTORS_SCHEMA
    )
