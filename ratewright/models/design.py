"""Design matrix encoding and scoring for log-link models."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.bands import has_level, level_index_sql
from ratewright.functions.literals import literal
from ratewright.settings import MODEL_FACTORS, RatingVariable

INTERCEPT = "intercept"

# Model coefficients keyed by term name. Missing terms default to 0.
Coefficients = Mapping[str, float]


def level_terms(factor: RatingVariable) -> list[str]:
    """Return the names of a factor's indicator terms, such as ``area=B``."""
    return [f"{factor.name}={level}" for level in factor.levels]


@dataclass(frozen=True)
class Design:
    """A main-effects model design with an intercept, numeric columns and categorical factors."""

    factors: tuple[RatingVariable, ...]
    numerics: tuple[str, ...] = ()

    @property
    def predictors(self) -> list[str]:
        return [*(factor.name for factor in self.factors), *self.numerics]

    @property
    def terms(self) -> list[str]:
        """All candidate terms. Fitting drops each factor's base level and unobserved levels."""
        indicators = [term for factor in self.factors for term in level_terms(factor)]
        return [INTERCEPT, *self.numerics, *indicators]

    def positions(self, predictor: str) -> list[int]:
        """Return the indices of a predictor's terms in ``terms``."""
        return [
            i
            for i, term in enumerate(self.terms)
            if term.partition("=")[0] == predictor
        ]

    def vector(self, coefficients: Coefficients) -> np.ndarray:
        """Return the coefficients as an array in ``terms`` order."""
        return np.array([coefficients.get(term, 0.0) for term in self.terms])

    def covers(self) -> Column:
        """Return a filter for rows with a valid level for every factor and no null numerics."""
        not_null_checks = [f"{name} IS NOT NULL" for name in self.numerics]
        return expr(
            " AND ".join(["true", *map(has_level, self.factors), *not_null_checks])
        )

    def is_finite(self) -> Column:
        """Check that a covered row's numerics are finite, as infinite values cannot be fitted."""
        finite_checks = (f"abs({name}) < double('inf')" for name in self.numerics)
        return expr(" AND ".join(["true", *finite_checks]))

    def cell(self) -> Column:
        """Encode a covered row's factor levels as a single integer, for a cheap grouping key."""
        key_sql = "0L"
        for factor in self.factors:
            key_sql = f"({key_sql}) * {len(factor.levels)} + {level_index_sql(factor)}"
        return expr(key_sql)

    def matrix(self, batch: Mapping[str, np.ndarray]) -> np.ndarray:
        """Build the design matrix, one column per term, from a batch's ``cell`` and numerics."""
        cell_keys = batch["cell"]
        x = np.zeros((len(cell_keys), len(self.terms)))
        x[:, 0] = 1
        for col_index, name in enumerate(self.numerics, start=1):
            x[:, col_index] = batch[name]
        for factor in reversed(self.factors):
            cell_keys, level_indices = np.divmod(cell_keys, len(factor.levels))
            x[np.arange(len(x)), self.positions(factor.name)[0] + level_indices] = 1
        return x

    def predict(self, coefficients: Coefficients) -> Column:
        """Return each row's predicted mean, or null if the design does not cover the row."""
        return self.predict_with_one_of([coefficients], "0")

    def predict_with_one_of(
        self, models: Sequence[Coefficients], index_sql: str
    ) -> Column:
        """Return the predicted mean from the model that ``index_sql`` selects for each row."""

        def coefficients_sql(terms: Sequence[str]) -> str:
            lookup_table = [
                [float(model.get(term, 0)) for term in terms] for model in models
            ]
            return f"{literal(lookup_table)}[{index_sql}]"

        linear_terms = [
            f"{coefficients_sql([INTERCEPT])}[0]",
            *(f"{coefficients_sql([name])}[0] * {name}" for name in self.numerics),
            *(
                f"get({coefficients_sql(level_terms(f))}, {level_index_sql(f)})"
                for f in self.factors
            ),
        ]
        return expr(f"exp({' + '.join(linear_terms)})")


TARIFF_DESIGN = Design(MODEL_FACTORS, ("log_density",))


def encode(points_df: DataFrame, design: Design = TARIFF_DESIGN) -> DataFrame:
    """Return a one-hot encoded design matrix for export, dropping each factor's first level."""
    index_cols = {
        factor.name: expr(level_index_sql(factor)) for factor in design.factors
    }
    indicators = [
        f"double({factor.name} = {index}) AS {_column_name(factor, level)}"
        for factor in design.factors
        for index, level in enumerate(factor.levels[1:], start=1)
    ]
    indexed_df = points_df.filter(design.covers()).withColumns(index_cols)
    return indexed_df.selectExpr(
        "policy_id", f"1D AS {INTERCEPT}", *indicators, *design.numerics
    )


def _column_name(factor: RatingVariable, level: str) -> str:
    return re.sub(
        r"\W+", "_", f"{factor.feature} {level.replace('+', ' plus')}"
    ).lower()
