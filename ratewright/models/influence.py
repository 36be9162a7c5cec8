"""Which records drive a fitted model: the residual, leverage and influence of every fitted row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from ratewright.models.batches import to_numpy
from ratewright.models.design import TARIFF_DESIGN, Design
from ratewright.models.inference import Summary

# Above this leverage a row all but fixes its own fit, and its influence is not defined.
MAX_LEVERAGE = 0.999999


def compute_row_influence(
    training: DataFrame, summaries: Sequence[Summary], design: Design = TARIFF_DESIGN
) -> DataFrame:
    """One row for each model and each of the rows that it was fitted on, from a single scan.

    The Poisson model is shown as a model of claim counts, the others in their own response.
    """
    # A generator shares no subexpressions, so it is only given columns that are computed already.
    inputs = [
        column.alias(f"{name}_{index}")
        for index, summary in enumerate(summaries)
        for name, column in _model_input_columns(summary, design).items()
    ]
    fitted = training.filter(design.covers() & design.is_finite()).select(
        "policy_id", "exposure", design.cell().alias("cell"), *design.numerics, *inputs
    )
    models = array(
        *(_model_struct(summary, index) for index, summary in enumerate(summaries))
    )
    precision = "weight / CASE power WHEN 1 THEN mean ELSE pow(mean, power) END"
    cook = "pow(pearson_residual, 2) * leverage / (scale * pow(1 - leverage, 2))"
    return (
        _with_predictor_variances(fitted, summaries, design)
        .select("policy_id", "exposure", inline(models))
        .filter("weight > 0")
        .withColumn("precision", expr(precision))
        .selectExpr(
            "model_name",
            "policy_id",
            "exposure",
            "IF(power = 1 AND response <> 0, round(response * weight, 12), response) AS observed",
            "IF(power = 1, mean * weight, mean) AS fitted_mean",
            "(response - mean) * sqrt(precision) AS pearson_residual",
            "least(abs(precision * mean * mean * spread), 1D) AS leverage",
            f"IF(leverage <= {MAX_LEVERAGE} AND scale > 0, {cook}, NULL) AS cooks_distance",
        )
    )


def _with_predictor_variances(
    rows: DataFrame, summaries: Sequence[Summary], design: Design
) -> DataFrame:
    """Add x'Vx of each row in each model, where V is the inverse of the model's information."""
    covariances = {}
    for index, summary in enumerate(summaries):
        own = [design.terms.index(term) for term in summary.fit.coefficients]
        matrix = covariances[f"spread_{index}"] = np.zeros((len(design.terms),) * 2)
        matrix[np.ix_(own, own)] = summary.covariance

    def add_spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = design.matrix(to_numpy(batch.select(["cell", *design.numerics])))
            spreads = [
                np.einsum("ij,ij->i", x @ matrix, x) for matrix in covariances.values()
            ]
            yield pa.record_batch(
                [*batch.columns, *spreads], [*batch.schema.names, *covariances]
            )

    added = (StructField(name, DoubleType()) for name in covariances)
    return rows.mapInArrow(add_spreads, StructType([*rows.schema, *added]))


def _model_input_columns(summary: Summary, design: Design) -> dict[str, Column]:
    target = summary.fit.glm.target
    return {
        "response": expr(target.response),
        "weight": expr(target.weight).cast("double"),
        "mean": design.predict(summary.fit.coefficients),
    }


def _model_struct(summary: Summary, index: int) -> Column:
    return struct(
        lit(summary.model_name).alias("model_name"),
        lit(float(summary.fit.glm.power)).alias("power"),
        lit(len(summary.fit.coefficients) * (summary.dispersion or 0.0)).alias("scale"),
        *(
            col(f"{n}_{index}").alias(n)
            for n in ("response", "weight", "mean", "spread")
        ),
    )
