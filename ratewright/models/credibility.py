"""Buhlmann-Straub credibility estimates and the rating territories derived from them."""

from __future__ import annotations

import math
from sys import float_info

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from ratewright.functions.literals import literal
from ratewright.functions.numeric import safe_divide, sum_columns, total
from ratewright.models.partitioning import find_optimal_partition, range_sum_matrix
from ratewright.operators.model_points import is_ratable
from ratewright.sources.schemas import DOUBLE, INT, build_schema
from ratewright.sources.tables import create_small_dataframe
from ratewright.sources.workspace import materialize

MAX_TERRITORIES = 5

# Log-scale bins about 0.5% wide. The finite range of a double bounds the number of bins.
_RELATIVITY_BIN_SQL = (
    f"int(round(200 * ln(greatest(credible_relativity, {literal(float_info.min)}))))"
)


def credible_relativities(
    scored_df: DataFrame, key: str, loss_limit: float = math.inf
) -> DataFrame:
    """Return each group's actual-to-expected ratio, relative to the portfolio and shrunk towards 1.

    A group's own experience is weighted by its Buhlmann-Straub credibility, which increases with
    group size and between-group variance. It is 0 if sampling noise explains all the variation.
    ``loss_limit`` caps each policy's loss, which further reduces noise.
    """
    totals_df = (
        scored_df.filter(is_ratable())
        .withColumns(
            {
                "policies": lit(1),
                "limited_loss": least("claim_amount", lit(loss_limit)),
                "expected_loss": expr("exposure * selected_pure_premium"),
            }
        )
        .groupBy(key)
        .agg(
            *sum_columns("policies", "exposure", "limited_loss", "expected_loss"),
            expr("sum(limited_loss * limited_loss) AS loss_squares"),
            expr("sum(limited_loss * expected_loss) AS products"),
            expr("sum(expected_loss * expected_loss) AS expected_squares"),
        )
    )
    groups_df = materialize(totals_df, "groups")
    portfolio_ratio, credibility_constant = _estimate_structural_parameters(groups_df)
    observed_relativity = safe_divide(
        "limited_loss", f"expected_loss * {literal(portfolio_ratio)}"
    )
    credibility = safe_divide(
        "expected_loss", f"expected_loss + {literal(credibility_constant)}"
    )
    credible_relativity = expr(
        "1 + coalesce(credibility * (observed_relativity - 1), 0)"
    )
    return (
        groups_df.drop("loss_squares", "products", "expected_squares")
        .withColumns(
            {"observed_relativity": observed_relativity, "credibility": credibility}
        )
        .withColumn("credible_relativity", credible_relativity)
    )


def group_territories(
    scored_df: DataFrame,
    key: str = "region_code",
    max_territories: int = MAX_TERRITORIES,
    loss_limit: float = math.inf,
) -> DataFrame:
    """Cluster regions into at most ``max_territories``, numbered by ascending relativity.

    Minimises the within-territory variance of the credible relativities, weighted by expected
    loss. Split points are computed on a histogram, so this scales to any number of regions.
    """
    relativities_df = credible_relativities(scored_df, key, loss_limit)
    regions_df = relativities_df.withColumn("bin", expr(_RELATIVITY_BIN_SQL))
    indicated_loss = total("expected_loss * credible_relativity")
    histogram = (
        regions_df.groupBy("bin").agg(total("expected_loss"), indicated_loss).collect()
    )
    bins, weights, weighted_sums = np.array(sorted(histogram)).reshape(-1, 3).T
    with np.errstate(divide="ignore", invalid="ignore"):
        explained_ss = np.nan_to_num(
            range_sum_matrix(weighted_sums) ** 2 / range_sum_matrix(weights), posinf=0
        )
    labels = find_optimal_partition(-explained_ss, max_territories)
    relativities = (np.bincount(labels, weighted_sums) / np.bincount(labels, weights))[
        labels
    ]
    territory_lookup_df = create_small_dataframe(
        scored_df.sparkSession,
        zip(bins.astype(int).tolist(), (labels + 1).tolist(), relativities.tolist()),
        build_schema(bin=INT, territory=INT, territory_relativity=DOUBLE),
    )
    return regions_df.join(territory_lookup_df, "bin").drop("bin")


def _estimate_structural_parameters(groups_df: DataFrame) -> tuple[float, float]:
    """Return the portfolio's ratio of limited to expected loss and the credibility constant K.

    K is the expected loss at which a group reaches 50% credibility.
    """
    totals = groups_df.agg(
        expr("count(*) AS groups"),
        *sum_columns(
            "limited_loss",
            "expected_loss",
            "loss_squares",
            "products",
            "expected_squares",
        ),
        total("try_divide(limited_loss * limited_loss, expected_loss)").alias(
            "ratio_squares"
        ),
        total("expected_loss * expected_loss").alias("size_squares"),
    ).first()
    if not totals.limited_loss:
        return 0.0, np.inf
    mean = totals.limited_loss / totals.expected_loss
    residual_ss = (
        totals.loss_squares
        - 2 * mean * totals.products
        + mean**2 * totals.expected_squares
    )
    within_variance = residual_ss / totals.expected_loss
    excess_ss = (
        totals.ratio_squares
        - mean * totals.limited_loss
        - (totals.groups - 1) * within_variance
    )
    if totals.groups < 2 or excess_ss <= 0:
        return mean, np.inf
    between_variance = excess_ss / (
        totals.expected_loss - totals.size_squares / totals.expected_loss
    )
    return mean, within_variance / between_variance
