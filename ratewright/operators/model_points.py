"""Build model points: exposed policy records, cleaned, banded and joined to their claim totals.

There are two rule sets. The *modelling rules* feed the models: they net a policy's claims, cap
the total, and map features outside the tariff to null. The *database rules* feed the experience
reports: they floor and cap each claim, compute ratios from the raw values, and map features
outside the tariff to ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, shiftleft

from ratewright.functions import bands
from ratewright.functions.numeric import clip, is_positive
from ratewright.models.design import TARIFF_DESIGN
from ratewright.operators.claims import roll_up_capped_claims, roll_up_claims
from ratewright.operators.extra_columns import EXTRAS_COLUMN
from ratewright.operators.joins import join_sparse_lookup
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.settings import BANDINGS, CAPS, CATEGORICAL_VARIABLES, Caps
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.sizing import is_large

BAND_COLUMNS = tuple(banding.name for banding in BANDINGS)
RISK_FEATURES = tuple(
    name
    for name in POLICY_SCHEMA.names
    if name not in ("policy_id", "claim_nb", "exposure")
)

MODEL_POINT_COLUMNS = (
    *POLICY_SCHEMA.names,
    "claim_amount",
    "claim_rows",
    "claim_nb_recorded",
    "count_mismatch",
    "zero_amount_claim",
    *BAND_COLUMNS,
    "log_density",
    "frequency",
    "avg_claim_amount",
    "pure_premium",
)

PASSTHROUGH_COLUMNS = ("file_id", "line_no", EXTRAS_COLUMN)

DATABASE_POINT_COLUMNS = (
    "policy_id",
    "exposure",
    "claim_nb",
    *RISK_FEATURES,
    "claim_rows",
    "claim_amount_raw",
    "claim_amount",
    "count_mismatch",
    "zero_amount_claim",
    *BAND_COLUMNS,
    "log_density",
    "frequency",
    "pure_premium",
    "avg_claim_amount",
)


def build_model_points(
    policies: DataFrame, claims: DataFrame, caps: Caps = CAPS, by_risk: bool = False
) -> DataFrame:
    """Build model points using the modelling rules.

    Records with a duplicate policy id each receive that policy's full loss. ``by_risk`` applies
    ``sort_partitions_by_risk`` before the derived columns widen the rows.
    """
    return join_net_claims(policies, roll_up_claims(claims), caps, by_risk)


def join_net_claims(
    policies: DataFrame,
    claim_totals: DataFrame,
    caps: Caps = CAPS,
    by_risk: bool = False,
) -> DataFrame:
    """Build model points from pre-aggregated claims, preserving source line and extra columns."""
    joined = join_claim_totals(policies, claim_totals)
    return apply_modelling_rules(
        sort_partitions_by_risk(joined) if by_risk else joined, caps
    )


def join_claim_totals(policies: DataFrame, claim_totals: DataFrame) -> DataFrame:
    """Left join the raw policy records with positive exposure to their claim totals."""
    return join_sparse_lookup(filter_exposed(policies), claim_totals)


def apply_modelling_rules(joined: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """Derive model points from the output of ``join_claim_totals``, roughly doubling row width."""
    passthrough = [name for name in PASSTHROUGH_COLUMNS if name in joined.columns]
    return joined.withColumns(modelling_rules(caps)).select(
        *MODEL_POINT_COLUMNS, *passthrough
    )


def build_database_points(
    policies: DataFrame, claims: DataFrame, caps: Caps = CAPS
) -> DataFrame:
    """Build model points using the database rules."""
    return join_capped_claims(policies, roll_up_capped_claims(claims, caps), caps)


def join_capped_claims(
    policies: DataFrame,
    claim_totals: DataFrame,
    caps: Caps = CAPS,
    by_risk: bool = False,
) -> DataFrame:
    """Build model points from pre-aggregated claims using the database rules."""
    joined = join_claim_totals(policies, claim_totals)
    records = sort_partitions_by_risk(joined) if by_risk else joined
    return records.withColumns(database_rules(caps)).select(*DATABASE_POINT_COLUMNS)


def clean_policies(policies: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """Build model points without claim-derived columns. Needs no shuffle, so it supports streaming."""
    return filter_exposed(policies).withColumns(policy_rules(caps))


def band_policies(policies: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """Return each record's policy id with its ``modelling_levels`` or ``database_levels``."""
    return (
        replace_nan_with_null(policies).withColumns(levels).select("policy_id", *levels)
    )


def filter_exposed(policies: DataFrame) -> DataFrame:
    """Keep records with positive exposure and replace NaN with null."""
    return replace_nan_with_null(policies.filter(is_positive("exposure")))


def sort_partitions_by_risk(points: DataFrame) -> DataFrame:
    """Sort large inputs by risk within partitions, so identical predictions compress well on write."""
    if not is_large(points):
        return points
    return (
        points.withColumn("_risk", risk_sort_key())
        .sortWithinPartitions("_risk")
        .drop("_risk")
    )


def risk_sort_key() -> Column:
    """Return a numeric sort key shared by records with the same predictors, raw or cleaned."""
    return shiftleft(F.hash("density").cast("bigint"), 32) + TARIFF_DESIGN.cell()


def is_ratable() -> Column:
    """Return a predicate for model points that have every predictor the models require."""
    return TARIFF_DESIGN.covers()


def modelling_levels() -> dict[str, Column]:
    """Return expressions for the seven rating variables and log density, based on raw features."""
    return {
        **{
            variable.name: bands.valid_level_or_null(variable)
            for variable in CATEGORICAL_VARIABLES
        },
        **{banding.name: bands.assign_band(banding) for banding in BANDINGS},
        "log_density": bands.log_density(),
    }


def database_levels() -> dict[str, Column]:
    """Return database-rule expressions for the five bands and log density, based on raw features."""
    return {
        **{banding.name: bands.assign_database_band(banding) for banding in BANDINGS},
        "log_density": bands.database_log_density(),
    }


def policy_rules(caps: Caps = CAPS) -> dict[str, Column]:
    """Return the modelling-rule expressions that depend only on the raw policy record."""
    exposure = clip("exposure", caps.min_exposure, caps.max_exposure)
    claim_nb = _capped_claim_count(caps)
    return {
        "exposure": exposure,
        "claim_nb": claim_nb,
        "claim_nb_recorded": col("claim_nb"),
        "frequency": claim_nb / exposure,
        **modelling_levels(),
    }


def modelling_rules(caps: Caps = CAPS) -> dict[str, Column]:
    """Return model point expressions for raw policy records joined to ``roll_up_claims``."""
    policy_columns = policy_rules(caps)
    amount = clip("coalesce(claim_amount, 0)", 0, caps.max_loss)
    return {
        **policy_columns,
        "claim_amount": amount,
        "claim_rows": expr("coalesce(claim_rows, 0)"),
        "count_mismatch": _has_count_mismatch(),
        "zero_amount_claim": _has_claims_without_amount("claim_amount"),
        "avg_claim_amount": amount / greatest(policy_columns["claim_nb"], lit(1.0)),
        "pure_premium": amount / policy_columns["exposure"],
    }


def database_rules(caps: Caps = CAPS) -> dict[str, Column]:
    """Return model point expressions for raw policy records joined to ``roll_up_capped_claims``."""
    amount_sql = "coalesce(claim_amount_capped, 0)"
    return {
        "exposure": clip("exposure", high=caps.max_exposure),
        "claim_nb": _capped_claim_count(caps),
        "claim_rows": expr("coalesce(claim_rows, 0)"),
        "claim_amount_raw": expr("coalesce(claim_amount_raw, 0)"),
        "claim_amount": expr(amount_sql),
        "count_mismatch": _has_count_mismatch().cast("int"),
        "zero_amount_claim": _has_claims_without_amount("claim_amount_capped").cast(
            "int"
        ),
        **database_levels(),
        "frequency": expr("coalesce(claim_nb, 0) / exposure"),
        "pure_premium": expr(f"{amount_sql} / exposure"),
        "avg_claim_amount": expr(f"IF(claim_nb > 0, {amount_sql} / claim_nb, NULL)"),
    }


def _capped_claim_count(caps: Caps) -> Column:
    return clip("coalesce(claim_nb, 0)", 0, caps.max_claim_count)


def _has_count_mismatch() -> Column:
    """Check whether the truncated ``claim_nb`` differs from the claim row count; false if it is null."""
    counts_match = "try_cast(claim_nb AS BIGINT) <=> coalesce(claim_rows, 0)"
    return expr(f"claim_nb IS NOT NULL AND NOT ({counts_match})")


def _has_claims_without_amount(amount_col: str) -> Column:
    return expr(
        f"coalesce(claim_nb > 0, false) AND NOT coalesce({amount_col} > 0, false)"
    )
