"""Per-policy claim aggregates. Aggregating before any join removes skew from fleet policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.functions.numeric import clip, total
from ratewright.operators.joins import join_groups_null_safe
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.settings import CAPS, Caps


def net_amount() -> Column:
    """Return the signed claim total under the modelling rules: recoveries offset payments."""
    return total("claim_amount").alias("claim_amount")


def capped_amounts(caps: Caps = CAPS) -> list[Column]:
    """Return the totals under the database rules: each claim floored at zero, then also capped."""
    return [
        F.sum(clip("claim_amount", 0)).alias("claim_amount_raw"),
        F.sum(clip("claim_amount", 0, caps.max_loss)).alias("claim_amount_capped"),
    ]


def aggregate_claims_by_policy(claims: DataFrame, *amount_aggs: Column) -> DataFrame:
    """Compute ``amount_aggs`` and ``claim_rows`` per policy id; the count includes null amounts."""
    return (
        replace_nan_with_null(claims)
        .groupBy("policy_id")
        .agg(expr("count(*) AS claim_rows"), *amount_aggs)
    )


def roll_up_claims(claims: DataFrame) -> DataFrame:
    """Return the claim count and net, uncapped amount for each non-null policy id."""
    return aggregate_claims_by_policy(
        claims.filter("policy_id IS NOT NULL"), net_amount()
    )


def roll_up_capped_claims(claims: DataFrame, caps: Caps = CAPS) -> DataFrame:
    """Aggregate claims per policy id under the database rules; null ids form a single group."""
    return aggregate_claims_by_policy(claims, *capped_amounts(caps))


def find_orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return claims whose policy id is null or matches no policy record, regardless of exposure.

    A single aggregation finds the few orphan ids, avoiding a join against the full policy table.
    """
    ids = policies.selectExpr("policy_id", "true AS known").unionByName(
        claims.selectExpr("policy_id", "false AS known")
    )
    distinct_ids = ids.groupBy("policy_id").agg(expr("bool_or(known) AS known"))
    orphan_ids = distinct_ids.filter("policy_id IS NULL OR NOT known")
    return join_groups_null_safe(
        replace_nan_with_null(claims), orphan_ids, ["policy_id"], "left_semi"
    )
