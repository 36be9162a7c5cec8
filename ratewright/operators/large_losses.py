"""Large loss analysis: the tail of the claim size distribution and the effect of capping it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from ratewright.functions.literals import literal
from ratewright.functions.numeric import clip, is_positive, safe_divide
from ratewright.operators.claims import roll_up_claims
from ratewright.operators.joins import look_up
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.settings import CAPS, Caps

CANDIDATE_CAPS = (10_000, 25_000, 50_000, 100_000, 200_000, 500_000)
QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)

# The relative rank error of an approximate percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 5_000


def compute_cap_effects(
    claims: DataFrame, candidate_caps: Sequence[int] = CANDIDATE_CAPS
) -> DataFrame:
    """Compute retained and excess loss for each candidate cap, applied per claim and per policy."""
    per_claim = _split_losses_at_caps(
        replace_nan_with_null(claims), "claim", candidate_caps
    )
    return per_claim.unionByName(
        _split_losses_at_caps(roll_up_claims(claims), "policy", candidate_caps)
    )


def get_largest_claims(
    policies: DataFrame,
    claims: DataFrame,
    key: str = "region_code",
    top_n: int = 10,
    caps: Caps = CAPS,
) -> DataFrame:
    """Return the ``top_n`` largest claims for each value of the policy column ``key``.

    Only a policy's own ``top_n`` largest claims can qualify, so fleet policies are pruned before
    the join. Spark applies the ``row_number`` limit in each task before the shuffle, which
    prevents skew from a hot policy or region.
    """
    policy_window = Window.partitionBy("policy_id").orderBy(desc("claim_amount"))
    top_claims_by_policy = (
        claims.filter(is_positive("claim_amount"))
        .withColumn("place", row_number().over(policy_window))
        .filter(f"place <= {top_n}")
        .groupBy("policy_id")
        .agg(expr("sort_array(collect_list(claim_amount)) AS amounts"))
    )
    group_window = Window.partitionBy(key).orderBy(desc("claim_amount"), "policy_id")
    excess = clip(f"claim_amount - {literal(caps.max_loss)}", low=0)
    return (
        look_up(policies.select("policy_id", key), top_claims_by_policy, "inner")
        .distinct()
        .selectExpr(key, "policy_id", "explode(amounts) AS claim_amount")
        .withColumn("claim_rank", row_number().over(group_window))
        .filter(f"claim_rank <= {top_n}")
        .select(
            key,
            "claim_rank",
            "policy_id",
            "claim_amount",
            excess.alias("excess_amount"),
        )
    )


def compute_claim_size_percentiles(
    model_points: DataFrame,
    claims: DataFrame,
    key: str = "area",
    per_milles: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Compute approximate percentiles of positive, uncapped claims by rating variable level."""
    positive_claims = claims.filter(is_positive("claim_amount"))
    policies_with_claims = look_up(
        model_points, positive_claims.select("policy_id").distinct(), "left_semi"
    )
    probabilities = literal([per_mille / 1000 for per_mille in per_milles])
    return (
        look_up(
            positive_claims,
            policies_with_claims.select("policy_id", key).distinct(),
            "inner",
        )
        .groupBy(key)
        .agg(
            expr("count(*) AS claim_rows"),
            expr(
                f"percentile_approx(claim_amount, {probabilities}, {_PERCENTILE_ACCURACY}) AS amounts"
            ),
        )
        .selectExpr(key, "claim_rows", "posexplode(amounts) AS (place, claim_amount)")
        .selectExpr(
            key,
            f"{literal(per_milles)}[place] AS per_mille",
            "claim_rows",
            "claim_amount",
        )
    )


def _split_losses_at_caps(
    losses: DataFrame, basis: str, candidate_caps: Sequence[int]
) -> DataFrame:
    layers = ", ".join(
        f"""struct({cap} AS cap, count(loss) AS losses, count_if(loss > {cap}) AS losses_above,
                   coalesce(sum(IF(loss > {cap}, {cap}, loss)), 0) AS retained_amount,
                   coalesce(sum(IF(loss > {cap}, loss - {cap}, 0)), 0) AS excess_amount)"""
        for cap in candidate_caps
    )
    return (
        losses.select(clip("claim_amount", low=0).alias("loss"))
        .selectExpr(f"array({layers}) AS layers")
        .selectExpr(f"{literal(basis)} AS basis", "inline(layers)")
        .withColumn(
            "excess_share",
            safe_divide("excess_amount", "retained_amount + excess_amount"),
        )
    )
