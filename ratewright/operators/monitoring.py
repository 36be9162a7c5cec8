"""Monitor portfolio drift relative to the extract used to fit the rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

from ratewright.functions.numeric import clip, safe_divide, sum_columns, total
from ratewright.models.tariff_models import ModelSet
from ratewright.operators.amendments import deduplicate_notices, get_latest_amendments
from ratewright.operators.claims import net_amount, aggregate_claims_by_policy
from ratewright.operators.joins import look_up
from ratewright.operators.model_points import clean_policies
from ratewright.operators.quotes import level_in_any_case
from ratewright.operators.reshaping import (
    LEVEL_KEYS,
    unpivot_rating_variables,
    union_by_name,
)
from ratewright.operators.scoring import score
from ratewright.settings import CAPS, RATING_COLUMNS, RATING_VARIABLES, Caps
from ratewright.sources.workspace import materialize


def compute_mix_drift(points: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each rating level's share of policies with its share of completed quotes.

    ``drift`` is the level's contribution to the population stability index (PSI), and
    ``variable_drift`` is the variable's PSI; above about 0.25 the quotes come from a different
    population than the portfolio. A level missing from one side is given a count of 0.5 there, so
    it still contributes. As in the calculator, quote levels are matched case-insensitively (ASCII
    only); unrecognised values count as the null level.
    """
    levels = {
        variable.name: level_in_any_case(variable) for variable in RATING_VARIABLES
    }
    cell_counts = union_by_name(
        points.groupBy(*RATING_COLUMNS).agg(expr("count(*) AS policies")),
        quotes.withColumns(levels)
        .groupBy(*RATING_COLUMNS)
        .agg(expr("count(*) AS quotes")),
    )
    variable_window = Window.partitionBy("rating_variable")
    shares = {
        share_col: try_divide(
            greatest(count_col, lit(0.5)), F.sum(count_col).over(variable_window)
        )
        for share_col, count_col in (
            ("policy_share", "policies"),
            ("quote_share", "quotes"),
        )
    }
    drift_sql = "(quote_share - policy_share) * ln(quote_share / policy_share)"
    return (
        unpivot_rating_variables(cell_counts, RATING_COLUMNS)
        .groupBy(*LEVEL_KEYS)
        .agg(*sum_columns("policies", "quotes"))
        .withColumns(shares)
        .withColumn("drift", expr(drift_sql))
        .withColumn("variable_drift", F.sum("drift").over(variable_window))
    )


def compute_loss_development(
    risks: DataFrame,
    claims: DataFrame,
    notices: DataFrame,
    keys: Sequence[str],
    caps: Caps = CAPS,
) -> DataFrame:
    """Compute each group's capped loss before and after late claims, and the development factor.

    Rates fitted on the extract are understated by that factor.
    """
    payments = union_by_name(
        claims.withColumn("known", col("claim_amount")), deduplicate_notices(notices)
    )
    losses = aggregate_claims_by_policy(payments, net_amount(), *sum_columns("known"))
    return (
        look_up(risks, losses)
        .groupBy(*keys)
        .agg(
            *sum_columns("exposure"),
            F.sum(clip("coalesce(known, 0)", 0, caps.max_loss)).alias("extract_loss"),
            F.sum(clip("coalesce(claim_amount, 0)", 0, caps.max_loss)).alias(
                "developed_loss"
            ),
        )
        .withColumns(
            {
                "developed_pure_premium": safe_divide("developed_loss", "exposure"),
                "development_factor": safe_divide("developed_loss", "extract_loss"),
            }
        )
    )


def compute_premium_movement(
    policies: DataFrame, amendments: DataFrame, models: ModelSet, multiplier: float
) -> DataFrame:
    """Summarise the technical premium added, changed and removed by amendments.

    Only amended policies are scored. A policy is ``added`` if it had no exposure before, and
    ``removed`` if it has none afterwards.
    """

    def compute_premiums(records: DataFrame, suffix: str) -> DataFrame:
        return score(clean_policies(records), models, multiplier).selectExpr(
            "policy_id",
            f"exposure AS exposure_{suffix}",
            f"exposure * technical_premium AS premium_{suffix}",
        )

    latest = materialize(get_latest_amendments(amendments), "amendments")
    before = compute_premiums(
        look_up(policies, latest.select("policy_id"), "left_semi"), "before"
    )
    after = compute_premiums(latest.filter("NOT cancelled"), "after")
    measures = sum_columns(
        "exposure_before", "exposure_after", "premium_before", "premium_after"
    )
    movement = """CASE WHEN exposure_before = 0 THEN 'added'
                       WHEN exposure_after = 0 THEN 'removed'
                       ELSE 'changed' END AS movement"""
    premium_change = total("premium_after - premium_before").alias("premium_change")
    return (
        union_by_name(before, after)
        .groupBy("policy_id")
        .agg(*measures)
        .groupBy(expr(movement))
        .agg(expr("count(*) AS policies"), *measures, premium_change)
    )
