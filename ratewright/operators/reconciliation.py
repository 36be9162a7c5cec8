"""Reconcile portfolio figures between the two rule sets, and between raw and modelled losses."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from ratewright.functions.bands import UNKNOWN_LEVEL, has_level
from ratewright.functions.literals import literal
from ratewright.functions.numeric import total
from ratewright.operators.claims import (
    capped_amounts,
    net_amount,
    aggregate_claims_by_policy,
)
from ratewright.operators.joins import prefilter_by_keys, look_up
from ratewright.operators.model_points import (
    database_rules,
    filter_exposed,
    modelling_rules,
)
from ratewright.operators.quality import IS_ORPHAN, policy_ledger
from ratewright.settings import BANDINGS, CAPS, CATEGORICAL_VARIABLES, Caps
from ratewright.sources.sizing import compute_with_sized_partitions

AMOUNT_TOLERANCE = 0.005
FREQUENCY_TOLERANCE = 1e-6


def compare_rules(
    policies: DataFrame, claims: DataFrame, caps: Caps = CAPS
) -> DataFrame:
    """Return the policy records where the modelling rules and the database rules disagree.

    Records have no unique join key, so both rule sets are applied to the same row.
    """
    model_cols = modelling_rules(caps)
    database_cols = database_rules(caps)
    diffs = {
        name: F.abs(model_cols[name] - database_cols[name])
        for name in ("claim_amount", "frequency")
    }
    amounts = {
        "amount_model": model_cols["claim_amount"],
        "amount_sql": database_cols["claim_amount"],
    }
    flags = {
        "amount_differs": diffs["claim_amount"] > AMOUNT_TOLERANCE,
        "exposure_differs": model_cols["exposure"] != database_cols["exposure"],
        "frequency_differs": diffs["frequency"] > FREQUENCY_TOLERANCE,
        "levels_differ": _levels_differ(model_cols, database_cols),
    }
    losses = aggregate_claims_by_policy(claims, net_amount(), *capped_amounts(caps))
    compared = look_up(filter_exposed(policies), losses).withColumns(
        {**amounts, **flags}
    )
    # Use inline() because a filter would be pushed below the projection and evaluate the rules twice.
    mismatch_sql = f"array(struct({', '.join([*amounts, *flags])}))"
    return compared.selectExpr(
        "policy_id", f"inline(IF({' OR '.join(flags)}, {mismatch_sql}, NULL))"
    )


def reconcile_losses(
    policies: DataFrame, claims: DataFrame, caps: Caps = CAPS
) -> DataFrame:
    """Return one row with the adjustments from the raw claim total to the modelled loss total."""
    cap = literal(caps.max_loss)
    components = {
        "raw_total": "claim_amount",
        "orphan_amount": f"IF({IS_ORPHAN}, claim_amount, 0)",
        "unexposed_amount": f"IF(NOT {IS_ORPHAN} AND points = 0, claim_amount, 0)",
        "repeated_amount": "IF(points > 1, (points - 1) * claim_amount, 0)",
        "floored_amount": "points * greatest(-claim_amount, 0)",
        "capped_amount": f"points * greatest(claim_amount - {cap}, 0)",
        "modelled_total": f"points * least(greatest(claim_amount, 0), {cap})",
    }
    return compute_with_sized_partitions(
        policy_ledger(prefilter_by_keys(policies, claims), claims, caps)
        .withColumn("points", expr("IF(policy_id IS NULL, 0, exposed_rows)"))
        .agg(*(total(amount).alias(name) for name, amount in components.items()))
    )


def _levels_differ(
    model_cols: dict[str, Column], database_cols: dict[str, Column]
) -> Column:
    """Check whether any variable has a level under only one rule set.

    When both rule sets assign a level, it is always the same one.
    """
    differences = [
        model_cols[v.name].isNull() != isnull(v.name) for v in CATEGORICAL_VARIABLES
    ]
    for banding in BANDINGS:
        has_band = expr(f"({has_level(banding)}) IS TRUE")
        differences.append(has_band == (database_cols[banding.name] == UNKNOWN_LEVEL))
    return reduce(or_, differences)
