"""Incrementally aggregate experience by area as policies and claims arrive in any order.

A stream-stream join would hold every row in state and pair each record of a policy with each of
its claims. This job stores only aggregates: record totals per policy and area, and the loss per
policy. An area's loss is the sum of record count times loss, so each batch adds

    new records x all losses  +  previous records x new losses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ratewright.functions.numeric import clip, is_positive, sum_columns
from ratewright.operators.experience import EXPERIENCE_TOTALS, with_experience_rates
from ratewright.operators.joins import prefilter_by_keys, look_up
from ratewright.operators.model_points import database_rules, filter_exposed
from ratewright.operators.reshaping import union_by_name
from ratewright.settings import CAPS, Caps
from ratewright.sources.sizing import sized_for
from ratewright.sources.store import Transaction
from ratewright.sources.workspace import materialize
from ratewright.streaming.plumbing import StreamDestination

_ARRIVALS_TABLE = "arrivals"
_AREAS_TABLE = "areas"


def start_area_experience(
    policies: DataFrame, claims: DataFrame, to: StreamDestination, caps: Caps = CAPS
) -> StreamingQuery:
    """Maintain area totals using the database rules. Unmatched claims are retained indefinitely."""
    rules = database_rules(caps)
    records = filter_exposed(policies).select(
        "policy_id",
        "area",
        expr("1L AS policy_count"),
        rules["exposure"].alias("total_exposure"),
        rules["claim_nb"].alias("total_claims"),
    )
    losses = claims.filter(is_positive("claim_amount")).select(
        "policy_id", clip("claim_amount", high=caps.max_loss).alias("loss")
    )
    return to.commit_batches(union_by_name(records, losses), "append", _process_batch)


def read_area_experience(
    spark: SparkSession, destination: StreamDestination
) -> DataFrame:
    """Read the totals and rates per area as of the last committed batch."""
    return with_experience_rates(destination.store(spark).read(_AREAS_TABLE))


def _process_batch(draft: Transaction, batch: DataFrame) -> None:
    batch = draft.replace("last_batch", batch)
    with sized_for(batch):
        _update_area_totals(
            draft,
            draft.append(
                _ARRIVALS_TABLE,
                _aggregate_arrivals(batch),
                _aggregate_arrivals,
                key="policy_id",
            ),
        )


def _update_area_totals(draft: Transaction, new_arrivals: DataFrame) -> None:
    """Update the area totals, shuffling only stored rows that match new records or new losses."""
    new_records = new_arrivals.filter("policy_count > 0")
    new_losses = new_arrivals.filter("loss > 0")
    new_policy_losses = materialize(new_losses.select("policy_id", "loss"), "arrivals")
    record_matches = draft.joined(
        _ARRIVALS_TABLE, new_records.select("policy_id"), "left_semi"
    )
    cumulative_losses = materialize(record_matches.filter("loss > 0"), "arrivals")
    loss_matches = draft.joined(
        _ARRIVALS_TABLE, new_policy_losses.select("policy_id"), "left_semi"
    )
    retractions = prefilter_by_keys(new_records, new_policy_losses).selectExpr(
        "policy_id", "area", "-policy_count AS policy_count"
    )
    previous_records = _aggregate_arrivals(union_by_name(loss_matches, retractions))
    partial_totals = [
        new_records,
        _attribute_losses_to_areas(
            prefilter_by_keys(new_records, cumulative_losses), cumulative_losses
        ),
        _attribute_losses_to_areas(previous_records, new_policy_losses),
    ]
    if _AREAS_TABLE in draft:
        partial_totals.append(draft.read(_AREAS_TABLE))
    draft.replace(
        _AREAS_TABLE,
        union_by_name(*partial_totals)
        .groupBy("area")
        .agg(*sum_columns(*EXPERIENCE_TOTALS)),
    )


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    measures = sum_columns("policy_count", "total_exposure", "total_claims", "loss")
    return arrivals.groupBy("policy_id", "area").agg(*measures)


def _attribute_losses_to_areas(records: DataFrame, losses: DataFrame) -> DataFrame:
    """Join losses to policy records and return each match's area and total claim amount."""
    amounts = losses.filter("loss > 0").select("policy_id", "loss")
    matched = look_up(records.filter("policy_count > 0").drop("loss"), amounts, "inner")
    return matched.selectExpr("area", "policy_count * loss AS total_claim_amount")
