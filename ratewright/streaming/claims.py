"""Streaming jobs for running losses per policy and daily data quality checks on claims."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ratewright.functions.literals import literal
from ratewright.functions.numeric import clip, sum_columns
from ratewright.operators.amendments import deduplicate_notices
from ratewright.operators.claims import roll_up_claims
from ratewright.operators.id_sets import ID_BLOCK, id_block, is_member, pack_ids
from ratewright.operators.joins import look_up
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.settings import CAPS, Caps
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.sizing import sized_for
from ratewright.sources.store import Transaction
from ratewright.streaming.plumbing import StreamDestination

_RUNNING_LOSSES_TABLE = KeyedTable("running_losses")
_DAILY_CHECKS_TABLE = "daily_checks"
_BOOK_IDS_TABLE = "book_ids"
_CHECK_COLUMNS = (
    "notices",
    "without_policy",
    "missing_amount",
    "negative_amount",
    "above_cap",
)


def start_claim_rollup(
    claims: DataFrame, to: StreamDestination, caps: Caps = CAPS
) -> StreamingQuery:
    """Maintain the net loss per policy. Each micro-batch upserts only the changed policies."""
    totals = roll_up_claims(claims).select(
        "policy_id",
        "claim_rows",
        col("claim_amount").alias("net_amount"),
        clip("claim_amount", 0, caps.max_loss).alias("capped_amount"),
        (col("claim_amount") >= caps.max_loss).alias("at_cap"),
    )

    def upsert(txn: Transaction, updates: DataFrame) -> None:
        if _RUNNING_LOSSES_TABLE.name in txn:
            _RUNNING_LOSSES_TABLE.update(txn, updates)
        else:
            _RUNNING_LOSSES_TABLE.create(txn, updates)

    return to.commit_batches(totals, "update", upsert)


def read_claim_rollup(spark: SparkSession, destination: StreamDestination) -> DataFrame:
    """Read the running losses as of the last committed batch."""
    return _RUNNING_LOSSES_TABLE.read(destination.store(spark).latest())


def start_claim_checks(
    notices: DataFrame, policies: DataFrame, to: StreamDestination, caps: Caps = CAPS
) -> StreamingQuery:
    """Count distinct notices and the failures of each check by reporting day.

    A stream-static join would shuffle all policies for every batch. Instead, the first batch of
    each run writes the packed policy ids to a bucketed table that all batches use for lookups.
    """
    run_id = uuid.uuid4().hex
    check_flags = replace_nan_with_null(deduplicate_notices(notices)).selectExpr(
        "policy_id",
        "date(reported_at) AS report_day",
        "1L AS notices",
        "bigint(claim_amount IS NULL) AS missing_amount",
        "bigint(claim_amount < 0) AS negative_amount",
        f"bigint(claim_amount > {literal(caps.max_loss)}) AS above_cap",
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = txn.replace("last_batch", batch)
        if txn.notes.get(_BOOK_IDS_TABLE) != run_id:
            with sized_for(policies):
                txn.replace(_BOOK_IDS_TABLE, pack_ids(policies), key=ID_BLOCK)
            txn.notes[_BOOK_IDS_TABLE] = run_id
        id_blocks = txn.joined(
            _BOOK_IDS_TABLE, batch.select(id_block()).distinct(), "left_semi"
        )
        counts = (
            look_up(batch.select("*", id_block()), id_blocks, key=ID_BLOCK)
            .withColumn("without_policy", expr(f"bigint(NOT {is_member('policy_id')})"))
            .select("report_day", *_CHECK_COLUMNS)
        )
        if _DAILY_CHECKS_TABLE in txn:
            counts = counts.unionByName(txn.read(_DAILY_CHECKS_TABLE))
        txn.replace(
            _DAILY_CHECKS_TABLE,
            counts.groupBy("report_day").agg(*sum_columns(*_CHECK_COLUMNS)),
        )

    return to.commit_batches(check_flags, "append", process_batch)


def read_claim_checks(spark: SparkSession, destination: StreamDestination) -> DataFrame:
    """Read the daily check counts as of the last committed batch."""
    return destination.store(spark).read(_DAILY_CHECKS_TABLE)
