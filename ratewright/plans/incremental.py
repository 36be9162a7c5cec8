"""Incrementally update stored tables with late claims and policy amendments.

Each merge writes only the changed policies and publishes them in one atomic commit, so a failed
merge leaves the last committed version readable. Merges are idempotent. The stored tables are
bucketed, so a merge shuffles only its batch and the matching rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.functions.numeric import sum_columns
from ratewright.operators.amendments import (
    apply_amendments,
    deduplicate_notices,
    get_latest_amendments,
)
from ratewright.operators.claims import roll_up_claims
from ratewright.operators.model_points import (
    apply_modelling_rules,
    join_net_claims,
    join_claim_totals,
)
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.sizing import sized_for
from ratewright.sources.store import VersionedStore
from ratewright.sources.workspace import materialize


class MaintainedTable:
    """Base class for incrementally updated tables keyed by policy in a versioned store."""

    table: KeyedTable

    def __init__(self, store: VersionedStore) -> None:
        self.store = store

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.table.read(self.store.latest())

    def compact(self) -> None:
        """Compact the table with a full rewrite; worthwhile once many rows have changed."""
        with self.store.commit() as txn:
            self.table.compact(txn)


class ClaimTotalsTable(MaintainedTable):
    """Claim count, net claim amount and late-reported claim count per policy."""

    table = KeyedTable("claim_totals")
    _MERGED = "merged_notices"

    def open(self, claims: DataFrame) -> None:
        """Initialise the table from the claim history, which later merges do not re-read."""
        totals = roll_up_claims(claims).selectExpr(
            "policy_id", "claim_rows", "0L AS late_rows", "claim_amount"
        )
        with self.store.commit() as txn:
            self.table.create(txn, totals)
            txn.forget(self._MERGED)

    def merge(self, notices: DataFrame) -> None:
        """Add late claims to the totals, skipping any ``notice_id`` that is already merged."""
        with self.store.commit() as txn:
            new_notices = deduplicate_notices(notices)
            if self._MERGED in txn:
                already_merged = txn.joined(
                    self._MERGED, new_notices.select("notice_id"), "left_semi"
                )
                new_notices = new_notices.join(already_merged, "notice_id", "left_anti")
            appended = txn.append(self._MERGED, new_notices, key="notice_id")
            late = roll_up_claims(appended)
            existing = self.table.read(txn, appended.select("policy_id"))
            combined = existing.unionByName(
                late.withColumn("late_rows", col("claim_rows"))
            )
            totals = combined.groupBy("policy_id").agg(
                *sum_columns("claim_rows", "late_rows", "claim_amount")
            )
            self.table.update(txn, totals)


class PolicyTable(MaintainedTable):
    """Current policy records, each tagged with the amendment that produced it.

    Cancellations are kept as tombstones, so that an older, late-arriving amendment can't
    reinstate the policy.
    """

    table = KeyedTable("policy_records")

    def open(self, policies: DataFrame) -> None:
        """Initialise the table from a policy extract."""
        initial_records = replace_nan_with_null(policies).selectExpr(
            "*",
            "bigint(NULL) AS amendment_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            "false AS cancelled",
        )
        with self.store.commit() as txn:
            self.table.create(txn, initial_records)

    def merge(self, amendments: DataFrame) -> None:
        """Upsert or cancel policies, ignoring amendments that are no newer than the stored record."""
        latest = materialize(get_latest_amendments(amendments), "amendments")
        with self.store.commit() as txn:
            applied_versions = (
                self.table.read(txn, latest.select("policy_id"))
                .filter("amendment_id IS NOT NULL")
                .selectExpr("policy_id", "struct(changed_at, amendment_id) AS applied")
            )
            updates = latest.join(applied_versions, "policy_id", "left").filter(
                "applied IS NULL OR struct(changed_at, amendment_id) > applied"
            )
            self.table.update(txn, updates.drop("applied"))

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter("NOT cancelled")
            .select(*POLICY_SCHEMA.names, "amendment_id")
        )


class ModelPointTable(MaintainedTable):
    """Model points built using the modelling rules."""

    table = KeyedTable("model_points")
    _EXTRACT_CLAIMS = "extract_claim_totals"

    def open(self, policies: DataFrame, claims: DataFrame) -> None:
        """Initialise the table from policy and claim extracts, which later refreshes do not re-read."""
        with sized_for(policies), self.store.commit() as txn:
            totals = txn.replace(
                self._EXTRACT_CLAIMS, roll_up_claims(claims), key="policy_id"
            )
            self.table.create(
                txn, join_claim_totals(policies, totals), apply_modelling_rules
            )

    def refresh(self, amendments: DataFrame, notices: DataFrame) -> None:
        """Rebuild the policies referenced in the feeds, which must hold all changes since the extracts."""
        feed_ids = amendments.select("policy_id").union(notices.select("policy_id"))
        affected_ids = materialize(feed_ids.dropna().distinct(), "affected")
        with self.store.commit() as txn:
            # Cleaning is idempotent once the recorded claim count is restored.
            initial = self.table.opening_rows(txn, affected_ids)
            records = initial.withColumn("claim_nb", initial.claim_nb_recorded).select(
                POLICY_SCHEMA.names
            )
            totals = (
                txn.joined(self._EXTRACT_CLAIMS, affected_ids, "left_semi")
                .unionByName(roll_up_claims(deduplicate_notices(notices)))
                .groupBy("policy_id")
                .agg(*sum_columns("claim_rows", "claim_amount"))
            )
            amended = materialize(apply_amendments(records, amendments), "amended")
            points = join_net_claims(amended, materialize(totals, "totals"))
            self.table.update(txn, points, clear=affected_ids)
