"""A merge-on-read table that supports upserts and deletes by policy id without a full rewrite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ratewright.operators.joins import look_up
from ratewright.sources.buckets import DataFrameTransform
from ratewright.sources.store import Transaction, Version
from ratewright.sources.workspace import materialize


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name`` in a versioned store, held as a base snapshot plus a change log.

    An update writes only the changed policies, so its cost does not grow with the table. Reads
    return each policy's rows from the latest commit that changed it. All parts are bucketed by
    policy id, so neither reads nor updates shuffle stored rows.
    """

    name: str

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def create(
        self,
        txn: Transaction,
        df: DataFrame,
        add_columns: DataFrameTransform = lambda df: df,
    ) -> None:
        """Create or replace the table with ``df`` plus the columns derived by ``add_columns``."""
        txn.replace(self.name, df, key="policy_id", widen=add_columns)
        txn.forget(self._changes)

    def update(
        self, txn: Transaction, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows for its policy ids.

        Policy ids in ``clear`` are deleted unless they also appear in ``df``.
        """
        changes = df.withColumn("_present", lit(True))
        if clear is not None:
            tombstones_df = clear.selectExpr("policy_id", "false AS _present")
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes.withColumn("_commit", lit(txn.number))
        txn.append(self._changes, versioned_df, _drop_superseded_rows, key="policy_id")

    def read(self, version: Version, ids_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of ``version``, optionally filtered to the policy ids in ``ids_df``."""
        if self._changes not in version:
            return (
                version.read(self.name)
                if ids_df is None
                else self.opening_rows(version, ids_df)
            )
        if ids_df is None:
            latest_commits_df = _get_latest_commits(version.read(self._changes))
            unchanged_df = version.joined(self.name, latest_commits_df, "left_anti")
        else:
            latest_commits_df = _get_latest_commits(
                version.joined(self._changes, ids_df, "left_semi")
            )
            unchanged_df = self.opening_rows(
                version, look_up(ids_df, latest_commits_df, "left_anti")
            )
        # An equality predicate would become a second join key and prevent a bucketed join.
        latest_changes_df = version.joined(
            self._changes, latest_commits_df, "inner"
        ).filter("_commit >= _last")
        return unchanged_df.unionByName(
            latest_changes_df.filter("_present").select(*unchanged_df.columns)
        )

    def opening_rows(self, version: Version, ids_df: DataFrame) -> DataFrame:
        """Return the base rows for ``ids_df``, as of table creation or the last compaction."""
        return version.joined(self.name, ids_df, "left_semi")

    def compact(self, txn: Transaction) -> None:
        """Merge the change log into the base snapshot so that readers avoid a join."""
        self.create(txn, self.read(txn))


def _get_latest_commits(changes: DataFrame) -> DataFrame:
    """Return the latest commit for each changed policy id, materialized so its size is known."""
    return materialize(
        changes.groupBy("policy_id").agg(expr("max(_commit) AS _last")), "changed"
    )


def _drop_superseded_rows(changes: DataFrame) -> DataFrame:
    return (
        look_up(changes, _get_latest_commits(changes))
        .filter("_commit = _last")
        .drop("_last")
    )
