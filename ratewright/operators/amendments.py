"""Incremental changes since the portfolio extract: policy amendments and late-reported claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.operators.joins import look_up
from ratewright.operators.reshaping import replace_nan_with_null
from ratewright.sources.schemas import POLICY_SCHEMA


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment per policy id, breaking ties by the highest ``amendment_id``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    non_key_columns = ", ".join(
        name for name in amendments.columns if name != "policy_id"
    )
    return (
        replace_nan_with_null(amendments.filter("policy_id IS NOT NULL"))
        .groupBy("policy_id")
        .agg(
            expr(
                f"max_by(struct({non_key_columns}), struct(changed_at, amendment_id)) AS latest"
            )
        )
        .select("policy_id", "latest.*")
    )


def apply_amendments(policies: DataFrame, amendments: DataFrame) -> DataFrame:
    """Upsert the latest amendment for each id into ``policies`` and delete cancelled policies."""
    unchanged = look_up(
        policies, amendments.select("policy_id").distinct(), "left_anti"
    )
    amended = get_latest_amendments(amendments).filter("NOT cancelled")
    return unchanged.unionByName(amended.select(*POLICY_SCHEMA.names))


def deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate late claim notices by ``notice_id``, as a notice may be redelivered."""
    return notices.dropDuplicates(["notice_id"])
