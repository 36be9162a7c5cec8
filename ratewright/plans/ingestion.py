"""Load broker deliveries into typed tables, and quarantine lines that fail to parse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, size
from pyspark.sql.types import StructType

from ratewright.models.tariff_models import ModelSet
from ratewright.operators.deliveries import LINE_KEYS, parse_lines
from ratewright.operators.extra_columns import EXTRAS_COLUMN, expand_extra_columns
from ratewright.operators.joins import look_up
from ratewright.operators.model_points import build_database_points, build_model_points
from ratewright.operators.quality import database_checks
from ratewright.operators.scoring import score
from ratewright.plans.concurrency import run_together
from ratewright.plans.results import save_report
from ratewright.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA
from ratewright.sources.store import VersionedStore
from ratewright.sources.text_files import read_csv, write_csv
from ratewright.sources.workspace import materialize

LOADED_FILES_TABLE = "claims_loaded_files"


def load_policy_files(store: VersionedStore, lines: DataFrame) -> DataFrame:
    """Overwrite the ``policies`` and ``policies_quarantine`` tables, and return ``policies``."""
    with store.commit() as draft:
        _parse_and_write(lines, POLICY_SCHEMA, "policies", draft.replace)
    return store.read("policies")


def load_new_claim_files(store: VersionedStore, lines: DataFrame) -> DataFrame:
    """Append new files to ``claims`` and ``claims_quarantine``, and return all claims.

    The load is idempotent: each file is marked as loaded in the same commit as its rows.
    """
    with store.commit() as draft:
        if LOADED_FILES_TABLE in draft:
            lines = look_up(
                lines, draft.read(LOADED_FILES_TABLE), "left_anti", key="file_id"
            )
        new_files = draft.append(LOADED_FILES_TABLE, lines.select("file_id").distinct())
        if "claims" not in draft or not new_files.isEmpty():
            _parse_and_write(lines, CLAIM_SCHEMA, "claims", draft.append)
    return store.read("claims")


def build_model_point_file(
    store: VersionedStore, policy_lines: DataFrame, claim_lines: DataFrame
) -> DataFrame:
    """Build, quality-check and return model points from both deliveries using the database rules.

    The quarantine tables are committed first. If a delivery has no valid lines, the job fails
    with the rejection reasons persisted and the previous model point file unchanged.
    """
    with store.commit() as draft:
        run_together(
            store.spark,
            lambda: _parse_and_write(
                policy_lines, POLICY_SCHEMA, "book_policies", draft.replace
            ),
            lambda: _parse_and_write(
                claim_lines, CLAIM_SCHEMA, "book_claims", draft.replace
            ),
        )
    with store.commit() as draft:
        tables = {name: draft.read(name) for name in ("book_policies", "book_claims")}
        for name, df in tables.items():
            if df.isEmpty():
                raise ValueError(
                    f"no line was accepted; see {draft.path(f'{name}_quarantine')}"
                )
        points = draft.replace("model_points", build_database_points(*tables.values()))
        save_report(draft, "qa_report", database_checks(*tables.values()))
    return points


def price_delivered_book(
    store: VersionedStore,
    policy_lines: DataFrame,
    claim_lines: DataFrame,
    models: ModelSet,
    multiplier: float,
) -> DataFrame:
    """Score the valid lines as one book, overwrite the ``scored_policies`` CSV, and read it back.

    Each policy retains its source file, line number and broker-specific columns; ``extra_columns``
    is the number of such columns in its file. Rejected lines are written to the quarantine tables.
    """
    with store.commit() as draft:
        run_together(
            store.spark,
            lambda: _parse_and_write(
                policy_lines,
                POLICY_SCHEMA,
                "book_policies",
                draft.replace,
                keep_extras=True,
            ),
            lambda: _parse_and_write(
                claim_lines, CLAIM_SCHEMA, "book_claims", draft.replace
            ),
        )
        policies = draft.read("book_policies")
        distinct_name_rows = (
            policies.select(explode(policies[EXTRAS_COLUMN]["name"]))
            .distinct()
            .collect()
        )
        # Sort lowercase first, so that it keeps its name when columns differ only by case.
        extra_names = sorted((name for (name,) in distinct_name_rows), key=str.swapcase)
        scored = score(
            build_model_points(policies, draft.read("book_claims")), models, multiplier
        )
        export_df = expand_extra_columns(
            scored.withColumn("extra_columns", size(EXTRAS_COLUMN)), extra_names
        )
        write_csv(export_df, draft.new_path("scored_policies"))
    return read_csv(store.spark, draft.path("scored_policies"), export_df.schema)


def _parse_and_write(
    lines: DataFrame,
    schema: StructType,
    table: str,
    write_table: Callable[[str, DataFrame], object],
    keep_extras: bool = False,
) -> None:
    """Parse ``lines`` once, write accepted rows to ``table``, and quarantine rejected lines."""
    parsed = materialize(parse_lines(lines, schema, keep_extras), "parsed")
    value_columns = parsed.drop(*lines.columns, "reason").columns
    accepted = parsed.filter("reason IS NULL").select(*LINE_KEYS, *value_columns)
    rejected = parsed.filter("reason IS NOT NULL").drop(*value_columns)
    run_together(
        lines.sparkSession,
        lambda: write_table(table, accepted),
        lambda: write_table(f"{table}_quarantine", rejected),
    )
