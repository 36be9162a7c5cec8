"""Database pipeline: prepare the book using the database rules and publish it for SQL users.

Four Parquet tables and three views over them are registered in the catalog. The tables are external
and point to the latest commit's directories, so a new run only updates their locations, and any
later session can register them again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.literals import literal
from ratewright.operators.claims import roll_up_capped_claims
from ratewright.operators.joins import prefilter_by_keys
from ratewright.operators.model_points import join_capped_claims
from ratewright.operators.reshaping import union_by_name, replace_nan_with_null
from ratewright.plans.concurrency import run_together
from ratewright.plans.layout import Layout
from ratewright.settings import CAPS, SEGMENT_KEYS
from ratewright.sources.filesystem import require_paths
from ratewright.sources.sizing import sized_for
from ratewright.sources.store import Version
from ratewright.sources.text_files import write_book_csv, write_csv
from ratewright.sources.workspace import materialize

DATABASE = "motor_pricing"
CONTROL_TOTALS_TABLE = "control_totals"

# Map each published relation to the column summed for its control total.
TABLE_CONTROL_COLUMNS = {
    "raw_policies": "exposure",
    "raw_claims": "claim_amount",
    "claim_rollup_sql": "claim_amount_capped",
    "model_points_sql": "claim_amount",
}
VIEW_CONTROL_COLUMNS = {
    "qa_report_sql": "check_value",
    "experience_by_segment": "total_exposure",
    "experience_by_area": "total_claims",
}


def run_sql_preparation(
    spark: SparkSession, root: str, database: str = DATABASE
) -> Version:
    """Publish the tables and views in ``database``; return the version with the four CSV exports.

    The version also contains the ``control_totals`` table, computed without re-evaluating any view.
    """
    _validate_database_name(database)
    layout = Layout(spark, root)
    require_paths(spark, [layout.policies, layout.claims])
    tables = _write_tables(layout)
    _register_tables_and_views(tables, database)

    relations = {
        name: spark.table(f"{database}.{name}")
        for name in TABLE_CONTROL_COLUMNS | VIEW_CONTROL_COLUMNS
    }
    export_store = layout.store("exports")
    points = relations["model_points_sql"]
    with sized_for(points), export_store.commit(tables_version=tables.number) as draft:

        def export_view(name: str) -> None:
            relations[name] = materialize(relations[name], name)
            sort_column = (
                "sort_position"
                if "sort_position" in relations[name].columns
                else "check_name"
            )
            write_csv(relations[name].orderBy(sort_column), draft.new_path(name))

        run_together(
            spark,
            partial(write_book_csv, points, draft.new_path("model_points_sql")),
            *(partial(export_view, name) for name in VIEW_CONTROL_COLUMNS),
        )
        draft.replace(CONTROL_TOTALS_TABLE, _compute_relation_totals(relations))
    return export_store.latest()


def reopen_database(spark: SparkSession, root: str, database: str = DATABASE) -> None:
    """Register the tables and views of the latest completed run under ``root`` in this session.

    Only catalog metadata is updated: no input is read and no stored table is modified.
    """
    _validate_database_name(database)
    layout = Layout(spark, root)
    version_number = layout.store("exports").latest().notes.get("tables_version")
    if not version_number:
        raise FileNotFoundError(f"{root} holds no complete database run")
    _register_tables_and_views(
        layout.store("database").version(version_number), database
    )


def compute_control_totals(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Compute the current row count and control total of each published table and view."""
    return _compute_relation_totals(
        {
            name: spark.table(f"{database}.{name}")
            for name in TABLE_CONTROL_COLUMNS | VIEW_CONTROL_COLUMNS
        }
    )


def trace_area_losses(
    spark: SparkSession, root: str, database: str = DATABASE
) -> DataFrame:
    """Reopen the latest run, and trace each area's published loss back to the raw rows."""
    reopen_database(spark, root, database)
    points = spark.table(f"{database}.model_points_sql")
    candidates = prefilter_by_keys(points, spark.table(f"{database}.raw_claims"))
    return spark.sql(
        _render_sql_template("audit_trail.sql", database), candidates=candidates
    )


def _validate_database_name(database: str) -> None:
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")


def _compute_relation_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    totals = (
        relations[name].selectExpr(
            f"'{name}' AS relation_name",
            "count(*) AS row_count",
            f"double(coalesce(sum({column}), 0)) AS control_total",
        )
        for name, column in (TABLE_CONTROL_COLUMNS | VIEW_CONTROL_COLUMNS).items()
    )
    return union_by_name(*totals)


def _write_tables(layout: Layout) -> Version:
    policies, claims = layout.read_book()
    store = layout.store("database")
    with store.commit() as draft:
        run_together(
            layout.spark,
            partial(draft.replace, "raw_claims", replace_nan_with_null(claims)),
            partial(draft.replace, "raw_policies", replace_nan_with_null(policies)),
        )
        rollup = draft.replace(
            "claim_rollup_sql", roll_up_capped_claims(draft.read("raw_claims"))
        )
        points = join_capped_claims(draft.read("raw_policies"), rollup, by_risk=True)
        with sized_for(points):
            draft.replace("model_points_sql", points)
    return store.latest()


def _register_tables_and_views(tables: Version, database: str) -> None:
    spark = tables.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(tables.root)}"
    )
    for name in TABLE_CONTROL_COLUMNS:
        table = f"{database}.{name}"
        location = literal(tables.path(name))
        schema_ddl = tables.read(name).schema.toDDL()
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION {location}"
            )
    for name, query in _build_view_definitions(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS\n{query}")


def _build_view_definitions(database: str) -> dict[str, str]:
    def build_experience_query(keys: Sequence[str], measure: str) -> str:
        tiebreakers = ", ".join(f"{key} NULLS LAST" for key in keys)
        params = {
            "keys": ", ".join(keys),
            "first_key": keys[0],
            "measure": measure,
            "ties": tiebreakers,
        }
        return _render_sql_template("experience.sql", database, **params)

    return {
        "qa_report_sql": _render_sql_template("quality_checks.sql", database),
        "experience_by_segment": build_experience_query(SEGMENT_KEYS, "total_exposure"),
        "experience_by_area": build_experience_query(["area"], "observed_pure_premium"),
    }


def _render_sql_template(name: str, database: str, **params: str) -> str:
    template = files("ratewright.plans").joinpath("views", name).read_text()
    return template.format(database=database, max_loss=literal(CAPS.max_loss), **params)
