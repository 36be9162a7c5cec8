"""Run the pricing jobs, or any of the ready-made queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.plans import calculator, dashboard, ingestion, pricing_run, sql_run
from ratewright.plans.buildup import publish_premium_buildup
from ratewright.plans.layout import Layout
from ratewright.plans.results import read_summary
from ratewright.queries.catalog import QUERIES
from ratewright.session import create_cluster_session, create_local_session
from ratewright.settings import SAMPLE_SIZE
from ratewright.sources.delivered_files import read_delivered_lines
from ratewright.sources.model_store import collect_models
from ratewright.sources.schemas import QUOTE_REQUEST_SCHEMA
from ratewright.sources.store import VersionedStore

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    spark = (
        create_local_session(options.local)
        if options.local
        else create_cluster_session()
    )
    try:
        result = options.job(spark, options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"ratewright: {error}") from error
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job`` to a ``(spark, options)`` handler."""
    parser = ArgumentParser(prog="ratewright", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, **positional_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    root_help = "the folder that holds input/ and receives the results"
    requests_help = "Parquet quote requests"
    size_kwargs = {
        "type": _validate_sample_size,
        "help": "the number of model points to use, or 'full'",
    }

    pricing_parser = add_command("pricing-run", _run_pricing, root=root_help)
    pricing_parser.add_argument("--sample-size", default=SAMPLE_SIZE, **size_kwargs)
    pricing_parser.add_argument(
        "--resume", action="store_true", help="keep the complete stages"
    )
    pricing_parser.add_argument(
        "--stop-after", choices=pricing_run.STAGES, default="results"
    )
    pricing_parser.add_argument(
        "--keep-extras", action="store_true", help="carry other policy columns"
    )
    add_command("dashboard", _run_dashboard, root=root_help)
    add_command("buildup", _run_buildup, root=root_help)
    add_command("sql-run", _run_sql_publish, root=root_help).add_argument(
        "--database", default=sql_run.DATABASE
    )
    add_command(
        "sql",
        _run_sql_query,
        root=root_help,
        statement="a query on the seven relations",
    )
    add_command("sql-audit", _run_sql_audit, root=root_help)
    add_command("calculator", _run_calculator, root=root_help)
    add_command("quote", _run_quote, root=root_help, requests=requests_help)
    refresh_parser = add_command(
        "refresh", _run_refresh, root=root_help, requests=requests_help
    )
    refresh_parser.add_argument(
        "--sample-size", default=pricing_run.FULL_BOOK, **size_kwargs
    )
    add_command(
        "ingest",
        _run_ingest,
        policy_files="the folder of delivered policy files",
        claim_files="the folder of delivered claim files",
        out="the folder for model points, checks and quarantine",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--out", help="the folder in which to save the whole result"
    )
    return parser


def _run_pricing(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Fit the models, score the book and write every report."""
    run_args = (
        options.sample_size,
        options.resume,
        options.stop_after,
        options.keep_extras,
    )
    published = pricing_run.run_pricing(spark, options.root, *run_args)
    return read_summary(published) if options.stop_after == "results" else None


def _run_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the dashboard's feed from the outputs of the last pricing run."""
    return dashboard.build_dashboard_feed(spark, options.root)


def _run_buildup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build up the premium under each scenario, with the last pricing run's book and models."""
    layout = Layout(spark, options.root)
    models = collect_models(layout.store("models").read("glm_coefficients"))
    model_points = layout.store("prepared").read("model_points")
    return publish_premium_buildup(options.root, model_points, models)


def _run_sql_publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the prepared book as tables and views for SQL users."""
    exports = sql_run.run_sql_preparation(spark, options.root, options.database)
    return exports.read(sql_run.CONTROL_TOTALS_TABLE)


def _run_sql_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the tables and views of the last sql-run."""
    sql_run.reopen_database(spark, options.root)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(sql_run.DATABASE)
    return session.sql(options.statement)


def _run_sql_audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Trace each area's loss in the last sql-run back to the raw rows."""
    return sql_run.trace_area_losses(spark, options.root)


def _run_calculator(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the calculator's factor table from the last pricing run."""
    return calculator.read_factor_table(
        calculator.build_calculator(spark, options.root)
    )


def _run_quote(spark: SparkSession, options: Namespace) -> DataFrame:
    """Price quote requests with the calculator."""
    return calculator.quote(options.root, _read_quote_requests(spark, options))


def _run_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Do pricing-run, calculator and quote in turn."""
    return calculator.refit_and_quote(
        options.root, _read_quote_requests(spark, options), options.sample_size
    )


def _run_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build checked model points from delivered CSV files."""
    return ingestion.build_model_point_file(
        VersionedStore(spark, options.out),
        read_delivered_lines(spark, options.policy_files),
        read_delivered_lines(spark, options.claim_files),
    )


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    query = QUERIES[options.name]
    if "out" in inspect.signature(query).parameters:
        return query(spark, options.data_dir, options.out)
    result = query(spark, options.data_dir)
    return (
        VersionedStore(spark, options.out).replace(options.name, result)
        if options.out
        else result
    )


def _read_quote_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(QUOTE_REQUEST_SCHEMA).parquet(options.requests)


def _validate_sample_size(text: str) -> str:
    try:
        pricing_run.parse_sample_size(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return text
