"""Queries that ingest and audit broker CSV deliveries and build model points from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.operators.deliveries import audit_files
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.plans.ingestion import (
    build_model_point_file,
    load_new_claim_files,
    load_policy_files,
    price_delivered_book,
)
from ratewright.queries.book import Book, open_result_store
from ratewright.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA


def ingest_policy_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered policy files into a typed table, and quarantine malformed lines."""
    return load_policy_files(
        open_result_store(spark, out), Book(spark, data_dir)["policy_file_lines"]
    )


def ingest_claim_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append new claim files to a typed table, and quarantine malformed lines."""
    return load_new_claim_files(
        open_result_store(spark, out), Book(spark, data_dir)["claim_file_lines"]
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and the accepted and rejected line counts of each delivered file."""
    book = Book(spark, data_dir)
    policy_audit = audit_files(book["policy_file_lines"], POLICY_SCHEMA)
    claim_audit = audit_files(book["claim_file_lines"], CLAIM_SCHEMA)
    return policy_audit.select(lit("policies").alias("dataset"), "*").unionByName(
        claim_audit.select(lit("claims").alias("dataset"), "*")
    )


def model_point_file_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the model point file for the delivered book and run quality checks."""
    book = Book(spark, data_dir)
    store = open_result_store(spark, out)
    return build_model_point_file(
        store, book["policy_file_lines"], book["claim_file_lines"]
    )


def delivered_book_pricing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Price the delivered policies, retaining each one's source line and broker remark."""
    book = Book(spark, data_dir)
    tariff = book.models(), get_base_multiplier(book["scenarios"])
    lines = book["policy_file_lines"], book["claim_file_lines"]
    priced = price_delivered_book(open_result_store(spark, out), *lines, *tariff)
    return priced.selectExpr(
        "file_id",
        "line_no",
        "policy_id",
        "exposure",
        "claim_nb",
        "claim_amount",
        "selected_pure_premium",
        "technical_premium",
        "extra_columns",
        "remark" if "remark" in priced.columns else "string(NULL) AS remark",
    )
