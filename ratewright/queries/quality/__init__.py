"""Data quality checks and reconciliation of raw against prepared data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ratewright.operators.claims import find_orphan_claims
from ratewright.operators.reconciliation import compare_rules, reconcile_losses
from ratewright.operators.sketches import estimate_distinct_risks
from ratewright.queries.book import Book


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no matching policy record, which are excluded from pricing."""
    book = Book(spark, data_dir)
    return find_orphan_claims(book["claims"], book["policies"])


def preparation_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records where the modelling rules and the database rules give different results."""
    book = Book(spark, data_dir)
    return compare_rules(book["policies"], book["claims"])


def loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the claim file's total to the loss used for modelling, step by step."""
    book = Book(spark, data_dir)
    return reconcile_losses(book["policies"], book["claims"])


def approx_distinct_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policy and tariff cell counts by region and for the whole portfolio."""
    return estimate_distinct_risks(Book(spark, data_dir).risks())
