"""Queries that transform raw policies and claims into inputs for models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.design import encode
from ratewright.operators.claims import roll_up_capped_claims, roll_up_claims
from ratewright.operators.experience import aggregate_tariff_cells
from ratewright.operators.model_points import (
    band_policies,
    database_levels,
    modelling_levels,
)
from ratewright.plans.incremental import ModelPointTable
from ratewright.queries.book import Book, open_result_store


def claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the claim count and net claim amount by policy."""
    return roll_up_claims(Book(spark, data_dir)["claims"])


def claim_rollup_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by policy, flooring and capping each claim using the database rules."""
    return roll_up_capped_claims(Book(spark, data_dir)["claims"])


def policy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the seven rating variables and the log density for each policy record."""
    return band_policies(Book(spark, data_dir)["policies"], modelling_levels())


def policy_bands_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bands to each policy record using the database rules."""
    return band_policies(Book(spark, data_dir)["policies"], database_levels())


def model_points(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the model inputs: cleaned and banded policy records joined with their losses."""
    return open_result_store(spark, out).replace(
        "model_points", Book(spark, data_dir).model_points()
    )


def model_points_sql(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and save the model points using the database rules."""
    points = Book(spark, data_dir).database_points()
    return open_result_store(spark, out).replace("model_points_sql", points)


def model_points_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the model points, then incrementally refresh policies with amendments or late claims."""
    book = Book(spark, data_dir)
    table = ModelPointTable(open_result_store(spark, out))
    table.open(book["policies"], book["claims"])
    table.refresh(book["policy_amendments"], book["late_claims"])
    return table.read()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ratable model point as 29 numeric predictors."""
    return encode(Book(spark, data_dir).risks())


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the book to one row per tariff cell."""
    return aggregate_tariff_cells(Book(spark, data_dir).model_points())
