"""Queries on the book's observed loss experience, which require no fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import experience, large_losses, monitoring
from ratewright.queries.book import Book
from ratewright.settings import SEGMENT_KEYS


def experience_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, severity and pure premium by area, highest pure premium first."""
    return experience.compute_area_experience(Book(spark, data_dir).database_points())


def experience_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, severity and pure premium by age band, area and power band.

    Segments are ranked by descending exposure.
    """
    return experience.compute_segment_experience(
        Book(spark, data_dir).database_points()
    )


def experience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an experience cube over region and the segment keys, for drill-down analysis."""
    points = Book(spark, data_dir).database_points()
    return experience.compute_experience_cube(points, ["region_code", *SEGMENT_KEYS])


def one_way_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-way experience and observed relativities by rating variable, make and region."""
    return experience.build_one_way_tables(Book(spark, data_dir).model_points())


def late_claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's loss development from claims reported after the extract."""
    book = Book(spark, data_dir)
    return monitoring.compute_loss_development(
        book.risks(), book["claims"], book["late_claims"], ["area"]
    )


def large_loss_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss that each of six caps would remove, applied per claim and per policy."""
    return large_losses.compute_cap_effects(Book(spark, data_dir)["claims"])


def largest_claims_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest claims in each region, with the excess over the cap."""
    book = Book(spark, data_dir)
    return large_losses.get_largest_claims(book["policies"], book["claims"])


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate claim size percentiles by area, including the extreme tail."""
    book = Book(spark, data_dir)
    return large_losses.compute_claim_size_percentiles(book.risks(), book["claims"])
