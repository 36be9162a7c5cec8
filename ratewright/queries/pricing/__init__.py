"""Score the portfolio with the approved models and report the indicated premiums."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.balancing import balance_relativities
from ratewright.models.credibility import credible_relativities, group_territories
from ratewright.models.total_loss import compute_loss_distribution
from ratewright.operators import indications, model_review, monitoring, scenarios
from ratewright.operators.model_points import sort_partitions_by_risk
from ratewright.plans import results
from ratewright.queries.book import Book, open_result_store
from ratewright.settings import BONUS_MALUS, DRIV_AGE, SEGMENT_KEYS
from ratewright.sources.model_store import PROPOSED_VERSION
from ratewright.sources.sizing import sized_for


def scored_policies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save every model point with its predictions, pure premium and technical premium."""
    priced_df = Book(spark, data_dir).priced()
    with sized_for(priced_df):
        return open_result_store(spark, out).replace(
            "scored_policies", sort_partitions_by_risk(priced_df)
        )


def portfolio_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the portfolio's size, loss experience and mean premiums as one JSON object."""
    store = open_result_store(spark, out)
    with store.commit() as txn:
        results.save_summary(
            txn, indications.summarise_portfolio(Book(spark, data_dir).priced())
        )
    return results.read_summary(store.latest())


def rating_factors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save one-way relativities: each rating level's mean pure premium over the portfolio mean."""
    store = open_result_store(spark, out)
    with store.commit() as txn:
        factors_df = indications.compute_one_way_relativities(
            Book(spark, data_dir).scored()
        )
        results.save_rating_factors(txn, factors_df)
    return results.read_report(store.latest(), results.RATING_FACTORS)


def segment_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and modelled rates by age band, area and power band, largest segment first."""
    return indications.compute_segment_indications(Book(spark, data_dir).priced())


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indications for the 500 largest segments, with region added to the segment keys."""
    keys = ["region_code", *SEGMENT_KEYS]
    return indications.get_largest_segments(Book(spark, data_dir).priced(), keys)


def premium_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean pure premium by area, from rural to urban."""
    return indications.build_area_chart(Book(spark, data_dir).scored_risks())


def frequency_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for observed versus predicted claim frequency by age."""
    return indications.build_age_chart(Book(spark, data_dir).scored_risks())


def scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's mean technical premium under each scenario."""
    book = Book(spark, data_dir)
    return scenarios.summarise_portfolio_by_scenario(
        book.scored_risks(), book["scenarios"]
    )


def scenario_segment_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required premium and implied loss ratio by segment and scenario."""
    book = Book(spark, data_dir)
    return scenarios.summarise_segments_by_scenario(book.scored(), book["scenarios"])


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected claims by region and vehicle make, which the models ignore."""
    scored_df = Book(spark, data_dir).scored()
    return model_review.compare_actual_to_expected(
        scored_df, ["region_code", "veh_brand"]
    )


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the premium impact of the proposed models and which version better fits the losses."""
    book = Book(spark, data_dir)
    current = book.models()
    proposed = book.models(PROPOSED_VERSION)
    return model_review.compute_change_impact(book.model_points(), current, proposed)


def calculator_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the premium from multiplying one-way factors with the modelled premium."""
    scored_df = Book(spark, data_dir).scored_risks()
    return model_review.compare_calculator_to_models(
        scored_df, [DRIV_AGE.name, BONUS_MALUS.name]
    )


def balanced_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calculator factors whose product reproduces each level's total modelled premium."""
    return balance_relativities(Book(spark, data_dir).scored_risks())


def territory_grouping(
    spark: SparkSession, data_dir: str, loss_limit: float = math.inf
) -> DataFrame:
    """Group regions into a few rating territories with similar residual loss cost."""
    return group_territories(Book(spark, data_dir).scored(), loss_limit=loss_limit)


def make_credibility(
    spark: SparkSession, data_dir: str, loss_limit: float = math.inf
) -> DataFrame:
    """Return a credibility-weighted relativity for each vehicle make."""
    return credible_relativities(
        Book(spark, data_dir).scored(), "veh_brand", loss_limit
    )


def annual_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and tail annual losses by region and for the whole portfolio."""
    return compute_loss_distribution(Book(spark, data_dir).scored())


def amendment_premium_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technical premium added, changed and removed by policy amendments."""
    book = Book(spark, data_dir)
    multiplier = scenarios.get_base_multiplier(book["scenarios"])
    amendments_df = book["policy_amendments"]
    return monitoring.compute_premium_movement(
        book["policies"], amendments_df, book.models(), multiplier
    )
