"""Publish the build-up from the portfolio's expected loss to its required premium, per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.models.tariff_models import ModelSet
from ratewright.operators.model_points import clean_policies
from ratewright.operators.scenarios import compute_premium_buildup
from ratewright.operators.scoring import score
from ratewright.plans.layout import Layout
from ratewright.plans.results import publish_report
from ratewright.sources.scenario_file import read_scenario_file


def publish_premium_buildup(
    root: str, policies: DataFrame, models: ModelSet
) -> DataFrame:
    """Write ``<root>/buildup/premium_buildup.csv``, in the order of the root's scenario file."""
    layout = Layout(policies.sparkSession, root)
    scenarios = read_scenario_file(layout.spark, layout.scenarios)
    report = compute_premium_buildup(score(clean_policies(policies), models), scenarios)
    return publish_report(report, root, "buildup", "premium_buildup.csv")
