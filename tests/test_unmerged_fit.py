"""Tests for model fitting on unaggregated training rows."""

from dataclasses import replace

from pyspark.sql.functions import expr

from ratewright.functions.numeric import sum_columns
from ratewright.models.glm import aggregate_training_rows, store_unaggregated_rows
from ratewright.models.tariff_models import TARIFF_MODELS
from ratewright.operators.model_points import build_model_points
from tests.books import claims, policies, make_policy
from tests.support import assert_same_rows


def test_unaggregated_rows_sum_to_aggregated_rows(spark):
    records = [
        make_policy(1, claim_nb=2),
        make_policy(2),
        make_policy(3),
        make_policy(4, density=float("inf")),
    ]
    policies_df = policies(spark, *records, make_policy(5, area="?"))
    points_df = build_model_points(policies_df, claims(spark, (1, 900)))
    group = expr("policy_id % 2")
    glms = [replace(glm, group_weights=(1.0, 2.0)) for glm in TARIFF_MODELS]
    unaggregated_df = store_unaggregated_rows(points_df, glms, group)
    keys = ["cell", "group", "log_density"]
    assert unaggregated_df.count() == len(records)
    aggregated_df = unaggregated_df.groupBy(keys).agg(
        *sum_columns(*unaggregated_df.drop(*keys).columns)
    )
    assert_same_rows(
        aggregated_df, aggregate_training_rows(points_df, glms, group=group)
    )
