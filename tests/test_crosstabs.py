"""Test that rows packed in one pass, before their bins are known, aggregate exactly."""

import numpy as np
import pytest

from ratewright.models.crosstabs import Crosstabs, pack_crosstab_rows
from tests.support import to_pandas


def test_batches_with_different_values_aggregate_to_reference_totals(spark):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "string(nullif(id div 7000, 3)) AS make",
        "-id % 5 AS step",
        "double(id % 11 = 0) AS actual",
        "double(id % 13) / 100 AS expected",
    )
    packed_df = pack_crosstab_rows(df, ["make", "step"])
    assert packed_df.count() == 6

    pdf = to_pandas(df.selectExpr("xxhash64(make) AS m", "xxhash64(step) AS s", "*"))
    (makes, make_idx), (steps, step_idx) = (
        np.unique(pdf[name], return_inverse=True) for name in "ms"
    )
    crosstabs = Crosstabs(
        ["m", "s"], [list(makes), list(steps)], [(0,), (0, 1)], [(0, 1)]
    )
    effects = np.linspace(0.5, 2, crosstabs.size)
    make_effects, interaction_effects = crosstabs.split(effects)
    corrected = (
        pdf["expected"]
        * make_effects[make_idx]
        * interaction_effects[make_idx, step_idx]
    )
    *aggregates, squared_error = crosstabs.tally(packed_df, effects)
    for totals, values in zip(aggregates, (pdf["actual"], corrected)):
        reference_totals = [
            np.bincount(make_idx, values),
            np.bincount(make_idx * len(steps) + step_idx, values),
        ]
        np.testing.assert_allclose(totals, np.concatenate(reference_totals), 1e-10)
    assert squared_error == pytest.approx(
        np.square(pdf["actual"] - corrected).sum(), 1e-10
    )
