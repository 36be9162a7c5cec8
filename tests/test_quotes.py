import math

import numpy as np
import pytest
from ratewright.operators.rebalancing import rebalance_capped_rates
from ratewright.sources.schemas import BIGINT, DOUBLE, build_schema
from ratewright.sources.tables import create_small_dataframe
from tests.support import to_pandas

PRICED_QUOTES_SCHEMA = build_schema(
    quote_id=BIGINT, current_premium=DOUBLE, technical_premium=DOUBLE
)
NO_LOAD_ASSUMPTIONS = {
    "loss_trend": 0,
    "expense_load": 0,
    "target_loss_ratio": 1,
    "profit_load": 0,
}


def compute_offered_premiums(spark, current, technical):
    priced_df = create_small_dataframe(
        spark, zip(range(len(current)), current, technical), PRICED_QUOTES_SCHEMA
    )
    return to_pandas(rebalance_capped_rates(priced_df).sort("quote_id"))[
        "offered_premium"
    ]


def reference_offered_premiums(current, technical):
    low, high = 1e-30, 1e30
    for _ in range(200):
        factor = math.sqrt(low * high)
        offered = np.clip(factor * technical, 0.85 * current, 1.15 * current)
        low, high = (factor, high) if offered.sum() < technical.sum() else (low, factor)
    return offered


@pytest.mark.parametrize(
    "current, technical, expected",
    [
        ([100, 100], [90, 105], [90, 105]),
        ([100, 100], [130, 90], [115, 105]),
        ([100, 100], [190, 10], [115, 85]),
        ([100, 200], [500, 10], [115, 230]),
        ([100, 200], [50, 200], [85, 170]),
        ([1e-9, 100, 1e9], [1e9, 1e-9, 1], [1.15e-9, 85, 1e9 - 84]),
    ],
)
def test_rebalancing_matches_hand_computed_values(spark, current, technical, expected):
    np.testing.assert_allclose(
        compute_offered_premiums(spark, current, technical), expected, rtol=1e-10
    )


def test_rebalancing_preserves_total_premium_and_matches_reference(spark):
    current, technical = np.random.default_rng(5).lognormal(6, 0.4, (2, 3000))
    offered = compute_offered_premiums(spark, current, technical * 1.08)
    assert offered.sum() == pytest.approx(technical.sum() * 1.08, rel=1e-11)
    np.testing.assert_allclose(
        offered, reference_offered_premiums(current, technical * 1.08), rtol=1e-9
    )
