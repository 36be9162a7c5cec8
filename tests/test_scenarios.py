import pytest
import yaml

from ratewright.operators.scenarios import get_base_multiplier, cross_join_scenarios

BASE_SCENARIO_YAML = "base: {loss_trend: 0.04, expense_load: 0.30, target_loss_ratio: 0.65, profit_load: 0.03}\n"


def test_scoring_requires_base_scenario(plain_book):
    with pytest.raises(ValueError, match="no scenario 'base'"):
        get_base_multiplier(plain_book["scenarios"].filter("scenario <> 'base'"))


@pytest.mark.parametrize("count", [0, 1500])
def test_cross_join_applies_all_valid_scenarios(spark, count):
    loadings = ("0D AS expense_load", "1D AS target_loss_ratio", "0D AS profit_load")
    scenarios_df = spark.range(count).selectExpr(
        "string(id) AS scenario",
        "'' AS description",
        "double(id) AS loss_trend",
        *loadings
    )
    expected = {(row_id, str(n), n + 1) for row_id in range(2) for n in range(count)}
    assert sorted(
        cross_join_scenarios(spark.range(2), scenarios_df).collect()
    ) == sorted(expected)
