"""Test that array-based and join-based challenger training produce the same model."""

import numpy as np

from ratewright.models import challenger
from ratewright.operators.model_points import clean_policies
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.workspace import materialize
from tests.books import from_pandas, policies, make_policy, make_random_risks
from tests.support import assert_same_rows, get_physical_plan


def test_array_model_avoids_joins_and_matches_join_model(spark, monkeypatch):
    risks_pdf, rng = make_random_risks(6_000, seed=8)
    risks_pdf.loc[::7, "region_code"] = None
    is_high_risk = (risks_pdf["veh_brand"] == "B3") & (risks_pdf["veh_gas"] == "Diesel")
    frequency = np.where(
        is_high_risk | risks_pdf["region_code"].isna() | (risks_pdf["veh_power"] == 11),
        1,
        0.2,
    )
    risks_pdf["claim_nb"] = rng.poisson(frequency * risks_pdf["exposure"]).astype(float)
    policies_df = materialize(from_pandas(spark, risks_pdf, POLICY_SCHEMA), "simulated")
    scoring_df = clean_policies(
        policies_df.unionByName(policies(spark, make_policy(-1, veh_brand="new")))
    )

    array_model = challenger.train_challenger(clean_policies(policies_df), max_passes=2)
    assert array_model.corrections and "Join" not in get_physical_plan(
        array_model.predict(scoring_df)
    )
    monkeypatch.setattr(challenger, "MAX_DENSE_BINS", 10)
    join_model = challenger.train_challenger(clean_policies(policies_df), max_passes=2)
    assert "Join" in get_physical_plan(join_model.predict(scoring_df))
    assert_same_rows(array_model.predict(scoring_df), join_model.predict(scoring_df))
    assert_same_rows(array_model.findings(spark), join_model.findings(spark))
    assert not array_model.findings(spark).inputFiles()
