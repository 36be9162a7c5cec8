"""Test that the training set consists of every fold except the last."""

import pytest

from ratewright.functions.hashing import assign_fold, is_train
from tests.support import get_physical_plan


@pytest.mark.parametrize("folds", [1, 3, 4, 7])
def test_is_train_matches_fold_assignment_without_digest_conversion(spark, folds):
    ids_df = spark.range(5_000).selectExpr("nullif(id, 0) AS policy_id")
    assert (
        ids_df.filter(is_train(folds).eqNullSafe(assign_fold(folds) < folds)).count()
        == 5_000
    )
    assert "conv(" not in get_physical_plan(ids_df.filter(is_train(folds)))
