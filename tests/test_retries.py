"""Test that retrying partially completed tasks does not drop or duplicate rows."""

import pytest
from pyspark import TaskContext

from ratewright.models.tariff_models import FREQUENCY, fit_on_training_rows
from ratewright.sources.store import VersionedStore
from tests.support import assert_same_rows


def inject_first_attempt_failure(df):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail by the test")

    return df.repartition(2).mapInArrow(fail_on_first_attempt, df.schema)


def test_table_write_is_unaffected_by_task_retries(odd_book, tmp_path):
    points_df = odd_book.model_points()
    written_df = VersionedStore(odd_book.spark, str(tmp_path)).replace(
        "points", inject_first_attempt_failure(points_df)
    )
    assert_same_rows(written_df, points_df)


def test_model_fit_is_unaffected_by_task_retries(odd_book):
    (baseline_fit,) = fit_on_training_rows(odd_book.risks(), [FREQUENCY])
    (retried_fit,) = fit_on_training_rows(
        inject_first_attempt_failure(odd_book.risks()), [FREQUENCY]
    )
    assert retried_fit.coefficients == pytest.approx(
        baseline_fit.coefficients, abs=1e-10
    )
