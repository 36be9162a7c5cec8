"""Tests that the band edge search joins a large portfolio to its claims only once."""

from ratewright.models import band_edges
from ratewright.models.tariff_models import fit_on_training_rows
from ratewright.queries.fitting import band_edge_search
from tests.support import assert_same_rows, get_physical_plan


def test_frequency_fit_input_has_no_join_or_shuffle(odd_book, as_if_large, monkeypatch):
    plans = []

    def capture_plan_and_fit(df, glms):
        plans.append(get_physical_plan(df))
        return fit_on_training_rows(df, glms)

    monkeypatch.setattr(band_edges, "fit_on_training_rows", capture_plan_and_fit)
    bands_df = band_edge_search(odd_book.spark, odd_book.data_dir)
    assert "Join" not in plans[0] and "Exchange" not in plans[0]
    assert_same_rows(bands_df, band_edges.search_band_edges(odd_book.model_points()))
