"""Compute predictions and premiums per policy using column expressions only, with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.models.design import TARIFF_DESIGN
from ratewright.models.tariff_models import ModelSet
from ratewright.settings import FREQ_SEV_WEIGHT, TWEEDIE_WEIGHT

PREDICTION_COLUMNS = (
    "pred_frequency",
    "pred_severity",
    "pred_freq_sev",
    "pred_tweedie",
    "selected_pure_premium",
    "technical_premium",
)


def score(
    points: DataFrame, models: ModelSet, multiplier: float | None = None
) -> DataFrame:
    """Add the annual predictions and their weighted blend; all are null for unratable rows.

    Also adds ``technical_premium`` if a scenario ``multiplier`` is given.
    """
    frequency = TARIFF_DESIGN.predict(models["frequency"])
    severity = TARIFF_DESIGN.predict(models["severity"])
    tweedie = TARIFF_DESIGN.predict(models["pure_premium"])
    freq_sev = frequency * severity
    selected = FREQ_SEV_WEIGHT * freq_sev + TWEEDIE_WEIGHT * tweedie
    columns = [frequency, severity, freq_sev, tweedie, selected]
    if multiplier is not None:
        columns.append(selected * multiplier)
    return points.withColumns(dict(zip(PREDICTION_COLUMNS, columns)))
