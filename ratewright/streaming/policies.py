"""Clean, band and score policy records as they arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratewright.models.tariff_models import ModelSet
from ratewright.operators.model_points import clean_policies
from ratewright.operators.scoring import PREDICTION_COLUMNS, score
from ratewright.streaming.plumbing import StreamDestination

# Number of rows each task sorts at a time (about 64 MB).
ROWS_PER_SORT = 1_000_000


def start_policy_scoring(
    policies: DataFrame,
    models: ModelSet,
    multiplier: float,
    destination: StreamDestination,
) -> StreamingQuery:
    """Append predictions for each record with exposure. The job is stateless and has no shuffle."""
    scored = score(clean_policies(policies), models, multiplier)
    return destination.append(
        _sort_in_chunks(scored.select("policy_id", "exposure", *PREDICTION_COLUMNS))
    )


def _sort_in_chunks(scored: DataFrame) -> DataFrame:
    """Sort chunks by prediction to improve compression. Uses Arrow, as Spark can't sort streams."""

    def sort_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            chunk, num_rows = [first_batch], len(first_batch)
            while (
                num_rows < ROWS_PER_SORT and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                num_rows += len(batch)
            sorted_table = pa.Table.from_batches(chunk).sort_by("selected_pure_premium")
            yield from sorted_table.to_batches(10_000)

    return scored.mapInArrow(sort_chunks, scored.schema)
