"""Per-region Poisson frequency models with bonus-malus and log density as predictors."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright.functions.numeric import sum_columns
from ratewright.models.batches import Batch, sum_batches, to_numpy
from ratewright.models.newton import NewtonSolver, loss_derivatives, minimise
from ratewright.operators.joins import join_groups_null_safe
from ratewright.operators.model_points import is_ratable
from ratewright.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    build_schema,
)
from ratewright.sources.tables import create_small_dataframe
from ratewright.sources.workspace import materialize

log = logging.getLogger(__name__)

MIN_CLAIMING_POLICIES = 20

# Regions with at most this many distinct predictor pairs (12 MB) are fitted in a single task.
CELLS_PER_TASK = 250_000

REGIONAL_FIT_SCHEMA = build_schema(
    region_code=STRING,
    policies=BIGINT,
    claiming_policies=BIGINT,
    intercept=DOUBLE,
    bonus_malus_slope=DOUBLE,
    density_slope=DOUBLE,
    converged=BOOLEAN,
)

_TOTAL_COLUMNS = ("policies", "claiming_policies", "exposure", "claim_nb")
_NUM_COEFFICIENTS = 3


def fit_by_region(
    points_df: DataFrame, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Fit one model per region. Coefficients are null where too few policies have claims.

    Rows with identical predictors are pre-aggregated, which removes most data skew. Regions that
    are still too large for a single task are fitted together in distributed passes.
    """
    aggregated_df = (
        points_df.where(is_ratable())
        .groupBy("region_code", "bonus_malus", "log_density")
        .agg(
            expr("count(*) AS policies"),
            expr("count_if(claim_nb > 0) AS claiming_policies"),
            *sum_columns("exposure", "claim_nb"),
        )
    )
    cells_df = materialize(aggregated_df, "regions")
    region_totals_df = cells_df.groupBy("region_code").agg(
        expr("count(*) AS cells"), *sum_columns(*_TOTAL_COLUMNS)
    )
    large_regions = region_totals_df.where(f"cells > {cells_per_task}").collect()
    region_index_df = create_small_dataframe(
        points_df.sparkSession,
        enumerate(region.region_code for region in large_regions),
        build_schema(slot=INT, region_code=STRING),
    )
    small_regions_df = join_groups_null_safe(
        cells_df, region_index_df, ["region_code"], "left_anti"
    )
    local_fits_df = small_regions_df.groupBy("region_code").applyInArrow(
        _fit_region_locally, REGIONAL_FIT_SCHEMA
    )
    large_regions_df = join_groups_null_safe(
        cells_df, region_index_df, ["region_code"]
    ).drop("region_code")
    fits_df = materialize(
        local_fits_df.unionByName(
            _fit_regions_distributed(large_regions_df, large_regions)
        ),
        "fits",
    )
    if unconverged_count := fits_df.where("NOT converged").count():
        log.warning("the fits of %d regions did not converge", unconverged_count)
    return fits_df.drop("converged")


def _fit_region_locally(cells: pa.Table) -> pa.Table:
    batch = to_numpy(cells.drop_columns("region_code"))
    totals = {name: batch[name].sum().item() for name in _TOTAL_COLUMNS}
    region = Row(region_code=cells["region_code"][0].as_py(), **totals)
    solver = _start(region)
    minimise([solver], lambda trials: [_compute_derivatives(batch, trials[0])])
    record = dict(zip(REGIONAL_FIT_SCHEMA.names, _build_result_row(region, solver)))
    return pa.Table.from_pylist([record], to_arrow_schema(REGIONAL_FIT_SCHEMA))


def _fit_regions_distributed(cells: DataFrame, regions: list[Row]) -> DataFrame:
    def evaluate(trials: dict[int, np.ndarray]) -> np.ndarray:
        def aggregate_batch(batch: Batch) -> np.ndarray:
            results = np.zeros(
                (len(regions), _NUM_COEFFICIENTS + 1, _NUM_COEFFICIENTS + 1)
            )
            for region_index in trials.keys() & set(batch["slot"].tolist()):
                region_batch = {
                    name: values[batch["slot"] == region_index]
                    for name, values in batch.items()
                }
                results[region_index] = _compute_derivatives(
                    region_batch, trials[region_index]
                )
            return results

        return sum_batches(
            cells,
            aggregate_batch,
            (len(regions), _NUM_COEFFICIENTS + 1, _NUM_COEFFICIENTS + 1),
        )[list(trials)]

    solvers = [_start(region) for region in regions]
    minimise(solvers, evaluate)
    return create_small_dataframe(
        cells.sparkSession,
        map(_build_result_row, regions, solvers),
        REGIONAL_FIT_SCHEMA,
    )


def _start(region: Row) -> NewtonSolver:
    if region.claiming_policies < MIN_CLAIMING_POLICIES:
        return NewtonSolver(np.full(_NUM_COEFFICIENTS, None), free=[], converged=True)
    return NewtonSolver(
        np.array([math.log(region.claim_nb / region.exposure), 0, 0]), free=[0, 1, 2]
    )


def _compute_derivatives(cells: Batch, coefficients: np.ndarray) -> np.ndarray:
    exposure = cells["exposure"]
    x = np.column_stack(
        [np.ones_like(exposure), cells["bonus_malus"] / 100, cells["log_density"]]
    )
    return loss_derivatives(x, exposure, cells["claim_nb"], coefficients, power=1)


def _build_result_row(region: Row, search: NewtonSolver) -> tuple:
    counts = (region.policies, region.claiming_policies)
    return region.region_code, *counts, *search.coefficients.tolist(), search.converged
