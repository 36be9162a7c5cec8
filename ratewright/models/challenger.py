"""Challenger frequency model: the tariff model boosted with credibility-weighted correction tables.

Each pass aggregates actual and expected claims by vehicle brand, by region, by finer bins of the
numeric features, and by pairs of features. Tables with strong evidence of a real effect become
corrections, shrunk towards 1 according to their noise. The model therefore adds only as much
complexity as the data supports, and its tables show the effects that the tariff misses.

If the features have at most ``MAX_DENSE_BINS`` bins in total, each task aggregates its rows into
dense arrays. Otherwise the same corrections are learned as DataFrames and applied with joins, so
they can have any number of cells.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    xxhash64,
)

from ratewright.functions.hashing import is_train
from ratewright.functions.literals import literal
from ratewright.functions.numeric import safe_divide, sum_columns
from ratewright.models.crosstabs import Crosstabs, pack_crosstab_rows
from ratewright.models.design import TARIFF_DESIGN
from ratewright.models.glm import FittedGlm, fit_glms
from ratewright.models.tariff_models import FREQUENCY
from ratewright.operators.joins import look_up
from ratewright.operators.reshaping import union_by_name
from ratewright.settings import RATING_VARIABLES
from ratewright.sources.schemas import DOUBLE, INT, STRING, build_schema
from ratewright.sources.tables import create_small_dataframe
from ratewright.sources.workspace import materialize

log = logging.getLogger(__name__)

# Safeguard against non-convergence. Boosting normally stops once no table reaches MIN_EVIDENCE.
MAX_PASSES = 50

# Minimum log-likelihood ratio, against the null of no effect, for a table to be used.
MIN_EVIDENCE = 4.0

# Up to this many bins, the tables have fewer than 200,000 cells in total.
MAX_DENSE_BINS = 4_000

# Candidate prior strengths: the claim count at which a cell's experience gets 50% credibility.
_PRIOR_STRENGTHS = [2.0**power for power in range(3, 14)]

# A tariff level without training claims predicts about 0, so initial predictions are floored at
# this fraction of the mean frequency.
_MIN_START_RATIO = 0.1

# Finer bins than the tariff uses, as (source column, bin origin, bin width).
_FINE_BIN_SPECS = {
    "driv_age": ("driv_age", 17, 2),
    "veh_age": ("veh_age", -1, 2),
    "bonus_malus": ("bonus_malus", 0, 5),
    "veh_power": ("veh_power", 0, 1),
    "density": ("log_density", 0, 0.5),
}

FINDINGS_SCHEMA = build_schema(
    correction=INT, features=STRING, levels=STRING, multiplier=DOUBLE, evidence=DOUBLE
)


@dataclass(frozen=True)
class Axis:
    """A binned policy feature; each distinct value of ``column`` is one bin."""

    feature: str
    column: str


# A single axis, or a two-way interaction.
TableAxes = tuple[Axis, ...]

_BAND_AXES = [Axis(variable.feature, variable.name) for variable in RATING_VARIABLES]
_CATEGORICAL_AXES = [Axis(feature, feature) for feature in ("veh_brand", "region_code")]
_FINE_BIN_AXES = [Axis(feature, f"{feature}_step") for feature in _FINE_BIN_SPECS]
_AXES = [*_BAND_AXES, *_CATEGORICAL_AXES, *_FINE_BIN_AXES]
_CANDIDATE_TABLES: list[TableAxes] = [
    *zip(_AXES),
    *combinations(_BAND_AXES, 2),
    *product(_CATEGORICAL_AXES, _BAND_AXES),
]

# Every candidate table is a marginal of one of these.
_PARENT_TABLES = [
    tuple(_BAND_AXES),
    *(
        (categorical, *bands)
        for categorical in _CATEGORICAL_AXES
        for bands in (_BAND_AXES[:3], _BAND_AXES[3:])
    ),
    *zip(_FINE_BIN_AXES),
]


@dataclass(frozen=True)
class Correction:
    """Per-cell multipliers for one table. Cells without training rows default to 1.

    ``multipliers`` is either a DataFrame of (cell, multiplier) or a bin-indexed array with NaN for
    empty cells.
    """

    table: TableAxes
    multipliers: DataFrame | np.ndarray
    evidence: float


@dataclass(frozen=True)
class Challenger:
    """The tariff's frequency model and the corrections learned on top of it.

    ``converged`` is false if boosting hit the pass limit while a table still had enough evidence.
    """

    tariff: FittedGlm
    training: DataFrame
    corrections: tuple[Correction, ...] = ()
    converged: bool = True

    def predict(self, model_points: DataFrame) -> DataFrame:
        """Return the ratable rows with bins, ``glm_frequency`` and ``challenger_frequency``."""
        initial_frequency = greatest(
            "glm_frequency", lit(_MIN_START_RATIO * self.tariff.null_mean)
        )
        uncorrected_df = (
            _with_bins(model_points)
            .withColumn(
                "glm_frequency", TARIFF_DESIGN.predict(self.tariff.coefficients)
            )
            .withColumn("challenger_frequency", initial_frequency)
        )
        return self._correct(uncorrected_df, "challenger_frequency")

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return the cell multipliers of every correction, numbered in training order."""
        if not self.corrections:
            return create_small_dataframe(spark, [], FINDINGS_SCHEMA)
        correction_dfs = [
            correction.multipliers.selectExpr(
                "*",
                f"{number} AS correction",
                f"'{' x '.join(axis.feature for axis in correction.table)}' AS features",
                f"{literal(correction.evidence)} AS evidence",
            )
            for number, correction in enumerate(self.corrections, start=1)
        ]
        tables = dict.fromkeys(correction.table for correction in self.corrections)
        cell_labels = array(
            *(struct(_cell_key(table), _cell_label(table)) for table in tables)
        )
        labels_df = _with_bins(self.training).select(inline(cell_labels)).distinct()
        return (
            union_by_name(*correction_dfs)
            .join(labels_df, "cell")
            .select(*FINDINGS_SCHEMA.names)
        )

    def _correct(self, df: DataFrame, column: str) -> DataFrame:
        return _apply_corrections(df, column, self.corrections)


@dataclass(frozen=True, kw_only=True)
class DenseChallenger(Challenger):
    """A challenger with corrections in dense arrays; ``levels`` holds each axis's bin labels."""

    crosstabs: Crosstabs
    levels: dict[Axis, list[str]]

    def findings(self, spark: SparkSession) -> DataFrame:
        rows = (
            (
                number,
                " x ".join(axis.feature for axis in correction.table),
                " x ".join(
                    self.levels[axis][bin_idx]
                    for axis, bin_idx in zip(correction.table, cell)
                ),
                multiplier,
                correction.evidence,
            )
            for number, correction in enumerate(self.corrections, start=1)
            for cell, multiplier in np.ndenumerate(correction.multipliers)
            if not np.isnan(multiplier)
        )
        return create_small_dataframe(spark, rows, FINDINGS_SCHEMA)

    def _correct(self, df: DataFrame, column: str) -> DataFrame:
        effects = _combine_multipliers(self.crosstabs, self.corrections)
        return df.withColumn(column, col(column) * self.crosstabs.product(effects))


def train_challenger(train_df: DataFrame, max_passes: int = MAX_PASSES) -> Challenger:
    """Train the challenger on the ratable rows of ``train_df``."""
    (tariff,) = fit_glms(train_df, [FREQUENCY])
    binned_df = Challenger(tariff, train_df).predict(train_df)
    measures = ("claim_nb AS actual", "exposure * challenger_frequency AS expected")
    columns = [axis.column for axis in _AXES]
    observed_df = binned_df.selectExpr(*columns, *measures)
    packed_df = pack_crosstab_rows(observed_df, columns)
    bin_labels = _collect_dense_bins(packed_df)
    if not bin_labels:
        hashed_df = materialize(observed_df, "bins").withColumns(_bin_hash_columns())
        result = _boost(
            lambda applied: _propose_corrections(
                _apply_corrections(hashed_df, "expected", applied)
            ),
            max_passes,
        )
        return Challenger(tariff, train_df, *result)
    crosstabs = Crosstabs(
        columns=[_bin_column_name(axis) for axis in _AXES],
        bins=[list(bin_labels[axis]) for axis in _AXES],
        tables=[tuple(map(_AXES.index, table)) for table in _CANDIDATE_TABLES],
        carriers=[tuple(map(_AXES.index, parent)) for parent in _PARENT_TABLES],
    )
    result = _boost(
        lambda applied: _propose_dense_corrections(crosstabs, packed_df, applied),
        max_passes,
    )
    levels = {axis: list(labels.values()) for axis, labels in bin_labels.items()}
    return DenseChallenger(
        tariff, train_df, *result, crosstabs=crosstabs, levels=levels
    )


def compare_with_tariff(model_points: DataFrame) -> DataFrame:
    """Return both models' predicted annual claim frequency for each ratable test row."""
    predictions_df = train_challenger(model_points.filter(is_train())).predict(
        model_points.filter(~is_train())
    )
    return predictions_df.select(
        "policy_id", "exposure", "claim_nb", "glm_frequency", "challenger_frequency"
    )


def _boost(
    propose_fn: Callable[[Sequence[Correction]], list[Correction]], max_passes: int
) -> tuple[tuple[Correction, ...], bool]:
    """Run boosting and return the corrections from all passes and whether it converged."""
    corrections: list[Correction] = []
    passes = 0
    while selected := _select_corrections(propose_fn(corrections)):
        if passes == max_passes:
            log.warning(
                "boosting was cut short after %d passes with evidence left", passes
            )
            break
        corrections += selected
        passes += 1
    return tuple(corrections), not selected


def _collect_dense_bins(packed_df: DataFrame) -> dict[Axis, dict[int, str]]:
    """Collect each axis's bin labels by hash, or return {} if there are too many for arrays."""
    bin_dfs = (
        packed_df.select(explode(axis.column).alias(axis.column))
        .distinct()
        .select(
            lit(axis_idx).alias("axis"),
            xxhash64(axis.column).alias("bin"),
            _cell_label((axis,)),
        )
        for axis_idx, axis in enumerate(_AXES)
    )
    bin_rows = union_by_name(*bin_dfs).orderBy("axis", "bin").take(MAX_DENSE_BINS + 1)
    bin_labels: dict[Axis, dict[int, str]] = {}
    if len(bin_rows) <= MAX_DENSE_BINS:
        for axis_idx, bin_hash, label in bin_rows:
            bin_labels.setdefault(_AXES[axis_idx], {})[bin_hash] = label
    return bin_labels


def _with_bins(model_points: DataFrame) -> DataFrame:
    """Filter to ratable rows, then add the fine bins and a 64-bit bin hash for each axis."""
    fine_bins = {
        f"{feature}_step": expr(f"floor(({column} - ({origin})) / {width})")
        for feature, (column, origin, width) in _FINE_BIN_SPECS.items()
    }
    return (
        model_points.filter(TARIFF_DESIGN.covers())
        .withColumns(fine_bins)
        .withColumns(_bin_hash_columns())
    )


def _bin_hash_columns() -> dict[str, Column]:
    return {_bin_column_name(axis): xxhash64(axis.column) for axis in _AXES}


def _bin_column_name(axis: Axis) -> str:
    return f"{axis.column}_bin"


def _cell_key(table: TableAxes) -> Column:
    return xxhash64(
        lit(_CANDIDATE_TABLES.index(table)), *map(_bin_column_name, table)
    ).alias("cell")


def _cell_label(table: TableAxes) -> Column:
    levels = (coalesce(_bin_label(axis), lit("(none)")) for axis in table)
    return concat_ws(" x ", *levels).alias("levels")


def _bin_label(axis: Axis) -> Column:
    if axis not in _FINE_BIN_AXES:
        return col(axis.column)
    column, origin, width = _FINE_BIN_SPECS[axis.feature]
    return expr(f"concat('{column} from ', {axis.column} * {width} + {origin})")


def _apply_corrections(
    df: DataFrame, column: str, corrections: Sequence[Correction]
) -> DataFrame:
    """Multiply ``column`` by all corrections, using one join per distinct table."""
    for table in dict.fromkeys(correction.table for correction in corrections):
        multipliers_df = union_by_name(
            *(c.multipliers for c in corrections if c.table == table)
        )
        combined_df = multipliers_df.groupBy("cell").agg(
            F.product("multiplier").alias("multiplier")
        )
        df = (
            look_up(df.withColumn("cell", _cell_key(table)), combined_df, key="cell")
            .withColumn(column, expr(f"{column} * coalesce(multiplier, 1)"))
            .drop("cell", "multiplier")
        )
    return df


def _propose_corrections(df: DataFrame) -> list[Correction]:
    """Propose multipliers for tables with enough evidence, using the most likely prior strength."""
    cells = posexplode(array(*map(_cell_key, _CANDIDATE_TABLES))).alias(
        "number", "cell"
    )
    errors_df = df.withColumn("squared_error", expr("pow(actual - expected, 2)"))
    measures = ("actual", "expected", "squared_error")
    totals_df = materialize(
        errors_df.select(cells, *measures)
        .groupBy("number", "cell")
        .agg(*sum_columns(*measures)),
        "tallies",
    )
    # Adjust for overdispersion, or claims clustered on a policy would look like small-cell effects.
    dispersion = max(
        totals_df.agg(safe_divide("sum(squared_error)", "sum(expected)")).first()[0]
        or 0,
        1,
    )
    scaled_df = totals_df.withColumns(
        {name: col(name) / dispersion for name in ("actual", "expected")}
    )
    gain = (
        "pow(actual - expected, 2) / (expected + strength) - log1p(expected / strength)"
    )
    best_strengths_df = (
        scaled_df.withColumn("strength", expr(f"explode({literal(_PRIOR_STRENGTHS)})"))
        .groupBy("number", "strength")
        .agg(expr(f"sum({gain}) / 2 AS evidence"))
        .groupBy("number")
        .agg(max_by("strength", "evidence"), F.max("evidence").alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )

    def compute_multipliers(table_idx: int, strength: float) -> DataFrame:
        multiplier = (scaled_df.actual + strength) / (scaled_df.expected + strength)
        return scaled_df.filter(scaled_df.number == table_idx).select(
            "cell", multiplier.alias("multiplier")
        )

    return [
        Correction(
            _CANDIDATE_TABLES[table_idx],
            compute_multipliers(table_idx, strength),
            evidence,
        )
        for table_idx, strength, evidence in best_strengths_df.collect()
    ]


def _combine_multipliers(
    crosstabs: Crosstabs, corrections: Sequence[Correction]
) -> np.ndarray:
    """Return the product of all correction multipliers for each cell."""
    effects = np.ones(crosstabs.size)
    by_table = dict(zip(_CANDIDATE_TABLES, crosstabs.split(effects)))
    for correction in corrections:
        by_table[correction.table] *= np.nan_to_num(correction.multipliers, nan=1)
    return effects


def _propose_dense_corrections(
    crosstabs: Crosstabs, packed_df: DataFrame, corrections: Sequence[Correction]
) -> list[Correction]:
    """Run the dense-array equivalent of ``_propose_corrections`` after applying ``corrections``."""
    *cell_totals, squared_error = crosstabs.tally(
        packed_df, _combine_multipliers(crosstabs, corrections)
    )
    total_expected = cell_totals[1].sum() / len(_CANDIDATE_TABLES)
    dispersion = max(squared_error / total_expected, 1) if total_expected else 1
    strengths = np.array(_PRIOR_STRENGTHS)[:, None]
    proposals = []
    for table, actual, expected in zip(
        _CANDIDATE_TABLES, *(crosstabs.split(t / dispersion) for t in cell_totals)
    ):
        residuals = (actual - expected).ravel()
        expected_flat = expected.ravel()
        evidence = (
            residuals**2 / (expected_flat + strengths)
            - np.log1p(expected_flat / strengths)
        ).sum(axis=1) / 2
        if evidence.max() >= MIN_EVIDENCE:
            strength = _PRIOR_STRENGTHS[evidence.argmax()]
            multipliers = np.where(
                expected > 0, (actual + strength) / (expected + strength), np.nan
            )
            proposals.append(Correction(table, multipliers, float(evidence.max())))
    return proposals


def _select_corrections(proposals: Sequence[Correction]) -> list[Correction]:
    """Select the strongest proposals with disjoint features, so no error is corrected twice."""
    selected, used_features = [], set()
    for proposal in sorted(proposals, key=lambda correction: -correction.evidence):
        features = {axis.feature for axis in proposal.table}
        if used_features.isdisjoint(features):
            selected.append(proposal)
            used_features |= features
    return selected
