"""Annual aggregate loss distribution, per region and for the whole portfolio.

Each policy has a Poisson number of Gamma claims, so a group of policies is also compound Poisson.
Spark aggregates each group's cumulants into narrow severity bins. Quantiles are then computed from
these few bins without simulation: by Laplace transform inversion (Abate and Whitt, 1995), or by the
normal power approximation when the group is large enough to be nearly normal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright.functions.numeric import safe_divide, sum_columns
from ratewright.models.batches import Batch, to_numpy
from ratewright.models.tariff_models import SEVERITY
from ratewright.operators.model_points import is_ratable
from ratewright.sources.schemas import BOOLEAN, DOUBLE, INT, STRING, build_schema
from ratewright.sources.workspace import materialize

QUANTILES_PER_MILLE = (500, 900, 990, 995)

LOSS_DISTRIBUTION_SCHEMA = build_schema(
    whole_book=BOOLEAN,
    region_code=STRING,
    per_mille=INT,
    dispersion=DOUBLE,
    expected_loss=DOUBLE,
    std_loss=DOUBLE,
    loss_quantile=DOUBLE,
)

# Expected claim count times the mean severity raised to the powers 0 to 3.
_MOMENT_COLUMNS = ("claims", "losses", "squares", "cubes")
_BINS_PER_LOG_UNIT = 40

# Below this skewness, the normal power approximation's error is under 0.0001 in probability.
_NORMAL_APPROX_THRESHOLD = 0.05

# The inversion is accurate to about exp(-_DAMPING); its last terms are averaged binomially.
_DAMPING = 18.4
_AVERAGED_TERMS = 11
_BISECTION_ITERATIONS = 32
# Zero dispersion would make the CDF a step function, which the inversion cannot resolve.
_MIN_DISPERSION = 1e-6


def compute_loss_distribution(
    scored: DataFrame, per_milles: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute each group's exact loss mean and standard deviation, and approximate quantiles."""
    weight = SEVERITY.target.weight
    moments = {
        name: expr(f"exposure * pred_frequency * pow(pred_severity, {power})")
        for power, name in enumerate(_MOMENT_COLUMNS)
    }
    dispersion_terms = {
        "weight": expr(weight),
        "spread": expr(
            f"{weight} * pow(try_divide(avg_claim_amount, pred_severity) - 1, 2)"
        ),
    }
    binned = (
        scored.where(is_ratable())
        .withColumns(moments | dispersion_terms)
        .groupBy(
            "region_code",
            expr(f"floor({_BINS_PER_LOG_UNIT} * ln(pred_severity)) AS bin"),
        )
        .agg(*sum_columns(*moments, *dispersion_terms))
    )
    bins = materialize(binned, "sizes")
    (dispersion,) = bins.agg(
        coalesce(safe_divide("sum(spread)", "sum(weight)"), lit(1.0))
    ).first()

    def summarise_group(group: pa.Table) -> pa.Table:
        dist = _CompoundPoissonDistribution(
            to_numpy(group.sort_by("bin").select(_MOMENT_COLUMNS)), dispersion
        )
        keys = [group[name][0].as_py() for name in ("whole_book", "region_code")]
        stats = dispersion, dist.mean, dist.deviation
        rows = [
            (*keys, per_mille, *stats, dist.quantile(per_mille / 1000))
            for per_mille in per_milles
        ]
        return pa.table(
            list(zip(*rows, strict=True)), to_arrow_schema(LOSS_DISTRIBUTION_SCHEMA)
        )

    groups = bins.groupingSets(
        [["region_code", "bin"], ["bin"]], "region_code", "bin"
    ).agg(expr("grouping(region_code) = 1 AS whole_book"), *sum_columns(*moments))
    return groups.groupBy("whole_book", "region_code").applyInArrow(
        summarise_group, LOSS_DISTRIBUTION_SCHEMA
    )


class _CompoundPoissonDistribution:
    """Compound Poisson loss distribution of one group, built from its severity bins."""

    def __init__(self, bins: Batch, dispersion: float) -> None:
        self._claims = bins["claims"]
        self._losses = bins["losses"]
        self._dispersion = max(dispersion, _MIN_DISPERSION)
        self._third_cumulant = (
            bins["cubes"].sum() * (1 + dispersion) * (1 + 2 * dispersion)
        )
        self.mean = bins["losses"].sum()
        self.deviation = np.sqrt(bins["squares"].sum() * (1 + dispersion))

    def quantile(self, level: float) -> float | None:
        """Return the quantile: 0 if P(no claims) >= ``level``, None if a prediction is infinite."""
        if math.exp(-self._claims.sum()) >= level or not self.deviation:
            return 0.0
        skewness = self._third_cumulant / self.deviation**3
        if not math.isfinite(skewness):
            return None
        if skewness < _NORMAL_APPROX_THRESHOLD:
            z = NormalDist().inv_cdf(level)
            return self.mean + self.deviation * (z + skewness * (z * z - 1) / 6)
        # Cantelli's inequality gives the upper bound. High dispersion can make the quantile tiny.
        high = self.mean + self.deviation * math.sqrt(level / (1 - level))
        low = high * 1e-280
        for _ in range(_BISECTION_ITERATIONS):
            mid = math.sqrt(low) * math.sqrt(high)
            low, high = (mid, high) if self._chance_up_to(mid) < level else (low, mid)
        return high

    def _chance_up_to(self, amount: float) -> float:
        # Use enough terms to resolve the spread of the total loss for any likely claim count.
        num_terms = 30 + math.ceil(
            3 * math.sqrt((self._claims.sum() + 10) / self._dispersion)
        )
        indices = np.arange(num_terms + _AVERAGED_TERMS + 1)
        nodes = (_DAMPING / 2 + 1j * math.pi * indices) / amount
        scales = self._dispersion * self._losses / self._claims
        claim_transforms = (1 + np.outer(nodes, scales)) ** (-1 / self._dispersion)
        terms = (np.exp((claim_transforms - 1) @ self._claims) / (nodes * amount)).real
        partial_sums = np.cumsum(terms * (-1.0) ** indices) - terms[0] / 2
        weights = [math.comb(_AVERAGED_TERMS, i) for i in range(_AVERAGED_TERMS + 1)]
        return math.exp(_DAMPING / 2) * np.average(
            partial_sums[num_terms:], weights=weights
        )
