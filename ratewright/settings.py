"""Tariff business rules: caps, rating variables, loadings and sampling rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Caps:
    """Limits that keep data errors and catastrophic losses from dominating the rates."""

    min_exposure: float = 1e-6
    max_exposure: float = 1.0
    max_claim_count: float = 4.0
    max_loss: float = 200_000.0


@dataclass(frozen=True)
class RatingVariable:
    """A column used for rating, with its levels in their natural order."""

    name: str
    levels: tuple[str, ...]

    def __post_init__(self) -> None:
        if any("," in level for level in self.levels):
            raise ValueError(f"the levels of {self.name} must not contain commas")

    @property
    def feature(self) -> str:
        """The raw policy column that the variable is derived from."""
        return self.name.removesuffix("_band")


@dataclass(frozen=True)
class Banding(RatingVariable):
    """A rating variable that bins a numeric feature into n levels using n + 1 ``edges``.

    ``database_floor`` is the inclusive lower bound of the first level under the database rules;
    ``None`` means that level has no lower bound.
    """

    edges: tuple[int, ...]
    database_floor: int | None

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.levels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                f"{self.name} needs {len(self.levels) + 1} strictly rising edges"
            )


CAPS = Caps()

# Levels and band edges of the seven rating variables.
DRIV_AGE = Banding(
    "driv_age_band",
    levels=("18-24", "25-29", "30-39", "40-49", "50-59", "60-69", "70+"),
    edges=(17, 24, 29, 39, 49, 59, 69, 120),
    database_floor=18,
)
VEH_AGE = Banding(
    "veh_age_band",
    levels=("0-1", "2-5", "6-10", "11-15", "16-30", "31+"),
    edges=(-1, 1, 5, 10, 15, 30, 120),
    database_floor=0,
)
BONUS_MALUS = Banding(
    "bonus_malus_band",
    levels=("<50", "50-59", "60-79", "80-99", "100-119", "120-159", "160+"),
    edges=(0, 49, 59, 79, 99, 119, 159, 400),
    database_floor=None,
)
VEH_POWER = Banding(
    "veh_power_band",
    levels=("1-5", "6-7", "8-9", "10-12", "13+"),
    edges=(0, 5, 7, 9, 12, 99),
    database_floor=1,
)
DENSITY = Banding(
    "density_band",
    levels=("0-100", "101-500", "501-1500", "1501-5000", "5001+"),
    edges=(0, 100, 500, 1500, 5000, 100000),
    database_floor=0,
)
AREA = RatingVariable("area", ("A", "B", "C", "D", "E", "F"))
VEH_GAS = RatingVariable("veh_gas", ("Regular", "Diesel"))

BANDINGS = (DRIV_AGE, VEH_AGE, BONUS_MALUS, VEH_POWER, DENSITY)
CATEGORICAL_VARIABLES = (AREA, VEH_GAS)
RATING_VARIABLES = (DRIV_AGE, VEH_AGE, BONUS_MALUS, AREA, VEH_GAS, VEH_POWER, DENSITY)
RATING_COLUMNS = tuple(variable.name for variable in RATING_VARIABLES)

# The models use log density as a feature, so the density band is not a model factor.
MODEL_FACTORS = (AREA, VEH_POWER, VEH_GAS, DRIV_AGE, VEH_AGE, BONUS_MALUS)

SEGMENT_KEYS = (DRIV_AGE.name, AREA.name, VEH_POWER.name)

SEED = 42

# Policies are split into four folds of equal size; the last one is held out for testing.
NUM_FOLDS = 4

# Development sample size, and the percentage and minimum count of sampled rows with claims.
SAMPLE_SIZE = 100_000
SAMPLE_CLAIM_PERCENT = 15
SAMPLE_MIN_CLAIM_ROWS = 500

# Weights of the frequency-severity and Tweedie premiums in the selected pure premium.
FREQ_SEV_WEIGHT = 0.7
TWEEDIE_WEIGHT = 0.3

BASE_SCENARIO = "base"

# Default values for missing quote calculator inputs.
QUOTE_DEFAULTS = {
    "driv_age_band": "30-39",
    "veh_age_band": "2-5",
    "bonus_malus_band": "50-59",
    "area": "D",
    "veh_gas": "Regular",
    "veh_power_band": "6-7",
    "density_band": "501-1500",
    "loss_trend": 0.04,
    "expense_load": 0.30,
    "target_loss_ratio": 0.65,
    "profit_load": 0.03,
    "current_premium": 0.0,
}

# Base pure premium for the relativities in the manually maintained rating factor table.
BASE_PURE_PREMIUM = 350.0

# A premium within this relative tolerance of the technical premium is considered adequate.
ADEQUACY_TOLERANCE = 0.05
