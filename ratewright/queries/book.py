"""Access to the tables in a data directory and the derived DataFrames shared by many queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.tariff_models import ModelSet
from ratewright.operators.claims import roll_up_claims
from ratewright.operators.model_points import (
    build_database_points,
    build_model_points,
    clean_policies,
    join_net_claims,
)
from ratewright.operators.scenarios import get_base_multiplier
from ratewright.operators.scoring import score
from ratewright.sources.model_store import CURRENT_VERSION, load_models
from ratewright.sources.store import VersionedStore
from ratewright.sources.tables import read_table
from ratewright.sources.workspace import materialize, create_work_dir


@dataclass(frozen=True)
class Book:
    """A book of business in ``data_dir``. Tables are loaded lazily."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def risks(self) -> DataFrame:
        """Return model points without losses, for queries that don't need claims."""
        return clean_policies(self["policies"])

    def model_points(self) -> DataFrame:
        return build_model_points(self["policies"], self["claims"])

    def reusable_points(self) -> DataFrame:
        """Return ``model_points`` with the claim rollup materialized to avoid recomputing it."""
        rollup = materialize(roll_up_claims(self["claims"]), "rollup")
        return join_net_claims(self["policies"], rollup)

    def database_points(self) -> DataFrame:
        return build_database_points(self["policies"], self["claims"])

    def models(self, version: str = CURRENT_VERSION) -> ModelSet:
        return load_models(self["stored_models"], version)

    def scored_risks(self) -> DataFrame:
        """Return ``risks`` with pure premiums from the current models."""
        return score(self.risks(), self.models())

    def scored(self) -> DataFrame:
        """Return model points with pure premiums from the current models."""
        return score(self.model_points(), self.models())

    def priced(self) -> DataFrame:
        """Return ``scored`` with the technical premium for the base scenario, which must exist."""
        return score(
            self.model_points(), self.models(), get_base_multiplier(self["scenarios"])
        )


def open_result_store(spark: SparkSession, out: str | None) -> VersionedStore:
    """Open the store at ``out``, or create one in a temporary directory if ``out`` is not set."""
    return VersionedStore(spark, out or create_work_dir(spark, "result"))
