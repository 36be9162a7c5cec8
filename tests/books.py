"""Test data builders. All records and malformed strings here are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from ratewright.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA, TABLE_SCHEMAS
from ratewright.sources.tables import create_small_dataframe

# Synthetic ids near 64-bit word boundaries and the limits of the int64 range.
EDGE_CASE_IDS = [
    -(2**63),
    1 - 2**63,
    -65,
    -64,
    -63,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    65,
    2**63 - 2,
    2**63 - 1,
]

DEFAULT_POLICY = {
    "claim_nb": 0.0,
    "exposure": 0.5,
    "area": "D",
    "veh_power": 6,
    "veh_age": 3,
    "driv_age": 35,
    "bonus_malus": 50,
    "veh_brand": "B1",
    "veh_gas": "Regular",
    "density": 999.0,
    "region_code": "R1",
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "#1",
    "Ｅ",
    "😀",
)

_EDGE_CASE_VALUES = {
    pa.string(): (None, *EDGE_CASE_STRINGS),
    pa.float64(): (None, math.nan, 0.0, -1.0, 100.5),
    pa.int32(): (None, -(2**31), 2**31 - 1),
    pa.int64(): (None, 0, -7),
    pa.timestamp("us"): (None,),
}
_NON_NULL_COLUMNS = ("amendment_id", "changed_at", "cancelled", "notice_id", "quote_id")
_RECORD_TABLES = (
    "policies",
    "claims",
    "policy_amendments",
    "late_claims",
    "quote_requests",
)
_REFERENCE_TABLES = ("scenarios", "stored_models", "tariff_factors")


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows keyed by column name. Missing columns are null."""
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_policy(policy_id: int | None, **overrides: object) -> dict:
    return {"policy_id": policy_id, **DEFAULT_POLICY, **overrides}


def policies(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_dataframe(spark, POLICY_SCHEMA, rows)


def make_sequential_policies(spark: SparkSession, count: int) -> DataFrame:
    """Build default policies with sequential ids starting at 0."""
    id_expr = f"explode(sequence(0L, {count - 1}L)) AS policy_id"
    return policies(spark, make_policy(0)).selectExpr(id_expr, *POLICY_SCHEMA.names[1:])


def claims(spark: SparkSession, *rows: tuple[int | None, float | None]) -> DataFrame:
    return create_small_dataframe(spark, rows, CLAIM_SCHEMA)


def make_random_risks(
    count: int, seed: int
) -> tuple[pd.DataFrame, np.random.Generator]:
    """Generate valid, claim-free policies for tests that inject a known effect and detect it."""
    rng = np.random.default_rng(seed)
    risks = pd.DataFrame(
        {
            "policy_id": np.arange(count),
            "claim_nb": 0.0,
            "exposure": rng.uniform(0.5, 1, count),
            "area": rng.choice(list("ABCDEF"), count),
            "veh_power": rng.integers(4, 15, count),
            "veh_age": rng.integers(0, 35, count),
            "driv_age": rng.integers(18, 85, count),
            "bonus_malus": rng.integers(45, 170, count),
            "veh_brand": rng.choice([f"B{number}" for number in range(8)], count),
            "veh_gas": rng.choice(["Regular", "Diesel"], count),
            "density": rng.integers(1, 9000, count).astype(float),
            "region_code": rng.choice(
                [f"R{number:02d}" for number in range(12)], count
            ),
        }
    )
    return risks, rng


def from_pandas(
    spark: SparkSession, pdf: pd.DataFrame, schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), schema
    )


def write_edge_case_book(source: Path, target: Path) -> str:
    """Copy a book, adding edge-case values, duplicate rows and heavy skew on one policy id."""
    rng = random.Random(1)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if (key := table.column_names[0]) in _NON_NULL_COLUMNS:
            rows = list({row[key]: row for row in rows}.values())
        if name in _RECORD_TABLES:
            hot_key_rows = (
                [dict(rows[0], claim_nb=0.0)] * (len(rows) // 2)
                if name == "policies"
                else []
            )
            for column in table.schema:
                if column.name not in _NON_NULL_COLUMNS:
                    for row in rng.sample(rows, len(rows) // 50):
                        row[column.name] = rng.choice(_EDGE_CASE_VALUES[column.type])
            rows += hot_key_rows + rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_book(source: Path, target: Path) -> str:
    """Copy a book, keeping its models, scenarios and tariff but leaving all other tables empty."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table if name in _REFERENCE_TABLES else table[:0],
            target / f"{name}.parquet",
        )
    return str(target)
