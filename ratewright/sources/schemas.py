"""Schemas for all input tables. Keys are not enforced and all columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()

# Timestamps are timezone-naive UTC, so their dates don't depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_POLICY_COLUMNS = {
    "policy_id": BIGINT,
    "claim_nb": DOUBLE,
    "exposure": DOUBLE,
    "area": STRING,
    "veh_power": INT,
    "veh_age": INT,
    "driv_age": INT,
    "bonus_malus": INT,
    "veh_brand": STRING,
    "veh_gas": STRING,
    "density": DOUBLE,
    "region_code": STRING,
}
_CLAIM_COLUMNS = {"policy_id": BIGINT, "claim_amount": DOUBLE}
_LOADING_COLUMNS = {
    "loss_trend": DOUBLE,
    "expense_load": DOUBLE,
    "target_loss_ratio": DOUBLE,
    "profit_load": DOUBLE,
}

LOADING_NAMES = tuple(_LOADING_COLUMNS)

POLICY_SCHEMA = build_schema(**_POLICY_COLUMNS)
CLAIM_SCHEMA = build_schema(**_CLAIM_COLUMNS)
FILE_LINE_SCHEMA = build_schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING)
POLICY_AMENDMENT_SCHEMA = build_schema(
    amendment_id=BIGINT, changed_at=TIMESTAMP, cancelled=BOOLEAN, **_POLICY_COLUMNS
)
LATE_CLAIM_SCHEMA = build_schema(
    notice_id=BIGINT, reported_at=TIMESTAMP, **_CLAIM_COLUMNS
)
QUOTE_REQUEST_SCHEMA = build_schema(
    quote_id=BIGINT,
    quoted_at=TIMESTAMP,
    driv_age_band=STRING,
    veh_age_band=STRING,
    bonus_malus_band=STRING,
    area=STRING,
    veh_gas=STRING,
    veh_power_band=STRING,
    density_band=STRING,
    **_LOADING_COLUMNS,
    current_premium=DOUBLE,
)
SCENARIO_SCHEMA = build_schema(scenario=STRING, description=STRING, **_LOADING_COLUMNS)
STORED_MODEL_SCHEMA = build_schema(
    model_version=STRING, model_name=STRING, term=STRING, coefficient=DOUBLE
)
TARIFF_FACTOR_SCHEMA = build_schema(
    rating_variable=STRING, rating_level=STRING, relativity=DOUBLE
)

TABLE_SCHEMAS = {
    "policies": POLICY_SCHEMA,
    "claims": CLAIM_SCHEMA,
    "policy_file_lines": FILE_LINE_SCHEMA,
    "claim_file_lines": FILE_LINE_SCHEMA,
    "policy_amendments": POLICY_AMENDMENT_SCHEMA,
    "late_claims": LATE_CLAIM_SCHEMA,
    "quote_requests": QUOTE_REQUEST_SCHEMA,
    "scenarios": SCENARIO_SCHEMA,
    "stored_models": STORED_MODEL_SCHEMA,
    "tariff_factors": TARIFF_FACTOR_SCHEMA,
}
