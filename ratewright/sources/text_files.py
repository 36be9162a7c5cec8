"""Readers and writers for CSV (with headers) and JSON that round-trip values losslessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from ratewright.functions.csv_text import missing_to_null
from ratewright.operators.extra_columns import EXTRAS_COLUMN
from ratewright.sources.csv_records import read_records
from ratewright.sources.sizing import is_large

# Alternative input column names used by the public motor liability datasets.
HEADER_ALIASES = {
    "IDpol": "policy_id",
    "ClaimNb": "claim_nb",
    "Exposure": "exposure",
    "Area": "area",
    "VehPower": "veh_power",
    "VehAge": "veh_age",
    "DrivAge": "driv_age",
    "BonusMalus": "bonus_malus",
    "VehBrand": "veh_brand",
    "VehGas": "veh_gas",
    "Density": "density",
    "Region": "region_code",
    "ClaimAmount": "claim_amount",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field always reads as null. An unused nullValue sentinel keeps "" as an empty string.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\0null\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Gzip files are not splittable, so limit the number of records per part file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FIVE",
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write CSV files to a new directory, optionally partitioned by the ``split_by`` column."""
    writer = rows.write.options(**_CSV_OPTIONS)
    (writer.partitionBy(split_by) if split_by else writer).csv(path)


def write_book_csv(rows: DataFrame, path: str) -> None:
    """Write policy- or claim-level rows like ``write_csv``, using ``.csv.gz`` for large inputs.

    Uncompressed, these rows take up to thirty times the space of their source tables.
    """
    rows.write.options(**_CSV_OPTIONS, **(_GZIP_OPTIONS if is_large(rows) else {})).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing if the header does not match ``schema``."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv(path, multiLine=True, recursiveFileLookup=True)


def read_extract(
    spark: SparkSession, path: str, schema: StructType, keep_extras: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching columns by name.

    Columns outside ``schema`` are dropped unless ``keep_extras`` is set. Integers may be written as
    ``12.0`` or ``1.2e+01``. Missing columns, malformed records and invalid numeric values raise an
    error; files of unknown quality should go through the ingestion jobs, which quarantine bad lines.
    """
    header, records_df = read_records(spark, path)
    column_names = [HEADER_ALIASES.get(name, name) for name in header]
    if missing := [name for name in schema.names if name not in column_names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    raw_columns = {
        name: records_df.fields[column_names.index(name)] for name in column_names
    }
    typed_columns = [
        _cast_column(field.name, field.dataType).alias(field.name) for field in schema
    ]
    extras = [
        struct(lit(name).alias("name"), raw_column.alias("value"))
        for name, raw_column in raw_columns.items()
        if keep_extras and name not in schema.names
    ]
    raw_df = records_df.withColumns({name: raw_columns[name] for name in schema.names})
    return raw_df.select(
        *typed_columns, *([array(*extras).alias(EXTRAS_COLUMN)] if extras else [])
    )


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame to a new directory as one JSON object."""
    df.coalesce(1).write.json(path, ignoreNullFields=False)


def read_json_object(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_json_object``, even if it has since been pretty-printed."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def _cast_column(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col(name)
    if isinstance(data_type, DoubleType):
        return missing_to_null(name).cast(data_type)
    text = missing_to_null(name)
    is_integer_format = ~(
        col(name).contains(".") | col(name).contains("e") | col(name).contains("E")
    )
    cast_via_decimal = text.cast("decimal(38, 18)").cast(data_type)
    return when(is_integer_format, text.cast(data_type)).otherwise(cast_via_decimal)
