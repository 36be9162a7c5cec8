"""Parse broker-delivered CSV files, each with its own header, into typed rows.

The input has one row per line of text: ``file_id``, ``line_no`` and ``line_text``. Lines are never
grouped by file, so one huge file is parsed with the same parallelism as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from ratewright.functions import csv_text
from ratewright.functions.literals import literal, literal_list
from ratewright.operators.extra_columns import EXTRAS_COLUMN
from ratewright.operators.joins import look_up
from ratewright.sources.workspace import materialize

LINE_KEYS = ("file_id", "line_no")

_IS_DATA_LINE = "line_no <> 1 AND line_text <> ''"


def read_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each header's ``names`` and ``positions``; it is ``usable`` if no column is missing.

    The result is materialized. Otherwise Spark would estimate it to be as large as ``lines`` and
    shuffle all lines by file for the join.
    """
    positions = ", ".join(
        f"int(array_position(names, {literal(n)})) - 1" for n in schema.names
    )
    headers = (
        lines.filter("line_no = 1")
        .withColumn("fields", csv_text.split_record("line_text"))
        .withColumn(
            "names",
            expr(f"transform(fields, field -> {csv_text.unquote_sql('field')})"),
        )
        .selectExpr("file_id", "names", f"array({positions}) AS positions")
        .withColumns(
            {
                "field_count": size("names"),
                "extra_names": array_except("names", lit(schema.names)),
                "usable": expr("coalesce(array_min(positions) >= 0, false)"),
            }
        )
    )
    return materialize(headers, "headers")


def parse_lines(
    lines: DataFrame, schema: StructType, keep_extras: bool = False
) -> DataFrame:
    """Parse each non-empty data line into the columns of ``schema`` plus a rejection ``reason``.

    The reason is null for a valid line. Otherwise it is ``bad_header``, ``broken_quoting``,
    ``field_count`` or ``bad_number:<column>``. Well-formed but implausible values are accepted.
    ``keep_extras`` adds undeclared columns as text, using the first occurrence of a duplicate name.
    """
    parsed = _validate_lines(lines, schema).filter(_IS_DATA_LINE)
    extras = [_build_extras_column().alias(EXTRAS_COLUMN)] if keep_extras else []
    return parsed.select(*lines.columns, "reason", *schema.names, *extras)


def audit_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected data lines."""
    status = """CASE WHEN usable IS NOT TRUE THEN 'bad_header'
                     WHEN data_lines = 0 THEN 'empty'
                     WHEN accepted_lines < data_lines THEN 'has_rejects'
                     ELSE 'ok' END"""
    return (
        _validate_lines(lines, schema)
        .groupBy("file_id", "usable")
        .agg(
            expr(f"count_if({_IS_DATA_LINE}) AS data_lines"),
            expr(f"count_if({_IS_DATA_LINE} AND reason IS NULL) AS accepted_lines"),
        )
        .selectExpr(
            "file_id",
            "data_lines",
            "accepted_lines",
            "data_lines - accepted_lines AS rejected_lines",
            f"{status} AS status",
        )
    )


def _validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Join each line to its header and add ``fields``, typed values and a rejection ``reason``."""
    raw_columns = {
        f"raw_{name}": expr(f"get(fields, positions[{index}])")
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        column.name: csv_text.parse_value(f"raw_{column.name}", column.dataType)
        for column in schema
    }
    format_error = expr("""CASE WHEN usable IS NOT TRUE THEN 'bad_header'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN size(fields) <> field_count THEN 'field_count' END""")
    numeric_checks = [
        when(isnull(name) & csv_text.missing_to_null(f"raw_{name}").isNotNull(), name)
        for name in schema.names
        if not isinstance(schema[name].dataType, StringType)
    ]
    numeric_error = concat(lit("bad_number:"), coalesce(*numeric_checks))
    return (
        look_up(lines, read_headers(lines, schema), key="file_id")
        .withColumn("fields", csv_text.split_record("line_text"))
        .withColumns(raw_columns)
        .withColumns({name: expr(csv_text.unquote_sql(name)) for name in raw_columns})
        .withColumns(typed_columns)
        .withColumn("reason", coalesce(format_error, numeric_error))
    )


def _build_extras_column() -> Column:
    text = csv_text.unquote_sql("get(fields, int(array_position(names, name)) - 1)")
    value = f"IF({text} IN ({literal_list(csv_text.NULL_MARKERS)}), NULL, {text})"
    return expr(
        f"transform(extra_names, name -> named_struct('name', name, 'value', {value}))"
    )
