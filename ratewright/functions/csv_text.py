"""Strict CSV parsing expressions that reject malformed input Spark's CSV reader would accept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, StringType

from ratewright.functions.literals import literal

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers prevent regex stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_PLAIN_NUMBER_PATTERN = r"\A\d++\.?\d*+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Any number with this many digits overflows a signed 64-bit integer.
_OVERFLOW_DIGITS = 20


def split_record(line: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE {literal(_RECORD_PATTERN)}
                 THEN regexp_extract_all(concat({line}, ','), {literal(f"({_FIELD_PATTERN}),")}, 1) END"""
    )


def unquote_sql(field: str) -> str:
    """Build SQL that unquotes and unescapes a field returned by ``split_record``."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def missing_to_null(text: str) -> Column:
    """Return ``text``, or null if it is one of ``NULL_MARKERS``."""
    return expr(
        f"IF(find_in_set({text}, {literal(','.join(NULL_MARKERS))}) > 0, NULL, {text})"
    )


def parse_value(text: str, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; missing values and invalid or overflowing numbers are null."""
    if isinstance(data_type, StringType):
        return missing_to_null(text)
    is_decimal = f"{text} RLIKE {literal(_DECIMAL_PATTERN)}"
    if isinstance(data_type, DoubleType):
        is_finite = f"abs(try_cast({text} AS DOUBLE)) < double('inf')"
        number = f"IF({is_decimal} AND {is_finite}, {text}, NULL)"
    else:
        number = f"""CASE WHEN {text} RLIKE {literal(_PLAIN_NUMBER_PATTERN)} THEN substring_index({text}, '.', 1)
                          WHEN {is_decimal} THEN {_integer_part_sql(text)} END"""
    return expr(f"try_cast({number} AS {data_type.simpleString()})")


def _integer_part_sql(text: str) -> str:
    """Build SQL for the signed integer part of a decimal string such as ``1.275e+01``.

    The decimal point is shifted with string operations because a double would round 64-bit ids.
    """
    mantissa = "trim(LEADING '+-' FROM substring_index(number, 'e', 1))"
    exponent = "double(substring_index(number, 'e', -1))"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    length = f"length({digits}) - length(split_part({mantissa}, '.', 2)) + {exponent}"
    shifted = (
        f"rpad({digits}, int(least(greatest({length}, 0), {_OVERFLOW_DIGITS})), '0')"
    )
    integer_part = (
        f"IF(contains(number, 'e'), {shifted}, substring_index({mantissa}, '.', 1))"
    )
    signed = f"concat(IF(startswith(number, '-'), '-0', '0'), {integer_part})"
    return f"transform(array(lower(trim({text}))), number -> {signed})[0]"
