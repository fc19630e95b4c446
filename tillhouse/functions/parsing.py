"""Parsers for string columns that return null for invalid values instead of raising.

Spark's built-in casts are too permissive for dirty data (`5d` parses as a double, `2025` as a date), so every
cast is guarded by a regex that must match the entire value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_column

# Strings treated as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def is_missing(cell: Column | str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the cell is null or a missing-value marker.

    `isin` is avoided because it generates code per marker, exceeding the JVM's compilation limit over twelve columns.
    """
    sql_literals = ", ".join(
        "'" + marker.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for marker in markers
    )
    is_marker = F.array_contains(
        F.expr(f"cast(array({sql_literals}) AS array<string>)"), as_column(cell)
    )
    return F.coalesce(is_marker, F.lit(True))


def null_if_missing(
    cell: Column | str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~is_missing(cell, markers), as_column(cell))


def parse_price(cell: Column) -> Column:
    """Parse a decimal number, rounding half away from zero to cents without floating-point precision loss."""
    price = F.trim(cell).try_cast("decimal(10,2)")
    # Check the magnitude first because the decimal cast cannot handle extreme exponents.
    magnitude = F.abs(cell.try_cast("double"))
    bounded_price = F.when(magnitude < 0.001, F.lit(0).cast("decimal(10,2)")).when(
        magnitude < 1e9, price
    )
    return F.when(cell.rlike(r"\A\d++\.?\d*+\z"), price).when(
        cell.rlike(_NUMBER_PATTERN), bounded_price
    )


def parse_quantity(cell: Column) -> Column:
    """Parse a decimal number as an integer, truncating toward zero by dropping the fractional digits."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(cell, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    decimal_position = F.length(integer_part) + F.coalesce(
        exponent.try_cast("int"), F.lit(0)
    )
    sign_prefix = F.when(F.trim(cell).startswith("-"), "-0").otherwise("0")
    truncated = F.concat(
        sign_prefix,
        F.rpad(F.concat(integer_part, fractional_part), decimal_position, "0"),
    ).try_cast("int")
    magnitude = F.abs(cell.try_cast("double"))
    bounded_quantity = F.when(magnitude < 0.5, 0).when(magnitude < 1e10, truncated)
    return F.when(cell.rlike(r"\A\d{1,9}\z"), cell.try_cast("int")).when(
        cell.rlike(_NUMBER_PATTERN), bounded_quantity
    )


def parse_compact_date(cell: Column) -> Column:
    """Parse a valid date in the eight-digit yyyyMMdd format."""
    iso_string = F.concat_ws(
        "-", cell.substr(1, 4), cell.substr(5, 2), cell.substr(7, 2)
    )
    return F.when(cell.rlike(r"\A(?!0000)\d{8}\z"), iso_string.try_cast("date"))


def parse_iso_date(cell: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.when(cell.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), cell.try_cast("date"))


def parse_timestamp(cell: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp (space or T separator), falling back to the given Spark formats."""
    iso_timestamp = F.when(
        cell.rlike(rf"\A{_ISO_DATE_PATTERN}[ T]\d\d:\d\d:\d\d\z"),
        cell.try_cast("timestamp_ntz"),
    )
    fallbacks = (
        F.try_to_timestamp(cell, F.lit(fmt)).cast("timestamp_ntz")
        for fmt in other_formats
    )
    return F.coalesce(iso_timestamp, *fallbacks)
