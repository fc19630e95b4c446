"""Exact arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_column

MONEY_TYPE = "decimal(38,2)"
ONE_CENT = Decimal("0.01")
MAX_AMOUNT = Decimal("99999999.99")


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls, such as those from an empty sum or an outer join, with 0."""
    return F.coalesce(value, F.lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return coalesce_zero(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return to_money(F.sum(value))


def line_amount() -> Column:
    """Multiply price by quantity. The result type is wide enough to prevent overflow."""
    return F.col("price") * F.col("quantity")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_rounded(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide by a non-negative denominator and round once, half away from zero. Division by 0 returns null.

    Spark's decimal division implicitly rounds to as few as six decimal places, so rounding the result again
    can be off by one in the last digit. Integer division avoids this double rounding.
    """
    dividend = as_column(numerator).cast(MONEY_TYPE)
    divisor = as_column(denominator).cast(MONEY_TYPE)
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    unscaled_quotient = F.call_function(
        "div",
        dividend * (2 * 10**scale) + rounding_offset,
        F.nullif(divisor * 2, F.lit(0)),
    )
    return unscaled_quotient.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))
