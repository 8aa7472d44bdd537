"""Exact monetary sums, correctly rounded means and ratios that handle division by zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide, when
from pyspark.sql.types import DecimalType

from marketlens.functions.columns import as_column

MONEY = DecimalType(21, 2)


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def money(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` type used in all reports, treating null as 0."""
    return or_zero(amount).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group exactly, returning 0 if there are none."""
    return money(F.sum(amount))


def item_amount() -> Column:
    """Return an item's contribution to the order value: price plus freight, treating nulls as 0."""
    return or_zero("price") + or_zero("freight_value")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_mean(
    value_sum: Column | str, count: Column | str, result_type: DecimalType
) -> Column:
    """Divide an exact sum by a count, rounding once (half away from zero) to the scale of `result_type`.

    Spark's decimal `avg` is already rounded, and double rounding can be off by one in the last digit.
    Integer division instead truncates the quotient one digit past the target scale, so it never
    crosses a rounding boundary.
    """
    unit = lit(Decimal(1).scaleb(-result_type.scale - 1))
    divisor = nullif(as_column(count), lit(0)).cast("decimal(19,0)") * unit
    return (call_function("div", as_column(value_sum), divisor) * unit).cast(
        result_type
    )
