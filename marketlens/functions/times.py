"""Calendar key and elapsed time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, month, to_date, trunc

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def month_key(timestamp: Column | str) -> Column:
    """Format a date or timestamp as a month key, such as '2023-11'."""
    return date_format(month_start(timestamp), "yyyy-MM")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index in which consecutive months differ by one, including across years."""
    return F.year(timestamp) * 12 + month(timestamp)


def whole_days(start: str, end: str) -> Column:
    """Count the 24-hour periods between two columns, truncating toward zero: 47 hours gives 1, -36 gives -1."""
    return expr(f"extract(DAY FROM {end} - {start})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the elapsed time between two columns in fractional seconds."""
    return expr(f"double(CAST({end} - {start} AS DECIMAL(18, 6)))")


def elapsed_days(start: str, end: str) -> Column:
    """Return the elapsed time between two columns in fractional 24-hour days."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY


def explode_periods() -> Column:
    """Explode `order_month` into one row per slicer `period` that includes it: 'all', its year and the month.

    A null month maps to 'all' only.
    """
    year = "substr(order_month, 1, length(order_month) - 3)"
    return expr(
        f"explode(if(order_month IS NULL, array('all'), array('all', {year}, order_month))) AS period"
    )
