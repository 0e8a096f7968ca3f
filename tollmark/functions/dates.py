"""Date and time helpers. Source timestamps are timezone-naive, and no helper depends on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, make_dt_interval, trunc, when

from tollmark.functions.rules import to_column


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(column: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(column).cast("date")


def ceil_to_day(column: Column | str) -> Column:
    """Round a timestamp up to a date. Exactly midnight stays on the same date."""
    day = day_of(column)
    return when(to_column(column) > day, day + 1).otherwise(day)


def month_of(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(column), "month")


def hour_of(column: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates. For example, 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_date_range(column: Column | str, start: date, end: date) -> Column:
    """Return whether a date or timestamp is in ``[start, end)``. Supports predicate pushdown."""
    column = to_column(column)
    return (column >= start) & (column < end)


def mask_future(column: Column | str, run_date: date) -> Column:
    """Replace values on or after ``run_date`` with null, giving the state as of the start of that day."""
    column = to_column(column)
    return when(column < run_date, column)


def in_period(day: date) -> Column:
    """Return whether the ``year`` and ``month`` columns match the month of ``day``; false if either is null."""
    return col("year").eqNullSafe(day.year) & col("month").eqNullSafe(day.month)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    return [
        month_start(start, offset)
        for offset in range((end.year - start.year) * 12 + end.month - start.month + 1)
    ]


def day_before(day: date) -> date:
    """Return the previous day, which is the last complete day for a run on ``day``."""
    return date.fromordinal(day.toordinal() - 1)
