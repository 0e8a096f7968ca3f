"""Exact arithmetic on monetary amounts. Amounts stay decimal; only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

from tollmark.functions.rules import to_column

TOTAL_TYPE = DecimalType(38, 2)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amounts_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount."""
    return (to_column(cents) * Decimal("0.01")).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would keep only six places."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
