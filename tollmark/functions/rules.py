"""Conditional expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_match(*rules: tuple[Column, object], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``. Null never matches."""
    case_expr = when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr.otherwise(default)


def clamp_floor(column: Column | str, floor: object) -> Column:
    """Clamp values to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    column = to_column(column)
    return when(column < floor, floor).otherwise(column)
