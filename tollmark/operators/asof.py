"""As-of joins that avoid expanding each row into all of its candidate matches."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, lit, xxhash64
from pyspark.sql.types import DateType

from tollmark.functions.dates import day_of, ceil_to_day
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.operators.running import RunningAggregate, with_running_aggregates

AggregateFunction = Callable[[Column | str], Column]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"],
    pick: AggregateFunction,
    value: str,
) -> DataFrame:
    """Add ``value`` to each left row, aggregated over its candidates with ``pick`` (``F.min`` or ``F.max``).

    Candidates are right rows with the same keys and a time at or before the left row's (``backward``) or at or
    after it (``forward``). Dates are treated as midnight. Time filters the candidates but does not rank them.
    To select by id and return additional columns, make ``value`` a struct with the id as its first field. Null
    keys and times never match, and rows without candidates get null.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    candidates = right.select(*keys, col(right_time).alias("_time"), value).dropna(
        subset=[*keys, "_time"]
    )
    join_fn = (
        _asof_join_by_date
        if isinstance(left.schema[left_time].dataType, DateType)
        else _asof_join_by_timestamp
    )
    joined = join_fn(
        left.withColumn("_time", col(left_time)),
        candidates,
        keys,
        direction,
        pick,
        value,
    )
    return joined.select(*left.columns, value)


def _asof_join_by_date(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    direction: str,
    pick: AggregateFunction,
    value: str,
) -> DataFrame:
    """Join on dates, pre-aggregating both sides so each window partition has at most one row per day."""
    effective_date = (
        ceil_to_day("_time") if direction == "backward" else day_of("_time")
    )
    queries = rows.select(*keys, "_time", lit(True).alias("_asked")).dropna()
    running_window = Window.partitionBy(*keys).orderBy(_time_order(direction))
    daily_lookup = (
        union_by_name(candidates.withColumn("_time", effective_date), queries)
        .groupBy(*keys, "_time")
        .agg(pick(value).alias(value), F.max("_asked").alias("_asked"))
        .withColumn(value, pick(value).over(running_window))
        .filter("_asked")
    )
    return skew_join(rows, daily_lookup, [*keys, "_time"], "left")


def _asof_join_by_timestamp(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    direction: str,
    pick: AggregateFunction,
    value: str,
) -> DataFrame:
    """Join by scanning a range-partitioned union of both sides, since a key can have any number of timestamps."""
    candidate_values = candidates.groupBy(*keys, "_time").agg(pick(value).alias(value))
    timeline = union_by_name(
        rows.withColumn("_asked", xxhash64(*rows.columns)), candidate_values
    )
    order_by = [_time_order(direction), asc_nulls_first("_asked")]
    scanned = with_running_aggregates(
        timeline, keys, order_by, {"_picked": RunningAggregate(pick, value)}
    )
    return scanned.filter(col("_asked").isNotNull()).withColumn(value, col("_picked"))


def _time_order(direction: str) -> Column:
    """Return the sort order for ``direction``. Null times sort first so they match no candidates."""
    return (
        asc_nulls_first("_time")
        if direction == "backward"
        else desc_nulls_first("_time")
    )
