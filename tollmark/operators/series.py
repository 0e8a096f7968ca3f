"""Operators on counts per day, month or lag.

Inputs are pre-aggregated to one row per key and position, so the date range bounds each window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, row_number, sequence, when


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    last: Column,
    first: Column | None = None
) -> DataFrame:
    """Add a row for each key's missing positions up to ``last``, filling the measure columns with 0.

    Positions are integers or dates. Each series starts at the key's first position, or at ``first`` if that
    is earlier. Rows after ``last`` are dropped.
    """
    window = Window.partitionBy(*keys).orderBy(position_col)
    start = col(position_col)
    if first is not None:
        start = when(row_number().over(window) == 1, least(start, first)).otherwise(
            start
        )
    measure_cols = [
        name for name in counts.columns if name not in (*keys, position_col)
    ]
    is_original = col("_position") == col(position_col)
    return (
        counts.withColumns(
            {"_from": start, "_to": least(lead(position_col).over(window) - 1, last)}
        )
        .filter(col("_from") <= col("_to"))
        .withColumn("_position", explode(sequence("_from", "_to")))
        .select(
            *keys,
            col("_position").alias(position_col),
            *[
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ],
        )
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles per key from a histogram of n values, at rank ``ceil(n * percent / 100)``.

    ``percentiles`` maps output column names to percents. These columns follow any extra aggregates in ``also``.
    """
    key_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(key_window.orderBy(value_col)),
            "_size": F.sum(weight_col).over(key_window),
        }
    )
    percentile_cols = [
        F.min(
            when(col("_reached") * 100 >= col("_size") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*also, *percentile_cols)
