"""Running aggregates over sequences that are too large for one task.

A window sorts each key in a single task. Here the rows are range-partitioned into similarly sized slices, each
slice is scanned independently, and the results are merged with the carryover from preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tollmark.workspace import materialize

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


class RunningAggregate(NamedTuple):
    """An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column. Nulls are ignored."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add one running aggregate column per entry in ``aggregates``, ordered by ``order_by`` within each key.

    With no keys, the whole table is one sequence. Rows that tie on the keys and sort order land in the same
    slice, so end ``order_by`` with a tiebreaker column.
    """
    is_keyed = bool(keys)
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    if not is_keyed:
        partitioned = partitioned.withColumn("_table", lit(0))
        keys = ["_table"]
    # Range boundaries are sampled, so materialize to give every reader and retry the same slices.
    sliced = materialize(partitioned)

    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    # Hash partitioning would put several slices in one task and leave other tasks idle.
    num_partitions = max(
        len(sliced.inputFiles()), df.sparkSession.sparkContext.defaultMinPartitions
    )
    scanned = sliced.repartitionById(num_partitions, "_slice").withColumns(
        {
            name: agg_fn(value).over(slice_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    carryover = _compute_carryover(
        sliced.withColumn("_key", struct(*keys)), aggregates, is_keyed
    )
    merged_cols = [
        _MERGE_FUNCTIONS[agg_fn](col(f"_before_{name}"), col(name)).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    ]
    return (
        scanned.withColumn("_key", struct(*keys))
        .join(broadcast(carryover), ["_slice", "_key"], "left")
        .select(*df.columns, *merged_cols)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number from 1 to N, without gaps."""
    return with_running_aggregates(
        df, [], order_by, {output_col: RunningAggregate(F.sum, lit(1))}
    )


def _compute_carryover(
    sliced: DataFrame, aggregates: Mapping[str, RunningAggregate], is_keyed: bool
) -> DataFrame:
    """Compute the aggregates over all preceding slices for each slice and key.

    Only the last key of a slice can continue into the next, so the result has at most two rows per slice
    regardless of input size. This bound makes the broadcasts safe.
    """
    if is_keyed:
        last_keys = (
            sliced.groupBy("_slice").agg(F.max("_key").alias("_key")).select("_key")
        )
        sliced = sliced.join(broadcast(last_keys), "_key", "left_semi")
    slice_aggregates = sliced.groupBy("_slice", "_key").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = [
        agg_fn(name).over(window).alias(f"_before_{name}")
        for name, (agg_fn, _) in aggregates.items()
    ]
    return slice_aggregates.select("_slice", "_key", *carryover_cols)
