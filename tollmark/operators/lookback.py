"""Lookback aggregates ordered by one column and bounded by another."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    col,
    count,
    desc,
    explode_outer,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tollmark.operators.joins import skew_join, union_by_name
from tollmark.operators.running import RunningAggregate, with_running_aggregates


def aggregate_lookback_priors(
    df: DataFrame, key: str, number_col: str, date_col: str, months: int
) -> DataFrame:
    """Return the maximum ``prior_number`` and the ``prior_count`` of numbers per distinct (key, number, date).

    A row's priors have the same key, a lower number and a date no earlier than ``months`` before its own; they
    may be dated after it. Null keys and dates never match, and numbers must not be null.

    A window frame cannot express two independent bounds, and a self-join is quadratic on skewed keys. Instead,
    each key's dates are ranked and arranged as a binary indexed tree (Fenwick, 1994). A prior is inserted into
    the nodes covering its date, and a row queries the nodes that together cover its lookback period. Within a
    node, a running aggregate enforces the bound on the number. Each row is replicated at most
    log2(dates per key) + 1 times in either role.
    """
    deduped = df.select(key, number_col, date_col).distinct()
    queries = deduped.select(
        "*", add_months(date_col, -months).alias("_day"), lit(False).alias("_is_prior")
    )
    priors = (
        deduped.dropna()
        .groupBy(key, number_col)
        .agg(F.max(date_col).alias("_day"), lit(True).alias("_is_prior"))
    )
    events = union_by_name(queries, priors)

    key_window = Window.partitionBy(key)
    date_ranks = (
        events.select(key, "_day")
        .dropna()
        .distinct()
        .withColumn("_rank", row_number().over(key_window.orderBy(desc("_day"))))
        .withColumn("_ranks", count("*").over(key_window))
    )
    node_events = skew_join(events, date_ranks, [key, "_day"], "left").select(
        key,
        number_col,
        date_col,
        "_is_prior",
        explode_outer(_tree_nodes()).alias("_node"),
    )

    aggregates = {
        "prior_number": RunningAggregate(
            F.max, when(col("_is_prior"), col(number_col))
        ),
        "prior_count": RunningAggregate(F.sum, col("_is_prior").cast("int")),
    }
    return (
        with_running_aggregates(
            node_events, [key, "_node"], [number_col, "_is_prior"], aggregates
        )
        .filter(~col("_is_prior"))
        .groupBy(key, number_col, date_col)
        .agg(
            F.max("prior_number").alias("prior_number"),
            F.sum("prior_count").alias("prior_count"),
        )
    )


def _tree_nodes() -> Column:
    """Return Fenwick nodes: the rank rounded up (priors) or down (queries) to a multiple of each power of two."""
    rank, num_ranks = col("_rank"), col("_ranks")

    def get_node_index(level: Column) -> Column:
        width = F.pow(2, level).cast("int")
        return when(col("_is_prior"), rank + pmod(-rank, width)).otherwise(
            rank - rank % width
        )

    nodes = transform(sequence(lit(0), length(F.bin(num_ranks)) - 1), get_node_index)
    return array_distinct(F.filter(nodes, lambda index: index.between(1, num_ranks)))
