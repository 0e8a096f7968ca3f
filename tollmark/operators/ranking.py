"""Ranking and deduplication by key.

The reports sort nulls as the largest value, the opposite of Spark's default, so null ordering is always explicit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, spark_partition_id, when

from tollmark.operators.joins import skew_join


def asc_nulls_last(*columns: Column | str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key with their row number in ``rank_col``. Null keys form their own group.

    Spark pushes this limit below the shuffle, so each task emits at most ``n`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. Null times rank first, and ties are resolved by ``tiebreakers`` ascending."""
    return first_per_key(
        df, keys, [desc_nulls_first(time_col), *asc_nulls_last(*tiebreakers)]
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest row per key. Null times rank last, and ties are resolved by ``tiebreakers`` ascending."""
    return first_per_key(df, keys, asc_nulls_last(time_col, *tiebreakers))


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Keep all rows and flag exactly one per key as the first, even among exact duplicates.

    Rows are ranked within their input partition, then only each partition's first row is ranked globally. The
    remaining rows stay salted by partition id, so no single task receives all rows of a key.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_salt", spark_partition_id())
        .withColumn("_salt", when(~is_first, col("_salt")))
        .withColumn(flag_col, col("_salt").isNull() & is_first)
        .drop("_salt")
    )


def keep_top_value(
    df: DataFrame, keys: Sequence[str], value: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Keep all rows with the same ``value`` as the first row of their key. Keys and value must not be null."""
    with_value = df.withColumn("_value", value)
    top_values = first_per_key(with_value, keys, order_by).select(*keys, "_value")
    return skew_join(with_value, top_values, [*keys, "_value"]).select(*df.columns)
