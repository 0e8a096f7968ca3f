"""Partition sizing by row count.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle partition
count. Narrow rows take up many times their compressed size in hash tables and sorts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def spread(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Repartition so that grouping or joining on ``keys`` gives each task up to about ``ROWS_PER_TASK`` rows.

    Triggers an eager count unless ``max_rows`` supplies an upper bound, which avoids computing ``df`` twice.
    If one task per core is enough, partitioning is left to Spark.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_count = df.count() if max_rows is None else max_rows
    required_partitions = -(-row_count // ROWS_PER_TASK)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df
    # Use at least the configured count: the other side of a join inherits this partition count and may be larger.
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)
