"""Equi-joins for potentially skewed keys.

No broadcast hints are used. Spark broadcasts a side when its measured size allows and shuffles otherwise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tollmark.functions.rules import is_true


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, allowing a skewed key in ``left`` to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A
    side just aggregated on the join key keeps its partitioning, which silently disables the split. Adding an
    extra join column gives each side its own shuffle without changing the result.

    Reduce ``right`` to the rows needed per key first, because every split of a key reads all of its matches.
    """
    # Always 0, but written so that the optimizer does not constant-fold it.
    dummy_key = F.hash(*keys).bitwiseAND(0)
    joined = left.withColumn("_route", dummy_key).join(
        right.withColumn("_route", dummy_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows whose key exists in ``right``, preserving duplicates."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows whose key is not in ``right``. Unlike ``NOT IN``, null keys in ``right`` are ignored."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def flag_matching(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each left row's key exists in ``right``."""
    right_keys = right.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(left, right_keys, keys, "left").select(
        *left.columns, is_true(flag_col).alias(flag_col)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
