"""Joins that enrich documents while shuffling as little text as possible.

Operators pack the caller's columns into a ``row`` struct during a join to avoid column name collisions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tollmark.functions.rules import is_true
from tollmark.operators.joins import skew_join, union_by_name

MAX_BROADCAST_ROWS = 100_000
_MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_SATURATED_KEYS_PER_WORD = 32


def pack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_columns`` at the top level."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unpack_row_struct(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_columns``, replacing any columns with the same name."""
    row = reduce(
        lambda struct, field: struct.withField(*field),
        (extra_columns or {}).items(),
        col("row"),
    )
    return df.select(row.alias("row")).select("row.*")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table, using a broadcast if its row count is small and a shuffle otherwise."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table that matches a minority of the rows, shuffling only rows that may match.

    Rows are pre-filtered with a Bloom filter of the lookup keys, broadcast as at most ``_MAX_FILTER_WORDS`` integers.
    The filter is skipped when there are enough keys to saturate it. Join key types must match on both sides.
    """
    row_count = lookup_df.count()
    if row_count > _SATURATED_KEYS_PER_WORD * _MAX_FILTER_WORDS:
        return skew_join(df, lookup_df, keys, how)
    key_hash = xxhash64(*keys)
    word_idx = pmod(
        shiftright(key_hash, 18),
        min(row_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS),
    )
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )

    probed_df = df.withColumn("_word", word_idx).join(
        broadcast(bloom_df), "_word", "left"
    )
    may_match = is_true(col("_bits").bitwiseAND(mask) == mask)
    joined_df = skew_join(
        probed_df.filter(may_match).select(*df.columns), lookup_df, keys, how
    )
    keeps_unmatched = how in ("left", "left_anti")
    return (
        union_by_name(joined_df, probed_df.filter(~may_match).select(*df.columns))
        if keeps_unmatched
        else joined_df
    )
