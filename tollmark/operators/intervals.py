"""Operators on non-empty, half-open time intervals (spans) defined by the columns ``[start, end)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tollmark.operators.joins import skew_join
from tollmark.operators.running import RunningAggregate, with_running_aggregates

_RANKS_PER_BLOCK = 64


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each key."""
    deltas = (
        _explode_boundaries(spans)
        .groupBy(*keys, "_time")
        .agg(F.sum("_step").alias("_step"))
        .filter("_step != 0")
    )
    depths = with_running_aggregates(
        deltas, keys, ["_time"], {"_depth": RunningAggregate(F.sum, "_step")}
    )
    is_start = col("_depth") == col("_step")
    is_end = col("_depth") == 0
    latest_start = {"start": RunningAggregate(F.max, when(is_start, col("_time")))}
    boundaries = with_running_aggregates(
        depths.filter(is_start | is_end), keys, ["_time"], latest_start
    )
    return boundaries.filter(is_end).select(*keys, "start", col("_time").alias("end"))


def overlapping_spans(spans: DataFrame, keys: Sequence[str], owner: str) -> DataFrame:
    """Return ``owner``, ``other_owner``, ``start`` and ``end`` for each overlap between distinct spans of a key.

    With spans ranked by start, each is paired with the subsequent ranks up to the last span that starts before
    it ends. It is joined only to the blocks containing those ranks, so the cost scales with the number of
    overlaps rather than quadratically with the spans per key.
    """
    span_cols = [*keys, owner, "start", "end"]
    start_count = {"_started": RunningAggregate(F.sum, greatest("_step", lit(0)))}
    ranked = (
        with_running_aggregates(
            _explode_boundaries(spans.select(*span_cols)),
            keys,
            ["_time", "_step", owner, "start", "end"],
            start_count,
        )
        .groupBy(*span_cols)
        .agg(F.min("_started").alias("_rank"), F.max("_started").alias("_reach"))
    )
    rank = col("_rank")
    max_overlap_rank = col("_reach")
    blocks = sequence(
        floor((rank + 1) / _RANKS_PER_BLOCK), floor(max_overlap_rank / _RANKS_PER_BLOCK)
    )
    earlier_spans = ranked.filter(max_overlap_rank > rank).withColumn(
        "_block", explode(blocks)
    )
    later_spans = ranked.select(
        *keys,
        floor(rank / _RANKS_PER_BLOCK).alias("_block"),
        struct(owner, "start", "end", rank).alias("other"),
    )
    return (
        skew_join(earlier_spans, later_spans, [*keys, "_block"])
        .filter(col("other._rank").between(rank + 1, max_overlap_rank))
        .select(
            *keys,
            col(owner).alias("owner"),
            col(f"other.{owner}").alias("other_owner"),
            "other.start",
            least("end", "other.end").alias("end"),
        )
    )


def _explode_boundaries(spans: DataFrame) -> DataFrame:
    """Explode each span into a start event (``_step`` 1) and an end event (``_step`` -1)."""
    events = spans.withColumn("_step", explode(lit([1, -1])))
    return events.withColumn(
        "_time", when(col("_step") == 1, col("start")).otherwise(col("end"))
    )
