"""Approximate frequent items per group in a single pass, without shuffling infrequent items."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from tollmark.operators.joins import skew_join
from tollmark.workspace import materialize


def frequent_items(
    df: DataFrame,
    group: str,
    item: str,
    *,
    share: float,
    error: float,
    rows_per_summary: int = 2_000_000,
) -> DataFrame:
    """Return every item with at least ``share`` of its group's rows, and none with less than ``share - error``.

    ``group_rows`` is exact. ``item_rows`` undercounts by at most ``error * group_rows`` and never overcounts.
    Rows with a null group or item are excluded.

    Each task counts one bounded chunk of rows at a time and prunes items whose share of their group in that
    chunk is below ``error``. An item's total undercount therefore stays below ``error`` of the whole group, and
    each chunk shuffles at most ``1 / error`` counters per group.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")

    def summarise_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counts = (
            pa.Table.from_batches(chunk)
            .group_by([group, item], use_threads=False)
            .aggregate([([], "count_all")])
        )
        group_sizes = counts.group_by(group, use_threads=False).aggregate(
            [("count_all", "sum")]
        )
        group_size = group_sizes["count_all_sum"].take(
            pc.index_in(counts[group], group_sizes[group])
        )
        meets_threshold = pc.greater_equal(
            counts["count_all"], pc.multiply(group_size, error)
        )
        # Count pruned items under a null item to keep the group size exact.
        pooled = pa.table(
            {
                group: counts[group],
                item: pc.if_else(meets_threshold, counts[item], None),
            }
        )
        pooled = pooled.append_column("rows", counts["count_all"])
        summary = pooled.group_by([group, item], use_threads=False).aggregate(
            [("rows", "sum")]
        )
        return summary.rename_columns([group, item, "item_rows"]).to_batches()

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_size += batch.num_rows
            if chunk_size >= rows_per_summary:
                yield from summarise_chunk(chunk)
                chunk, chunk_size = [], 0
        if chunk_size:
            yield from summarise_chunk(chunk)

    valid = df.select(group, item).filter(
        col(group).isNotNull() & col(item).isNotNull()
    )
    schema = StructType(
        [*valid.schema.toNullable(), StructField("item_rows", LongType())]
    )
    item_counts = materialize(
        valid.mapInArrow(summarise_partition, schema)
        .groupBy(group, item)
        .agg(F.sum("item_rows").alias("item_rows"))
    )
    group_sizes = item_counts.groupBy(group).agg(F.sum("item_rows").alias("group_rows"))
    return skew_join(item_counts.dropna(), group_sizes, [group]).filter(
        col("item_rows") > col("group_rows") * (share - error)
    )
