"""Exact item co-occurrence counts using block matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_MEMBERS_PER_MATMUL = 1024


def count_cooccurrences(
    memberships: DataFrame,
    member: str,
    item: str,
    *,
    items_per_band: int = 2048,
    rows_per_block: int = 250_000,
) -> DataFrame:
    """Count the ``shared`` members of every pair ``item_a < item_b`` that has at least one.

    ``memberships`` must contain distinct pairs of non-null integer ids. It is read twice, so materialize it first.

    The counts are ``A.T @ A``, where ``A`` is the member-by-item incidence matrix. Members are hashed into shards
    and items into bands, and each task multiplies two bands of one shard. Pairs are never enumerated per member,
    so even a member with every item costs only one matrix row, distributed across all bands.
    """
    row_count, item_count = memberships.agg(
        count("*"), approx_count_distinct(item)
    ).first()
    num_bands = max(1, math.ceil(item_count / items_per_band))
    num_shards = max(1, math.ceil(row_count / num_bands / rows_per_block))

    def count_block_pairs(block: pa.Table) -> pa.Table:
        members = np.unique(block[member].to_numpy(), return_inverse=True)[1]
        sort_idx = np.argsort(members)
        members = members[sort_idx]
        items = block[item].to_numpy()[sort_idx]
        band_ids = block["_band"].to_numpy()[sort_idx]
        low_band = block["_low"][0].as_py()
        high_band = block["_high"][0].as_py()
        items_by_band = {
            band: np.unique(items[band_ids == band]) for band in {low_band, high_band}
        }
        counts = np.zeros(
            (len(items_by_band[low_band]), len(items_by_band[high_band])), np.int64
        )
        for offset in range(0, members[-1] + 1, _MEMBERS_PER_MATMUL):
            chunk_rows = np.arange(
                *np.searchsorted(members, [offset, offset + _MEMBERS_PER_MATMUL])
            )
            incidence = {}
            for band, band_items in items_by_band.items():
                band_rows = chunk_rows[band_ids[chunk_rows] == band]
                incidence[band] = np.zeros(
                    (_MEMBERS_PER_MATMUL, len(band_items)), np.float32
                )
                incidence[band][
                    members[band_rows] - offset,
                    np.searchsorted(band_items, items[band_rows]),
                ] = 1
            counts += (incidence[low_band].T @ incidence[high_band]).astype(np.int64)
        left, right = np.nonzero(
            np.triu(counts, 1) if low_band == high_band else counts
        )
        pairs = items_by_band[low_band][left], items_by_band[high_band][right]
        return pa.table(
            {
                "item_a": np.minimum(*pairs),
                "item_b": np.maximum(*pairs),
                "shared": counts[left, right],
            }
        )

    return (
        memberships.select(
            member,
            col(item).cast("long"),
            pmod(xxhash64(member), lit(num_shards)).alias("_shard"),
            pmod(F.hash(item), lit(num_bands)).alias("_band"),
            explode(sequence(lit(0), lit(num_bands - 1))).alias("_other"),
        )
        .withColumns(
            {"_low": least("_band", "_other"), "_high": greatest("_band", "_other")}
        )
        .drop("_other")
        .groupBy("_shard", "_low", "_high")
        .applyInArrow(count_block_pairs, "item_a long, item_b long, shared long")
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
    )
