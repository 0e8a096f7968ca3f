"""Compare members of arbitrarily large groups in bounded-size tiles, each emitting at most one link per member."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tollmark.llm.near_duplicates.minhash import MinHash
from tollmark.llm.support.arrays import list_column_to_matrix, sizes_to_offsets
from tollmark.llm.support.tasks import Columns, map_groups
from tollmark.operators.joins import skew_join


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members so that every pair with the same ``group`` and a different ``kind`` shares a tile.

    Groups are hash-partitioned into blocks with a total ``weight`` of about ``block_weight``; a tile is a pair of
    blocks. The kind with the largest weight gets dedicated blocks that are never paired with each other, so a group
    dominated by one kind takes linear time.
    """
    kind_weights = members.groupBy("group", "kind").agg(F.sum("weight").alias("weight"))
    group_weights = kind_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "kind")).alias("heaviest"),
    )
    isolated_weight = when(
        col("total") > 2 * block_weight, col("heaviest.weight")
    ).otherwise(0)
    layouts = group_weights.filter("total > heaviest.weight").select(
        "group",
        when(isolated_weight > 0, col("heaviest.kind")).alias("kind_apart"),
        ceil(isolated_weight / block_weight).alias("pure_blocks"),
        greatest(floor((col("total") - isolated_weight) / block_weight), lit(1)).alias(
            "mixed_blocks"
        ),
    )
    mixed_blocks = col("mixed_blocks")
    pure_blocks = col("pure_blocks")
    doc_hash = xxhash64("doc_id")
    is_isolated = col("kind") == col("kind_apart")
    replicated_df = skew_join(members, layouts, ["group"]).select(
        *members.columns,
        when(is_isolated, mixed_blocks + pmod(doc_hash, pure_blocks))
        .otherwise(pmod(doc_hash, mixed_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_isolated, mixed_blocks).otherwise(mixed_blocks + pure_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tile_columns = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("kind", "weight", "partner")


def link_in_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return links (``doc_id``, ``root``) connecting all similar members of each tile whose ``label`` differs.

    Members with the same label are already connected. If a ``text`` column is present, links are verified against
    the full shingle sets; otherwise they rely only on the similarity estimated from ``signature``.
    """
    return map_groups(
        tiles,
        ["group", "left", "right"],
        partial(_link_tile_members, minhash),
        "doc_id long, root long",
    )


def _link_tile_members(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    doc_ids, labels, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "label", "block")
    )
    group, left, right = (tile[name][0].as_py() for name in ("group", "left", "right"))
    signatures = list_column_to_matrix(tile["signature"])
    shingle_sets = (
        minhash.shingle_sets(tile["text"].to_pylist())
        if "text" in tile.schema.names
        else None
    )
    initial_roots = labels if shingle_sets else doc_ids
    roots = initial_roots.copy()
    is_candidate = blocks == right
    for row in np.flatnonzero(blocks == left):
        is_candidate[row] = False
        candidates = np.flatnonzero(
            is_candidate & (labels != labels[row]) & (roots != roots[row])
        )
        if len(candidates):
            candidates = candidates[
                minhash.estimate(signatures[row], signatures[candidates])
                >= minhash.min_estimate
            ]
        if len(candidates) and shingle_sets:
            candidates = candidates[
                _is_similar(
                    shingle_sets[row],
                    [shingle_sets[candidate] for candidate in candidates],
                    minhash.min_percent,
                )
            ]
        if len(candidates):
            merged_roots = np.append(roots[candidates], roots[row])
            # Prefer the group ID when it is among the merged roots, so all tiles in the group agree on the root.
            roots[np.isin(roots, merged_roots)] = (
                group if group in merged_roots else merged_roots.min()
            )
    return {
        "doc_id": doc_ids[roots != initial_roots],
        "root": roots[roots != initial_roots],
    }


def _is_similar(
    query_set: np.ndarray, candidate_sets: list[np.ndarray], min_percent: int
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidate_sets)
    sizes = np.array([len(shingles) for shingles in candidate_sets])
    is_shared = (
        query_set.take(np.searchsorted(query_set, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1])
    return 100 * intersection_sizes >= min_percent * (
        len(query_set) + sizes - intersection_sizes
    )
