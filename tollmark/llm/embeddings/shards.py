"""Partitions any number of vectors into overlapping clusters of bounded size."""

from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from tollmark.llm.embeddings.proximity import normalize_rows
from tollmark.llm.support.arrays import (
    GOLDEN_RATIO,
    list_column_to_matrix,
    matrix_to_list_column,
    hash_uint64,
)
from tollmark.llm.support.joins import lookup_join
from tollmark.llm.support.tasks import Columns, map_groups
from tollmark.operators.joins import union_by_name
from tollmark.workspace import materialize

_CENTROID_SCHEMA = (
    "shard long, count long, overlap long, lot long, vector array<double>"
)
_MAX_CENTROIDS = 512
_SAMPLE_ROWS = 16_384
_BLOCK_ROWS = 4_096
_ITERATIONS = 6
_MAX_SHARD_FRACTION = 0.8
# With more centroids, nearby vectors are more likely to be separated by a cluster boundary. Overlap increases by one
# for each of these thresholds that the centroid count exceeds.
_OVERLAP_STEPS = (4, 16, 128)


def assign_shards(points: DataFrame, shard_rows: int, overlap: int) -> DataFrame:
    """Assign vectors to overlapping shards of at most ``shard_rows`` rows.

    ``points`` must have ``node``, ``lot`` (a hash of the vector), ``vector`` and ``shard`` (the group within which
    vectors are compared). The result has the same columns plus ``is_home``, which is true in one shard per node.

    Oversized shards are split repeatedly using k-means, fitted on a sample of about ``_SAMPLE_ROWS`` vectors per
    shard. Each vector is assigned to its ``overlap`` nearest centroids, or more as the centroid count grows.
    """
    members = points.select(
        "node", "lot", "vector", "shard", lit(True).alias("is_home")
    )
    schema = "node long, lot long, vector array<double>, shard long, is_home boolean"
    finished = []
    while not (
        oversized := materialize(
            members.groupBy("shard").count().filter(col("count") > shard_rows)
        )
    ).isEmpty():
        finished.append(lookup_join(members, oversized, ["shard"], "left_anti"))
        members = lookup_join(members, oversized, ["shard"])
        sample = members.filter(
            pmod(xxhash64("lot", "shard"), col("count")) < _SAMPLE_ROWS
        )
        fit = partial(_fit_centroids, shard_rows, overlap)
        centroids = map_groups(sample, ["shard"], fit, _CENTROID_SCHEMA)
        blocks = union_by_name(
            *assign_blocks(members, centroids, ceil(col("count") / _BLOCK_ROWS))
        )
        members = materialize(
            map_groups(blocks, ["shard", "block"], _assign_to_centroids, schema)
        )
    return union_by_name(members, *finished)


def assign_blocks(
    df: DataFrame, shared_df: DataFrame, num_blocks: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``df`` to one ``block`` by its hash (``lot``), and replicate ``shared_df`` to every block."""
    return (
        df.withColumns({"block": pmod("lot", num_blocks), "is_shared": lit(False)}),
        shared_df.select(
            "*",
            explode(sequence(lit(0), num_blocks - 1)).alias("block"),
            lit(True).alias("is_shared"),
        ),
    )


def split_block(block: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a block into its hash-partitioned and replicated rows, each sorted by ``lot`` for a deterministic order."""
    block = block.sort_by([("is_shared", "ascending"), ("lot", "ascending")])
    return (
        block[: block["is_shared"].false_count],
        block[block["is_shared"].false_count :],
    )


def _choose_centroid_count(num_rows: int, shard_rows: int, overlap: int) -> int:
    """Return a centroid count that targets half-full shards, so that few need to be split again."""
    return min(-(-2 * overlap * num_rows // shard_rows), _MAX_CENTROIDS)


def _fit_centroids(shard_rows: int, overlap: int, sample: pa.RecordBatch) -> Columns:
    sample = sample.sort_by("lot")
    shard = sample["shard"][0].as_py()
    count = sample["count"][0].as_py()
    vectors = normalize_rows(list_column_to_matrix(sample["vector"]))
    overlap += bisect_left(
        _OVERLAP_STEPS, _choose_centroid_count(count, shard_rows, overlap)
    )
    centroids = vectors[: _choose_centroid_count(count, shard_rows, overlap)].copy()
    for _ in range(_ITERATIONS):
        nearest = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in np.array_split(vectors, 8)
            ]
        )
        # Keep a small weight on the previous centroid so that an empty cluster retains its position.
        centroids *= 1e-6
        np.add.at(centroids, nearest, vectors)
        centroids = normalize_rows(centroids)
    metadata = {
        name: [value] * len(centroids)
        for name, value in (("shard", shard), ("count", count), ("overlap", overlap))
    }
    return metadata | {
        "lot": np.arange(len(centroids)),
        "vector": matrix_to_list_column(centroids),
    }


def _assign_to_centroids(block: pa.RecordBatch) -> Columns:
    members, centroids = split_block(block)
    if not len(members):
        return {name: [] for name in ("node", "lot", "vector", "shard", "is_home")}
    parent_shards, centroid_ids = (
        centroids[name].to_numpy().view(np.uint64) for name in ("shard", "lot")
    )
    child_shards = hash_uint64(parent_shards * GOLDEN_RATIO + centroid_ids)
    jitter = (
        hash_uint64(members["lot"].to_numpy().view(np.uint64)[:, None] ^ child_shards)
        / 2.0**64
    )
    # Deterministic jitter spreads vectors with the same direction across tied centroids.
    similarity = (
        normalize_rows(list_column_to_matrix(members["vector"]))
        @ list_column_to_matrix(centroids["vector"]).T
        + 1e-9 * jitter
    )
    nearest = np.argsort(-similarity, axis=1)[:, : centroids["overlap"][0].as_py()]
    rows, rank = np.indices(nearest.shape).reshape(2, -1)
    nearest = nearest.ravel()
    # To guarantee termination, split a cluster in half by hash if it receives nearly all of the vectors.
    is_reassigned = (
        np.bincount(nearest)[nearest] > _MAX_SHARD_FRACTION * len(members)
    ) & (jitter[rows, nearest] < 0.5)
    columns = {name: members[name].take(rows) for name in ("node", "lot", "vector")}
    return columns | {
        "shard": (child_shards[nearest] ^ is_reassigned).view(np.int64),
        "is_home": rank == 0,
    }
