"""Builds the sharded proximity graph and searches it for all vectors at once.

Each shard builds a graph over its members, and each node's edges are merged across its shards. A vector is queried
against its own shards first, then routed to every other shard that contains one of its matches, until no unvisited
shard remains. Each pair is counted only once: by the query for the vector that sorts first, in the home shard of the
other. Tasks return counts and just enough links to preserve connectivity, never the full list of pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    when,
)

from tollmark.llm.embeddings import proximity
from tollmark.llm.embeddings.shards import assign_shards, assign_blocks, split_block
from tollmark.llm.support.arrays import (
    list_column_to_matrix,
    sizes_to_offsets,
    flatten_list_column,
    to_list_column,
    expand_ranges,
)
from tollmark.llm.support.joins import lookup_join
from tollmark.llm.support.tasks import Columns, map_groups
from tollmark.operators.joins import union_by_name
from tollmark.workspace import materialize

# Search result record types, stored in the ``says`` column. COUNT: ``node`` has ``value`` additional links.
# LINK: ``node`` is connected to node ``value``. LEAD: route ``node`` to shard ``value``, with entry point ``entry``.
COUNT, LINK, LEAD = range(3)

_SEARCH_RESULT_SCHEMA = "says long, node long, value long, entry long"
_QUERY_BATCH_SIZE = 256
# The range search also traverses nodes whose similarity is up to this much below the threshold.
_RANGE_MARGIN = 0.03


@dataclass(frozen=True)
class GraphSettings:
    """Maximum vectors per shard, shards per vector at each split, maximum node degree per shard, and beam width.

    Each split increases ``overlap`` based on its number of centroids.
    """

    shard_rows: int = 2_048
    overlap: int = 2
    degree: int = 24
    beam: int = 24


def search_graph(
    points: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Search deduplicated vectors for similar pairs and return the ``COUNT`` and ``LINK`` records.

    ``points`` must have the columns required by ``assign_shards``, plus ``copies``.
    """
    members = assign_shards(points, settings.shard_rows, settings.overlap)
    schema = "node long, shard long, is_home boolean, is_medoid boolean, neighbours array<long>"
    shard_graphs = map_groups(
        members, ["shard"], partial(_build_shard_graph, settings), schema
    )
    merged_graph = shard_graphs.groupBy("node").agg(
        array_sort(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
        collect_list("shard").alias("shards"),
        F.max(when(col("is_home"), col("shard"))).alias("home"),
        F.max("is_medoid").alias("is_medoid"),
    )
    nodes = materialize(
        points.select("node", "lot", "vector", "copies").join(merged_graph, "node")
    )
    shard_nodes = nodes.withColumn("shard", explode("shards"))

    queries = shard_nodes.select(
        "node", "lot", "vector", "copies", "shard", col("lot").alias("entry")
    )
    visited = queries.select("node", "shard")
    results = []
    while True:
        query_counts = materialize(queries.groupBy("shard").count())
        inputs = (
            lookup_join(df, query_counts, ["shard"]) for df in (queries, shard_nodes)
        )
        blocks = union_by_name(
            *assign_blocks(*inputs, ceil(col("count") / settings.shard_rows))
        )
        search = partial(_search_block, min_cosine, settings.beam)
        results.append(
            materialize(
                map_groups(blocks, ["shard", "block"], search, _SEARCH_RESULT_SCHEMA)
            )
        )

        routes = (
            results[-1].filter(col("says") == LEAD).withColumnRenamed("value", "shard")
        )
        routes = routes.groupBy("node", "shard").agg(F.min("entry").alias("entry"))
        routes = materialize(routes.join(visited, ["node", "shard"], "left_anti"))
        if routes.isEmpty():
            return union_by_name(*results).filter(col("says") != LEAD).drop("entry")
        queries = routes.join(nodes.select("node", "lot", "vector", "copies"), "node")
        visited = union_by_name(visited, routes.drop("entry"))


def _build_shard_graph(settings: GraphSettings, shard: pa.RecordBatch) -> Columns:
    shard = shard.sort_by("lot")
    vectors = proximity.normalize_rows(list_column_to_matrix(shard["vector"])).astype(
        np.float32
    )
    medoids = proximity.find_medoids(vectors)
    adjacency = proximity.build_graph(vectors, medoids, settings.degree, settings.beam)
    is_edge = adjacency != proximity.NO_NODE
    return {name: shard[name] for name in ("node", "shard", "is_home")} | {
        "is_medoid": np.isin(np.arange(len(shard)), medoids),
        "neighbours": to_list_column(
            shard["node"].to_numpy()[adjacency[is_edge]],
            sizes_to_offsets(is_edge.sum(axis=1)),
        ),
    }


def _search_block(min_cosine: float, beam: int, block: pa.RecordBatch) -> Columns:
    queries, shard_nodes = split_block(block)
    graph = _ShardGraph(shard_nodes)
    results = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        results += graph.receive(
            queries[start : start + _QUERY_BATCH_SIZE], min_cosine, beam
        )
    return dict(
        zip(("says", "node", "value", "entry"), np.hstack(results), strict=True)
    )


class _ShardGraph:
    """The merged graph restricted to one shard's nodes. Entry points are identified by vector hash (``lot``)."""

    def __init__(self, shard_nodes: pa.RecordBatch):
        self.nodes, self.lots, self.copies = (
            shard_nodes[name].to_numpy() for name in ("node", "lot", "copies")
        )
        self.is_home = shard_nodes["home"].to_numpy() == shard_nodes["shard"].to_numpy()
        self.exact = proximity.normalize_rows(
            list_column_to_matrix(shard_nodes["vector"])
        )
        self.rough = self.exact.astype(np.float32)
        self.medoids = np.flatnonzero(
            shard_nodes["is_medoid"].to_numpy(zero_copy_only=False)
        )
        self.shards, self.shard_bounds = flatten_list_column(shard_nodes["shards"])
        targets = pc.index_in(shard_nodes["neighbours"].flatten(), shard_nodes["node"])
        sources = pc.list_parent_indices(shard_nodes["neighbours"]).filter(
            targets.is_valid()
        )
        edges = proximity.pad_lists(
            sources.to_numpy(), targets.drop_null().to_numpy(), len(shard_nodes)
        )
        self.adjacency = np.sort(edges, axis=1)

    def receive(
        self, batch: pa.RecordBatch, min_cosine: float, beam: int
    ) -> list[np.ndarray]:
        """Search from the medoids in single precision, then expand and verify in double precision."""
        nodes, hashes, copies, entry_hashes = (
            batch[name].to_numpy() for name in ("node", "lot", "copies", "entry")
        )
        queries = proximity.normalize_rows(list_column_to_matrix(batch["vector"]))
        medoids = np.tile(self.medoids, (len(queries), 1))
        expanded = proximity.greedy_search(
            self.rough, self.adjacency, queries.astype(np.float32), medoids, beam
        )
        start_nodes = np.column_stack(
            [expanded, np.searchsorted(self.lots, entry_hashes)]
        )
        query_idx, match_idx, cosines = proximity.expand_range(
            self.exact, self.adjacency, queries, start_nodes, min_cosine - _RANGE_MARGIN
        )
        routes = self._leads(nodes, query_idx, match_idx)

        is_tie = self.lots[match_idx] == hashes[query_idx]
        is_after = np.where(
            is_tie,
            self.nodes[match_idx] > nodes[query_idx],
            self.lots[match_idx] > hashes[query_idx],
        )
        should_count = (cosines >= min_cosine) & self.is_home[match_idx] & is_after
        query_idx = query_idx[should_count]
        match_idx = match_idx[should_count]
        node_ids, inverse = np.unique(np.append(nodes, self.nodes), return_inverse=True)
        src = inverse[query_idx]
        dst = inverse[len(nodes) + match_idx]
        counts = np.bincount(
            np.append(src, dst),
            np.append(self.copies[match_idx], copies[query_idx]),
            len(node_ids),
        )
        roots = _find_connected_components(src, dst, len(node_ids))
        return [
            routes,
            _pack_results(COUNT, node_ids, counts.astype(np.int64))[:, counts > 0],
            _pack_results(LINK, node_ids, node_ids[roots])[
                :, node_ids[roots] != node_ids
            ],
        ]

    def _leads(
        self, nodes: np.ndarray, query_idx: np.ndarray, match_idx: np.ndarray
    ) -> np.ndarray:
        """Return ``LEAD`` records giving each query one entry point into every shard that contains its matches."""
        sizes = np.diff(self.shard_bounds)[match_idx]
        shards, inverse = np.unique(self.shards, return_inverse=True)
        entry_points = np.full((len(nodes), len(shards)), proximity.NO_NODE)
        entry_points[
            np.repeat(query_idx, sizes),
            inverse[expand_ranges(self.shard_bounds[match_idx], sizes)],
        ] = np.repeat(match_idx, sizes)
        query_idx, shard_idx = np.nonzero(entry_points != proximity.NO_NODE)
        return _pack_results(
            LEAD,
            nodes[query_idx],
            shards[shard_idx],
            self.lots[entry_points[query_idx, shard_idx]],
        )


def _pack_results(
    record_type: int,
    nodes: np.ndarray,
    values: np.ndarray,
    entry_hashes: np.ndarray | int = 0,
) -> np.ndarray:
    return np.stack(np.broadcast_arrays(record_type, nodes, values, entry_hashes))


def _find_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
