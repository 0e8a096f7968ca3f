"""A flat proximity graph over the unit vectors of one shard, based on Subramanya et al., "DiskANN" (2019).

Nodes are row indices. The adjacency matrix has one row of neighbours per node, padded with ``NO_NODE``.
Search and pruning are vectorized over batches of nodes.
"""

import numpy as np

from tollmark.llm.support.arrays import sizes_to_offsets, expand_ranges

NO_NODE = -1

_NUM_ENTRY_POINTS = 8
_PRUNING_CANDIDATES = 64
_MAX_BATCH_SIZE = 128
# An edge is pruned if a selected neighbour is this many times closer to its target. Edges that pass the strictest
# factor are selected first, so a dense cluster cannot use up all of a node's edges.
_OCCLUSION_FACTORS = (1.0, 1.2)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Cluster the nodes around seeds chosen by farthest-point sampling and return each cluster's medoid."""
    similarity = vectors[:1] @ vectors.T
    for _ in range(_NUM_ENTRY_POINTS - 1):
        similarity = np.vstack(
            [similarity, vectors @ vectors[similarity.max(axis=0).argmin()]]
        )
    cluster_ids = similarity.argmax(axis=0)
    clusters = [
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    ]
    return np.array(
        [
            nodes[(vectors[nodes] @ vectors[nodes].sum(axis=0)).argmax()]
            for nodes in clusters
        ]
    )


def build_graph(
    vectors: np.ndarray, medoids: np.ndarray, degree: int, beam: int
) -> np.ndarray:
    """Build the adjacency matrix in batches of increasing size: find candidates, prune them and add reverse edges."""
    adjacency = np.full((len(vectors), degree), NO_NODE)
    insert_order = np.append(medoids, np.setdiff1d(np.arange(len(vectors)), medoids))
    num_inserted = 0
    while num_inserted < len(insert_order):
        batch = insert_order[
            num_inserted : num_inserted
            + min(num_inserted // 2 + len(medoids), _MAX_BATCH_SIZE)
        ]
        expanded = greedy_search(
            vectors, adjacency, vectors[batch], np.tile(medoids, (len(batch), 1)), beam
        )
        adjacency[batch] = robust_prune(vectors, batch, expanded, degree)
        _add_reverse_edges(vectors, adjacency, batch)
        num_inserted += len(batch)
    return adjacency


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first beam search of width ``beam`` and return the nodes expanded for each query."""
    rows = np.arange(len(queries))
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, NO_NODE] = True
    # An expanded node keeps its similarity in the beam, but its index is replaced with NO_NODE.
    nodes = np.full((len(queries), beam), NO_NODE)
    similarity = np.full((len(queries), beam), -np.inf, np.float32)
    candidates, expanded = entry_points, []
    while len(rows):
        is_new = ~is_seen[rows[:, None], candidates]
        is_seen[rows[:, None], candidates] = True
        candidate_similarity = np.matmul(
            vectors.take(candidates, axis=0), queries[rows, :, None]
        )[..., 0]
        nodes = np.hstack([nodes, np.where(is_new, candidates, NO_NODE)])
        similarity = np.hstack(
            [similarity, np.where(is_new, candidate_similarity, -np.inf)]
        )
        top_idx = (
            np.argsort(-similarity, axis=1)[:, :beam]
            + nodes.shape[1] * np.arange(len(rows))[:, None]
        )
        nodes = nodes.take(top_idx)
        similarity = similarity.take(top_idx)

        has_unexpanded = (nodes != NO_NODE).any(axis=1)
        rows = rows[has_unexpanded]
        nodes = nodes[has_unexpanded]
        similarity = similarity[has_unexpanded]
        nearest = np.arange(len(rows)), (nodes != NO_NODE).argmax(axis=1)
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][rows], nodes[nearest] = nodes[nearest], NO_NODE
        candidates = adjacency[expanded[-1][rows]]
    return np.column_stack(expanded)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, skipping candidates occluded by a selected one."""
    candidates = np.sort(candidates, axis=1)
    is_usable = (np.diff(candidates, axis=1, prepend=NO_NODE) != 0) & (
        candidates != nodes[:, None]
    )
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    dist = np.where(
        is_usable,
        1
        - np.matmul(vectors.take(candidates, axis=0), vectors[nodes, :, None])[..., 0],
        np.inf,
    )
    nearest = np.argsort(dist, axis=1)[:, :_PRUNING_CANDIDATES]
    candidates, dist, is_usable = (
        np.take_along_axis(values, nearest, 1)
        for values in (candidates, dist, is_usable)
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    neighbours = np.full((len(nodes), degree), NO_NODE)
    counts = np.zeros(len(nodes), int)
    dist_to_selected = np.full(dist.shape, np.inf, np.float32)
    for factor in _OCCLUSION_FACTORS:
        while True:
            is_eligible = is_usable & (factor**2 * dist_to_selected > dist)
            rows = np.flatnonzero(is_eligible.any(axis=1) & (counts < degree))
            if not len(rows):
                break
            selected = is_eligible[rows].argmax(axis=1)
            neighbours[rows, counts[rows]], is_usable[rows, selected] = (
                candidates[rows, selected],
                False,
            )
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, selected]
            )
            counts[rows] += 1
    return neighbours


def expand_range(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a breadth-first range search per query, expanding only nodes with a cosine of at least ``min_cosine``.

    Edges are treated as undirected, and the number of matches is not limited.
    Returns the query index, node and cosine similarity of each match.
    """
    sources, slots = np.nonzero(adjacency != NO_NODE)
    edges = np.append(sources, adjacency[sources, slots]), np.append(
        adjacency[sources, slots], sources
    )
    degrees = np.bincount(edges[0], minlength=len(vectors))
    neighbours = edges[1][np.argsort(edges[0])]
    offsets = sizes_to_offsets(degrees)
    matches = []
    for query, frontier in zip(queries, start_nodes, strict=True):
        is_seen = np.zeros(len(vectors), bool)
        nodes = []
        cosines = []
        frontier = frontier[frontier != NO_NODE]
        while not nodes or len(frontier):
            was_seen = is_seen.copy()
            is_seen[frontier] = True
            new_nodes = np.flatnonzero(is_seen != was_seen)
            similarity = vectors[new_nodes] @ query
            nodes.append(new_nodes[similarity >= min_cosine])
            cosines.append(similarity[similarity >= min_cosine])
            frontier = neighbours[expand_ranges(offsets[nodes[-1]], degrees[nodes[-1]])]
        matches.append((np.concatenate(nodes), np.concatenate(cosines)))
    nodes, cosines = zip(*matches, strict=True)
    return (
        np.repeat(np.arange(len(queries)), list(map(len, nodes))),
        np.concatenate(nodes),
        np.concatenate(cosines),
    )


def pad_lists(row_idx: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Group ``values`` into a matrix of ``num_rows`` rows, padded with ``NO_NODE``. ``row_idx`` must be ascending."""
    sizes = np.bincount(row_idx, minlength=num_rows)
    matrix = np.full((num_rows, sizes.max(initial=1)), NO_NODE)
    matrix[row_idx, expand_ranges(0, sizes)] = values
    return matrix


def _add_reverse_edges(
    vectors: np.ndarray, adjacency: np.ndarray, batch: np.ndarray
) -> None:
    """Add edges from the batch's new neighbours back to it, and prune nodes that exceed the maximum degree."""
    degree = adjacency.shape[1]
    sources, slots = np.nonzero(adjacency[batch] != NO_NODE)
    targets, target_idx = np.unique(
        adjacency[batch[sources], slots], return_inverse=True
    )
    order = np.argsort(target_idx, kind="stable")
    edges = np.hstack(
        [
            adjacency[targets],
            pad_lists(target_idx[order], batch[sources[order]], len(targets)),
        ]
    )
    edges = -np.sort(-edges, axis=1)
    adjacency[targets] = edges[:, :degree]
    exceeds_degree = edges[:, degree] != NO_NODE
    # Leave free slots so that the next few edges do not each trigger another prune.
    free_slots = degree // 4
    pruned = robust_prune(
        vectors, targets[exceeds_degree], edges[exceeds_degree], degree - free_slots
    )
    adjacency[targets[exceeds_degree]] = np.pad(
        pruned, ((0, 0), (0, free_slots)), constant_values=NO_NODE
    )
