import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    find_connected_components,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.embeddings import duplicates, proximity
from tollmark.llm.embeddings.duplicates import LowRecallError, find_similar_vectors
from tollmark.llm.embeddings.search import COUNT, GraphSettings
from tollmark.llm.embeddings.shards import assign_shards
from tollmark.llm.support.arrays import matrix_to_list_column

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(rng, centres, cosine):
    """Generate one random unit vector per centre with exactly the given cosine similarity to that centre."""
    centres = proximity.normalize_rows(centres)
    noise = rng.normal(size=centres.shape)
    noise = proximity.normalize_rows(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * noise


def test_robust_prune_drops_candidate_reachable_via_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity.robust_prune(
        vectors, np.array([0]), np.array([[2, 3, 0, 1, 1, proximity.NO_NODE]]), 3
    )
    assert neighbours.tolist() == [[1, 3, proximity.NO_NODE]]


def test_greedy_search_maintains_recall_with_dense_cluster():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1_300, 64))
    cluster = generate_vectors_at_cosine(rng, np.tile(base[0], (700, 1)), 0.995)
    vectors = proximity.normalize_rows(
        rng.permutation(np.vstack([base, cluster]))
    ).astype(np.float32)
    medoids = proximity.find_medoids(vectors)
    adjacency = proximity.build_graph(vectors, medoids, 24, 24)
    queries = generate_vectors_at_cosine(rng, base[1:300], 0.94).astype(np.float32)
    expanded = proximity.greedy_search(
        vectors, adjacency, queries, np.tile(medoids, (len(queries), 1)), 24
    )
    assert (expanded == (queries @ vectors.T).argmax(axis=1)[:, None]).any(
        axis=1
    ).mean() >= 0.95


def test_edge_recall_against_brute_force_when_cluster_exceeds_shard_size(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 32))
    above_threshold = generate_vectors_at_cosine(rng, base[:80], 0.9301)
    below_threshold = generate_vectors_at_cosine(rng, base[80:120], 0.9299)
    cluster = generate_vectors_at_cosine(rng, np.tile(base[200], (330, 1)), 0.985)
    scaled = [base[201] * 1e200, base[201] * 1e-200, *[base[202]] * 40]
    vectors = np.vstack(
        [
            base,
            above_threshold,
            generate_vectors_at_cosine(rng, above_threshold[:20], 0.95),
            below_threshold,
            cluster,
            scaled,
            base[:9],
        ]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 9
    rows = [
        (index, vector.tolist(), int(labels[index]))
        for index, vector in enumerate(vectors)
    ]
    invalid_vectors = 2 * [
        None,
        [],
        [0.0] * 32,
        [np.nan] * 32,
        [np.inf] + [1.0] * 31,
        [None] + [1.0] * 31,
    ]
    rows += [
        (5_000 + index, vector, 0)
        for index, vector in enumerate([*invalid_vectors, base[0, :31].tolist()])
    ]
    rows += [(6_000, rows[0][1], None), (6_001, rows[0][1], None)]
    results = find_similar_vectors(
        create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
        settings=GraphSettings(shard_rows=256),
    )
    results = sorted(results.collect())

    assert [row[:4] for row in results[len(vectors) :]] == [
        (row[0], 0, row[0], True) for row in rows[len(vectors) :]
    ]
    unit_vectors = proximity.normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = find_connected_components(
        list(range(len(unit_vectors))), np.argwhere(np.triu(adjacency)).tolist()
    )
    results, expected_degrees = results[: len(vectors)], adjacency.sum(axis=1)
    degrees = np.array([row.n_links for row in results])
    assert (degrees <= expected_degrees).all() and degrees.sum() % 2 == 0
    assert (
        min(
            degrees.sum() / expected_degrees.sum(),
            (
                degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
            ).mean(),
            results[0].recall,
        )
        >= 0.95
    )
    assert (degrees[:80] == expected_degrees[:80]).mean() >= 0.9
    assert all(
        components[row.component_id] == components[row.vec_id] for row in results
    )
    assert sum(
        row.component_id == components[row.vec_id] for row in results
    ) >= 0.98 * len(results)
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)


def test_recall_audit_retries_with_wider_beam_then_raises_on_empty_results(
    spark, monkeypatch
):
    beam_widths = []

    def return_no_matches(points, min_cosine, settings):
        beam_widths.append(settings.beam)
        return table(spark, [], "says long, node long, value long")

    monkeypatch.setattr(duplicates, "search_graph", return_no_matches)
    with pytest.raises(LowRecallError):
        find_similar_vectors(
            table(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], EMBEDDINGS_SCHEMA)
        )
    assert beam_widths == [24, 48, 96]


def test_pairs_at_threshold_share_a_shard_with_hundreds_of_centres(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(10_000, 64))
    vectors = np.vstack([base, generate_vectors_at_cosine(rng, base, 0.93)])
    points_df = spark.createDataFrame(
        pa.table(
            {"node": np.arange(len(vectors)), "vector": matrix_to_list_column(vectors)}
        )
    )
    points_df = points_df.selectExpr("*", "xxhash64(vector) AS lot", "0L AS shard")
    assignments_df = assign_shards(points_df, 512, GraphSettings().overlap).selectExpr(
        f"node % {len(base)} AS pair", "shard"
    )
    num_colocated_pairs = (
        assignments_df.groupBy("pair", "shard")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
        .count()
    )
    assert num_colocated_pairs >= 0.99 * len(base)


@pytest.mark.parametrize(
    "crowd", [0, 300], ids=["no link among the first probes", "beside a dense group"]
)
def test_recall_audit_detects_single_missed_pair(spark, monkeypatch, crowd):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 64))
    cluster = generate_vectors_at_cosine(
        rng, np.tile(rng.normal(size=64), (crowd, 1)), 0.995
    )
    vectors = np.vstack(
        [cluster, base, generate_vectors_at_cosine(rng, base[:1], 0.94)]
    )
    embeddings_df = table(
        spark,
        [(index, vector.tolist(), 0) for index, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )

    def return_only_cluster_matches(points, min_cosine, settings):
        return points.filter(f"first_id < {crowd}").selectExpr(
            f"{COUNT}L AS says", "node", f"{crowd - 1}L AS value"
        )

    monkeypatch.setattr(duplicates, "search_graph", return_only_cluster_matches)
    with pytest.raises(LowRecallError):
        find_similar_vectors(embeddings_df, audit_rows=20)


def test_recall_audit_aggregates_across_probe_batches(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 64))
    vectors = np.stack(
        [base, generate_vectors_at_cosine(rng, base, 0.94)], axis=1
    ).reshape(-1, 64)
    embeddings_df = table(
        spark,
        [(100 * index, vector.tolist(), 0) for index, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )

    def return_all_but_three_pairs(points, min_cosine, settings):
        return points.filter("first_id >= 600").selectExpr(
            f"{COUNT}L AS says", "node", "1L AS value"
        )

    monkeypatch.setattr(duplicates, "search_graph", return_all_but_three_pairs)
    monkeypatch.setattr(duplicates, "_PROBES_IN_STEP", 100)
    assert find_similar_vectors(
        embeddings_df, audit_rows=20
    ).first().recall == pytest.approx(147 / 150)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], set()),
        (
            [(4, [1.0], 0), (4, [1.0], 0), (None, [2.0], 0)],
            {(4, 2, 4, True), (None, 2, 4, False)},
        ),
    ],
    ids=["empty", "repeated and missing ids"],
)
def test_handles_empty_input_and_duplicate_or_null_ids(spark, rows, expected):
    results = find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)).collect()
    assert len(results) == len(rows) and {row[:4] for row in results} == expected
