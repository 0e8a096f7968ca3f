import random

from pyspark.sql.functions import col, when

from tests.support.compare import to_sorted_tuples
from tests.support.tables import create_df
from tollmark.operators.graph import connected_components, follow_links


def test_follow_links_classifies_ended_broken_and_cyclic_chains(spark):
    links = [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 99),
        (5, 4),
        (6, 6),
        (7, 8),
        (8, 9),
        (9, 7),
        (10, 9),
    ]
    assert to_sorted_tuples(
        follow_links(create_df(spark, links, "id long, parent long"), "id", "parent")
    ) == [
        (1, 1, 0, "ended"),
        (2, 1, 1, "ended"),
        (3, 1, 2, "ended"),
        (4, None, None, "broken"),
        (5, None, None, "broken"),
        *[(node, None, None, "cycle") for node in range(6, 11)],
    ]


def test_follow_links_distinguishes_broken_chains_from_cycles_when_no_root_exists(
    spark,
):
    result_df = follow_links(
        create_df(spark, [(1, 99), (2, 1), (3, 3)], "id long, parent long"),
        "id",
        "parent",
    )
    assert to_sorted_tuples(result_df.select("id", "walk")) == [
        (1, "broken"),
        (2, "broken"),
        (3, "cycle"),
    ]


def test_follow_links_resolves_root_of_deep_chain(spark):
    chain_df = spark.range(1500).withColumn(
        "parent", when(col("id") > 0, col("id") - 1)
    )
    assert to_sorted_tuples(follow_links(chain_df, "id", "parent")) == [
        (node, 0, node, "ended") for node in range(1500)
    ]


def test_follow_links_matches_sequential_traversal_on_random_graph(spark, scattered):
    rng = random.Random(8)
    parents = {
        node: rng.choice([node - rng.randint(1, 3)] * 60 + [None, -1, node + 4])
        for node in range(2000)
    }

    def traverse(start):
        path = [start]
        while (parent := parents[path[-1]]) is not None:
            if parent in path or parent not in parents:
                return start, None, None, "cycle" if parent in path else "broken"
            path.append(parent)
        return start, path[-1], len(path) - 1, "ended"

    result_df = follow_links(
        create_df(spark, parents.items(), "id long, parent long"), "id", "parent"
    )
    assert to_sorted_tuples(result_df) == [traverse(node) for node in parents]


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:], strict=False)) + [
        (399, leaf) for leaf in range(200, 400)
    ]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(250)]

    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            connected_components(
                create_df(spark, edges * 2, "a long, b long"), "a", "b"
            )
        )
        == expected
    )
