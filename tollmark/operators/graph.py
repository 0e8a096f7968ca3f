"""Graph traversal in a logarithmic number of iterations, each materialized to truncate the lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tollmark.operators.joins import skew_join, union_by_name
from tollmark.workspace import materialize

ENDED = "ended"
BROKEN = "broken"
CYCLE = "cycle"


def follow_links(links: DataFrame, node: str, successor: str) -> DataFrame:
    """Follow each node's chain of successors to its terminal node. ``links`` must have one row per node.

    ``walk`` is ``ENDED`` if the chain reaches a node with no successor; ``last_node`` is that node and ``steps``
    is the distance to it. It is ``BROKEN`` if a link points to an unknown node and ``CYCLE`` if the chain never
    terminates. In both cases ``last_node`` and ``steps`` are null.

    Uses pointer jumping: each iteration extends an unfinished walk by the walk of the node it has reached,
    doubling its length. While any walk can still finish, the one closest to its end does, so an iteration that
    finishes no walks means only cycles remain.
    """
    has_successor = col(successor).isNotNull()
    is_finished = col("walk").isNotNull()
    walks = reachable = materialize(
        links.select(
            node,
            coalesce(successor, node).alias("last_node"),
            has_successor.cast("long").alias("steps"),
            when(~has_successor, ENDED).alias("walk"),
        )
    )
    finished_walks: list[DataFrame] = []
    should_continue = True
    while should_continue:
        finished_walks.append(walks.filter(is_finished))
        walks, reachable = _pointer_jump(walks.filter(~is_finished), reachable, node)
        unfinished_count, finished_count = walks.agg(
            count_if(~is_finished), count_if(is_finished)
        ).first()
        should_continue = unfinished_count > 0 and finished_count > 0
    has_ended = col("walk") == ENDED
    return union_by_name(walks, *finished_walks).select(
        node,
        when(has_ended, col("last_node")).alias("last_node"),
        when(has_ended, col("steps")).alias("steps"),
        coalesce("walk", lit(CYCLE)).alias("walk"),
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``. The smallest node itself has no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A node's neighbours are only aggregated and joined, never collected into an adjacency list.
    """
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    graph = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.select(col("high").alias("node"), col("low").alias("component"))


def _pointer_jump(
    walks: DataFrame, reachable: DataFrame, node: str
) -> tuple[DataFrame, DataFrame]:
    """Advance the unfinished walks by one jump and return them with the lookup table for the next iteration.

    A walk only ever jumps to a node that another unfinished walk had reached. Previously finished nodes are
    needed again only if they ended a walk in this iteration, so the work shrinks with the unfinished walks.
    """
    state_cols = ["last_node", "steps", "walk"]
    lookup = reachable.select(
        col(node).alias("via"), struct(*state_cols).alias("ahead")
    )
    jumps = materialize(
        skew_join(
            walks.select(node, col("last_node").alias("via"), "steps"),
            lookup,
            ["via"],
            "left",
        )
    )
    advanced = jumps.select(
        node,
        "ahead.last_node",
        (col("steps") + col("ahead.steps")).alias("steps"),
        when(col("ahead").isNull(), BROKEN).otherwise(col("ahead.walk")).alias("walk"),
    )
    finished = (
        jumps.filter(col("ahead.walk").isNotNull())
        .select(col("via").alias(node), "ahead.*")
        .distinct()
    )
    return advanced, union_by_name(advanced, finished)


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if the neighbour is smaller."""
    min_neighbours = (
        graph.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(graph, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("smallest"))
    new_edges = skew_join(graph, min_neighbours, ["high"]).select(
        when(col("low") == col("smallest"), col("high"))
        .otherwise(col("low"))
        .alias("high"),
        col("smallest").alias("low"),
    )
    return new_edges.distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
