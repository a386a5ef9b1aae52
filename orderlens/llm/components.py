"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from orderlens.llm.frames import checkpoint_and_cleanup
from orderlens.operators.frames import project, summarise
from orderlens.operators.joins import salted_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return each non-root `node` with its component's smallest node as `root`.

    The number of iterations is logarithmic in the longest path. Joins are salted to handle high-degree nodes.
    """
    graph = project(
        edges.filter("node <> other"),
        node="greatest(node, other)",
        other="least(node, other)",
    )
    graph = checkpoint_and_cleanup(graph.distinct())
    while not _is_star_forest(graph):
        graph = checkpoint_and_cleanup(
            _large_star(checkpoint_and_cleanup(_small_star(graph)))
        )
    return graph.withColumnRenamed("other", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, summarise(edges, ["node"], lowest="min(other)"), ["node"], "other"
    )
    return project(
        joined, node="IF(other = lowest, node, other)", other="lowest"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = summarise(edges, ["node"], lowest="min(other)").withColumnRenamed(
        "node", "other"
    )
    joined = salted_join(edges, min_neighbours, ["other"], "node", "left")
    return project(joined, "node", other="coalesce(lowest, other)").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, other, FALSE) AS (node, is_larger)"
    )
    return (
        summarise(endpoints, ["node"], unsettled="any(is_larger) AND count(*) > 1")
        .filter("unsettled")
        .count()
        == 0
    )
