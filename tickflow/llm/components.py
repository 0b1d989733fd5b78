"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.frames import salted_join, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, for undirected edges `(node, other)`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and even long chains converge in a few iterations.
    """
    oriented = materialize(_orient_edges(edges, F.col("node"), F.col("other")), "links")
    while not _is_star_forest(oriented):
        symmetric = oriented.union(oriented.select("root", "node"))
        larger_neighbours = _with_min_neighbour(
            symmetric.filter(F.col("root") > F.col("node")), symmetric
        )
        oriented = materialize(
            _orient_edges(larger_neighbours, F.col("root"), F.least("node", "lowest")),
            "large-stars",
        )
        members = _with_min_neighbour(oriented, oriented).select(
            F.explode(F.array("node", "root")).alias("node"), "lowest"
        )
        oriented = materialize(
            _orient_edges(members, F.col("node"), F.col("lowest")), "small-stars"
        )
    return oriented


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    return salted_join(
        edges,
        neighbours.groupBy("node").agg(F.min("root").alias("lowest")),
        "node",
        "root",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).count() == 0
