"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and roughly halves path lengths in each iteration. Neighbours are
aggregated to their minimum rather than collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots and nodes with no edge to another node are omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "_lowest")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("_lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_lowest"))
    other_edges = lookup_join(edges, min_neighbours, ["node"], "inner").where(
        "root != _lowest"
    )
    return (
        min_neighbours.union(other_edges.select("root", "_lowest"))
        .distinct()
        .toDF("node", "root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    has_smaller = F.bool_or(F.col("root") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("_open"))
    )
    return nodes.where("_open").isEmpty()
