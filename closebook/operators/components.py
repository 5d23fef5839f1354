"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows with the
logarithm of component size rather than with diameter, and no task holds a whole component or adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.tuning import join_group_aggregates
from closebook.session import staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` connected to another node to its `component`, identified by the component's smallest node.

    `input_edges` has two columns of the same orderable type. Edge direction and duplicates are ignored.
    """
    src, dst = input_edges.columns
    edges = _deduplicate_edges(
        input_edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
    )
    edges = staged(edges, "links")
    while not _has_converged(edges):
        edges = staged(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's target with the target's minimum neighbour. Edges always point from larger to smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = join_group_aggregates(edges, min_neighbours, ["neighbour"], "left")
    return joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_group_aggregates(edges, _get_min_neighbours(edges), ["node"])
    new_src = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _deduplicate_edges(
        joined.select(new_src.alias("node"), F.col("least").alias("neighbour"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return true if every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == 0).alias("points_down")
    )
    return degrees.filter(F.col("points_down") & (F.col("edges") > 1)).isEmpty()
