"""Iterative graph algorithms with no depth limit.

Each iteration roughly doubles the distance covered and materializes its result to shared storage, so
query plans stay short and a lost executor costs at most one iteration. Neighbours are reduced with
aggregations and joins, never collected into lists, so nodes can have any degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.joins import lookup
from lakeshape.storage import materialize_and_count


def _with_lowest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    lowest_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min(edges["low"]).alias("lowest")
    )
    return lookup(edges, lowest_neighbours, node_col, hot=True)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the lowest node it is connected to.

    The lowest node of each component is omitted from the output. Uses the alternating large-star and
    small-star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = (
        input_edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges, changed_count = materialize_and_count(edges.distinct())
    while changed_count:
        # Large-star: replace each edge's lower endpoint with that endpoint's lowest neighbour.
        large_star_edges = _with_lowest_neighbour(edges, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        # Small-star: keep each node's edge to its lowest neighbour and reconnect its other lower neighbours to that one.
        small_star_edges = _with_lowest_neighbour(large_star_edges, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        deduplicated_edges = small_star_edges.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, changed_count = materialize_and_count(deduplicated_edges, F.col("moved"))
        edges = edges.drop("moved")
    return edges.selectExpr("high AS node", "low AS component")


def reachable(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of a two-column directed edge list.

    Returns each connected ``origin`` and ``target`` with the minimum number of ``hops``. Once all shortest paths
    of up to n hops are known, any longer one of up to 2n hops is a path of exactly n hops followed by a known path.
    """
    direct_paths = (
        edges.toDF("origin", "target").dropna().distinct().withColumn("hops", F.lit(1))
    )
    known_paths, frontier_size = materialize_and_count(direct_paths)
    new_paths, depth = known_paths, 1
    while frontier_size:
        frontier = new_paths.filter(F.col("hops") == depth).selectExpr(
            "origin", "target AS via"
        )
        extended_paths = (
            lookup(
                frontier, known_paths.withColumnRenamed("origin", "via"), "via", "inner"
            )
            .groupBy("origin", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(known_paths, ["origin", "target"], "left_anti")
        )
        depth *= 2
        new_paths, frontier_size = materialize_and_count(
            extended_paths, F.col("hops") == depth
        )
        known_paths = known_paths.unionByName(new_paths)
    return known_paths
