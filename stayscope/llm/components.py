"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and a component of ``n`` nodes converges to a star around
its smallest node in O(log^2 n) steps. A node's neighbours are only aggregated to their minimum,
never collected into a list, so a high-degree node does not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.joins import join_lookup
from stayscope.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the component's smallest node.

    Root nodes are omitted from the result, and edges with a null endpoint are ignored.
    """
    oriented = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours directly to the smallest of them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("tangled").count() == 0
