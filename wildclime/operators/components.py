"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and no step collects a node's neighbours or a whole component in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``lowest`` node in its component.

    The lowest node of each component has no output row of its own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    edges = materialize(_drop_self_loops(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("lower", "lowest")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("lower")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return null_safe_join(edges, min_neighbours, ["lower"], "left").select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_src = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = null_safe_join(edges, _min_neighbours(edges), ["node"])
    return _drop_self_loops(
        joined.select(new_src.alias("node"), F.col("lowest").alias("lower"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("leaf"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("leaf") == 1) & (F.col("edges") > 1)).isEmpty()
