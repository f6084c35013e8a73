"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for an edge list, identifying each component by its minimum id.

    Isolated nodes and the minimum node of each component are omitted.
    """
    src, dst = id_pairs.columns
    edges = id_pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("lower")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("lower", "component")


def _with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    return lookup(edges, min_neighbors, {"node": F.col(join_key)})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(edges, "lower")
        .select("node", F.coalesce("lowest", "lower").alias("lower"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    new_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return (
        _with_min_neighbor(edges, "node")
        .select(new_node.alias("node"), F.col("lowest").alias("lower"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "lower")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
