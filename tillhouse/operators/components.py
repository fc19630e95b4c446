"""Connected components of a graph, using only joins and min aggregates that combine map-side.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It never increases the edge count or collects a node's adjacency list, and
path lengths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import Folder, materialize


def connected_components(edges: DataFrame, scratch: str | None = None) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by its smallest node.

    The smallest node of each component is omitted. The result is materialized under `scratch`, if given.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high != low")
    with Folder.temporary(edges.sparkSession) as checkpoint_dir:
        edges = materialize(edges.distinct(), checkpoint_dir)
        while True:
            edges = materialize(_small_star(_large_star(edges)), checkpoint_dir)
            if edges.filter("moved").isEmpty():
                return materialize(
                    edges.selectExpr("high AS node", "low AS component"), scratch
                )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to the smallest of those neighbours."""
    is_min_edge = F.col("low") == F.col("least")
    return (
        skew_join(edges, _min_neighbours(edges), ["high"])
        .groupBy(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_edge).alias("moved"))
    )
