"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neither step increases the
edge count, and a path of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from latecast.llm.skew import with_group_summary
from latecast.llm.staging import Materializer


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``id`` and its ``component`` (smallest reachable id) from a two-column edge list.

    The smallest id in each component is omitted. Edge direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored. Each iteration is materialized to avoid recomputation.
    """
    endpoint_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("neighbour"),
    )
    edges_df = materialize(edges_df.filter("node != neighbour").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("id", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_summary(
        _symmetrize_edges(edges_df), ["node"], "neighbour"
    )
    rewired_df = neighbours_df.filter("neighbour > node").select(
        "neighbour", least("first", "node")
    )
    return rewired_df.toDF("node", "neighbour")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    smaller_neighbours_df = with_group_summary(edges_df, ["node"], "neighbour")
    source_node = when(col("neighbour") == col("first"), col("node"))
    rewired_df = smaller_neighbours_df.select(
        source_node.otherwise(col("neighbour")), "first"
    )
    return rewired_df.toDF("node", "neighbour").distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("first")
    )
    return degrees_df.filter("degree > 1 AND first < node").count() == 0


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges_df.select(inline(array(struct("node", "neighbour"), reversed_edge)))
