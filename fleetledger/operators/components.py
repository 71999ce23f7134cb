"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.scratch import materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    ``edges_df`` has two columns, one per endpoint. Edges are rewired towards smaller nodes until every component is a
    star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, long paths
    converge in a logarithmic number of iterations, and a high-degree node's neighbours are only aggregated, never
    collected into a list.
    """
    src_col, dst_col = edges_df.columns
    edges_df = edges_df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges_df, metrics = materialize_with_metrics(
        edges_df.distinct(), rewired="count(1)"
    )
    while metrics["rewired"]:
        edges_df, metrics = materialize_with_metrics(
            _small_star(_shortcut_edges(edges_df)), rewired="count_if(moved)"
        )
    return edges_df.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(expr("min(low) AS lowest"))


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller (pointer jumping)."""
    next_hop_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, next_hop_df, ["low"], "left").selectExpr(
        "high", "nvl(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    rewired_df = lookup_join(edges_df, _min_neighbours(edges_df), ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))
