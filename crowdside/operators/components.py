"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.operators.skew import join_salted
from crowdside.sources.scratch import checkpoint


def connected_components(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``edges`` has the columns ``node`` and ``root``, of any orderable type, with ``node > root``.
    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of edges never grows, and
    long chains shrink geometrically. Nodes with at least ``hot_rows`` edges may be salted.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, hot_rows)), hot_rows)
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return join_salted(edges, min_neighbours, ["node"], hot_rows=hot_rows)


def _large_star(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    """Link each node's larger neighbours to the minimum node of its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), hot_rows)
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = _with_min_neighbour(edges, hot_rows)
    return edges_with_min.select(
        node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (F.min("root") < F.col("node")) & (F.count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("is_inner"))
    return nodes.where("is_inner").isEmpty()
