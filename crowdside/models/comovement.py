"""Group each market's products by the correlation of their retail position changes.

Product pairs are never materialised as rows. Each task takes a tile of at most two blocks of
series, computes their correlations with a few matrix products, and returns one row per series.
Almost every market fits in a single tile, whose groups are final. For larger markets, the per-tile
groups are merged with distributed connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.nets import retail_net
from crowdside.models.vectors import sparse_vector, to_matrix
from crowdside.operators.components import connected_components
from crowdside.operators.series import series_window
from crowdside.operators.skew import join_salted, join_broadcast_or_salted
from crowdside.schemas import SERIES_KEY
from crowdside.sources.scratch import checkpoint

_GROUPS_SCHEMA = (
    "market_id bigint, product string, group_product string, group_size bigint"
)

# Relative tolerance below which a difference of floating-point sums is treated as numerical noise.
_EPSILON = 1e-12


def group_comoving_products(
    positions: DataFrame,
    threshold: float = 0.6,
    min_days: int = 30,
    block_size: int = 512,
) -> DataFrame:
    """Assign each product to its connected component, labelled by the smallest product name in it.

    Two products are linked if their retail net changes overlap on at least ``min_days`` dates and
    have a correlation of at least ``threshold`` on those dates.
    """

    def group_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("product")
        changes = to_matrix(tile["vector"], absent=np.nan)
        roots = _find_component_roots(_links(changes, threshold, min_days))
        return pa.table(
            {
                "market_id": tile["market_id"],
                "product": tile["product"],
                "group_product": tile["product"].take(roots),
                "group_size": np.bincount(roots)[roots],
            }
        )

    series = checkpoint(_build_change_vectors(positions))
    n_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    large_markets = series.groupBy("market_id").agg(n_blocks).where(F.col("blocks") > 1)
    n_large = large_markets.count()
    if not n_large:
        return series.groupBy("market_id").applyInArrow(group_tile, _GROUPS_SCHEMA)

    series = join_broadcast_or_salted(
        series, large_markets, ["market_id"], n_large, "left"
    )
    small_markets = series.where(F.col("blocks").isNull()).groupBy("market_id")
    own_block = F.pmod(F.xxhash64("product"), "blocks")
    other_block = F.col("other")
    tiles = (
        series.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where(own_block != other_block)
        .withColumns(
            {
                "low": F.least(own_block, other_block),
                "high": F.greatest(own_block, other_block),
            }
        )
        .groupBy("market_id", "low", "high")
    )
    return small_markets.applyInArrow(group_tile, _GROUPS_SCHEMA).unionByName(
        _merge_partial_groups(
            checkpoint(tiles.applyInArrow(group_tile, _GROUPS_SCHEMA))
        )
    )


def _build_change_vectors(positions: DataFrame) -> DataFrame:
    """Build a sparse vector of changes between non-null nets for each series; it may be empty."""
    preceding_rows = series_window().rowsBetween(Window.unboundedPreceding, -1)
    change = F.try_subtract("net", F.last("net", ignorenulls=True).over(preceding_rows))
    return (
        positions.withColumn("net", retail_net())
        .withColumn("change", change)
        .groupBy(*SERIES_KEY)
        .agg(sparse_vector(F.unix_date("report_date"), F.col("change")).alias("vector"))
    )


def _links(changes: np.ndarray, threshold: float, min_days: int) -> np.ndarray:
    """Return the adjacency matrix of correlated rows, ignoring columns where either is NaN."""
    observed = (~np.isnan(changes)).astype(float)
    values = np.nan_to_num(changes)
    # Shifting by an integer keeps the sums exact and small without changing the correlations.
    values -= (
        np.round(values.sum(axis=1) / observed.sum(axis=1).clip(1))[:, None] * observed
    )
    overlap_days = observed @ observed.T
    sums = values @ observed.T
    scaled_squares = overlap_days * ((values * values) @ observed.T)
    variance = scaled_squares - sums * sums
    has_variance = variance > _EPSILON * scaled_squares
    covariance = overlap_days * (values @ values.T) - sums * sums.T
    min_covariance = (threshold - _EPSILON) * np.sqrt(np.abs(variance * variance.T))
    return (
        (overlap_days >= min_days)
        & has_variance
        & has_variance.T
        & (covariance >= min_covariance)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _merge_partial_groups(partial_groups: DataFrame) -> DataFrame:
    """Merge overlapping per-tile groups into complete connected components."""
    node = F.struct("market_id", "product").alias("node")
    root = F.struct("market_id", F.col("group_product").alias("product")).alias("root")
    roots = connected_components(
        partial_groups.select(node, root).where(F.col("node") != F.col("root"))
    )
    members = checkpoint(
        partial_groups.select(node)
        .distinct()
        .join(roots, "node", "left")
        .select(
            "node.*", F.coalesce("root.product", "node.product").alias("group_product")
        )
    )
    group_key = ["market_id", "group_product"]
    group_sizes = members.groupBy(*group_key).agg(F.count("*").alias("group_size"))
    return join_salted(members, group_sizes, group_key)
