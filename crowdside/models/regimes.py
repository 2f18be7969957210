"""K-means clustering of institutional positions and the put/call ratio into market regimes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.numbers import finite_or_null
from crowdside.operators.series import build_ratio_series
from crowdside.schemas import MARKET_DAY_KEY, MINI, NET_COLUMNS
from crowdside.sources.scratch import checkpoint

Z_SCORE_COLUMNS = {
    "z_prop": "prop_net",
    "z_itf": "itf_net",
    "z_foreign": "foreign_net",
    "z_ratio": "pc_oi_ratio",
}


def standardise_daily_features(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return per-market z-scores of the mini contract's three daily nets and the put/call ratio."""
    market_window = Window.partitionBy("market_id")

    def z_score(column: str) -> Column:
        deviation = F.col(column) - F.avg(column).over(market_window)
        score = F.try_divide(deviation, F.stddev_pop(column).over(market_window))
        return F.coalesce(finite_or_null(score), F.lit(0.0))

    return (
        positions.where(F.col("product") == MINI)
        .dropna(subset=NET_COLUMNS)
        .join(build_ratio_series(ratios), list(MARKET_DAY_KEY))
        .select(
            *MARKET_DAY_KEY,
            *(z_score(column).alias(name) for name, column in Z_SCORE_COLUMNS.items()),
        )
    )


def cluster_positioning_regimes(
    positions: DataFrame, ratios: DataFrame, n_regimes: int = 4, max_passes: int = 1000
) -> DataFrame:
    """Assign each market day a ``regime``, numbered by institutional net from most short to long.

    K-means runs until the centroids converge. If that takes ``max_passes`` iterations or more,
    raise ``RuntimeError`` instead of returning unconverged regimes.
    """
    assembler = VectorAssembler(inputCols=list(Z_SCORE_COLUMNS), outputCol="features")
    daily_features = checkpoint(standardise_daily_features(positions, ratios))
    if daily_features.isEmpty():
        return daily_features.withColumn("regime", F.lit(0))
    points = assembler.transform(daily_features)
    # The block solver fails when there are fewer distinct points than regimes.
    model = KMeans(k=n_regimes, seed=0, maxIter=max_passes, tol=0.02, solver="row").fit(
        points
    )
    if model.summary.numIter >= max_passes:
        raise RuntimeError(f"the regimes have not converged after {max_passes} passes")
    net_scores = [
        centroid[: len(NET_COLUMNS)].sum() for centroid in model.clusterCenters()
    ]
    cluster_to_regime = F.lit(np.argsort(np.argsort(net_scores)).tolist())
    predictions = model.transform(points)
    return predictions.select(
        *daily_features.columns, cluster_to_regime[F.col("prediction")].alias("regime")
    )
