"""One-step-ahead retail net forecasts from a single linear model pooled across all series.

Net positions are scaled by each series' trailing standard deviation, so large and small markets
share the same few weights and the model also applies to markets unseen during training.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.operators.series import (
    series_window,
    build_ratio_series,
    build_retail_series,
)
from crowdside.schemas import MARKET_DAY_KEY, POSITION_KEY
from crowdside.sources.scratch import checkpoint

HISTORY_ROWS = 20
FEATURES = ("stretch", "momentum", "dropout", "ratio_move")

# Clip moves to this many standard deviations so that a misparsed value cannot dominate the fit.
_MAX_MOVE = 4.0
_MAX_MOMENTUM = 1.5
_RIDGE_PENALTY = 1.0


def forecast_retail_net(
    positions: DataFrame, ratios: DataFrame, cutoff: date
) -> DataFrame:
    """Train on rows before ``cutoff`` and predict each remaining row from its preceding days."""
    examples = checkpoint(build_forecast_features(positions, ratios))
    is_holdout = F.col("report_date") >= F.lit(cutoff)
    weights = fit_forecast(examples.where(~is_holdout))
    predicted_move = sum(F.col(name) * weight for name, weight in weights.items())
    predicted_net = F.col("previous_retail_net") + predicted_move * F.col(
        "trailing_stddev"
    )
    scored = examples.where(is_holdout).withColumn(
        "predicted_retail_net", predicted_net
    )
    return scored.drop("move", *FEATURES)


def build_forecast_features(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Build the ``move`` target and lagged features for rows with a full, non-constant history.

    ``stretch`` is the z-score of the previous value in the trailing window, and ``momentum`` is the
    change that led to it. ``dropout`` is that change if it ended at 0, usually a misparsed page.
    ``ratio_move`` is the previous relative change in the put/call ratio, or 0 if unknown.
    """
    trailing_window = series_window().rowsBetween(-HISTORY_ROWS, -1)

    def lag(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(series_window())

    previous_net = F.col("previous_retail_net").cast("double")
    stddev = F.col("trailing_stddev")
    previous_move = (previous_net - F.col("net_before")) / stddev
    ratio_lag1 = lag("pc_oi_ratio", 1)
    ratio_lag2 = lag("pc_oi_ratio", 2)
    ratio_change = F.try_divide(
        ratio_lag1 - ratio_lag2, F.greatest(F.abs(ratio_lag1), F.abs(ratio_lag2))
    )
    return (
        build_retail_series(positions)
        .join(build_ratio_series(ratios), list(MARKET_DAY_KEY), "left")
        .select(
            *POSITION_KEY,
            "retail_net",
            lag("retail_net", 1).alias("previous_retail_net"),
            lag("retail_net", 2).alias("net_before"),
            F.stddev_samp("retail_net").over(trailing_window).alias("trailing_stddev"),
            F.avg("retail_net").over(trailing_window).alias("trailing_mean"),
            F.coalesce(ratio_change, F.lit(0.0)).alias("ratio_change"),
            F.row_number().over(series_window()).alias("row_no"),
        )
        .where((F.col("row_no") > HISTORY_ROWS) & (stddev > 0))
        .select(
            *POSITION_KEY,
            "retail_net",
            "previous_retail_net",
            "trailing_stddev",
            _clip((F.col("retail_net") - previous_net) / stddev, _MAX_MOVE).alias(
                "move"
            ),
            ((previous_net - F.col("trailing_mean")) / stddev).alias("stretch"),
            _clip(previous_move, _MAX_MOMENTUM).alias("momentum"),
            F.when(previous_net == 0, previous_move).otherwise(0.0).alias("dropout"),
            _clip(10 * F.col("ratio_change"), _MAX_MOMENTUM).alias("ratio_move"),
        )
    )


def fit_forecast(examples: DataFrame) -> dict[str, float]:
    """Fit ridge weights in one aggregation. Empty input gives zero weights (predicts no change)."""
    columns = (*FEATURES, "move")
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = examples.agg(
        *(F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs)
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total or 0.0
    weights = np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:-1, -1]
    )
    return dict(zip(FEATURES, weights.tolist()))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
