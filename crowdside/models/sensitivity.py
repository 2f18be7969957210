"""Per-product Huber regression of retail position changes on put/call ratio changes.

The derivative of the Huber loss with respect to the slope is increasing and piecewise linear, with
two knots per point: where its residual enters and exits the quadratic region. Aggregating the
knots into bins gives the exact derivative at each bin's upper bound, which identifies the bin
containing the zero crossing. A second pass repeats the search within that bin. Unlike iteratively
reweighted least squares, the fit therefore takes a fixed number of aggregations, regardless of
how skewed the points are across products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.operators.series import lag_diff, join_retail_with_ratios
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.schemas import SERIES_KEY
from crowdside.sources.scratch import checkpoint

# Bins per factor of e in the first pass, and total bins in the second. Together they give a
# relative precision of 1e-9; the slope is exact unless a knot lies within that distance of it.
_COARSE_BINS = 2**10
_FINE_BINS = 2**20


def robust_ratio_sensitivity(
    positions: DataFrame, ratios: DataFrame, delta: float = 1.345, min_points: int = 30
) -> DataFrame:
    """Fit the slope of retail changes on ratio changes that minimizes Huber loss per product."""
    points = checkpoint(_build_regression_points(positions, ratios))
    knot = F.col("knot")
    low = F.col("low")
    high = F.col("high")

    coarse_bin = F.floor(F.signum(knot) * F.log1p(F.abs(knot) * 1e12) * _COARSE_BINS)
    brackets = checkpoint(_find_zero_crossing(_build_knots(points, delta), coarse_bin))
    n_products = brackets.count()

    fine_bin = (
        F.when(knot <= low, -1)
        .when(knot > high, _FINE_BINS + 1)
        .otherwise(F.floor((knot - low) / (high - low) * _FINE_BINS))
    )
    bracketed_points = join_broadcast_or_salted(
        points, brackets, ["product"], n_products
    )
    slopes = _find_zero_crossing(
        _build_knots(bracketed_points, delta), fine_bin
    ).select("product", "slope")

    abs_error = F.abs(F.col("y") - F.col("slope") * F.col("x"))
    loss = F.when(abs_error <= delta, abs_error * abs_error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )
    return (
        join_broadcast_or_salted(points, slopes, ["product"], n_products)
        .groupBy("product")
        .agg(
            F.count("*").alias("n_points"),
            F.max("slope").alias("slope"),
            F.avg(loss).alias("mean_loss"),
        )
        .where(F.col("n_points") >= min_points)
    )


def _build_regression_points(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return ratio changes ``x`` and retail changes ``y``, with ``y`` normalized per series."""
    mean_abs_change = F.avg(F.abs("moved")).over(Window.partitionBy(*SERIES_KEY))
    return (
        join_retail_with_ratios(positions, ratios)
        .withColumn("x", lag_diff("pc_oi_ratio"))
        .withColumn("moved", lag_diff("retail_net").cast("double"))
        .select("product", "x", F.try_divide("moved", mean_abs_change).alias("y"))
        .where(F.col("y").isNotNull())
    )


def _build_knots(points: DataFrame, delta: float) -> DataFrame:
    """Explode each point into two knots, where ``weight`` is the change in the derivative's slope.

    Below the smallest knot, the derivative equals the negated sum of ``pull``.
    """
    x = F.col("x")
    zero_residual_slope = F.col("y") / F.col("x")
    lower_knot = F.struct(
        (zero_residual_slope - delta / F.abs(x)).alias("knot"), (x * x).alias("weight")
    )
    upper_knot = F.struct(
        (zero_residual_slope + delta / F.abs(x)).alias("knot"), (-x * x).alias("weight")
    )
    gradient_offset = (delta * F.abs(x) / 2).alias("pull")
    return points.where(x != 0).select(
        "*", gradient_offset, F.inline(F.array(lower_knot, upper_knot))
    )


def _find_zero_crossing(knots: DataFrame, bin_index: Column) -> DataFrame:
    """Return each product's zero of the derivative and the bin ``(low, high]`` containing it."""
    bin_window = Window.partitionBy("product").orderBy("high")
    cumulative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    low, high, gradient_low, gradient_high = map(
        F.col, ("low", "high", "at_low", "at_high")
    )
    gradient_increase = high * F.sum("weight").over(cumulative_window) - F.sum(
        "moment"
    ).over(cumulative_window)
    zero_crossing = high - (high - low) * F.try_divide(
        gradient_high, gradient_high - gradient_low
    )
    nonnegative_bins = (
        knots.groupBy("product", bin_index.alias("bin_no"))
        .agg(
            F.max("knot").alias("high"),
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("knot")).alias("moment"),
            F.sum("pull").alias("pull"),
        )
        .withColumn("at_high", gradient_increase - F.sum("pull").over(full_window))
        .withColumn("low", F.coalesce(F.lag(high).over(bin_window), high))
        .withColumn("at_low", F.lag(gradient_high).over(bin_window))
        .where(gradient_high >= 0)
        .select("product", low, high, F.coalesce(zero_crossing, high).alias("slope"))
    )
    first_bin_aggs = (
        F.min_by(name, high).alias(name) for name in ("low", "high", "slope")
    )
    return nonnegative_bins.groupBy("product").agg(*first_bin_aggs)
