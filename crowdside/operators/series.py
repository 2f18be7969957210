"""Time-series transformations of the retail position and the put/call ratio.

A series is one market's product, or one market's ratios. Stored keys are unique, so a series has
at most one row per calendar day: more data means more series, never longer ones. Windows here
are therefore partitioned by series, which also splits a high-volume market by product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdside.functions.nets import retail_net
from crowdside.functions.numbers import finite_or_null
from crowdside.operators.calendar import build_trading_calendar
from crowdside.schemas import (
    INSTITUTIONS,
    MARKET_DAY_KEY,
    MINI,
    NET_COLUMNS,
    POSITION_KEY,
    SERIES_KEY,
)


def build_retail_series(positions: DataFrame) -> DataFrame:
    """Return the position rows whose three net columns are non-null, with ``retail_net`` added."""
    complete_df = positions.dropna(subset=NET_COLUMNS)
    return complete_df.select(
        *POSITION_KEY, *NET_COLUMNS, retail_net().alias("retail_net")
    ).dropna(subset=["retail_net"])


def build_ratio_series(ratios: DataFrame) -> DataFrame:
    """Return the market days whose open-interest ratio is finite."""
    return ratios.select(*MARKET_DAY_KEY, "pc_oi_ratio").where(
        finite_or_null("pc_oi_ratio").isNotNull()
    )


def join_retail_with_ratios(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Inner join the retail series with the ratio series on market and day."""
    return build_retail_series(positions).join(
        build_ratio_series(ratios), list(MARKET_DAY_KEY)
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by market and product, ordered by ascending report date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("report_date")


def lag_diff(column: str) -> Column:
    """Return a column's difference from the previous row of its series; null for the first row."""
    return F.try_subtract(F.col(column), F.lag(column).over(series_window()))


def compute_daily_changes(positions: DataFrame) -> DataFrame:
    """Compute non-zero retail net changes between consecutive trading days, never across a gap."""
    calendar_df = build_trading_calendar(positions).select("report_date", "day_no")
    return (
        build_retail_series(positions)
        .join(calendar_df, "report_date")
        .select(
            *POSITION_KEY,
            "day_no",
            "retail_net",
            F.when(lag_diff("day_no") == 1, lag_diff("retail_net")).alias(
                "retail_change"
            ),
        )
        .where(F.col("retail_change") != 0)
    )


def retail_daily_change(positions: DataFrame) -> DataFrame:
    """Compute the retail net change between reports and find the institution that moved most."""
    change_cols = {
        f"{name}_change": lag_diff(f"{name}_net") for name in ("retail", *INSTITUTIONS)
    }
    neg_abs_changes = {
        name: _negative_abs(F.col(f"{name}_change")) for name in INSTITUTIONS
    }
    largest_move = F.least(*neg_abs_changes.values())
    main_mover = F.when(largest_move == 0, F.lit(None))
    for name, neg_abs_change in neg_abs_changes.items():
        main_mover = main_mover.when(neg_abs_change == largest_move, name)
    return (
        build_retail_series(positions)
        .withColumns(
            {"previous_date": F.lag("report_date").over(series_window()), **change_cols}
        )
        .where(F.col("previous_date").isNotNull())
        .select(*POSITION_KEY, "previous_date", "retail_net", *change_cols)
        .withColumn("main_mover", main_mover)
    )


def retail_rolling_zscore(positions: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the z-score of each retail net against the preceding ``window_size`` rows."""
    trailing_window = series_window().rowsBetween(-window_size, -1)
    deviation = F.col("retail_net") - F.col("trailing_mean")
    return (
        build_retail_series(positions)
        .select(
            *POSITION_KEY,
            "retail_net",
            F.avg("retail_net").over(trailing_window).alias("trailing_mean"),
            F.stddev_samp("retail_net").over(trailing_window).alias("trailing_stddev"),
            F.row_number().over(series_window()).alias("row_no"),
        )
        .where(F.col("row_no") > window_size)
        .withColumn("z_score", F.try_divide(deviation, F.col("trailing_stddev")))
        .drop("row_no")
    )


def retail_streaks(positions: DataFrame) -> DataFrame:
    """Find the streaks in which retail traders stayed long, short or flat, and the peak of each."""
    net, side = F.col("retail_net"), F.col("side")
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    side_changed = ~side.eqNullSafe(F.lag(side).over(series_window()))
    peak = F.min(F.struct(_negative_abs(net), "report_date", "retail_net"))
    return (
        build_retail_series(positions)
        .withColumn(
            "side", F.when(net > 0, "long").when(net < 0, "short").otherwise("flat")
        )
        .withColumns(
            {
                "turns": side_changed,
                "is_last": F.lead(side).over(series_window()).isNull(),
            }
        )
        .withColumn(
            "start_date",
            F.max(F.when(F.col("turns"), F.col("report_date"))).over(cumulative_window),
        )
        .groupBy(*SERIES_KEY, "start_date", "side")
        .agg(
            F.max("report_date").alias("end_date"),
            F.count("*").alias("n_days"),
            peak.alias("peak"),
            F.max("is_last").alias("is_open"),
        )
        .select(
            *SERIES_KEY,
            "start_date",
            "end_date",
            "side",
            "n_days",
            F.col("peak.retail_net").alias("peak_retail_net"),
            F.col("peak.report_date").alias("peak_date"),
            "is_open",
        )
    )


def smooth_retail_net(positions: DataFrame, span: int = 20) -> DataFrame:
    """Compute each series' full-history exponential moving average, with alpha ``2 / (span + 1)``.

    The recurrence unrolls into a running sum: divide row ``i`` by ``decay ** i``, sum, and
    multiply back. To keep that factor within the range of a double, ``i`` restarts in every block
    of rows, and each block carries over the final value of the preceding blocks.
    """
    if span < 2:
        raise ValueError(f"span must be at least 2, not {span}")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(math.log(1e-150) / math.log(decay))

    index = F.col("index")
    block_offset = F.col("index") % block_size
    decay_factor = F.pow(F.lit(decay), block_offset)
    scaled_term = (
        F.col("retail_net") * F.when(index == 0, 1.0).otherwise(alpha) / decay_factor
    )
    block_window = (
        Window.partitionBy(*SERIES_KEY, F.floor(index / block_size))
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_ends = F.collect_list(
        F.when(block_offset == block_size - 1, F.col("own_part"))
    ).over(series_window().rowsBetween(Window.unboundedPreceding, -1))
    carry_over = F.aggregate(
        "block_ends",
        F.lit(0.0),
        lambda acc, block_end: acc * decay**block_size + block_end,
    )
    return (
        build_retail_series(positions)
        .withColumn("index", F.row_number().over(series_window()) - 1)
        .withColumn("own_part", F.sum(scaled_term).over(block_window) * decay_factor)
        .withColumn("block_ends", block_ends)
        .select(
            *POSITION_KEY,
            "retail_net",
            (F.col("own_part") + carry_over * decay_factor * decay).alias(
                "smoothed_net"
            ),
        )
    )


def monthly_retail_summary(positions: DataFrame) -> DataFrame:
    """Aggregate each series to a monthly open, high, low, close and mean."""
    return (
        build_retail_series(positions)
        .groupBy(*SERIES_KEY, F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.col("retail_net") > 0).alias("n_days_long"),
            F.min_by("retail_net", "report_date").alias("open_net"),
            F.max("retail_net").alias("high_net"),
            F.min("retail_net").alias("low_net"),
            F.max_by("retail_net", "report_date").alias("close_net"),
            F.avg("retail_net").alias("mean_net"),
        )
    )


def approx_retail_quantiles(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate retail net quantiles per product and month across markets, using mergeable sketches.

    Each quantile is an actual value from its group, with a relative rank error of at most
    ``1 / accuracy``.
    """
    percentiles = (5, 25, 50, 75, 95)
    quantiles = F.percentile_approx(
        "retail_net", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        build_retail_series(positions)
        .groupBy("product", F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("retail_net").alias("min_net"),
            quantiles.alias("bands"),
            F.max("retail_net").alias("max_net"),
        )
        .select(
            "product",
            "month_start",
            "n_rows",
            "min_net",
            *(
                F.col("bands")[i].alias(f"p{pct:02d}")
                for i, pct in enumerate(percentiles)
            ),
            "max_net",
        )
    )


def top_retail_movers(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest one-day moves per trading day, across markets and products."""
    rank_window = Window.partitionBy("report_date").orderBy(
        _negative_abs(F.col("retail_change")), *SERIES_KEY
    )
    return (
        compute_daily_changes(positions)
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .where(F.col("mover_rank") <= top_n)
        .select("report_date", "mover_rank", *SERIES_KEY, "retail_net", "retail_change")
    )


def ratio_trailing_rank(ratios: DataFrame, window_size: int = 60) -> DataFrame:
    """Rank each open-interest ratio among its market's last ``window_size`` rows, itself included."""
    trailing_window = (
        Window.partitionBy("market_id")
        .orderBy("report_date")
        .rowsBetween(1 - window_size, 0)
    )
    sorted_desc = F.col("descending")
    size = F.size("descending")
    upper_median, lower_median = (
        sorted_desc[F.shiftright(n, 1)] for n in (size - 1, size)
    )
    num_greater = F.array_position(sorted_desc, F.col("pc_oi_ratio")) - 1
    return (
        build_ratio_series(ratios)
        .withColumn(
            "descending",
            F.sort_array(F.collect_list("pc_oi_ratio").over(trailing_window), False),
        )
        .select(
            *MARKET_DAY_KEY,
            "pc_oi_ratio",
            size.alias("n_window"),
            sorted_desc[size - 1].alias("window_min"),
            (lower_median / 2 + upper_median / 2).alias("window_median"),
            sorted_desc[0].alias("window_max"),
            ((size - num_greater) / size).alias("trailing_rank"),
        )
    )


def roll_up_put_call(ratios: DataFrame) -> DataFrame:
    """Roll up option volumes per market by month, year and overall, with pooled and closing ratios.

    Days are pre-aggregated by month, so only monthly rows are exploded into the three levels.
    """
    has_both_volumes = (
        F.col("put_volume").isNotNull() & F.col("call_volume").isNotNull()
    )
    volume_cols = ("put_volume", "call_volume")
    valid_ratio_date = F.when(
        finite_or_null("pc_oi_ratio").isNotNull(), F.col("report_date")
    )
    monthly_df = ratios.groupBy(
        "market_id", F.trunc("report_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_days"),
        *(
            F.sum(F.when(has_both_volumes, F.col(name)).cast("decimal(28)")).alias(name)
            for name in volume_cols
        ),
        F.max(valid_ratio_date).alias("closing_date"),
        F.max_by("pc_oi_ratio", valid_ratio_date).alias("closing_oi_ratio"),
    )
    period_labels = (
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    )
    total_puts, total_calls = (F.sum(name) for name in volume_cols)
    pooled_ratio = F.try_divide(
        100.0 * total_puts.cast("double"), total_calls.cast("double")
    )
    return (
        monthly_df.withColumn("period_label", F.explode(F.array(*period_labels)))
        .groupBy("market_id", "period_label")
        .agg(
            F.sum("n_days").alias("n_days"),
            total_puts.try_cast("bigint").alias("put_volume"),
            total_calls.try_cast("bigint").alias("call_volume"),
            pooled_ratio.alias("pooled_volume_ratio"),
            F.max("closing_date").alias("closing_date"),
            F.max_by("closing_oi_ratio", "closing_date").alias("closing_oi_ratio"),
        )
    )


def retail_ratio_lead_lag(
    positions: DataFrame, ratios: DataFrame, max_lag: int = 5, min_pairs: int = 20
) -> DataFrame:
    """Correlate ratio changes with changes in the mini contract's retail net, per market and lag.

    A positive lag pairs a ratio change with a later retail change, meaning the ratio leads.
    """
    changes_df = join_retail_with_ratios(
        positions.where(F.col("product") == MINI), ratios
    ).withColumns({"x": lag_diff("pc_oi_ratio"), "y": lag_diff("retail_net")})
    shifted_cols = (
        F.lead("y", lag).over(series_window()) for lag in range(-max_lag, max_lag + 1)
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        changes_df.select("market_id", "x", F.array(*shifted_cols).alias("shifted"))
        .select("market_id", "x", F.posexplode("shifted").alias("place", "y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("market_id", (F.col("place") - max_lag).alias("lag_steps"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .where(F.col("n_pairs") >= min_pairs)
    )


def _negative_abs(value: Column) -> Column:
    """Return ``-abs(value)``, which unlike ``abs`` cannot overflow for any 64-bit integer."""
    return F.when(value > 0, -value).otherwise(value)
