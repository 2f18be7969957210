"""Time series queries for retail net positions and put/call ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdside.operators import series
from crowdside.queries.common import RETAIL_SERIES_SQL
from crowdside.sources.inputs import read_table

_SERIES_WINDOW_SQL = "PARTITION BY market_id, product ORDER BY report_date"


def retail_daily_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the retail net change between reports and the institution that moved the most."""
    return series.retail_daily_change(read_table(spark, sf_dir, "positions"))


RETAIL_CHANGES_SQL = f"""
WITH changes AS (
    SELECT market_id, product, report_date, lag(report_date) OVER along AS previous_date,
        retail_net, retail_net - lag(retail_net) OVER along AS retail_change,
        prop_net - lag(prop_net) OVER along AS prop_change,
        itf_net - lag(itf_net) OVER along AS itf_change,
        foreign_net - lag(foreign_net) OVER along AS foreign_change
    FROM ({RETAIL_SERIES_SQL}) WINDOW along AS ({_SERIES_WINDOW_SQL}))
SELECT *, CASE greatest(abs(prop_change), abs(itf_change), abs(foreign_change))
    WHEN 0 THEN NULL WHEN abs(prop_change) THEN 'prop' WHEN abs(itf_change) THEN 'itf'
    ELSE 'foreign' END AS main_mover
FROM changes WHERE previous_date IS NOT NULL"""


def retail_rolling_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the z-score of each day's retail net position against the preceding 20 reports."""
    return series.retail_rolling_zscore(read_table(spark, sf_dir, "positions"))


RETAIL_ZSCORES_SQL = f"""
SELECT market_id, product, report_date, retail_net,
    avg(retail_net) OVER twenty AS trailing_mean,
    stddev_samp(retail_net) OVER twenty AS trailing_stddev,
    (retail_net - trailing_mean) / nullif(trailing_stddev, 0) AS z_score
FROM ({RETAIL_SERIES_SQL})
WINDOW twenty AS ({_SERIES_WINDOW_SQL} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER twenty = 20"""


def retail_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of consecutive reports in which retail traders were net long, short or flat."""
    return series.retail_streaks(read_table(spark, sf_dir, "positions"))


RETAIL_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, ['short', 'flat', 'long'][sign(retail_net) + 2] AS side,
        row_number() OVER ({_SERIES_WINDOW_SQL}) - row_number() OVER (
            PARTITION BY market_id, product, sign(retail_net) ORDER BY report_date) AS run,
        max(report_date) OVER (PARTITION BY market_id, product) AS last_date
    FROM ({RETAIL_SERIES_SQL}))
SELECT market_id, product, min(report_date) AS start_date, max(report_date) AS end_date, side,
    count(*) AS n_days,
    first(retail_net ORDER BY abs(retail_net) DESC, report_date) AS peak_retail_net,
    first(report_date ORDER BY abs(retail_net) DESC, report_date) AS peak_date,
    bool_or(report_date = last_date) AS is_open
FROM runs GROUP BY market_id, product, side, run"""


def smooth_retail_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each retail series using an exponential moving average with a span of 20 reports."""
    return series.smooth_retail_net(read_table(spark, sf_dir, "positions"))


SMOOTHED_NETS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT market_id, product, report_date, retail_net,
        row_number() OVER ({_SERIES_WINDOW_SQL}) AS place
    FROM ({RETAIL_SERIES_SQL})),
smoothed AS (
    SELECT *, retail_net::DOUBLE AS smoothed_net FROM numbered WHERE place = 1
    UNION ALL SELECT n.*, 2 / 21 * n.retail_net + 19 / 21 * s.smoothed_net
    FROM smoothed s JOIN numbered n
        ON n.market_id = s.market_id AND n.product = s.product AND n.place = s.place + 1)
SELECT * EXCLUDE (place) FROM smoothed"""


def monthly_retail_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each retail series to monthly open, high, low, close and mean values."""
    return series.monthly_retail_summary(read_table(spark, sf_dir, "positions"))


MONTHLY_RETAIL_SQL = f"""
SELECT market_id, product, date_trunc('month', report_date)::DATE AS month_start,
    count(*) AS n_days, count(*) FILTER (retail_net > 0) AS n_days_long,
    arg_min(retail_net, report_date) AS open_net, max(retail_net) AS high_net,
    min(retail_net) AS low_net, arg_max(retail_net, report_date) AS close_net,
    avg(retail_net) AS mean_net
FROM ({RETAIL_SERIES_SQL}) GROUP BY ALL"""


def approx_retail_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate retail net quantiles per product and month across all markets."""
    return series.approx_retail_quantiles(read_table(spark, sf_dir, "positions"))


def top_retail_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest absolute changes in retail net position for each trading day."""
    return series.top_retail_movers(read_table(spark, sf_dir, "positions"))


TOP_MOVERS_SQL = f"""
WITH days AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS day_before
    FROM (SELECT DISTINCT report_date FROM positions)),
series AS ({RETAIL_SERIES_SQL}),
moves AS (
    SELECT s.*, s.retail_net - b.retail_net AS retail_change
    FROM series s JOIN days USING (report_date) JOIN series b
        ON b.market_id = s.market_id AND b.product = s.product AND b.report_date = day_before)
SELECT report_date, row_number() OVER (PARTITION BY report_date
        ORDER BY abs(retail_change) DESC, market_id, product)::INT AS mover_rank,
    market_id, product, retail_net, retail_change
FROM moves WHERE retail_change <> 0 QUALIFY mover_rank <= 10"""


def ratio_trailing_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each open interest ratio's percentile rank within its market's last 60 values."""
    return series.ratio_trailing_rank(read_table(spark, sf_dir, "ratios"))


RATIO_RANKS_SQL = """
SELECT market_id, report_date, pc_oi_ratio, len(readings)::INT AS n_window,
    list_min(readings) AS window_min, list_median(readings) AS window_median,
    list_max(readings) AS window_max,
    len([x FOR x IN readings IF x <= pc_oi_ratio]) / len(readings) AS trailing_rank
FROM (SELECT *, list(pc_oi_ratio) OVER (
        PARTITION BY market_id ORDER BY report_date ROWS 59 PRECEDING) AS readings
    FROM ratios WHERE isfinite(pc_oi_ratio))"""


def put_call_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up each market's option volumes by month, by year and overall."""
    return series.roll_up_put_call(read_table(spark, sf_dir, "ratios"))


PUT_CALL_ROLLUP_SQL = """
WITH totals AS (
    SELECT market_id, coalesce(month_label, year_label, 'all') AS period_label, count(*) AS n_days,
        (sum(put_volume) FILTER (call_volume IS NOT NULL))::BIGINT AS puts,
        (sum(call_volume) FILTER (put_volume IS NOT NULL))::BIGINT AS calls,
        max(report_date) FILTER (isfinite(pc_oi_ratio)) AS closing_date,
        arg_max(pc_oi_ratio, report_date) FILTER (isfinite(pc_oi_ratio)) AS closing_oi_ratio
    FROM (SELECT *, strftime(report_date, '%Y') AS year_label,
        strftime(report_date, '%Y-%m') AS month_label FROM ratios)
    GROUP BY market_id, ROLLUP (year_label, month_label))
SELECT market_id, period_label, n_days, puts AS put_volume, calls AS call_volume,
    100 * puts::DOUBLE / nullif(calls, 0) AS pooled_volume_ratio, closing_date, closing_oi_ratio
FROM totals"""


def retail_ratio_lead_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lead/lag correlations between put/call ratio and retail net changes per market."""
    return series.retail_ratio_lead_lag(
        read_table(spark, sf_dir, "positions"), read_table(spark, sf_dir, "ratios")
    )


LEAD_LAG_SQL = f"""
WITH changes AS (
    SELECT market_id, row_number() OVER along AS place,
        pc_oi_ratio - lag(pc_oi_ratio) OVER along AS x, retail_net - lag(retail_net) OVER along AS y
    FROM ({RETAIL_SERIES_SQL}) JOIN ratios USING (market_id, report_date)
    WHERE product = 'mtx' AND isfinite(pc_oi_ratio)
    WINDOW along AS ({_SERIES_WINDOW_SQL}) QUALIFY place > 1)
SELECT a.market_id, (b.place - a.place)::INT AS lag_steps, count(*) AS n_pairs,
    CASE WHEN min(a.x) < max(a.x) AND min(b.y) < max(b.y) THEN corr(a.x, b.y) END AS correlation
FROM changes a JOIN changes b ON a.market_id = b.market_id AND abs(b.place - a.place) <= 5
GROUP BY ALL HAVING count(*) >= 20"""
