"""Queries that train and apply the statistical models on the source tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crowdside.models import (
    comovement,
    forecast,
    level_shifts,
    regimes,
    restatements,
    sensitivity,
    similar_markets,
    suspects,
)
from crowdside.queries.series import RETAIL_CHANGES_SQL
from crowdside.sources.inputs import read_table


def comoving_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each market's products by the correlation of their retail position changes."""
    return comovement.group_comoving_products(read_table(spark, sf_dir, "positions"))


PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE moves AS ({RETAIL_CHANGES_SQL}),
links AS MATERIALIZED (
    SELECT market_id, a.product AS origin, b.product AS target
    FROM moves a JOIN moves b USING (market_id, report_date) GROUP BY ALL
    HAVING count(*) >= 30 AND nullif(corr(a.retail_change, b.retail_change), 'NaN') >= 0.6),
reach AS (
    SELECT market_id, product, product AS reached FROM positions
    UNION SELECT r.market_id, r.product, l.target
    FROM reach r JOIN links l ON l.market_id = r.market_id AND l.origin = r.reached)
SELECT market_id, product, min(reached) AS group_product, count(*) AS group_size
FROM reach GROUP BY ALL"""


def approx_similar_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each market's five approximate nearest neighbours by retail position movement."""
    return similar_markets.approx_similar_markets(
        read_table(spark, sf_dir, "positions")
    )


def retail_level_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each retail series at change points in its mean level."""
    return level_shifts.retail_level_shifts(read_table(spark, sf_dir, "positions"))


def robust_ratio_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each product's retail position sensitivity to the put/call ratio.

    The estimate is robust to outliers caused by misparsed values.
    """
    return sensitivity.robust_ratio_sensitivity(
        read_table(spark, sf_dir, "positions"), read_table(spark, sf_dir, "ratios")
    )


def forecast_retail_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and forecast retail nets from 2023-11-01 onwards, training on earlier data."""
    return forecast.forecast_retail_net(
        read_table(spark, sf_dir, "positions"),
        read_table(spark, sf_dir, "ratios"),
        cutoff=date(2023, 11, 1),
    )


def predict_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the one-week restatement probability of positions first fetched since 2024-04-01."""
    return restatements.predict_restatements(
        read_table(spark, sf_dir, "position_updates"),
        cutoff=datetime(2024, 4, 1, tzinfo=timezone.utc),
    )


def positioning_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster market days into four regimes based on positions and put/call ratio."""
    return regimes.cluster_positioning_regimes(
        read_table(spark, sf_dir, "positions"), read_table(spark, sf_dir, "ratios")
    )


def score_suspect_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each pending position update and flag those with a likely misparsed net value."""
    return suspects.score_suspect_updates(
        read_table(spark, sf_dir, "positions"),
        read_table(spark, sf_dir, "position_updates"),
    )
