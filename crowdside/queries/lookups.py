"""Queries that look up the latest rows in the stored tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.operators import lookups
from crowdside.plans.market_lookup import look_up_market, lookup_positions
from crowdside.queries.common import (
    FIGURES_SQL,
    NETS_SQL,
    REPORT_TIMESTAMP,
    RETAIL_NET_SQL,
    create_scratch_store,
)
from crowdside.schemas import (
    POSITION_KEY,
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    VERSION_COLUMNS,
    TableSpec,
)
from crowdside.sources.inputs import read_table
from crowdside.sources.store import Store


def latest_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest stored position for each market and tracked product."""
    return lookups.latest_per_product(
        Store(spark, sf_dir).read(POSITIONS), read_table(spark, sf_dir, "products")
    )


LATEST_PER_PRODUCT_SQL = f"""
SELECT market_id, product, report_date, {NETS_SQL}, {RETAIL_NET_SQL} AS retail_net
FROM positions WHERE product IN (SELECT product FROM products)
QUALIFY report_date = max(report_date) OVER (PARTITION BY market_id, product)"""


def latest_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's five latest mini futures rows and five latest across all products."""
    positions = Store(spark, sf_dir).read(POSITIONS)
    return lookups.latest_positions(positions, "mtx", 5).union(
        lookups.latest_positions(positions, None, 5)
    )


LATEST_POSITIONS_SQL = f"""
SELECT product_filter,
    row_number() OVER (PARTITION BY market_id, product_filter
        ORDER BY report_date DESC, product)::INT AS row_rank,
    market_id, product, report_date, {NETS_SQL}, {RETAIL_NET_SQL} AS retail_net
FROM (SELECT *, '' AS product_filter FROM positions
    UNION ALL SELECT *, 'mtx' FROM positions WHERE product = 'mtx')
QUALIFY row_rank <= 5"""


def latest_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's five latest put/call ratio rows."""
    return lookups.latest_ratios(Store(spark, sf_dir).read(RATIOS))


LATEST_RATIOS_SQL = f"""
SELECT row_number() OVER (PARTITION BY market_id ORDER BY report_date DESC)::INT AS row_rank,
    market_id, report_date, {FIGURES_SQL}
FROM ratios QUALIFY row_rank <= 5"""


def lookup_raw_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's latest archived page and its page for 2023-12-21, if any."""
    archive = Store(spark, sf_dir).table(RAW_PAGES)
    report_date = date(2023, 12, 21)
    latest_pages = archive.read_latest().withColumn("lookup", F.lit("newest"))
    pages_for_date = archive.read_day(report_date).withColumn("lookup", F.lit("dated"))
    return latest_pages.unionByName(pages_for_date).select(
        "market_id", "lookup", "report_date", "html_content", *VERSION_COLUMNS
    )


LOOKED_UP_PAGES_SQL = """
SELECT market_id, 'newest' AS lookup, report_date, html_content, fetched_at, payload_id
FROM raw_pages QUALIFY report_date = max(report_date) OVER (PARTITION BY market_id)
UNION ALL SELECT market_id, 'dated', report_date, html_content, fetched_at, payload_id
FROM raw_pages WHERE report_date = DATE '2023-12-21'"""


def lookup_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report, latest records and latest page for markets 1 and 0."""
    store = Store(spark, sf_dir)
    return look_up_market(store, 1, REPORT_TIMESTAMP).union(
        look_up_market(store, 0, REPORT_TIMESTAMP)
    )


def lookup_active_and_dormant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five latest positions for the most and least recently active markets.

    Lookups run against a materialised store, where each scan stops once it has enough rows.
    """
    store = create_scratch_store(spark, sf_dir, POSITIONS)
    latest_dates = (
        store.read(POSITIONS)
        .groupBy("market_id")
        .agg(F.max("report_date").alias("day"))
    )
    sort_keys = (F.struct(sign * F.unix_date("day"), "market_id") for sign in (-1, 1))
    market_ids = set(
        latest_dates.agg(
            *(F.min_by("market_id", sort_key) for sort_key in sort_keys)
        ).first()
    )
    position_dfs = (
        lookup_positions(store, market_id, count=5) for market_id in market_ids
    )
    return reduce(DataFrame.union, position_dfs).drop("product_filter")


ACTIVE_AND_DORMANT_SQL = f"""
WITH last_days AS (SELECT market_id, max(report_date) AS day FROM positions GROUP BY market_id)
SELECT * EXCLUDE (product_filter) FROM ({LATEST_POSITIONS_SQL})
WHERE product_filter = '' AND market_id IN (
    (SELECT market_id FROM last_days ORDER BY day DESC, market_id LIMIT 1)
    UNION (SELECT market_id FROM last_days ORDER BY day, market_id LIMIT 1))"""


def preview_stored_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five latest rows of each stored table, with all columns serialised as JSON."""

    def build_preview(spec: TableSpec) -> DataFrame:
        rows = lookups.preview_table(
            Store(spark, sf_dir).table(spec).read_newest(5), spec, 5
        )
        return rows.withColumn("table_name", F.lit(spec.name))

    previews = map(build_preview, (POSITIONS, RATIOS, RAW_PAGES))
    return reduce(lambda a, b: a.unionByName(b, True), previews).select(
        "table_name", "row_rank", *POSITION_KEY, "payload_id", "row_json"
    )
