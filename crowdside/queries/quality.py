"""Quarantine, data quality audit and monitoring queries for both feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.operators import (
    audits,
    label_evidence,
    merge,
    monitoring,
    net_columns,
    position_pages,
)
from crowdside.operators.documents import DOWNLOAD_KEY, POSITIONS_FEED
from crowdside.plans import loads
from crowdside.queries.common import (
    COMBINED_POSITIONS_SQL,
    COMBINED_RATIOS_SQL,
    create_scratch_store,
)
from crowdside.queries.extraction import DATED_PAGES_SQL
from crowdside.schemas import (
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    QUARANTINED_PAGES,
    QUARANTINED_PAYLOADS,
)
from crowdside.sources.arrival_audit import summarize_arrivals_by_day, audit_arrivals
from crowdside.sources.inputs import read_documents, read_table
from crowdside.sources.landing import write_landing_folder
from crowdside.sources.scratch import checkpoint, scratch_path


def quarantine_position_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid position pages and return them with their rejection reasons."""
    store = create_scratch_store(spark, sf_dir)
    pages = read_documents(spark, sf_dir, "position_pages")
    loads.quarantine_pages(pages, store, read_table(spark, sf_dir, "products"))
    return store.read(QUARANTINED_PAGES).select(*DOWNLOAD_KEY, "reason")


def quarantine_ratio_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine stale or malformed ratio payloads and return them with their rejection reasons."""
    store = create_scratch_store(spark, sf_dir)
    loads.quarantine_payloads(read_documents(spark, sf_dir, "ratio_payloads"), store)
    return store.read(QUARANTINED_PAYLOADS).select(
        *DOWNLOAD_KEY, "reason", "newest_date"
    )


def audit_role_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product blocks with missing rows, wrong institution labels or missing net positions."""
    return position_pages.audit_role_labels(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
    )


def find_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the keys that appending pending updates would duplicate in the three stored tables."""
    pages = position_pages.with_report_date(read_table(spark, sf_dir, "position_pages"))
    dated_pages = pages.where(F.col("report_date").isNotNull())
    updates_by_table = {
        POSITIONS: read_table(spark, sf_dir, "position_updates"),
        RATIOS: read_table(spark, sf_dir, "ratio_updates"),
        RAW_PAGES: checkpoint(dated_pages.select(*RAW_PAGES.keys, "payload_id")),
    }
    duplicate_dfs = (
        merge.find_duplicate_keys(
            read_table(spark, sf_dir, spec.name), updates, spec.keys
        ).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, updates in updates_by_table.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), duplicate_dfs).fillna(
        {"product": ""}
    )


DUPLICATE_KEYS_SQL = f"""
WITH pooled AS (
    SELECT 'positions' AS table_name, market_id, product, report_date, payload_id, is_stored
    FROM ({COMBINED_POSITIONS_SQL})
    UNION ALL SELECT 'ratios', market_id, '', report_date, payload_id, is_stored
    FROM ({COMBINED_RATIOS_SQL})
    UNION ALL SELECT 'raw_pages', market_id, '', report_date, payload_id, true FROM raw_pages
    UNION ALL SELECT 'raw_pages', market_id, '', report_date, payload_id, false
    FROM ({DATED_PAGES_SQL}) WHERE report_date IS NOT NULL)
SELECT table_name, market_id, product, report_date, count(*) AS n_rows,
    count(DISTINCT payload_id) AS n_payloads, bool_or(is_stored) AS is_stored
FROM pooled GROUP BY ALL HAVING count(*) > 1"""


def audit_published_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find published put/call ratios that are inconsistent with their put and call counts."""
    return audits.audit_published_ratios(read_table(spark, sf_dir, "ratios"))


RATIO_FINDINGS_SQL = """
WITH measures AS (
    SELECT market_id, report_date, 'volume' AS measure,
        put_volume AS puts, call_volume AS calls, pc_volume_ratio AS ratio FROM ratios
    UNION ALL SELECT market_id, report_date, 'oi', put_oi, call_oi, pc_oi_ratio FROM ratios)
SELECT market_id, report_date, measure,
    CASE WHEN isfinite(ratio) THEN ratio END AS published,
    100 * puts::DOUBLE / nullif(calls, 0) AS computed,
    CASE WHEN published IS NULL AND computed IS NOT NULL THEN 'missing'
         WHEN published IS NOT NULL AND computed IS NULL THEN 'unverifiable'
         WHEN abs(published - computed) > 0.01 THEN 'mismatch' END AS finding
FROM measures WHERE finding IS NOT NULL"""


def series_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ranges of consecutive trading days missing from each stored series."""
    return audits.find_series_gaps(
        read_table(spark, sf_dir, "positions"), read_table(spark, sf_dir, "ratios")
    )


SERIES_GAPS_SQL = """
WITH present AS (
    SELECT 'positions' AS table_name, market_id, product, report_date FROM positions
    UNION ALL SELECT 'ratios', market_id, '', report_date FROM ratios),
steps AS (
    SELECT *, lead(report_date) OVER (
        PARTITION BY table_name, market_id, product ORDER BY report_date) AS next_date
    FROM present)
SELECT table_name, market_id, product,
    min(trading_day) AS gap_start, max(trading_day) AS gap_end, count(*) AS n_days
FROM steps JOIN (SELECT DISTINCT report_date AS trading_day FROM present)
    ON trading_day > report_date AND trading_day < next_date
GROUP BY table_name, market_id, product, report_date"""


def page_layout_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect pages where a market's number of value cells per row changed."""
    return monitoring.page_layout_drift(read_documents(spark, sf_dir, "position_pages"))


def untracked_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product names that appear on pages but not in the product lookup table."""
    return monitoring.find_untracked_products(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
    )


def suggest_label_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the most likely tracked product for each misspelled or renamed page label."""
    return monitoring.suggest_label_products(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
    )


def confirm_label_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each misspelled label's net positions against those stored for its suggested match."""
    return label_evidence.confirm_label_products(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
        read_table(spark, sf_dir, "positions"),
    )


def infer_net_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the net position column per market and layout by voting on matches to stored values."""
    pages = read_documents(spark, sf_dir, "position_pages")
    legs = net_columns.extract_leg_cells(pages, read_table(spark, sf_dir, "products"))
    return net_columns.infer_net_columns(legs, read_table(spark, sf_dir, "positions"))


def reread_position_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-extract all net positions from the inferred column, alongside the values loads parse."""
    pages = read_documents(spark, sf_dir, "position_pages")
    legs = checkpoint(
        net_columns.extract_leg_cells(pages, read_table(spark, sf_dir, "products"))
    )
    inferred_columns = net_columns.infer_net_columns(
        legs, read_table(spark, sf_dir, "positions")
    )
    return net_columns.reread_nets(legs, inferred_columns)


def audit_landing_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the landing files a stream receives or misses per day when only pages are announced."""
    files = read_documents(spark, sf_dir, "landing_files")
    folder = scratch_path(spark, "landing")
    is_page = F.col("feed") == POSITIONS_FEED
    write_landing_folder(files.where(is_page), folder, collector="pages")
    write_landing_folder(files.where(~is_page), folder, collector=None)
    return summarize_arrivals_by_day(audit_arrivals(spark, folder))


ARRIVALS_BY_DAY_SQL = """
SELECT feed, (make_timestamp(epoch_us(fetched_at)) + INTERVAL 8 HOUR)::DATE AS fetch_day,
    if(feed = 'positions', 'announced', 'stray') AS status,
    count(*) AS n_files, count(DISTINCT market_id) AS n_markets,
    sum(octet_length(raw_bytes))::BIGINT AS n_bytes
FROM landing_files GROUP BY ALL"""


def ingest_health_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize accepted and rejected documents per day, with reasons and market counts."""
    return monitoring.ingest_health_daily(
        read_documents(spark, sf_dir, "position_pages"),
        read_documents(spark, sf_dir, "ratio_payloads"),
        read_table(spark, sf_dir, "products"),
    )


def publication_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the delay from 15:05 to each market's first fresh ratios, and the attempt count."""
    return monitoring.publication_delay(read_documents(spark, sf_dir, "ratio_payloads"))


def unchanged_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the downloads and bytes spent polling unchanged documents, per feed and market."""
    return monitoring.unchanged_downloads(
        read_table(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "ratio_payloads"),
    )


UNCHANGED_DOWNLOADS_SQL = """
WITH downloads AS (
    SELECT 'positions' AS feed, * REPLACE (coalesce(body, '') AS body) FROM position_pages
    UNION SELECT 'ratios', * REPLACE (coalesce(body, '') AS body) FROM ratio_payloads),
compared AS (
    SELECT feed, market_id, strlen(body) AS n_bytes, body = lag(body) OVER (
        PARTITION BY feed, market_id ORDER BY fetched_at, payload_id) AS unchanged
    FROM downloads)
SELECT feed, market_id, count(*) AS n_downloads, count(*) FILTER (unchanged) AS n_unchanged,
    sum(n_bytes)::BIGINT AS total_bytes,
    coalesce(sum(n_bytes) FILTER (unchanged), 0)::BIGINT AS unchanged_bytes
FROM compared GROUP BY ALL"""
