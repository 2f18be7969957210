"""Ingestion and upsert queries, each run against a scratch copy of the stored tables."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.operators import label_evidence, merge, net_columns
from crowdside.operators.position_pages import to_archive_rows, validate_pages
from crowdside.plans import loads
from crowdside.plans.daily_run import run_daily
from crowdside.plans.maintenance import repair_positions
from crowdside.plans.parallel import run_concurrently
from crowdside.queries.common import (
    FIGURES_SQL,
    NETS_SQL,
    COMBINED_POSITIONS_SQL,
    COMBINED_RATIOS_SQL,
    REPORT_TIMESTAMP,
    RETAIL_NET_SQL,
    create_copy_on_write_store,
    create_scratch_store,
)
from crowdside.schemas import (
    FIGURE_COLUMNS,
    MARKET_DAY_KEY,
    NET_COLUMNS,
    POSITION_KEY,
    POSITIONS,
    RATIOS,
    RAW_PAGES,
)
from crowdside.sources.archive import PageArchive
from crowdside.sources.inputs import read_documents, read_table
from crowdside.sources.landing import write_landing_folder
from crowdside.sources.scratch import checkpoint, scratch_path, staged


def upsert_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert pending updates, including corrections and late arrivals, and return the positions."""
    store = create_copy_on_write_store(spark, sf_dir)
    store.upsert_positions(read_table(spark, sf_dir, "position_updates"))
    return store.read(POSITIONS)


MERGED_POSITIONS_SQL = f"""
SELECT market_id, product, report_date, {NETS_SQL}, {RETAIL_NET_SQL} AS retail_net,
    fetched_at, payload_id
FROM ({COMBINED_POSITIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY market_id, product, report_date
    ORDER BY fetched_at DESC, payload_id DESC, is_stored DESC) = 1"""


def upsert_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert pending updates and return the ratios; later downloads overwrite earlier values."""
    store = create_copy_on_write_store(spark, sf_dir)
    store.upsert_ratios(read_table(spark, sf_dir, "ratio_updates"))
    return store.read(RATIOS)


MERGED_RATIOS_SQL = f"""
SELECT market_id, report_date, {FIGURES_SQL}, fetched_at, payload_id
FROM ({COMBINED_RATIOS_SQL})
QUALIFY row_number() OVER (PARTITION BY market_id, report_date
    ORDER BY fetched_at DESC, payload_id DESC, is_stored DESC, row_idx DESC) = 1"""


def count_position_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count inserted, modified, unchanged and outdated rows per market for a position upsert."""
    stored = read_table(spark, sf_dir, "positions")
    updates = read_table(spark, sf_dir, "position_updates")
    return merge.count_changes(stored, updates, POSITION_KEY, NET_COLUMNS)


def count_ratio_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count inserted, modified, unchanged and outdated rows per market for a ratio upsert."""
    stored = merge.without_nan(read_table(spark, sf_dir, "ratios"))
    updates = merge.without_nan(read_table(spark, sf_dir, "ratio_updates"))
    return merge.count_changes(stored, updates, MARKET_DAY_KEY, FIGURE_COLUMNS)


_OUTCOME_COUNTS_SQL = """
outcomes AS (
    SELECT market_id, CASE WHEN old.version IS NULL THEN 'inserted'
        WHEN new.version <= old.version THEN 'outdated'
        WHEN new.figures IS DISTINCT FROM old.figures THEN 'modified'
        ELSE 'unchanged' END AS outcome
    FROM new LEFT JOIN old USING (market_id, key))
SELECT market_id, count(*) AS rows_total,
    count(*) FILTER (outcome = 'inserted') AS rows_inserted,
    count(*) FILTER (outcome = 'modified') AS rows_modified,
    count(*) FILTER (outcome = 'unchanged') AS rows_unchanged,
    count(*) FILTER (outcome = 'outdated') AS rows_outdated
FROM outcomes GROUP BY market_id"""

POSITION_CHANGES_SQL = f"""
WITH pooled AS (
    SELECT *, (product, report_date) AS key, (fetched_at, payload_id) AS version,
        [{NETS_SQL}] AS figures
    FROM ({COMBINED_POSITIONS_SQL})),
old AS (SELECT * FROM pooled WHERE is_stored),
new AS (
    SELECT * FROM pooled WHERE NOT is_stored
    QUALIFY row_number() OVER (PARTITION BY market_id, key ORDER BY version DESC) = 1),
{_OUTCOME_COUNTS_SQL}"""

RATIO_CHANGES_SQL = f"""
WITH pooled AS (
    SELECT *, [put_volume, call_volume, pc_volume_ratio, put_oi, call_oi, pc_oi_ratio] AS figures
    FROM (SELECT market_id, report_date AS key, (fetched_at, payload_id) AS version,
            is_stored, row_idx, {FIGURES_SQL}
        FROM ({COMBINED_RATIOS_SQL}))),
old AS (SELECT * FROM pooled WHERE is_stored),
new AS (
    SELECT * FROM pooled WHERE NOT is_stored
    QUALIFY row_number() OVER (
        PARTITION BY market_id, key ORDER BY version DESC, row_idx DESC) = 1),
{_OUTCOME_COUNTS_SQL}"""


def merge_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert pending position and ratio updates and return the observed row counts per table."""
    store = create_scratch_store(spark, sf_dir, POSITIONS, RATIOS)
    merge_results = run_concurrently(
        spark,
        lambda: store.upsert_positions(read_table(spark, sf_dir, "position_updates")),
        lambda: store.upsert_ratios(read_table(spark, sf_dir, "ratio_updates")),
    )
    counts = {
        f"rows_{outcome}": [result.totals[outcome] for result in merge_results]
        for outcome in merge.MERGE_OUTCOMES
    }
    totals = spark.createDataFrame(
        pa.table({"table_name": [POSITIONS.name, RATIOS.name]} | counts)
    )
    return totals.where(sum(map(F.col, counts)) > 0)


MERGE_TOTALS_SQL = f"""
SELECT table_name, sum(COLUMNS('rows_(inserted|modified|unchanged|outdated)'))::BIGINT
FROM (SELECT 'positions' AS table_name, * FROM ({POSITION_CHANGES_SQL})
    UNION ALL SELECT 'ratios', * FROM ({RATIO_CHANGES_SQL}))
GROUP BY table_name"""


def ingest_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the downloaded pages into the store and its archive, and return the positions."""
    store = create_copy_on_write_store(spark, sf_dir)
    pages = read_documents(spark, sf_dir, "position_pages")
    loads.ingest_positions(pages, store, read_table(spark, sf_dir, "products"))
    return store.read(POSITIONS)


def ingest_realigned_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest pages, correcting column shifts confirmed by stored data, and return the positions."""
    store = create_copy_on_write_store(spark, sf_dir)
    products = read_table(spark, sf_dir, "products")
    pages = read_documents(spark, sf_dir, "position_pages")
    leg_cells = net_columns.extract_leg_cells(pages, products)
    inferred_columns = net_columns.infer_net_columns(leg_cells, store.read(POSITIONS))
    loads.ingest_positions(
        pages,
        store,
        products,
        shifts=net_columns.filter_confirmed_shifts(inferred_columns),
    )
    return store.read(POSITIONS)


def ingest_relabelled_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest pages, accepting misspelt labels confirmed by stored data, and return positions."""
    store = create_copy_on_write_store(spark, sf_dir)
    products = read_table(spark, sf_dir, "products")
    pages = read_documents(spark, sf_dir, "position_pages")
    label_matches = label_evidence.confirm_label_products(
        pages, products, store.read(POSITIONS)
    )
    extended_products = checkpoint(
        label_evidence.with_confirmed_labels(products, label_matches)
    )
    loads.load_pages(pages, store, extended_products)
    return store.read(POSITIONS)


def force_reload_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an admin reload, bypassing the weekend check, and return change counts per market."""
    store = create_copy_on_write_store(spark, sf_dir)
    pages = read_documents(spark, sf_dir, "position_pages")
    products = read_table(spark, sf_dir, "products")
    summary = loads.ingest_positions(pages, store, products, force=True)
    return summary.drop("rows_unchanged", "rows_outdated")


def archive_raw_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the latest valid page per market and report date, and return the archive."""
    return _build_page_archive(spark, sf_dir).read()


def replaced_raw_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the downloaded pages and return the superseded pages that are still retained."""
    return _build_page_archive(spark, sf_dir).read_replaced()


def archive_footprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the archived markets, deduplicated page bodies and content bytes per report date."""
    archive = create_scratch_store(spark, sf_dir, RAW_PAGES).table(RAW_PAGES)
    content_aggs = (
        F.count("*").alias("n_texts"),
        F.sum(F.octet_length("html_content")).alias("n_bytes"),
    )
    market_counts = (
        archive.entries.read()
        .groupBy("report_date")
        .agg(F.count("*").alias("n_markets"))
    )
    return market_counts.join(
        archive.contents.read().groupBy("report_date").agg(*content_aggs), "report_date"
    )


ARCHIVE_FOOTPRINT_SQL = """
SELECT report_date, sum(markets)::BIGINT AS n_markets, count(*) AS n_texts,
    sum(strlen(html_content))::BIGINT AS n_bytes
FROM (SELECT report_date, html_content, count(*) AS markets FROM raw_pages GROUP BY ALL)
GROUP BY report_date"""


def ingest_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the downloaded put/call tables into the store and return the ratios."""
    store = create_copy_on_write_store(spark, sf_dir)
    loads.ingest_ratios(read_documents(spark, sf_dir, "ratio_payloads"), store)
    return store.read(RATIOS)


def dry_run_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validated rows that a ratio load would upsert, without writing them."""
    payloads = read_documents(spark, sf_dir, "ratio_payloads")
    return loads.ingest_ratios(
        payloads, create_scratch_store(spark, sf_dir), dry_run=True
    ).rows


def ratio_load_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's ratio load status: updated, to be retried later, or failed."""
    payloads = read_documents(spark, sf_dir, "ratio_payloads")
    return loads.ingest_ratios(
        payloads, create_scratch_store(spark, sf_dir), dry_run=True
    ).markets


def backfill_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an empty store from 2024-01-01 and summarise the loaded data by market and day."""
    store = create_scratch_store(spark, sf_dir)
    loads.backfill(
        read_documents(spark, sf_dir, "position_pages"),
        read_documents(spark, sf_dir, "ratio_payloads"),
        store,
        read_table(spark, sf_dir, "products"),
        start=date(2024, 1, 1),
    )
    return loads.summarise_loaded_days(store.read(POSITIONS), store.read(RATIOS))


def landing_to_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline end to end on the raw downloads and return each market's report."""
    landing_files = read_documents(spark, sf_dir, "landing_files")
    landing_folder = scratch_path(spark, "landing")
    store, _ = run_concurrently(
        spark,
        lambda: create_scratch_store(spark, sf_dir, POSITIONS, RATIOS, RAW_PAGES),
        lambda: write_landing_folder(landing_files, landing_folder),
    )
    products = read_table(spark, sf_dir, "products")
    reports_folder = scratch_path(spark, "reports")
    reports = run_daily(
        landing_folder, store, products, reports_folder, REPORT_TIMESTAMP
    )
    return reports.drop("report_text")


def repair_positions_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile positions with their archived pages, repair stale rows and return mismatches."""
    store = create_scratch_store(spark, sf_dir, POSITIONS, RAW_PAGES)
    return repair_positions(store, read_table(spark, sf_dir, "products"))


def _build_page_archive(spark: SparkSession, sf_dir: str) -> PageArchive:
    archive = create_scratch_store(spark, sf_dir, RAW_PAGES).table(RAW_PAGES)
    pages = read_documents(spark, sf_dir, "position_pages")
    with staged(
        validate_pages(pages, read_table(spark, sf_dir, "products"))
    ) as validated:
        archive.upsert(to_archive_rows(validated))
    return archive
