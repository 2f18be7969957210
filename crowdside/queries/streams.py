"""Queries that replay full source tables through the streaming jobs in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdside.operators.documents import POSITIONS_FEED
from crowdside.plans.daily_run import build_report_from_store
from crowdside.queries.common import (
    REPORT_COLUMNS_SQL,
    TEXT_MESSAGES_SQL,
    create_scratch_store,
)
from crowdside.schemas import (
    LATEST_REPORTS,
    OVERDUE_MARKETS,
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    READY_DAYS,
    REPORT_DEMAND,
    RETRY_SESSIONS,
)
from crowdside.sources.inputs import read_documents, read_table, repartition_for_parsing
from crowdside.sources.landing import (
    parse_landing_paths,
    receipts,
    write_landing_folder,
)
from crowdside.sources.scratch import scratch_path
from crowdside.sources.store import Store
from crowdside.streaming import activity, ingest, overdue, reports
from crowdside.streaming.replay import replay
from crowdside.streaming.runner import Run


def _replay_into_store(
    spark: SparkSession, sf_dir: str, job: Callable[..., StreamingQuery], *inputs: str
) -> Store:
    store = create_scratch_store(spark, sf_dir)
    replay(
        {name: read_table(spark, sf_dir, name) for name in inputs},
        partial(job, store=store),
    )
    return store


def stream_ingest_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all position pages into an empty store and return the positions table."""
    job = partial(
        ingest.stream_positions, products=read_table(spark, sf_dir, "products")
    )
    return _replay_into_store(spark, sf_dir, job, "position_pages").read(POSITIONS)


def stream_ingest_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all ratio payloads into an empty store and return the ratios table."""
    return _replay_into_store(
        spark, sf_dir, ingest.stream_ratios, "ratio_payloads"
    ).read(RATIOS)


def stream_landing_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a receipt for each download in the arrivals stream, using one collector per feed.

    The stream restarts from its checkpoint between collectors and still emits each file once.
    """
    files = read_documents(spark, sf_dir, "landing_files")
    folder = scratch_path(spark, "landing")
    run = Run(scratch_path(spark, "checkpoint"))
    sink_path = scratch_path(spark, "receipts")
    is_page = F.col("feed") == POSITIONS_FEED
    for collector, feed_filter in (("pages", is_page), ("others", ~is_page)):
        write_landing_folder(files.where(feed_filter), folder, collector=collector)
        arrivals = receipts(
            parse_landing_paths(run.read_arrivals(spark, folder), "raw_bytes")
        )
        run.start_arrivals(
            arrivals, lambda batch: batch.write.mode("append").parquet(sink_path)
        )
    return spark.read.parquet(sink_path)


def stream_landing_to_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw landing files into the store and return each market's report."""
    store = create_scratch_store(spark, sf_dir, POSITIONS, RATIOS, RAW_PAGES)
    files = read_table(spark, sf_dir, "landing_files")
    folder = scratch_path(spark, "landing")
    write_landing_folder(repartition_for_parsing(files), folder)
    run = Run(scratch_path(spark, "checkpoint"), files_per_batch=files.count() // 2 + 1)
    products = read_table(spark, sf_dir, "products")
    ingest.stream_landing(folder, store, products, run).awaitTermination()
    return build_report_from_store(store)


def stream_latest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each market's latest report from the position and ratio update streams."""
    job = reports.stream_latest_report
    inputs = ("position_updates", "ratio_updates")
    return _replay_into_store(spark, sf_dir, job, *inputs).read(LATEST_REPORTS)


STREAMED_REPORTS_SQL = f"""
WITH newest AS (
    SELECT * FROM position_updates QUALIFY row_number() OVER (PARTITION BY market_id, product
        ORDER BY report_date DESC, fetched_at DESC, payload_id DESC) = 1),
newest_ratios AS (
    SELECT * FROM ratio_updates QUALIFY row_number() OVER (PARTITION BY market_id
        ORDER BY report_date DESC, fetched_at DESC, payload_id DESC, row_idx DESC) = 1)
SELECT market_id, {REPORT_COLUMNS_SQL}
FROM (SELECT market_id FROM position_updates UNION SELECT market_id FROM ratio_updates)
LEFT JOIN (FROM newest WHERE product = 'mtx') m USING (market_id)
LEFT JOIN (FROM newest WHERE product = 'imtx') i USING (market_id)
LEFT JOIN newest_ratios r USING (market_id)"""


def stream_day_ready(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return when each market's daily report became complete and which input arrived last."""
    job = reports.stream_day_ready
    inputs = ("position_updates", "ratio_updates")
    return _replay_into_store(spark, sf_dir, job, *inputs).read(READY_DAYS)


READY_DAYS_SQL = """
WITH futures AS (
    SELECT market_id, report_date, min(fetched_at) FILTER (product = 'mtx') AS mtx_at,
        min(fetched_at) FILTER (product = 'imtx') AS imtx_at
    FROM position_updates GROUP BY ALL),
first_ratios AS (
    SELECT market_id, report_date, min(fetched_at) AS ratio_at FROM ratio_updates GROUP BY ALL)
SELECT *, greatest(mtx_at, imtx_at, ratio_at) AS ready_at,
    CASE ready_at WHEN mtx_at THEN 'mtx' WHEN imtx_at THEN 'imtx' ELSE 'ratio' END AS waited_for
FROM futures JOIN first_ratios USING (market_id, report_date)
WHERE mtx_at IS NOT NULL AND imtx_at IS NOT NULL"""


def stream_retry_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each market's ratio downloads and flag the sessions that fetched fresh data."""
    job = activity.stream_retry_sessions
    return _replay_into_store(spark, sf_dir, job, "ratio_payloads").read(RETRY_SESSIONS)


def stream_overdue_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each weekday a market's ratios were overdue, with the recovery time."""
    job = partial(
        overdue.stream_overdue_markets, expected=read_table(spark, sf_dir, "ratios")
    )
    return _replay_into_store(spark, sf_dir, job, "ratio_payloads").read(
        OVERDUE_MARKETS
    )


def stream_report_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count text messages and report requests per market and hour, deduplicating redeliveries."""
    job = activity.stream_report_demand
    return _replay_into_store(spark, sf_dir, job, "chat_events").read(REPORT_DEMAND)


REPORT_DEMAND_SQL = f"""
SELECT market_id, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_messages, count(*) FILTER (is_request) AS n_report_requests
FROM ({TEXT_MESSAGES_SQL}) GROUP BY ALL"""
