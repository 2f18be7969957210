"""End-to-end daily job: load both feeds from a landing folder and publish each market's report."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crowdside.operators.documents import POSITIONS_FEED, RATIOS_FEED
from crowdside.operators.report import daily_report, render_reports
from crowdside.plans.loads import load_pages, load_payloads
from crowdside.plans.market_lookup import read_report_inputs
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import FILE_LEDGER
from crowdside.sources.exports import write_reports
from crowdside.sources.landing import decode_payloads, list_payloads, read_files
from crowdside.sources.scratch import checkpoint
from crowdside.sources.store import Store


def build_report_from_store(store: Store, market_id: int | None = None) -> DataFrame:
    """Build the current report for one market, or for every market in the store by default."""
    return daily_report(*read_report_inputs(store, market_id))


def publish_reports(store: Store, folder: str, now: datetime) -> DataFrame:
    """Render the current reports, write them to a new subfolder of ``folder`` and return them."""
    output_path = f"{folder}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return write_reports(
        render_reports(build_report_from_store(store), now), output_path
    )


def run_daily(
    landing_folder: str,
    store: Store,
    products: DataFrame,
    reports_folder: str,
    now: datetime,
    since: date | None = None,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load new files, including late-arriving ones, and publish the reports.

    A file is recorded in the ledger only after both loads finish, so a rerun completes an
    interrupted run. Processed files are never reopened, and days before ``since`` are not listed.
    Files from other feeds are ignored. A market whose files are all rejected keeps its report.
    """
    spark = store.spark
    ledger = store.table(FILE_LEDGER)
    listed_files = list_payloads(
        spark, landing_folder, (POSITIONS_FEED, RATIOS_FEED), since
    )
    new_files = checkpoint(
        listed_files.observe(
            observation := Observation(), ledger.extent().alias("extent")
        )
    )
    if ledger.exists():
        new_files = checkpoint(ledger.missing(new_files, observation.get["extent"]))

    def read_documents(feed: str) -> DataFrame:
        return decode_payloads(
            read_files(new_files.where(F.col("feed") == feed), landing_folder)
        )

    run_concurrently(
        spark,
        lambda: load_pages(
            read_documents(POSITIONS_FEED), store, products, shifts=shifts
        ),
        lambda: load_payloads(read_documents(RATIOS_FEED), store),
    )
    reports, _ = run_concurrently(
        spark,
        lambda: publish_reports(store, reports_folder, now),
        lambda: ledger.insert_missing(new_files),
    )
    return reports
