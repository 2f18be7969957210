"""Store lookups. Single-market lookups stop scanning at the latest periods containing its rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.operators import lookups, report
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import MICRO, MINI, POSITIONS, RATIOS, RAW_PAGES
from crowdside.sources.recent import read_recent
from crowdside.sources.store import Store


def lookup_positions(
    store: Store, market_id: int | None, product: str | None = None, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` position rows for one or each market, optionally by product."""
    product_filters = [F.col("product") == product] if product else []
    recent_df = read_recent(
        store.table(POSITIONS), market_id, *product_filters, count=count
    )
    return lookups.latest_positions(recent_df, product, count)


def lookup_ratios(store: Store, market_id: int | None, count: int = 5) -> DataFrame:
    """Return the latest ``count`` put/call rows for one or each market."""
    return lookups.latest_ratios(
        read_recent(store.table(RATIOS), market_id, count=count), count
    )


def read_report_inputs(store: Store, market_id: int | None) -> list[DataFrame]:
    """Read a superset of the positions and ratios needed to report on one market or all markets."""
    product_filters = (F.col("product") == code for code in (MINI, MICRO))
    return run_concurrently(
        store.spark,
        lambda: read_recent(store.table(POSITIONS), market_id, *product_filters),
        lambda: read_recent(store.table(RATIOS), market_id),
    )


def look_up_market(store: Store, market_id: int, now: datetime) -> DataFrame:
    """Return a market's report timestamped ``now``, its latest records as JSON and its latest page.

    Rows are used regardless of age. An unknown market gets a report with dash placeholders,
    three null records and no page.
    """
    report_inputs, latest_page = run_concurrently(
        store.spark,
        lambda: read_report_inputs(store, market_id),
        lambda: store.table(RAW_PAGES).read_latest(market_id),
    )
    requested_market = store.spark.range(1, numPartitions=1).select(
        F.explode(F.lit([market_id]).cast("array<bigint>")).alias("market_id")
    )
    snapshot = requested_market.join(
        report.get_latest_snapshot(*report_inputs), "market_id", "left"
    )
    snapshot_with_json = report.export_json(snapshot, *report.REPORT_RECORDS)
    report_df = report.build_position_report(
        snapshot_with_json, "market_id", "snapshot_json"
    )
    return (
        report.render_reports(report_df, now)
        .join(
            latest_page.withColumnRenamed("report_date", "page_date"),
            "market_id",
            "left",
        )
        .select(
            "market_id", "report_text", "snapshot_json", "page_date", "html_content"
        )
    )
