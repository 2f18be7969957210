"""Streaming tests for late data, duplicate delivery, failure recovery and checkpoint loss.

All payloads and chat messages are synthetic.
"""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crowdside.plans.daily_run import run_daily
from crowdside.schemas import (
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    READY_DAYS,
    QUARANTINED_PAGES,
    QUARANTINED_PAYLOADS,
    REPORT_DEMAND,
    RETRY_SESSIONS,
)
from crowdside.sources.folder import Folder
from crowdside.sources.inputs import read_table
from crowdside.sources.landing import write_landing_folder
from crowdside.sources.store import Store
from crowdside.streaming import activity, ingest, reports
from crowdside.streaming.runner import Run
from tests.documents import PRODUCTS, block, page
from tests.support import assert_same_rows, create_df, utc, collect_sorted_values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one file to a table's source directory and returns that path."""

    def append_rows(table, rows):
        create_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return str(tmp_path / table)

    return append_rows


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), files_per_batch=1)


def inject_failure_before_commit(patch, spec):
    """Make writes to one table fail after the data files are written but before the commit."""
    original_publish_text = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"store/{spec.name}"):
            raise InterruptedError
        original_publish_text(folder, name, text)

    patch.setattr(Folder, "publish_text", publish_or_fail)


def test_positions_stream_recovers_without_data_loss_or_duplicates(
    spark, store, deliver, run, monkeypatch
):
    newer_ts = utc("2025-04-18T08:00")
    older_ts = utc("2025-04-18T07:05")
    products_df = create_df(spark, "products", PRODUCTS)
    empty_page = (3, 1, older_ts, "")
    source_dir = deliver(
        "position_pages", [(2, 1, newer_ts, page(block(nets="200"))), empty_page]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch, POSITIONS)
        ingest.stream_positions(source_dir, store, products_df, run).awaitTermination()
    deliver("position_pages", [(1, 1, older_ts, page(block(nets="100"))), empty_page])
    ingest.stream_positions(source_dir, store, products_df, run).awaitTermination()
    for table, payload_id in ((POSITIONS, 2), (RAW_PAGES, 2), (QUARANTINED_PAGES, 3)):
        assert collect_sorted_values(store.read(table), "payload_id") == [payload_id]


def test_messages_are_counted_exactly_once_after_failure_and_checkpoint_loss(
    store, deliver, run, tmp_path, monkeypatch
):
    def make_message(event_id, body):
        return (event_id, 1, "user", utc("2024-01-31T15:59:59.999999"), ("text", body))

    source_dir = deliver(
        "chat_events", [make_message(1, "/today"), make_message(2, "hello")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch, REPORT_DEMAND)
        activity.stream_report_demand(source_dir, store, run).awaitTermination()
    deliver("chat_events", [make_message(1, "/today"), make_message(3, "/Report")])
    for run_config in (run, Run(str(tmp_path / "another checkpoint"))):
        activity.stream_report_demand(source_dir, store, run_config).awaitTermination()
        counts = collect_sorted_values(
            store.read(REPORT_DEMAND), "hour_start", "n_messages", "n_report_requests"
        )
        assert counts == [(utc("2024-01-31T15:00"), 3, 2)]


def test_late_attempt_merges_sessions_across_partition_boundary(store, deliver, run):
    def ingest_and_get_sessions(*attempts):
        source_dir = deliver(
            "ratio_payloads", [(i, 1, utc(f"2024-01-31T{t}"), "") for i, t in attempts]
        )
        activity.stream_retry_sessions(source_dir, store, run).awaitTermination()
        sessions = collect_sorted_values(
            store.read(RETRY_SESSIONS), "session_start", "n_attempts"
        )
        return [(f"{start:%H:%M}", n_attempts) for start, n_attempts in sessions]

    assert ingest_and_get_sessions((1, "15:40"), (2, "16:40")) == [
        ("15:40", 1),
        ("16:40", 1),
    ]
    assert ingest_and_get_sessions((3, "16:10"), (1, "15:40")) == [("15:40", 3)]
    assert ingest_and_get_sessions((3, "16:10")) == [("15:40", 3)]
    assert ingest_and_get_sessions((4, "17:10"), (5, "17:40:00.000001")) == [
        ("15:40", 4),
        ("17:40", 1),
    ]


def test_file_with_old_modification_time_is_still_processed(store, deliver, run):
    for event_id in (1, 2):
        source_dir = deliver(
            "chat_events", [(event_id, 1, "user", utc("2024-01-31"), ("text", "hi"))]
        )
        if event_id == 2:
            os.utime(
                max(Path(source_dir).glob("*.parquet"), key=os.path.getmtime), (1, 1)
            )
        activity.stream_report_demand(source_dir, store, run).awaitTermination()
    assert collect_sorted_values(store.read(REPORT_DEMAND), "n_messages") == [2]


def test_running_stream_updates_ready_day_on_late_data(store, deliver, tmp_path):
    day = date(2024, 1, 31)

    def timestamp_at(hour):
        return utc(f"{day}T{hour:02d}")

    def make_ratio_row(hour):
        return (hour, 1, timestamp_at(hour), 0, day, *[None] * 6)

    source_dirs = (
        deliver("position_updates", [(1, 1, timestamp_at(8), "mtx", day, 0, 0, 0)]),
        deliver("ratio_updates", [make_ratio_row(9)]),
    )
    query = reports.stream_day_ready(
        *source_dirs, store, Run(str(tmp_path / "checkpoint"), "1 second")
    )

    def process_and_get_ready_days():
        query.processAllAvailable()
        return collect_sorted_values(store.read(READY_DAYS), "ready_at", "waited_for")

    try:
        assert process_and_get_ready_days() == []
        deliver("position_updates", [(1, 1, timestamp_at(8), "imtx", day, 0, 0, 0)])
        assert process_and_get_ready_days() == [(timestamp_at(9), "ratio")]
        deliver("ratio_updates", [make_ratio_row(7)])
        assert process_and_get_ready_days() == [(timestamp_at(8), "mtx")]
    finally:
        query.stop()


def test_landing_stream_matches_daily_batch_run(spark, store, awkward, tmp_path):
    """The stream is restarted for each delivery; the last delivery contains only empty files."""
    files_df, products_df = (
        read_table(spark, awkward, name) for name in ("landing_files", "products")
    )
    empty_files = [
        (i, 1, feed, utc("2024-01-02"), b"")
        for i, feed in enumerate(("positions", "ratios"))
    ]
    delivery_dfs = [files_df.where(f"payload_id % 2 = {parity}") for parity in (0, 1)]
    landing_dir = str(tmp_path / "landing")
    run = Run(str(tmp_path / "checkpoint"))
    for delivery_df in (*delivery_dfs, create_df(spark, "landing_files", empty_files)):
        write_landing_folder(delivery_df, landing_dir)
        ingest.stream_landing(landing_dir, store, products_df, run).awaitTermination()

    batch_store = Store(spark, str(tmp_path / "batch"))
    run_daily(
        landing_dir,
        batch_store,
        products_df,
        str(tmp_path / "reports"),
        utc("2024-01-08"),
    )
    for table in (
        POSITIONS,
        RATIOS,
        RAW_PAGES,
        QUARANTINED_PAGES,
        QUARANTINED_PAYLOADS,
    ):
        assert_same_rows(store.read(table), batch_store.read(table))
    assert (1, "no_date_row") in collect_sorted_values(
        store.read(QUARANTINED_PAYLOADS), "payload_id", "reason"
    )
