"""Tests for the load jobs: their side effects and recovery when rerun after a failure.

All documents are synthetic.
"""

import json
import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from crowdside.plans import loads
from crowdside.plans.daily_run import run_daily
from crowdside.plans.loads import Status
from crowdside.plans.maintenance import check_against_archive, repair_positions
from crowdside.queries.common import create_scratch_store
from crowdside.schemas import (
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    QUARANTINED_PAGES,
    QUARANTINED_PAYLOADS,
)
from crowdside.sources.inputs import read_table
from crowdside.sources.landing import (
    decode_payloads,
    scan_payloads,
    write_landing_folder,
)
from crowdside.sources.store import Store
from crowdside.sources.table import Table
from tests.documents import MICRO_NAME, PRODUCTS, block, delimited, page, ratio_cells
from tests.support import (
    assert_same_rows,
    create_df,
    count_spark_jobs,
    collect_rows,
    utc,
    collect_sorted_values,
)

FRIDAY, LATER, SATURDAY = map(
    utc, ("2025-04-18T07:05", "2025-04-18T08:00", "2025-04-19T07:05")
)
BOTH = page(block(), block(MICRO_NAME, "123"))
CORRECTION = page(block(nets="100"))
PAGES = [
    (1, 1, FRIDAY, BOTH),
    (2, 1, LATER, CORRECTION),
    (3, 1, SATURDAY, BOTH),
    (4, 2, FRIDAY, None),
] * 2
FRESH = delimited(ratio_cells())
STALE = delimited(ratio_cells("2025/4/17"))


@pytest.fixture
def products(spark):
    return create_df(spark, "products", PRODUCTS)


def assert_pages_are_loaded(store):
    assert collect_sorted_values(store.read(POSITIONS), "product", "retail_net") == [
        ("imtx", -6),
        ("mtx", -1),
    ]
    assert collect_sorted_values(store.read(RAW_PAGES), "html_content") == [CORRECTION]
    assert collect_sorted_values(
        store.read(QUARANTINED_PAGES), "payload_id", "reason", "body"
    ) == [
        (3, "weekend", BOTH),
        (4, "no_report_date", None),
    ]


def test_position_load_reports_changes_is_idempotent_and_supports_force(
    spark, store, products
):
    def run_load(force=False):
        summary_df = loads.ingest_positions(
            create_df(spark, "position_pages", PAGES), store, products, force
        )
        return collect_sorted_values(
            summary_df, "market_id", "pages_refused", "rows_inserted", "rows_modified"
        )

    assert run_load() == [(1, 1, 2, 0), (2, 1, 0, 0)]
    assert run_load() == [(1, 1, 0, 0), (2, 1, 0, 0)]
    assert_pages_are_loaded(store)
    assert run_load(force=True) == [(1, 0, 0, 1), (2, 1, 0, 0)]


@pytest.mark.parametrize(
    "stopped", ["upsert_positions", "upsert_raw_pages", "add_refused_pages"]
)
def test_rerun_completes_load_after_failed_write(
    spark, store, products, monkeypatch, stopped
):
    pages_df = create_df(spark, "position_pages", PAGES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, stopped, lambda *_: 1 / 0)
        loads.ingest_positions(pages_df, store, products)
    loads.ingest_positions(pages_df, store, products)
    assert_pages_are_loaded(store)


def test_loads_collect_extents_and_totals_as_observed_metrics(
    spark, store, products, monkeypatch
):
    monkeypatch.setattr(
        Table, "measure", lambda *_: pytest.fail("a job just to find an extent")
    )
    two_day_body = delimited(ratio_cells(), ratio_cells("2025/3/17"))
    pages_df = create_df(spark, "position_pages", PAGES)
    payloads_df = create_df(
        spark, "ratio_payloads", [(1, 1, FRIDAY, STALE), (2, 1, LATER, two_day_body)]
    )

    def run_load():
        totals = loads.load_both_feeds(pages_df, payloads_df, store, products)
        return [
            {name: n for name, n in totals[feed].items() if n}
            for feed in sorted(totals)
        ]

    document_counts = [{"delivered": 8, "refused": 4}, {"delivered": 2, "refused": 1}]
    assert run_load() == [counts | {"inserted": 2} for counts in document_counts]
    assert run_load() == [counts | {"outdated": 2} for counts in document_counts]
    assert_pages_are_loaded(store)


def test_empty_load_runs_one_spark_job(spark, store):
    empty_df = create_df(spark, "ratio_payloads", [])
    jobs_before = count_spark_jobs(spark)
    assert not any(loads.load_payloads(empty_df, store).values())
    assert count_spark_jobs(spark) - jobs_before == 1 and not Path(store.root).exists()


def test_expected_market_without_payloads_is_not_updated_yet(spark, store):
    payloads_df = create_df(spark, "ratio_payloads", [(1, 1, FRIDAY, FRESH)])
    result = loads.ingest_ratios(
        payloads_df, store, expected=spark.range(1, 3).toDF("market_id")
    )
    statuses = collect_sorted_values(result.markets, "market_id", "status")
    assert statuses == [(1, "updated"), (2, "not_updated_yet")]
    assert result.status() == Status.NOT_UPDATED_YET


def test_quarantine_returns_deduplicated_valid_rows(spark, store, products):
    pages_df = create_df(spark, "position_pages", PAGES)
    assert collect_sorted_values(
        loads.quarantine_pages(pages_df, store, products), "payload_id"
    ) == [1, 1, 2]
    assert loads.quarantine_pages(pages_df, store, products, force=True).count() == 5
    payloads_df = create_df(
        spark, "ratio_payloads", [(1, 1, FRIDAY, STALE), (2, 1, LATER, FRESH)] * 2
    )
    assert collect_sorted_values(
        loads.quarantine_payloads(payloads_df, store), "payload_id"
    ) == [2]
    assert store.read(POSITIONS).isEmpty() and store.read(RATIOS).isEmpty()


def test_quarantined_page_loads_once_its_product_is_tracked(spark, store, products):
    pages_df = create_df(spark, "position_pages", [(2, 1, LATER, CORRECTION)])
    loads.load_pages(pages_df, store, products.where("product != 'mtx'"))
    assert collect_sorted_values(store.read(QUARANTINED_PAGES), "reason") == [
        "no_products"
    ]
    loads.ingest_positions(store.read("quarantine/positions"), store, products)
    assert collect_sorted_values(store.read(POSITIONS), "product", "retail_net") == [
        ("mtx", -1)
    ]


def test_repair_leaves_only_conflicts(spark, awkward):
    store = create_scratch_store(spark, awkward, POSITIONS, RAW_PAGES)
    products = read_table(spark, awkward, "products")
    findings = collect_rows(repair_positions(store, products))
    assert set(collect_sorted_values(findings, "finding")) == {
        "missing",
        "outdated",
        "conflict",
    }
    conflicts = [row for row in findings if row["finding"] == "conflict"]
    assert_same_rows(
        check_against_archive(store, products).select(*conflicts[0]), conflicts
    )


@pytest.mark.parametrize(
    "downloads, status",
    [
        ([(1, STALE), (1, "x"), (1, FRESH)], Status.UPDATED),
        ([(1, FRESH), (2, STALE), (3, "x")], Status.FAILED_AND_WAITING),
        ([(1, FRESH), (2, STALE)], Status.NOT_UPDATED_YET),
        ([], Status.NOT_UPDATED_YET),
        ([(1, FRESH), (2, "x")], Status.FAILED),
    ],
)
def test_dry_run_distinguishes_pending_from_failed_without_writing(
    spark, store, downloads, status
):
    rows = [
        (i, market_id, FRIDAY, body) for i, (market_id, body) in enumerate(downloads)
    ]
    result = loads.ingest_ratios(
        create_df(spark, "ratio_payloads", rows), store, dry_run=True
    )
    assert result.status() == status
    assert not Path(store.root).exists()


def test_ratio_load_quarantines_each_rejected_payload_once(spark, store):
    payloads_df = create_df(
        spark, "ratio_payloads", [(1, 1, FRIDAY, STALE), (2, 1, LATER, FRESH)] * 2
    )
    for _ in range(2):
        assert loads.ingest_ratios(payloads_df, store).status() == Status.UPDATED
    assert collect_sorted_values(store.read(RATIOS), "report_date", "payload_id") == [
        (date(2025, 4, 18), 2)
    ]
    assert collect_sorted_values(
        store.read(QUARANTINED_PAYLOADS), "reason", "body"
    ) == [("stale", STALE)]


def test_landing_folder_round_trips_despite_rewrites_copies_and_unrelated_files(
    spark, tmp_path
):
    rows = [
        (1, -2, "positions", utc("1969-12-31T23:59:59.000001"), b"\x00\xff\r\n"),
        (2, 3, "a/b c%.*", FRIDAY, b""),
        (3, 3, "", FRIDAY, b"same"),
        (-4, 3, "_ratios*", FRIDAY, b"same"),
    ]
    files_df = create_df(spark, "landing_files", rows)
    for _ in range(2):
        write_landing_folder(files_df, str(tmp_path / "landing"))
    copied_dir = shutil.copytree(tmp_path / "landing", tmp_path / "a copy")
    for path in copied_dir.rglob("*.doc"):
        os.utime(path, (0, 0))
        (path.parent / "notes.doc").write_text("not a download")
    assert_same_rows(scan_payloads(spark, str(copied_dir)), files_df)
    assert collect_sorted_values(
        scan_payloads(spark, str(copied_dir), "positions"), "payload_id"
    ) == [1]
    assert scan_payloads(spark, str(copied_dir), "ratios").isEmpty()


def test_decoding_keeps_all_files_and_leaves_session_config_unchanged(spark):
    """The second and third files are intentionally truncated."""
    contents = [
        "\ufeff日期".encode(),
        "日期".encode("big5")[:-1],
        b"\xa4<td>",
        b"",
        b"a\r\n",
    ]
    files_df = create_df(
        spark,
        "landing_files",
        [(i, 1, "ratios", FRIDAY, c) for i, c in enumerate(contents)],
    )
    decoded_df = decode_payloads(files_df)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    assert collect_sorted_values(decoded_df, "payload_id", "charset", "body") == [
        (0, "utf-8", "\ufeff日期"),
        (1, "big5", "日\ufffd"),
        (2, "big5", "\ufffd<td>"),
        (3, "utf-8", ""),
        (4, "utf-8", "a\r\n"),
    ]


def test_daily_run_publishes_report_text(spark, store, products, tmp_path):
    rows = [
        (1, 1, "positions", FRIDAY, page(block()).encode("big5")),
        (2, 1, "ratios", utc("2025-04-17T07:05"), STALE.encode("utf-8-sig")),
        (3, 1, "ratios", FRIDAY, b""),
    ]
    write_landing_folder(
        create_df(spark, "landing_files", rows), str(tmp_path / "landing")
    )
    for _ in range(2):
        run_daily(
            str(tmp_path / "landing"),
            store,
            products,
            str(tmp_path / "out"),
            utc("2025-04-18T07:30"),
        )
    published = [path.read_bytes() for path in (tmp_path / "out").rglob("*.json")]
    assert [json.loads(line)["report_text"] for line in published if line] == 2 * [
        "📊 期貨籌碼報告 (15:30:00)\n日期：2025/04/18 (Fri)\n🧮 PC ratio 未平倉比：90.00\n\n"
        "💼 散戶未平倉（口數）\n小台：+4,650\n微台：–\n\n"
        "📝 小台成分分解\n自營商：-1,200\n投信：0\n外資：-3,450\n三大法人：-4,650"
    ]
    assert collect_sorted_values(
        store.read(QUARANTINED_PAYLOADS), "feed", "reason"
    ) == [("ratios", "no_date_row")]


@pytest.fixture
def landing(spark, store, products, tmp_path):
    """Return helpers to write a ratio payload (by ID and day of April 2025) and run the daily load."""

    def write_payload(payload_id, day):
        body = delimited(ratio_cells(f"2025/4/{day}")).encode()
        row = (payload_id, 1, "ratios", utc(f"2025-04-{day}T07:05"), body)
        write_landing_folder(
            create_df(spark, "landing_files", [row]), str(tmp_path / "landing")
        )

    def run_load(since=None):
        run_daily(
            str(tmp_path / "landing"),
            store,
            products,
            str(tmp_path / "out"),
            FRIDAY,
            since,
        )
        return collect_sorted_values(store.read(RATIOS), "payload_id")

    return write_payload, run_load


def test_daily_run_reads_only_new_files_including_late_arrivals(
    landing, store, tmp_path
):
    write_payload, run_load = landing
    write_payload(1, 17)
    assert run_load() == [1]
    (loaded_file,) = tmp_path.rglob("*.doc")
    loaded_file.write_text("spoilt on purpose: opened again, this would be refused")
    write_payload(2, 18)
    write_payload(3, 10)
    assert run_load(since=date(2025, 4, 17)) == [1, 2]
    assert run_load() == run_load() == [1, 2, 3]
    assert store.read(QUARANTINED_PAYLOADS).isEmpty()


def test_rerun_completes_failed_daily_run(landing, monkeypatch):
    write_payload, run_load = landing
    write_payload(1, 17)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "upsert_ratios", lambda *_: 1 / 0)
        run_load()
    assert run_load() == [1]
