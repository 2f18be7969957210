"""Tests that the page archive deduplicates content without data loss. All pages are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from crowdside.operators.skew import BROADCAST_ROWS_CONF
from crowdside.schemas import PAGE_CONTENTS, PAGE_ENTRIES, RAW_PAGES
from crowdside.sources.table import Table
from tests.support import (
    assert_same_rows,
    create_df,
    get_node_input_columns,
    utc,
    collect_sorted_values,
)
from tests.test_streaming import inject_failure_before_commit

DAY, NEXT_DAY = date(2024, 1, 2), date(2024, 1, 3)


@pytest.fixture(params=[1000, 0], ids=["broadcast", "joined"])
def either_route(request, configure):
    configure(BROADCAST_ROWS_CONF, request.param)


def pages(spark, hour, texts, day=DAY):
    """Create one raw page per text, with market IDs starting at 0."""
    fetched_at = utc(f"2024-03-01T{hour:02d}")
    rows = [
        (market_id, day, text, fetched_at, 1) for market_id, text in enumerate(texts)
    ]
    return create_df(spark, "raw_pages", rows)


def list_content_files(store):
    return set(map(str, Path(store.root, PAGE_CONTENTS.name).rglob("*.parquet")))


def read_current_html(store):
    return [
        html
        for _, html in collect_sorted_values(
            store.read(RAW_PAGES), "market_id", "html_content"
        )
    ]


def test_identical_pages_are_deduplicated_and_refetch_writes_no_content(
    spark, store, either_route
):
    store.upsert_raw_pages(pages(spark, 7, ["<a>", "<a>", "<b>", None]))
    files_before = list_content_files(store)
    refetched_df = pages(spark, 8, ["<a>", "<b>", "<b>", None, "<a>"])
    changes = store.upsert_raw_pages(refetched_df)

    assert changes.totals == {
        "inserted": 1,
        "modified": 1,
        "unchanged": 3,
        "outdated": 0,
    }
    assert list_content_files(store) == files_before
    assert collect_sorted_values(
        store.read(PAGE_CONTENTS), "html_content", "digest"
    ) == [
        (None, ""),
        *((text, hashlib.sha256(text.encode()).hexdigest()) for text in ("<a>", "<b>")),
    ]
    assert_same_rows(store.read(RAW_PAGES), refetched_df)


def test_correction_appends_only_latest_content_and_retains_replaced_version(
    spark, store, either_route
):
    store.upsert_raw_pages(pages(spark, 7, ["<old>", "<other>"]))
    files_before = list_content_files(store)
    store.upsert_raw_pages(
        pages(spark, 9, ["<new>"]).union(pages(spark, 8, ["<passed over>"]))
    )

    (new_file,) = list_content_files(store) ^ files_before
    archive = store.table(RAW_PAGES)
    assert collect_sorted_values(spark.read.parquet(new_file), "html_content") == [
        "<new>"
    ]
    assert read_current_html(store) == ["<new>", "<other>"]
    assert collect_sorted_values(archive.read_replaced(), "html_content") == ["<old>"]
    assert ["entries" in path for path in archive.superseded_paths()] == [True]


@pytest.mark.parametrize(
    "stopped", [PAGE_CONTENTS, PAGE_ENTRIES], ids=lambda spec: spec.name
)
def test_interrupted_write_leaves_no_dangling_entries(
    spark, store, monkeypatch, stopped
):
    store.upsert_raw_pages(pages(spark, 7, ["<old>"]))
    updates_df = pages(spark, 8, ["<new>", "<added>"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, stopped)
        store.upsert_raw_pages(updates_df)
    assert read_current_html(store) == ["<old>"]
    store.upsert_raw_pages(updates_df)
    assert (
        read_current_html(store) == ["<new>", "<added>"]
        and store.read(PAGE_CONTENTS).count() == 3
    )


def test_upsert_preserves_pages_with_null_keys_and_versions(spark, store, either_route):
    rows = [
        (None, None, "<a>", utc("2024-03-01"), 1),
        (1, DAY, "<a>", utc("2024-03-01"), 1),
    ]
    store.upsert_raw_pages(create_df(spark, "raw_pages", rows))
    updates_df = create_df(
        spark, "raw_pages", [(*row[:2], "<b>", utc("2024-03-02"), None) for row in rows]
    )
    store.upsert_raw_pages(updates_df)
    assert_same_rows(store.read(RAW_PAGES), updates_df)


@pytest.mark.parametrize("form", ["plain export", "table of whole pages"])
def test_denormalized_archive_is_readable_and_migrated_on_first_write(
    spark, store, form
):
    if form == "plain export":
        pages(spark, 7, ["<a>", "<b>"]).write.parquet(f"{store.root}/raw_pages.parquet")
    else:
        Table(spark, store.root, RAW_PAGES, "day", 1).create(
            pages(spark, 7, ["<a>", "<b>"])
        )
    assert read_current_html(store) == ["<a>", "<b>"]
    store.upsert_raw_pages(pages(spark, 8, ["<c>"]))
    assert read_current_html(store) == ["<c>", "<b>"]


def test_reads_prune_day_partitions_and_do_not_shuffle_content(spark, store):
    archive = store.table(RAW_PAGES)
    archive.create(
        pages(spark, 7, ["<a>", "<b>"]).union(pages(spark, 7, ["<c>"], NEXT_DAY))
    )
    cases = [
        (archive.read_day(DAY), ["<a>", "<b>"], 1),
        (archive.read_day(NEXT_DAY, 1), [], 0),
        (archive.read_latest(0), ["<c>"], 1),
        (archive.read_latest(), ["<b>", "<c>"], 2),
    ]
    for df, expected_html, n_days in cases:
        assert not any(
            "html_content" in columns
            for columns in get_node_input_columns(df, r"\w*Exchange")
        )
        assert sum("contents" in path for path in df.inputFiles()) == n_days
        assert collect_sorted_values(df, "html_content") == expected_html


def test_verify_detects_missing_altered_and_duplicate_content_without_shuffling_it(
    spark, store
):
    store.upsert_raw_pages(
        pages(spark, 7, ["<lost>", "<lost>", "<torn>", "<twice>", "<a>", None])
    )
    assert store.table(RAW_PAGES).verify().isEmpty()

    contents_table = store.table(PAGE_CONTENTS)
    corrupted_df = (
        contents_table.read()
        .where("html_content IS DISTINCT FROM '<lost>'")
        .replace("<torn>", "<to")
    )
    contents_table.replace(
        contents_table.parts(),
        corrupted_df.union(corrupted_df.where("html_content = '<twice>'")),
    )
    faults_df = store.table(RAW_PAGES).verify()
    assert not any(
        "html_content" in columns
        for columns in get_node_input_columns(faults_df, r"\w*Exchange")
    )
    assert collect_sorted_values(faults_df, "fault", "n_entries", "digest") == [
        ("altered", 1, hashlib.sha256(b"<torn>").hexdigest()),
        ("missing", 2, hashlib.sha256(b"<lost>").hexdigest()),
        ("repeated", 1, hashlib.sha256(b"<twice>").hexdigest()),
    ]
