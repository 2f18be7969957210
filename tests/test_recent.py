"""Test that single-market lookups stop scanning early and still match a full scan."""

import re
from datetime import date

import pytest

from crowdside.operators import lookups
from crowdside.plans.maintenance import copy_tables
from crowdside.plans.market_lookup import (
    look_up_market,
    lookup_positions,
    lookup_ratios,
)
from crowdside.queries.common import REPORT_TIMESTAMP
from crowdside.schemas import POSITIONS, RATIOS, RAW_PAGES
from crowdside.sources.store import Store
from crowdside.sources.table import Table
from tests.support import assert_same_rows, create_df, utc

MONTHS = [date(2023, month, 15) for month in range(1, 13)]

# Last month with data per market. LOPSIDED's micro futures series ends before its other series.
ACTIVE, DORMANT, LOPSIDED, UNKNOWN = 1, 2, 3, 99
LAST_MONTH_BY_MARKET = {ACTIVE: 12, DORMANT: 7, LOPSIDED: 12} | dict.fromkeys(
    range(4, 10), 12
)


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """Return the same synthetic history as plain Parquet exports and as a partitioned store."""
    market_days = [
        (market, day)
        for market, last_month in LAST_MONTH_BY_MARKET.items()
        for day in MONTHS[:last_month]
    ]
    version = (utc("2024-01-01"), 1)
    base_dir = tmp_path_factory.mktemp("history")
    rows_by_table = {
        "positions": [
            (market, product, day, day.month, market, 0, *version)
            for market, day in market_days
            for product in ("mtx", "imtx")
            if (market, product) != (LOPSIDED, "imtx") or day.month <= 2
        ],
        "ratios": [
            (*key, 1, 1, 1.0, 1, 1, float(key[1].month), *version)
            for key in market_days
        ],
        "raw_pages": [(*key, f"<p>{key}", *version) for key in market_days],
    }
    for name, rows in rows_by_table.items():
        create_df(spark, name, rows).write.parquet(f"{base_dir}/{name}.parquet")
    plain_store = Store(spark, str(base_dir))
    partitioned_store = Store(spark, f"{base_dir}/store", buckets=2)
    copy_tables(plain_store, partitioned_store, POSITIONS, RATIOS, RAW_PAGES)
    return plain_store, partitioned_store


@pytest.fixture
def opened(monkeypatch):
    """Record the table name and partition of every directory scanned."""
    scanned_partitions = set()
    original_scan = Table._scan

    def scan_spy(table, paths):
        scanned_partitions.update(
            (table.spec.name, re.search("period=(.*)", path)[1]) for path in paths
        )
        return original_scan(table, paths)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_partitions


@pytest.mark.parametrize(
    "market_id, periods", [(ACTIVE, 1), (DORMANT, 7), (LOPSIDED, 12), (UNKNOWN, 12)]
)
def test_market_lookup_scans_only_required_partitions(
    stores, opened, market_id, periods
):
    expected, actual = (
        look_up_market(store, market_id, REPORT_TIMESTAMP) for store in stores
    )
    assert_same_rows(actual, expected)
    assert sum(name == POSITIONS.name for name, _ in opened) == periods
    if market_id == ACTIVE:
        assert len(opened) == 4 and all(
            partition.startswith("2023-12") for _, partition in opened
        )


@pytest.mark.parametrize(
    "market_id, count", [(ACTIVE, 3), (DORMANT, 5), (LOPSIDED, 30), (None, 2)]
)
def test_latest_rows_match_full_scan(stores, market_id, count):
    plain_store, partitioned_store = stores
    expected_df = lookups.latest_ratios(plain_store.read(RATIOS), count, market_id)
    assert_same_rows(lookup_ratios(partitioned_store, market_id, count), expected_df)
    for product in ("imtx", None):
        expected_df = lookups.latest_positions(
            plain_store.read(POSITIONS), product, count, market_id
        )
        assert_same_rows(
            lookup_positions(partitioned_store, market_id, product, count), expected_df
        )
