"""Tests for the store: versioned upserts, atomic commits and partition-level rewrites."""

import json
import random
import re
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest

from crowdside.operators.skew import BROADCAST_ROWS_CONF
from crowdside.schemas import POSITIONS, RATIOS, QUARANTINED_PAGES, STORED_TABLE_SPECS
from crowdside.sources import table as table_module
from crowdside.sources.folder import Folder
from crowdside.sources.store import Store, choose_partitioning
from tests.support import assert_same_rows, create_df, utc, collect_sorted_values

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def positions(spark, *rows):
    """Build a single-series DataFrame from (date, dealer net, fetch hour, payload ID) tuples."""
    return create_df(
        spark,
        "positions",
        [
            (1, "mtx", day, net, 0, 0, utc(f"2024-03-01T{hour:02d}"), payload_id)
            for day, net, hour, payload_id in rows
        ],
    )


def read_prop_nets(store):
    return collect_sorted_values(store.read(POSITIONS), "report_date", "prop_net")


def files(store):
    return {path for path in Path(store.root).rglob("*") if path.is_file()}


@pytest.mark.parametrize("name", STORED_TABLE_SPECS)
def test_unwritten_table_reads_as_empty_with_declared_schema(store, name):
    assert store.read(name).dtypes == list(STORED_TABLE_SPECS[name].types.items())
    assert store.read(name).isEmpty()
    assert not Path(store.root).exists()


def test_rejects_unknown_table_and_grain(spark, store):
    with pytest.raises(ValueError, match="unknown table"):
        store.read("../elsewhere")
    with pytest.raises(ValueError, match="grain"):
        Store(spark, store.root, "week")


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    versions = [(JANUARY, 1, 7, 9), (JANUARY, 2, 8, 1), (JANUARY, None, 8, 2)]
    for i, arrival_order in enumerate(list(permutations(versions))[::2]):
        store = Store(spark, str(tmp_path / str(i)))
        for row in arrival_order:
            store.upsert_positions(positions(spark, row, row))
        assert read_prop_nets(store) == [(JANUARY, None)]


def test_upsert_keeps_existing_row_on_version_tie(spark, store):
    store.upsert_positions(positions(spark, (JANUARY, 1, 7, 1)))
    store.upsert_positions(positions(spark, (JANUARY, 2, 7, 1)))
    assert collect_sorted_values(store.read(POSITIONS), "prop_net", "retail_net") == [
        (1, -1)
    ]


def test_upsert_keeps_last_row_of_payload_and_stores_nan_as_null(spark, store):
    rows = [
        (5, 1, utc("2024-03-01"), i, JANUARY, i, 1, float("nan"), 1, 1, 1.0)
        for i in (1, 2, 0)
    ]
    store.upsert_ratios(create_df(spark, "ratio_updates", rows))
    assert collect_sorted_values(
        store.read(RATIOS), "put_volume", "pc_volume_ratio"
    ) == [(2, None)]


def test_upsert_rewrites_only_affected_partitions_and_deletes_no_files(spark, store):
    store.upsert_positions(positions(spark, (JANUARY, 1, 7, 1), (FEBRUARY, 1, 7, 1)))
    snapshot_df = store.read(POSITIONS)
    files_before = files(store)
    store.upsert_positions(positions(spark, (FEBRUARY, 2, 8, 1)))

    (shared_file,) = set(snapshot_df.inputFiles()) & set(
        store.read(POSITIONS).inputFiles()
    )
    (superseded_path,) = store.table(POSITIONS).superseded_paths()
    assert "2024-01-01" in shared_file and "period=2024-02-01" in superseded_path
    assert files_before < files(store)
    assert collect_sorted_values(snapshot_df, "prop_net") == [1, 1]
    assert read_prop_nets(store) == [(JANUARY, 1), (FEBRUARY, 2)]


def test_failure_before_commit_leaves_table_unchanged(spark, store, monkeypatch):
    store.upsert_positions(positions(spark, (JANUARY, 1, 7, 1)))
    updates_df = positions(spark, (JANUARY, 2, 8, 1), (FEBRUARY, 3, 8, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        store.upsert_positions(updates_df)
    assert read_prop_nets(store) == [(JANUARY, 1)]
    store.upsert_positions(updates_df)
    assert read_prop_nets(store) == [(JANUARY, 2), (FEBRUARY, 3)]


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, store):
    first_writer = store.table(POSITIONS)
    second_writer = store.table(POSITIONS)
    first_writer.upsert(positions(spark, (JANUARY, 1, 7, 1)))
    with pytest.raises(FileExistsError):
        second_writer.upsert(positions(spark, (FEBRUARY, 2, 7, 1)))
    assert read_prop_nets(store) == [(JANUARY, 1)]


@pytest.mark.parametrize("grain, periods", [("day", 4), ("month", 4), ("year", 3)])
def test_table_preserves_partition_grain_and_supports_extreme_dates(
    spark, store, grain, periods
):
    days = [date(1, 1, 1), JANUARY, FEBRUARY, date(9999, 12, 31)]
    Store(spark, store.root, grain).upsert_positions(
        positions(spark, *((d, 1, 7, 1) for d in days))
    )
    store.upsert_positions(positions(spark, *((day, 2, 8, 1) for day in days)))
    table = store.table(POSITIONS)
    assert len(table.version.folders) == periods
    assert read_prop_nets(store) == [(day, 2) for day in days]
    assert (
        len(table.read_day(JANUARY).inputFiles())
        == table.read_day(JANUARY).count()
        == 1
    )


def test_first_write_imports_plain_parquet_export(spark, store):
    positions(spark, (JANUARY, 1, 7, 1)).write.parquet(
        f"{store.root}/positions.parquet"
    )
    store.upsert_positions(positions(spark, (FEBRUARY, 2, 7, 1)))
    assert collect_sorted_values(store.read(POSITIONS), "retail_net") == [-2, -1]


def test_appends_deduplicate_keys_and_compact_fragmented_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PART", 2)
    for payload_ids in ([1, 1, 2], [2, 3], [3, 4]):
        rows = [
            ("positions", i, 1, utc("2024-01-06"), "weekend", "") for i in payload_ids
        ]
        store.add_refused_pages(create_df(spark, QUARANTINED_PAGES.schema, rows))
    assert collect_sorted_values(store.read(QUARANTINED_PAGES), "payload_id") == [
        1,
        2,
        3,
        4,
    ]
    assert len(store.read(QUARANTINED_PAGES).inputFiles()) == 1


def markets(spark, hour, days, market_ids):
    fetched_at = utc(f"2024-03-01T{hour:02d}")
    keys = [(market_id, "mtx", day) for market_id in market_ids for day in days]
    return create_df(
        spark, "positions", [(*key, hour, 0, 0, fetched_at, 1) for key in keys]
    )


def shuffles_stored_rows(plan):
    if plan.nodeName() == "Exchange":
        return bool(re.search("FileScan.*prop_net", plan.toString()))
    children = plan.children()
    return any(shuffles_stored_rows(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["few winners", "many winners"]
)
def test_single_market_update_rewrites_only_its_bucket(
    spark, store, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    initial_df = markets(spark, 7, [JANUARY, FEBRUARY], range(80))
    store.upsert_positions(initial_df)
    files_before = files(store)
    store.upsert_positions(initial_df.union(markets(spark, 6, [JANUARY], [0])))
    assert files(store) == files_before

    changes = store.upsert_positions(
        initial_df.union(markets(spark, 8, [FEBRUARY], [17]))
    )
    new_files = [
        str(path) for path in files(store) - files_before if path.suffix == ".parquet"
    ]
    rewritten_keys = collect_sorted_values(
        spark.read.parquet(*new_files), "market_id", "report_date"
    )
    assert (17, FEBRUARY) in rewritten_keys and len(
        rewritten_keys
    ) <= 1.5 * 80 / store.buckets
    assert changes.totals == {
        "inserted": 0,
        "modified": 1,
        "unchanged": 0,
        "outdated": 159,
    }
    assert collect_sorted_values(store.read(POSITIONS), "prop_net") == [7] * 159 + [8]


def test_bucket_pruning_uses_table_bucket_count_over_store_default(spark, store):
    boundary_ids = [-(2**63), -1, 2**63 - 1]
    Store(spark, store.root, buckets=5).upsert_positions(
        markets(spark, 7, [JANUARY], [*range(40), *boundary_ids])
    )
    for market_id in (3, *boundary_ids):
        market_df = store.read(POSITIONS, market_id)
        assert len(market_df.inputFiles()) == 1 and collect_sorted_values(
            market_df, "market_id"
        ) == [market_id]


def test_small_batch_does_not_shuffle_stored_rows(spark, store, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", False)
    store.upsert_positions(markets(spark, 7, [JANUARY], range(9)))
    shuffle_flags = []
    original_draft = table_module.Table._draft

    def spy_on_draft(table, partitions, df):
        shuffle_flags.append(
            shuffles_stored_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_draft(table, partitions, df)

    monkeypatch.setattr(table_module.Table, "_draft", spy_on_draft)
    configure(BROADCAST_ROWS_CONF, 1)
    for hour, market_ids in ((8, [0]), (9, [0, 1])):
        store.upsert_positions(markets(spark, hour, [JANUARY], market_ids))
    assert shuffle_flags == [False, True]
    assert store.read(POSITIONS).count() == 9


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["few winners", "many winners"]
)
def test_broadcast_and_shuffle_merges_agree_on_null_keys_and_versions(
    spark, store, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    rng, latest_by_key = random.Random(0), {}
    fetch_times = [None, utc("2024-03-01"), utc("2024-03-02")]
    payload_ids = [None, 1, 2]
    for net in range(3):
        batch = []
        for _ in range(10):
            key = tuple(map(rng.choice, ([1, None], ["mtx", None], [JANUARY, None])))
            rank = rng.randrange(3), rng.randrange(3)
            batch.append((*key, net, 0, 0, fetch_times[rank[0]], payload_ids[rank[1]]))
            if key not in latest_by_key or rank > latest_by_key[key][0]:
                latest_by_key[key] = rank, batch[-1]
        store.upsert_positions(create_df(spark, "positions", batch))
    expected_df = create_df(
        spark, "positions", [row for _, row in latest_by_key.values()]
    )
    assert_same_rows(store.read(POSITIONS).drop("retail_net"), expected_df)


def test_upsert_recomputes_extent_when_partition_layout_differs(spark, store):
    updates_df = positions(spark, (JANUARY, 2, 8, 1))
    stale_extent = store.table(POSITIONS).measure(updates_df)
    Store(spark, store.root, "day", 3).upsert_positions(
        positions(spark, (JANUARY, 1, 7, 1))
    )
    store.upsert_positions(updates_df, stale_extent)
    assert read_prop_nets(store) == [(JANUARY, 2)]


def test_version_file_without_bucket_count_defaults_to_one_bucket(spark, store):
    Store(spark, store.root, buckets=1).upsert_positions(
        positions(spark, (JANUARY, 1, 7, 1))
    )
    versions_dir = Folder(spark, f"{store.root}/positions/versions")
    manifest = json.loads(versions_dir.read_text("0000000001.json")) | {"number": 2}
    del manifest["buckets"]
    versions_dir.publish_text("0000000002.json", json.dumps(manifest))
    store.upsert_positions(positions(spark, (JANUARY, 2, 8, None)))
    assert read_prop_nets(store) == [(JANUARY, 2)] and store.table(
        POSITIONS
    ).parts() == ["2024-01-01"]


def test_partitioning_scales_with_data_size():
    assert [choose_partitioning(n_bytes) for n_bytes in (0, 60 << 30, 25 << 40)] == [
        ("year", 4),
        ("month", 20),
        ("day", 410),
    ]


def test_new_keys_are_appended_until_partition_needs_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PART", 2)
    superseded_counts = []
    for day in (1, 2, 3):
        store.upsert_positions(positions(spark, (date(2024, 1, day), day, 7, 1)))
        superseded_counts.append(len(store.table(POSITIONS).superseded_paths()))
    assert superseded_counts == [0, 0, 2]
    assert collect_sorted_values(store.read(POSITIONS), "retail_net") == [-3, -2, -1]
