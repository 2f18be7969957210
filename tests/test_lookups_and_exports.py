"""Tests for table previews, row limits and the snapshot export."""

import json
import math
from datetime import date, datetime

import pytest

from crowdside.operators import lookups, report
from crowdside.queries.lookups import preview_stored_tables
from crowdside.schemas import POSITIONS, RATIOS
from crowdside.sources import exports
from crowdside.sources.store import Store
from tests.support import assert_same_rows, load, collect_rows


def test_preview_returns_five_latest_rows_with_all_columns(spark, tables):
    previews = sorted(
        collect_rows(preview_stored_tables(spark, tables)),
        key=lambda row: row["row_rank"],
    )
    for table_name in ("positions", "ratios", "raw_pages"):
        stored_rows = sorted(
            load(tables, table_name),
            key=lambda row: (
                date.max - row["report_date"],
                row["market_id"],
                row.get("product"),
            ),
        )
        table_previews = [row for row in previews if row["table_name"] == table_name]
        for rank, (preview, row) in enumerate(
            zip(table_previews, stored_rows[:5], strict=True), start=1
        ):
            parsed_row = json.loads(preview.pop("row_json"))
            parsed_row["report_date"] = date.fromisoformat(parsed_row["report_date"])
            parsed_row["fetched_at"] = datetime.fromisoformat(parsed_row["fetched_at"])
            non_finite_as_null = {
                key: None
                for key, v in row.items()
                if isinstance(v, float) and not math.isfinite(v)
            }
            assert parsed_row == row | non_finite_as_null
            assert preview == {key: row.get(key) for key in preview} | {
                "table_name": table_name,
                "row_rank": rank,
            }


def test_count_below_one_raises_and_none_returns_all_rows(spark, awkward):
    store = Store(spark, awkward)
    with pytest.raises(ValueError, match="at least 1"):
        lookups.latest_ratios(store.read(RATIOS), 0)
    with pytest.raises(ValueError, match="at least 1"):
        lookups.latest_positions(store.read(POSITIONS), "mtx", -1)
    ranked_df = lookups.latest_positions(store.read(POSITIONS), count=None)
    assert ranked_df.count() == len(load(awkward, "positions"))
    top_n_df = lookups.latest_positions(store.read(POSITIONS), count=20)
    assert_same_rows(ranked_df.where("row_rank <= 20"), top_n_df)


def test_snapshots_round_trip_with_declared_schema(spark, tables, tmp_path):
    store = Store(spark, tables)
    output_dir = str(tmp_path / "snapshots")
    snapshots_df = report.export_json(
        report.get_latest_snapshot(store.read(POSITIONS), store.read(RATIOS))
    )
    exports.write_snapshots(snapshots_df, output_dir)
    assert_same_rows(
        report.export_json(exports.read_snapshots(spark, output_dir)), snapshots_df
    )
    records = [json.loads(line) for (line,) in spark.read.text(output_dir).collect()]
    assert {record["market_id"]: record["snapshot"] for record in records} == {
        market_id: json.loads(text) for market_id, text in snapshots_df.collect()
    }
