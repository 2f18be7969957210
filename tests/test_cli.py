"""Tests for the CLI, from ingestion to lookups. All documents are synthetic."""

import json
import os
from datetime import date

import pytest

from crowdside.cli import main
from crowdside.schemas import NET_COLUMNS, POSITIONS
from crowdside.sources.inputs import DEFAULT_PRODUCTS
from crowdside.sources.landing import write_landing_folder
from tests.documents import block, delimited, page, ratio_cells
from tests.support import create_df, utc, collect_sorted_values


@pytest.fixture
def command(spark, store, capsys):
    """Run a CLI command against the test store and return its exit code and printed rows."""

    def run(command_line):
        exit_code = main([*command_line.split(), "--store", store.root], spark)
        return exit_code, [
            json.loads(row) for row in capsys.readouterr().out.splitlines()
        ]

    return run


def write_download(spark, path, body, fetched_at):
    create_df(spark, "position_pages", [(1, 7, utc(fetched_at), body)]).write.parquet(
        str(path)
    )
    return path


def test_daily_workflow_end_to_end(spark, command, tmp_path):
    body = page(block(next(iter(DEFAULT_PRODUCTS))))
    pages_path = write_download(spark, tmp_path / "pages", body, "2025-04-19T07:05")
    stale_path = write_download(
        spark, tmp_path / "stale", delimited(ratio_cells()), "2025-04-19T07:05"
    )
    fresh_path = write_download(
        spark, tmp_path / "fresh", delimited(ratio_cells()), "2025-04-18T07:05"
    )

    def run_and_select(command_line, column):
        exit_code, rows = command(command_line)
        assert exit_code == 0
        return [row[column] for row in rows]

    assert run_and_select("report", "market_id") == []
    assert run_and_select(
        f"ingest-positions --input {pages_path}", "rows_inserted"
    ) == [0]
    assert run_and_select("preview --table quarantine/positions", "reason") == [
        "weekend"
    ]
    assert run_and_select(
        f"ingest-positions --input {pages_path} --force", "rows_inserted"
    ) == [1]
    assert command(f"ingest-ratios --input {stale_path}")[0] == 75
    assert run_and_select(
        f"ingest-ratios --input {fresh_path} --dry-run", "pc_oi_ratio"
    ) == [90.0]
    assert run_and_select("show-ratios", "pc_oi_ratio") == []
    assert command(
        f"stream-ratios --input {fresh_path} --checkpoint {tmp_path}/checkpoint"
    ) == (0, [])
    assert run_and_select("show-ratios --count 1", "pc_oi_ratio") == [90.0]
    assert (
        run_and_select("show", "retail_net")
        == run_and_select("show --product mtx", "retail_net")
        == [4650]
    )
    assert run_and_select("show-page", "html_content") == [body]
    assert run_and_select("show-page --date 2025-04-19", "html_content") == []
    assert run_and_select("repair", "finding") == []
    assert run_and_select("report --now 2025-04-18T16:00+08:00", "report_text")[
        0
    ].startswith("📊 期貨籌碼報告 (16:00:00)")


def test_loose_files_use_modification_time_as_fetch_time(command, tmp_path):
    folder = tmp_path / "downloads"
    mtime = utc("2025-04-18T07:05").timestamp()
    (folder / "april").mkdir(parents=True)
    contents = {
        "april/比率 1.csv": delimited(ratio_cells()).encode("big5"),
        "empty": b"",
        ".lock": b"",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    exit_code, (summary,) = command(f"ingest-ratios --input {folder} --loose-files 7")
    assert (
        exit_code,
        summary["market_id"],
        summary["n_accepted"],
        summary["n_malformed"],
    ) == (0, 7, 1, 1)


def test_stream_landing_skips_days_before_since(spark, command, tmp_path):
    """Two files are fetched just before midnight in market time, and two exactly at midnight."""
    fetch_times = ("2025-04-17T15:59", "2025-04-17T16:00")
    files = [
        (utc(time), content) for time in fetch_times for content in (b"", b"unreadable")
    ]
    rows = [(payload_id, 7, "ratios", *file) for payload_id, file in enumerate(files)]
    write_landing_folder(create_df(spark, "landing_files", rows), f"{tmp_path}/landing")
    stream_command = f"stream-landing --landing {tmp_path}/landing --checkpoint {tmp_path}/checkpoint"
    assert command(f"{stream_command} --since 2025-04-18 --max-file-age-days 7") == (
        0,
        [],
    )
    _, quarantined_rows = command("preview --table quarantine/ratios")
    assert sorted(row["payload_id"] for row in quarantined_rows) == [2, 3]


def test_builtin_query_is_written_as_parquet(spark, awkward, tmp_path):
    arguments = [
        "query",
        "daily_report",
        "--tables",
        awkward,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(arguments, spark) == 0
    assert "mtx_retail_net" in spark.read.parquet(f"{tmp_path}/out").columns


def test_wrong_schema_is_rejected_and_empty_input_returns_retry_exit_code(
    command, awkward, tmp_path
):
    with pytest.raises(ValueError, match="lacks body"):
        command(f"ingest-positions --input {awkward}/positions.parquet")
    assert command(f"ingest-ratios --input {tmp_path} --dry-run") == (75, [])


def test_count_below_one_is_a_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        command("show-ratios --count 0")


def test_lookups_support_market_filter_and_parquet_output(
    spark, awkward, capsys, tmp_path
):
    for subcommand in (
        "report",
        "lookup",
        "show",
        "show --product mtx",
        "show-ratios",
        "show-page",
    ):
        assert (
            main([*subcommand.split(), "--store", awkward, "--market", "2"], spark) == 0
        )
        printed_rows = map(json.loads, capsys.readouterr().out.splitlines())
        assert {row["market_id"] for row in printed_rows} == {2}
    assert (
        main(["show-page", "--store", awkward, "--output", f"{tmp_path}/pages"], spark)
        == 0
    )
    assert capsys.readouterr().out == ""
    assert spark.read.parquet(f"{tmp_path}/pages").count() == 4


def test_failure_exit_code_takes_precedence_over_retry_across_markets(
    spark, command, tmp_path
):
    bodies = enumerate([delimited(ratio_cells()), "unreadable"])
    rows = [(i, i, utc("2025-04-19T07:05"), body) for i, body in bodies]
    create_df(spark, "ratio_payloads", rows).write.parquet(f"{tmp_path}/payloads")
    assert command(f"ingest-ratios --input {tmp_path}/payloads --dry-run") == (3, [])


def test_shifted_page_is_ingested_using_inferred_net_column(spark, command, tmp_path):
    product_name = next(iter(DEFAULT_PRODUCTS))
    nets = ("5", "1", "-7")
    baseline_path = write_download(
        spark, tmp_path / "usual", page(block(product_name, nets)), "2025-04-18T07:05"
    )
    body = page(block(product_name, nets, before=13))
    shifted_path = write_download(spark, tmp_path / "shifted", body, "2025-04-18T08:05")

    command(f"ingest-positions --input {baseline_path}")
    command(f"infer-net-columns --input {shifted_path} --output {tmp_path}/columns")
    _, (summary,) = command(
        f"ingest-positions --input {shifted_path} --net-columns {tmp_path}/columns"
    )
    assert (summary["rows_unchanged"], summary["rows_modified"]) == (1, 0)
    assert command("verify-archive") == (0, [])


@pytest.fixture(scope="module")
def shifted_inputs(spark, tmp_path_factory):
    """Write a page with its net column shifted one cell right, in every CLI input format."""
    folder = tmp_path_factory.mktemp("shifted")
    fetched_at = utc("2025-04-18T07:05")
    body = page(block(next(iter(DEFAULT_PRODUCTS)), ("5", "1", "-7"), before=13))
    tables = {
        "position_pages": [(1, 7, fetched_at, body)],
        "ratio_payloads": [],
        "raw_pages": [(7, date(2025, 4, 18), body, fetched_at, 1)],
        "chat_events": [
            (1, 7, "admin", fetched_at, {"kind": "text", "body": "/reset_fut"})
        ],
        "admin_users": [("admin",)],
        "reload_downloads": [(1, 1, fetched_at, 200, body)],
    }
    for name, rows in tables.items():
        create_df(spark, name, rows).write.parquet(f"{folder}/{name}")
    net_columns_schema = (
        "market_id long, width int, net_index int, n_votes long, shifted boolean"
    )
    create_df(spark, net_columns_schema, [(7, 16, 13, 3, True)]).write.parquet(
        f"{folder}/columns"
    )
    files_df = create_df(
        spark, "landing_files", [(1, 7, "positions", fetched_at, body.encode())]
    )
    write_landing_folder(files_df, f"{folder}/landing")
    return folder


@pytest.mark.parametrize(
    "line",
    [
        "repair",
        "backfill --positions-input {0}/position_pages --ratios-input {0}/ratio_payloads "
        "--start 2025-01-01",
        "daily-run --landing {0}/landing --output {1}",
        "stream-positions --input {0}/position_pages --checkpoint {1}",
        "stream-landing --landing {0}/landing --checkpoint {1}",
        "answer-reloads --events {0}/chat_events --admins {0}/admin_users "
        "--input {0}/reload_downloads",
    ],
    ids=lambda line: line.split()[0],
)
def test_all_ingestion_commands_read_the_shifted_net_column(
    spark, command, store, shifted_inputs, tmp_path, line
):
    if line == "repair":
        store.upsert_raw_pages(spark.read.parquet(f"{shifted_inputs}/raw_pages"))
    command(
        f"{line} --net-columns {{0}}/columns".format(shifted_inputs, tmp_path / "run")
    )
    assert collect_sorted_values(store.read(POSITIONS), *NET_COLUMNS) == [(5, 1, -7)]


def test_audit_arrivals_fails_until_unlisted_files_are_added_to_a_manifest(
    spark, command, tmp_path
):
    files_df = create_df(
        spark, "landing_files", [(1, 7, "ratios", utc("2025-04-18"), b"")]
    )
    write_landing_folder(files_df, landing_dir := f"{tmp_path}/landing", collector=None)
    exit_code, (audit_row,) = command(f"audit-arrivals --landing {landing_dir}")
    assert (exit_code, audit_row["payload_id"], audit_row["status"]) == (1, 1, "stray")
    command(f"announce-strays --landing {landing_dir}")
    assert command(f"audit-arrivals --landing {landing_dir}") == (0, [])


def test_renamed_product_is_added_to_product_mapping(spark, command, store, tmp_path):
    new_name = f"{next(iter(DEFAULT_PRODUCTS))}*"
    fetched_at = "2025-04-18T07:05"
    existing_rows = [(7, "mtx", date(2025, 4, 18), 5, 1, -7, utc(fetched_at), 0)]
    store.upsert_positions(create_df(spark, "positions", existing_rows))
    pages_path = write_download(
        spark, tmp_path / "pages", page(block(new_name, ("5", "1", "-7"))), fetched_at
    )
    _, rows = command(f"extend-products --input {pages_path}")
    product_mapping = {row["product_name"]: row["product"] for row in rows}
    assert product_mapping == DEFAULT_PRODUCTS | {new_name: "mtx"}
