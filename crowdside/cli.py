"""The command line: loads, streams, lookups and reports on a store.

Rows print as JSON lines, or with ``--output`` are written to a folder as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdside import queries
from crowdside.operators import (
    chat,
    label_evidence,
    lookups,
    monitoring,
    net_columns,
    report,
)
from crowdside.operators.documents import POSITIONS_FEED, RATIOS_FEED
from crowdside.plans import daily_run, loads, maintenance
from crowdside.plans.market_lookup import (
    look_up_market,
    lookup_positions,
    lookup_ratios,
)
from crowdside.plans.reloads import execute_reloads
from crowdside.schemas import POSITIONS, RATIOS, RAW_PAGES, STORED_TABLE_SPECS
from crowdside.session import build_session
from crowdside.sources.arrival_audit import DELIVERED_STATUSES, audit_arrivals
from crowdside.sources.exports import write_snapshots
from crowdside.sources.inputs import (
    default_products,
    read_input,
    repartition_for_parsing,
)
from crowdside.sources.landing import announce_strays, decode_payloads, scan_loose_files
from crowdside.sources.scratch import checkpoint
from crowdside.sources.store import GRAINS, Store
from crowdside.streaming import activity, ingest, overdue, reports
from crowdside.streaming.runner import Run

# 75 is the conventional status for "temporary failure, try again later".
EXIT_CODES = {
    loads.Status.UPDATED: 0,
    loads.Status.FAILED: 1,
    loads.Status.FAILED_AND_WAITING: 3,
    loads.Status.NOT_UPDATED_YET: 75,
}


def collect_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``modules`` with the signature ``(spark, sf_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries from every module in ``crowdside.queries``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return collect_queries(
        *(importlib.import_module(info.name) for info in module_infos)
    )


def _count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_OPTIONS = {
    "store": {"required": True, "help": "root folder of the stored tables"},
    "grain": {
        "choices": GRAINS,
        "default": "month",
        "help": "period that splits new tables",
    },
    "buckets": {
        "type": _count,
        "default": Store.buckets,
        "help": "groups of markets that split each period of new tables",
    },
    "input": {"required": True, "help": "Parquet file or folder to read"},
    "loose-files": {
        "type": int,
        "metavar": "MARKET_ID",
        "help": "the input is not Parquet but a folder of this market's downloaded files",
    },
    "positions-input": {
        "required": True,
        "help": "Parquet input of the positions feed",
    },
    "ratios-input": {"required": True, "help": "Parquet input of the ratios feed"},
    "landing": {"required": True, "help": "landing folder of undecoded downloads"},
    "output": {
        "required": True,
        "help": "folder to write to; nothing in it is replaced",
    },
    "products": {
        "help": "Parquet table of tracked products; by default the two index futures"
    },
    "net-columns": {
        "help": "Parquet output of infer-net-columns, to read shifted layouts by"
    },
    "force": {"action": "store_true", "help": "also load pages fetched on a weekend"},
    "dry-run": {
        "action": "store_true",
        "help": "print the rows instead of storing them",
    },
    "all-markets": {
        "action": "store_true",
        "help": "wait also for stored markets that are silent",
    },
    "grace-minutes": {
        "type": int,
        "default": 60,
        "help": "how long after 15:05 ratios are due",
    },
    "start": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first report date to keep",
    },
    "date": {"type": date.fromisoformat, "help": "report date; by default the newest"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "time to stamp reports with; UTC if naive",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first day whose folders are searched for files",
    },
    "events": {"required": True, "help": "Parquet input of chat events"},
    "admins": {
        "required": True,
        "help": "Parquet table of the users who may force a reload",
    },
    "market": {"type": int, "help": "answer for this market alone"},
    "product": {"help": "product code, or '' for all products together"},
    "count": {"type": _count, "help": "number of rows"},
    "table": {"required": True, "choices": list(STORED_TABLE_SPECS)},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "interval": {
        "help": "keep running at this pace, such as '1 minute', instead of catching up"
    },
    "files-per-batch": {
        "type": _count,
        "help": "most input files to take into one batch",
    },
    "max-file-age-days": {
        "type": _count,
        "default": Run.max_file_age_days,
        "help": "forget and ignore files this much older than the newest one",
    },
}
_PARSING_OPTIONS = ("products", "net-columns")
_STREAM_OPTIONS = ("checkpoint", "interval", "files-per-batch", "max-file-age-days")

# Commands list options by their _OPTIONS key; a "?" suffix makes one optional and "!" required.
_REQUIRED_BY_SUFFIX = {"?": {"required": False}, "!": {"required": True}}
_LOOKUP_OPTIONS = ("market", "output?")
_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Callable], Callable]:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "ingest-positions", "input", "loose-files", *_PARSING_OPTIONS, "force", "output?"
)
def _ingest_positions(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load position pages and print what changed in each market."""
    pages = _read_documents(store, args, POSITIONS_FEED, "position_pages")
    products = _load_products(store, args)
    shifts = _load_shifts(store, args)
    return loads.ingest_positions(pages, store, products, args.force, shifts)


@_register_command(
    "ingest-ratios", "input", "loose-files", "dry-run", "all-markets", "output?"
)
def _ingest_ratios(store: Store, args: argparse.Namespace) -> int:
    """Load put/call downloads. Exits with 75 if a market is stale, 1 if one fails, 3 if both."""
    payloads = _read_documents(store, args, RATIOS_FEED, "ratio_payloads")
    expected_markets = store.read(RATIOS) if args.all_markets else None
    result = loads.ingest_ratios(payloads, store, args.dry_run, expected_markets)
    _write_or_print(result.rows if args.dry_run else result.markets, args.output)
    return EXIT_CODES[result.status()]


@_register_command(
    "backfill", "positions-input", "ratios-input", *_PARSING_OPTIONS, "start"
)
def _backfill(store: Store, args: argparse.Namespace) -> None:
    """Load archived documents of both feeds from a start date on."""
    pages = repartition_for_parsing(
        read_input(store.spark, args.positions_input, "position_pages")
    )
    payloads = repartition_for_parsing(
        read_input(store.spark, args.ratios_input, "ratio_payloads")
    )
    loads.backfill(
        pages,
        payloads,
        store,
        _load_products(store, args),
        args.start,
        _load_shifts(store, args),
    )


@_register_command("daily-run", "landing", *_PARSING_OPTIONS, "output", "now", "since")
def _daily_run(store: Store, args: argparse.Namespace) -> None:
    """Load the new files of a landing folder and publish every market's report."""
    products = _load_products(store, args)
    shifts = _load_shifts(store, args)
    daily_run.run_daily(
        args.landing,
        store,
        products,
        args.output,
        _resolve_now(args),
        args.since,
        shifts,
    )


@_register_command(
    "answer-reloads", "events", "admins", "input", *_PARSING_OPTIONS, "output?"
)
def _answer_reloads(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load the downloads that administrators' reload commands set off, and print the replies."""
    routed_commands = chat.route_chat_commands(
        read_input(store.spark, args.events, "chat_events"),
        read_input(store.spark, args.admins, "admin_users"),
    )
    downloads = read_input(store.spark, args.input, "reload_downloads")
    return execute_reloads(
        routed_commands,
        downloads,
        store,
        _load_products(store, args),
        _load_shifts(store, args),
    )


@_register_command("repair", *_PARSING_OPTIONS, "output?")
def _repair(store: Store, args: argparse.Namespace) -> DataFrame:
    """Repair the positions from the page archive and print the disagreements found."""
    return maintenance.repair_positions(
        store, _load_products(store, args), _load_shifts(store, args)
    )


@_register_command("report", "now", *_LOOKUP_OPTIONS)
def _report(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print every market's current report with its text."""
    return report.render_reports(
        daily_run.build_report_from_store(store, args.market), _resolve_now(args)
    )


@_register_command("lookup", "market!", "now", "output?")
def _lookup(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print one market's report, newest records and newest archived page."""
    return look_up_market(store, args.market, _resolve_now(args))


@_register_command("export-snapshots", "output")
def _export_snapshots(store: Store, args: argparse.Namespace) -> None:
    """Write every market's three newest records as JSON lines."""
    snapshots = report.get_latest_snapshot(store.read(POSITIONS), store.read(RATIOS))
    write_snapshots(report.export_json(snapshots), args.output)


@_register_command("show", "product", "count", "products", *_LOOKUP_OPTIONS)
def _show(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print a product's newest positions, or without one the newest of every tracked product."""
    if args.product is None:
        positions = store.read(POSITIONS, args.market)
        return lookups.latest_per_product(positions, _load_products(store, args))
    return lookup_positions(store, args.market, args.product, args.count or 1)


@_register_command("show-ratios", "count", *_LOOKUP_OPTIONS)
def _show_ratios(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print each market's newest put/call rows, five by default."""
    return lookup_ratios(store, args.market, args.count or 5)


@_register_command("show-page", "date", *_LOOKUP_OPTIONS)
def _show_page(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print each market's archived page of a date, or its newest one."""
    archive = store.table(RAW_PAGES)
    if args.date:
        return archive.read_day(args.date, args.market)
    return archive.read_latest(args.market)


@_register_command("show-replaced-pages", "output?")
def _show_replaced_pages(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the archived pages that a newer download has replaced."""
    return store.table(RAW_PAGES).read_replaced()


@_register_command("verify-archive", "output?")
def _verify_archive(store: Store, args: argparse.Namespace) -> int:
    """Print the archived pages that are missing, altered or repeated. Exits with 1 if any is."""
    return _report_violations(store.table(RAW_PAGES).verify(), args.output)


@_register_command("infer-net-columns", "input", "products", "output?")
def _infer_net_columns(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print which value cell agrees with the stored nets, in each layout of each market's pages."""
    pages = repartition_for_parsing(
        read_input(store.spark, args.input, "position_pages")
    )
    leg_cells = net_columns.extract_leg_cells(pages, _load_products(store, args))
    return net_columns.infer_net_columns(leg_cells, store.read(POSITIONS))


@_register_command("suggest-products", "input", "products", "output?")
def _suggest_products(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the tracked product that each unknown label of the pages probably means."""
    pages = repartition_for_parsing(
        read_input(store.spark, args.input, "position_pages")
    )
    return monitoring.suggest_label_products(pages, _load_products(store, args))


@_register_command("confirm-products", "input", "products", "output?")
def _confirm_products(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print whether the stored nets confirm the product that each unknown label resembles."""
    pages = repartition_for_parsing(
        read_input(store.spark, args.input, "position_pages")
    )
    products = _load_products(store, args)
    return label_evidence.confirm_label_products(pages, products, store.read(POSITIONS))


@_register_command("extend-products", "input", "products", "output?")
def _extend_products(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the tracked products with the confirmed labels as further names, for --products."""
    confirmations = _confirm_products(store, args)
    return label_evidence.with_confirmed_labels(
        _load_products(store, args), confirmations
    )


@_register_command("preview", "table", "count", "output?")
def _preview(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the newest rows of any stored table, five by default."""
    table = store.table(args.table)
    count = args.count or 5
    return lookups.preview_table(table.read_newest(count), table.spec, count).drop(
        "row_json"
    )


@_register_command("list-superseded", "table")
def _list_superseded(store: Store, args: argparse.Namespace) -> None:
    """Print the folders that a table no longer reads, for a retention job to expire."""
    for path in store.table(args.table).superseded_paths():
        print(path)


@_register_command("stream-positions", "input", *_PARSING_OPTIONS, *_STREAM_OPTIONS)
def _stream_positions(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Load position pages as they arrive."""
    products = _load_products(store, args)
    shifts = _load_shifts(store, args)
    return ingest.stream_positions(
        args.input, store, products, _build_run_config(args), shifts
    )


@_register_command("stream-ratios", "input", *_STREAM_OPTIONS)
def _stream_ratios(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Load put/call downloads as they arrive."""
    return ingest.stream_ratios(args.input, store, _build_run_config(args))


@_register_command(
    "stream-landing", "landing", *_PARSING_OPTIONS, "since", *_STREAM_OPTIONS
)
def _stream_landing(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Load both feeds as their files are announced in a landing folder."""
    products = _load_products(store, args)
    shifts = _load_shifts(store, args)
    return ingest.stream_landing(
        args.landing, store, products, _build_run_config(args), args.since, shifts
    )


@_register_command("announce-strays", "landing", "since")
def _announce_strays(store: Store, args: argparse.Namespace) -> None:
    """Announce the files of a landing folder that no manifest names, for the stream to load."""
    announce_strays(store.spark, args.landing, args.since)


@_register_command("audit-arrivals", "landing", "since", "output?")
def _audit_arrivals(store: Store, args: argparse.Namespace) -> int:
    """Print the landed or announced files that the stream cannot load. Exits with 1 if any."""
    audit_df = audit_arrivals(store.spark, args.landing, args.since)
    return _report_violations(
        audit_df.where(~audit_df["status"].isin(*DELIVERED_STATUSES)), args.output
    )


@_register_command("stream-overdue", "input", "grace-minutes", *_STREAM_OPTIONS)
def _stream_overdue(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Keep the alerts current for markets whose ratios are overdue."""
    return overdue.stream_overdue_markets(
        args.input, store, _build_run_config(args), args.grace_minutes
    )


@_register_command(
    "stream-latest-report", "positions-input", "ratios-input", *_STREAM_OPTIONS
)
def _stream_latest_report(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Keep every market's report current from typed rows."""
    return reports.stream_latest_report(
        args.positions_input, args.ratios_input, store, _build_run_config(args)
    )


@_register_command(
    "stream-day-ready", "positions-input", "ratios-input", *_STREAM_OPTIONS
)
def _stream_day_ready(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Record when each market's report for a date is complete."""
    return reports.stream_day_ready(
        args.positions_input, args.ratios_input, store, _build_run_config(args)
    )


@_register_command("stream-retry-sessions", "input", *_STREAM_OPTIONS)
def _stream_retry_sessions(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Group ratio downloads into bursts of retries."""
    return activity.stream_retry_sessions(args.input, store, _build_run_config(args))


@_register_command("stream-report-demand", "input", *_STREAM_OPTIONS)
def _stream_report_demand(store: Store, args: argparse.Namespace) -> StreamingQuery:
    """Count chat messages and report requests per market and hour."""
    return activity.stream_report_demand(args.input, store, _build_run_config(args))


def _read_documents(
    store: Store, args: argparse.Namespace, feed: str, table: str
) -> DataFrame:
    if args.loose_files is None:
        return repartition_for_parsing(read_input(store.spark, args.input, table))
    return decode_payloads(
        scan_loose_files(store.spark, args.input, feed, args.loose_files)
    )


def _load_products(store: Store, args: argparse.Namespace) -> DataFrame:
    if args.products:
        return read_input(store.spark, args.products, "products")
    return default_products(store.spark)


def _load_shifts(store: Store, args: argparse.Namespace) -> DataFrame | None:
    if args.net_columns:
        return net_columns.filter_confirmed_shifts(
            store.spark.read.parquet(args.net_columns)
        )
    return None


def _resolve_now(args: argparse.Namespace) -> datetime:
    return args.now or datetime.now(timezone.utc)


def _build_run_config(args: argparse.Namespace) -> Run:
    max_age = args.max_file_age_days
    return Run(
        args.checkpoint, args.interval, args.files_per_batch, max_file_age_days=max_age
    )


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` as Parquet from the executors, or print it as JSON lines if no path is given."""
    if output_path:
        df.write.parquet(output_path)
        return
    for (line,) in df.select(lookups.row_json(df)).toLocalIterator():
        print(line)


def _report_violations(violations: DataFrame, output_path: str | None) -> int:
    violations = checkpoint(violations)
    _write_or_print(violations, output_path)
    return 0 if violations.isEmpty() else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crowdside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("store", "grain", "buckets", *options):
            flag = option.rstrip("?!")
            subparser.add_argument(
                f"--{flag}", **_OPTIONS[flag] | _REQUIRED_BY_SUFFIX.get(option[-1], {})
            )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query and write it as Parquet."
    )
    query_parser.add_argument(
        "name", choices=sorted(get_builtin_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder with each input as <name>.parquet"
    )
    query_parser.add_argument("--output", **_OPTIONS["output"])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(f"crowdside {args.command}")
    if args.command == "query":
        get_builtin_queries()[args.name](spark, args.tables).write.parquet(args.output)
        return 0
    handler, _ = _COMMANDS[args.command]
    result = handler(Store(spark, args.store, args.grain, args.buckets), args)
    if isinstance(result, DataFrame):
        _write_or_print(result, args.output)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    return result if isinstance(result, int) else 0
