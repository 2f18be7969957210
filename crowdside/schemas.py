"""Explicit schemas and keys for all input and stored tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

INSTITUTIONS = ("prop", "itf", "foreign")
NET_COLUMNS = tuple(f"{institution}_net" for institution in INSTITUTIONS)

# Numeric columns of a put/call table, in source order after the date column.
FIGURE_COLUMNS = (
    "put_volume",
    "call_volume",
    "pc_volume_ratio",
    "put_oi",
    "call_oi",
    "pc_oi_ratio",
)
PUBLISHED_RATIO_COLUMNS = ("pc_volume_ratio", "pc_oi_ratio")

# Product codes for the mini and micro index futures, the two products shown in the report.
MINI, MICRO = "mtx", "imtx"

SERIES_KEY = ("market_id", "product")
POSITION_KEY = (*SERIES_KEY, "report_date")
MARKET_DAY_KEY = ("market_id", "report_date")

# Version ordering for rows with the same key: the row that sorts last is the latest.
VERSION_COLUMNS = ("fetched_at", "payload_id")

_NETS_DDL = "prop_net bigint, itf_net bigint, foreign_net bigint"
_FIGURES_DDL = (
    "put_volume bigint, call_volume bigint, pc_volume_ratio double, "
    "put_oi bigint, call_oi bigint, pc_oi_ratio double"
)
_DOWNLOAD_DDL = "payload_id bigint, market_id bigint, fetched_at timestamp"
_VERSION_DDL = "fetched_at timestamp, payload_id bigint"

DOCUMENT_SCHEMA = f"{_DOWNLOAD_DDL}, body string"

INPUT_SCHEMAS = {
    "position_pages": DOCUMENT_SCHEMA,
    "ratio_payloads": DOCUMENT_SCHEMA,
    "landing_files": (
        "payload_id bigint, market_id bigint, feed string, fetched_at timestamp, raw_bytes binary"
    ),
    "positions": f"market_id bigint, product string, report_date date, {_NETS_DDL}, {_VERSION_DDL}",
    "ratios": f"market_id bigint, report_date date, {_FIGURES_DDL}, {_VERSION_DDL}",
    "raw_pages": f"market_id bigint, report_date date, html_content string, {_VERSION_DDL}",
    "position_updates": f"{_DOWNLOAD_DDL}, product string, report_date date, {_NETS_DDL}",
    "ratio_updates": f"{_DOWNLOAD_DDL}, row_idx int, report_date date, {_FIGURES_DDL}",
    "chat_events": (
        "event_id bigint, market_id bigint, user_id string, sent_at timestamp, "
        "message struct<kind: string, body: string>"
    ),
    "reload_downloads": (
        "payload_id bigint, event_id bigint, fetched_at timestamp, http_status int, body string"
    ),
    "products": "product_name string, product string",
    "admin_users": "user_id string",
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table's flat schema, unique key and date or timestamp partition column.

    ``by_market`` additionally partitions the table by market. ``is_bulky`` makes its time
    partitions one level finer than those of the other tables in the store.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    dated_by: str | None = None
    by_market: bool = False
    is_bulky: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))


POSITIONS = TableSpec(
    "positions",
    f"market_id bigint, product string, report_date date, {_NETS_DDL}, retail_net bigint, {_VERSION_DDL}",
    keys=POSITION_KEY,
    dated_by="report_date",
    by_market=True,
)
RATIOS = TableSpec(
    "ratios",
    INPUT_SCHEMAS["ratios"],
    keys=MARKET_DAY_KEY,
    dated_by="report_date",
    by_market=True,
)

# The logical view of the page archive, followed by its two physical tables.
RAW_PAGES = TableSpec(
    "raw_pages", INPUT_SCHEMAS["raw_pages"], keys=MARKET_DAY_KEY, dated_by="report_date"
)
PAGE_ENTRIES = TableSpec(
    "archive/entries",
    f"market_id bigint, report_date date, digest string, {_VERSION_DDL}",
    keys=MARKET_DAY_KEY,
    dated_by="report_date",
    by_market=True,
)
PAGE_CONTENTS = TableSpec(
    "archive/contents",
    "report_date date, digest string, html_content string",
    keys=("report_date", "digest"),
    dated_by="report_date",
    is_bulky=True,
)

# Each feed has its own quarantine table, so the two loads never write to the same table.
QUARANTINED_PAGES = TableSpec(
    "quarantine/positions",
    f"feed string, {_DOWNLOAD_DDL}, reason string, body string",
    keys=("payload_id",),
    dated_by="fetched_at",
)
QUARANTINED_PAYLOADS = TableSpec(
    "quarantine/ratios",
    f"feed string, {_DOWNLOAD_DDL}, reason string, newest_date date, body string",
    keys=("payload_id",),
    dated_by="fetched_at",
)
FAILED_RELOADS = TableSpec(
    "quarantine/reloads",
    f"event_id bigint, sent_at timestamp, {_DOWNLOAD_DDL}, "
    "http_status int, outcome string, body string",
    keys=("event_id",),
    dated_by="sent_at",
)

# Landing files that a daily run has already processed.
FILE_LEDGER = TableSpec(
    "ledgers/files",
    "feed string, payload_id bigint, fetched_at timestamp",
    keys=("feed", "payload_id"),
    dated_by="fetched_at",
)

# Materialized views maintained by the streaming jobs, and their ledgers of processed records.
LATEST_REPORTS = TableSpec(
    "latest_reports",
    "market_id bigint, report_date date, imtx_date date, ratio_date date, pc_oi_ratio double, "
    "mtx_retail_net bigint, imtx_retail_net bigint, "
    "prop_net bigint, itf_net bigint, foreign_net bigint, inst_net bigint",
    keys=("market_id",),
)
READY_DAYS = TableSpec(
    "ready_days",
    "market_id bigint, report_date date, mtx_at timestamp, imtx_at timestamp, "
    "ratio_at timestamp, ready_at timestamp, waited_for string",
    keys=MARKET_DAY_KEY,
    dated_by="report_date",
)
MESSAGE_LEDGER = TableSpec(
    "ledgers/messages",
    "event_id bigint, market_id bigint, sent_at timestamp, command string, entered_in int",
    keys=("event_id",),
    dated_by="sent_at",
)
REPORT_DEMAND = TableSpec(
    "report_demand",
    "market_id bigint, hour_start timestamp, n_messages bigint, n_report_requests bigint",
    keys=("market_id", "hour_start"),
    dated_by="hour_start",
)
ATTEMPT_LEDGER = TableSpec(
    "ledgers/attempts",
    "payload_id bigint, market_id bigint, fetched_at timestamp, reason string, entered_in int",
    keys=("payload_id",),
    dated_by="fetched_at",
)
RETRY_SESSIONS = TableSpec(
    "retry_sessions",
    "market_id bigint, session_start timestamp, session_end timestamp, "
    "n_attempts bigint, n_stale bigint, n_malformed bigint, succeeded boolean",
    keys=("market_id", "session_start"),
    dated_by="session_start",
)
DEADLINE_LEDGER = TableSpec(
    "ledgers/deadlines",
    f"{_DOWNLOAD_DDL}, reason string",
    keys=("payload_id",),
    dated_by="fetched_at",
    is_bulky=True,
)
OVERDUE_MARKETS = TableSpec(
    "overdue_markets",
    "market_id bigint, due_date date, n_attempts bigint, cause string, recovered_at timestamp",
    keys=("market_id", "due_date"),
    dated_by="due_date",
)

STORED_TABLE_SPECS = {
    spec.name: spec
    for spec in (
        POSITIONS,
        RATIOS,
        RAW_PAGES,
        PAGE_ENTRIES,
        PAGE_CONTENTS,
        QUARANTINED_PAGES,
        QUARANTINED_PAYLOADS,
        FAILED_RELOADS,
        FILE_LEDGER,
        LATEST_REPORTS,
        READY_DAYS,
        MESSAGE_LEDGER,
        REPORT_DEMAND,
        ATTEMPT_LEDGER,
        RETRY_SESSIONS,
        DEADLINE_LEDGER,
        OVERDUE_MARKETS,
    )
}
