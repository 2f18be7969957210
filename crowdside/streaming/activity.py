"""Streaming counts of chat messages and download attempts, with exactly-once semantics.

An event may be redelivered at any time, so deduplicating in Spark's state store would require
unbounded state. Event IDs are stored in a ledger table instead. Duplicates share a timestamp, so
each batch is checked only against the ledger partitions that it falls in.

Aggregates are updated from the ledger rather than the stream, and commit the last processed ledger
version atomically with their rows. Wherever a job stops, its next batch applies exactly the
unprocessed entries, even if the streaming checkpoint has been lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdside.functions.clock import time_bucket_start, time_bucket_index
from crowdside.operators.chat import parse_text_messages
from crowdside.operators.documents import DOWNLOAD_KEY
from crowdside.operators.ratio_payloads import validate_payloads
from crowdside.schemas import (
    ATTEMPT_LEDGER,
    MESSAGE_LEDGER,
    REPORT_DEMAND,
    RETRY_SESSIONS,
    TableSpec,
)
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.store import Store, Table
from crowdside.streaming.runner import Run, with_cached_batch

SESSION_GAP_SECONDS = 30 * 60

# Takes a table and new ledger entries; returns the partitions to replace and their new rows.
AggregateUpdater = Callable[[Table, DataFrame], tuple[set[str], DataFrame]]


def stream_report_demand(inbox: str, store: Store, run: Run) -> StreamingQuery:
    """Maintain ``REPORT_DEMAND``: text message and report request counts per market and hour."""
    messages = parse_text_messages(run.read(store.spark, inbox, "chat_events")).drop(
        "user_id"
    )
    return run.start(
        messages,
        _make_ledger_writer(
            store, MESSAGE_LEDGER, REPORT_DEMAND, _update_report_demand
        ),
    )


def stream_retry_sessions(inbox: str, store: Store, run: Run) -> StreamingQuery:
    """Maintain ``RETRY_SESSIONS``: each market's ratio download attempts, grouped into sessions."""
    write_attempts = _make_ledger_writer(
        store, ATTEMPT_LEDGER, RETRY_SESSIONS, _update_retry_sessions
    )

    def write_batch(payloads: DataFrame) -> None:
        write_attempts(
            validate_payloads(repartition_for_parsing(payloads)).select(
                *DOWNLOAD_KEY, "reason"
            )
        )

    return run.start(run.read(store.spark, inbox, "ratio_payloads"), write_batch)


def _make_ledger_writer(
    store: Store,
    ledger_spec: TableSpec,
    view_spec: TableSpec,
    update_aggregate: AggregateUpdater,
) -> Callable[[DataFrame], None]:
    def write_batch(events: DataFrame) -> None:
        ledger = store.table(ledger_spec)
        view = store.table(view_spec)
        ledger.insert_missing(
            events.withColumn("entered_in", F.lit(ledger.version.number + 1))
        )
        processed_version = view.version.source_version
        if processed_version < ledger.version.number:
            new_entries = ledger.read_written_after(processed_version).where(
                F.col("entered_in") > processed_version
            )
            view.replace(
                *update_aggregate(view, new_entries),
                source_version=ledger.version.number,
            )

    return with_cached_batch(write_batch)


def _update_report_demand(
    demand: Table, messages: DataFrame
) -> tuple[set[str], DataFrame]:
    increments = messages.select(
        "market_id",
        time_bucket_start("sent_at", 3600).alias("hour_start"),
        F.lit(1).alias("n_messages"),
        F.col("command").eqNullSafe("report").cast("int").alias("n_report_requests"),
    )
    parts = demand.parts_of(increments)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_messages", "n_report_requests")
    )
    counts = demand.read(parts).unionByName(increments)
    return parts, counts.groupBy(*REPORT_DEMAND.keys).agg(*sum_exprs)


def _update_retry_sessions(
    sessions: Table, attempts: DataFrame
) -> tuple[set[str], DataFrame]:
    # Pre-aggregate by gap-sized time bucket, since attempts in one bucket always share a session.
    reason = F.col("reason")
    partial_sessions = (
        attempts.groupBy(
            "market_id",
            time_bucket_index("fetched_at", SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            F.count("*").alias("n_attempts"),
            F.count_if(reason == "stale").alias("n_stale"),
            F.count_if(reason != "stale").alias("n_malformed"),
            F.bool_or(reason.isNull()).alias("succeeded"),
        )
        .drop("slot")
    )
    fetched_seconds = F.unix_seconds("fetched_at")
    min_seconds, max_seconds = attempts.agg(
        F.min(fetched_seconds), F.max(fetched_seconds)
    ).first()
    if min_seconds is None:
        return set(), partial_sessions
    candidate_sessions = sessions.read().where(
        (
            F.col("session_end")
            >= F.timestamp_seconds(F.lit(min_seconds - SESSION_GAP_SECONDS))
        )
        & (
            F.col("session_start")
            <= F.timestamp_seconds(F.lit(max_seconds + SESSION_GAP_SECONDS + 1))
        )
    )
    parts = sessions.parts_of(candidate_sessions)
    return parts, merge_sessions(sessions.read(parts).unionByName(partial_sessions))


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each market's intervals that overlap or are at most the session gap apart.

    Each interval is a whole session or time bucket, so even the busiest market has fewer than
    100 per day.
    """
    market_window = Window.partitionBy("market_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    gap = F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    return (
        intervals.withColumn(
            "opens_at",
            F.when(prev_max_end.isNull() | (start > prev_max_end + gap), start),
        )
        .withColumn("session_start", F.max("opens_at").over(market_window))
        .groupBy(*RETRY_SESSIONS.keys)
        .agg(
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("n_attempts", "n_stale", "n_malformed")
            ),
            F.bool_or("succeeded").alias("succeeded"),
        )
    )
