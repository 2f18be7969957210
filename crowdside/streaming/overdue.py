"""Alerts for markets whose ratios are overdue, including markets that send no data.

Every weekday has a deadline: the publication time plus a grace period. A market is overdue for a
day if none of that day's downloads was accepted by then. Detection takes two streaming stages:

1. Each batch of downloads is inserted into a ledger, from which the affected days are aggregated.
   This deduplicates downloads and reduces even the busiest market to one row per day.
2. A stateful operator stores each market's daily stats and sets a timeout at its next deadline. The
   watermark is the latest fetch time across all markets, so an inactive market times out once
   another market's download advances the watermark past the deadline.

The stats use that latest fetch time as their event time, so the watermark never drops them, however
late the downloads are. They are totals rather than increments, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crowdside.functions.clock import (
    MARKET_OFFSET_SECONDS,
    PUBLICATION_SECOND_OF_DAY,
    local_day,
)
from crowdside.operators.documents import DOWNLOAD_KEY
from crowdside.operators.ratio_payloads import validate_payloads
from crowdside.operators.skew import get_shuffle_partitions
from crowdside.schemas import DEADLINE_LEDGER, OVERDUE_MARKETS, RATIOS
from crowdside.session import overridden
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.scratch import checkpoint
from crowdside.sources.store import Store
from crowdside.streaming.runner import Run

_DAY_MILLIS = 86_400_000
_NEVER_TIMESTAMP = 1 << 62

_DAILY_STATS_SCHEMA = (
    "market_id long, day long, n_attempts long, n_stale long, accepted_at long, late_at long, "
    "clock timestamp"
)
_STATE_SCHEMA = "tallies array<array<long>>, first_open_day long"
_ALERT_SCHEMA = "market_id long, day int, n_attempts long, cause string, recovered long"


class _DailyStats(NamedTuple):
    """On-time attempt counts and the first on-time and late accepted fetches per market and day."""

    n_attempts: int = 0
    n_stale: int = 0
    accepted_at: int = _NEVER_TIMESTAMP
    late_at: int = _NEVER_TIMESTAMP


def stream_overdue_markets(
    inbox: str,
    store: Store,
    run: Run,
    grace_minutes: int = 60,
    expected: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``OVERDUE_MARKETS`` from the ratio downloads that arrive in ``inbox``.

    The ``expected`` markets, by default those with stored ratios at job start, are monitored from
    the earliest day of any download; other markets from their own first download. An alert's
    ``cause`` is ``silent``, ``stale`` or ``malformed``, and ``recovered_at`` is the first accepted
    fetch after its deadline. Late-arriving downloads update or retract alerts. Holidays count as
    weekdays. Changing the grace period requires a new checkpoint and store.
    """
    if not 0 <= PUBLICATION_SECOND_OF_DAY + 60 * grace_minutes < _DAY_MILLIS // 1000:
        raise ValueError("the deadline has to fall on the day of publication")
    deadline_offset_ms = 1000 * (
        PUBLICATION_SECOND_OF_DAY + 60 * grace_minutes - MARKET_OFFSET_SECONDS
    )
    expected_markets = (
        (store.read(RATIOS) if expected is None else expected)
        .select("market_id")
        .distinct()
    )
    stats_dir, seeded_day = f"{run.checkpoint}/tallies", None

    def write_batch(payloads: DataFrame) -> None:
        nonlocal seeded_day
        attempts = validate_payloads(
            repartition_for_parsing(payloads.dropna(subset=list(DOWNLOAD_KEY)))
        )
        attempts = checkpoint(_with_day(attempts.select(*DOWNLOAD_KEY, "reason")))
        ledger = store.table(DEADLINE_LEDGER)
        extent = ledger.measure(attempts)
        if not extent["parts"]:
            return
        ledger.insert_missing(attempts, extent)
        boundary_attempts = _with_day(
            ledger.read({min(ledger.parts()), max(ledger.parts())})
        )
        first_day, latest_fetch_us = boundary_attempts.agg(
            F.min("day"), F.max(F.unix_micros("fetched_at"))
        ).first()

        affected_keys = attempts.select("market_id", "day").distinct()
        daily_stats = _aggregate_daily_stats(
            _with_day(ledger.read(extent["parts"])), deadline_offset_ms
        )
        daily_stats = daily_stats.join(affected_keys, ["market_id", "day"], "left_semi")
        if first_day != seeded_day:
            default_cols = (
                F.lit(value).cast("long") for value in (first_day, *_DailyStats())
            )
            daily_stats = daily_stats.union(
                expected_markets.dropna().select("market_id", *default_cols)
            )
        # Watermarks have millisecond precision; round up so any fetch after a deadline passes it.
        event_time = F.timestamp_millis(F.lit(-(-latest_fetch_us // 1000) + 1))
        daily_stats.withColumn("clock", event_time).write.mode("append").parquet(
            stats_dir
        )
        _run_alert_stream(stats_dir, store, run, deadline_offset_ms)
        seeded_day = first_day

    return run.start(run.read(store.spark, inbox, "ratio_payloads"), write_batch)


def _with_day(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("day", F.unix_date(local_day("fetched_at")).cast("long"))


def _aggregate_daily_stats(attempts: DataFrame, deadline_offset_ms: int) -> DataFrame:
    fetched_us = F.unix_micros("fetched_at")
    reason = F.col("reason")
    is_on_time = fetched_us <= 1000 * (F.col("day") * _DAY_MILLIS + deadline_offset_ms)
    return attempts.groupBy("market_id", "day").agg(
        F.count_if(is_on_time).alias("n_attempts"),
        F.count_if(is_on_time & (reason == "stale")).alias("n_stale"),
        F.min(
            F.when(reason.isNull() & is_on_time, fetched_us).otherwise(_NEVER_TIMESTAMP)
        ).alias("accepted_at"),
        F.min(
            F.when(reason.isNull() & ~is_on_time, fetched_us).otherwise(
                _NEVER_TIMESTAMP
            )
        ).alias("late_at"),
    )


def _run_alert_stream(
    stats_dir: str, store: Store, run: Run, deadline_offset_ms: int
) -> None:
    """Run new daily stats through the stateful operator, then process the resulting timeouts."""

    def emit_alerts(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        rows = [
            (*key, *alert)
            for alert in _update_market_state(pdf_iter, state, deadline_offset_ms)
        ]
        if rows:
            yield pd.DataFrame(rows, columns=_ALERT_SCHEMA.split()[::2])

    def write_batch(batch_df: DataFrame) -> None:
        store.table(OVERDUE_MARKETS).overwrite_keys(
            checkpoint(batch_df), F.col("cause").isNull()
        )

    recovered_us = F.col("recovered")
    alert_updates = (
        store.spark.readStream.schema(_DAILY_STATS_SCHEMA)
        .parquet(stats_dir)
        .withWatermark("clock", "1 millisecond")
        .groupBy("market_id")
        .applyInPandasWithState(
            emit_alerts,
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("due_date", F.date_from_unix_date("day"))
        .withColumn(
            "recovered_at",
            F.timestamp_micros(F.when(recovered_us < _NEVER_TIMESTAMP, recovered_us)),
        )
    )
    num_partitions = run.state_partitions or get_shuffle_partitions(alert_updates)
    with overridden(store.spark, {"spark.sql.shuffle.partitions": num_partitions}):
        query = Run(f"{run.checkpoint}/watcher").start(alert_updates, write_batch)
    query.awaitTermination()


def _update_market_state(
    pdf_iter: Iterator[pd.DataFrame], state: GroupState, deadline_offset_ms: int
) -> list[tuple]:
    """Apply new stats or a timeout and return the changed alerts. A null cause is a retraction."""
    stored_stats, first_open_day = state.get if state.exists else ([], 0)
    stats_by_day = {day: _DailyStats(*stats) for day, *stats in stored_stats}
    old_alerts, affected_days = _compute_alerts(stats_by_day, first_open_day), set()
    for pdf in () if state.hasTimedOut else pdf_iter:
        for day, *new_stats in pdf[["day", *_DailyStats._fields]].to_numpy().tolist():
            old_stats = stats_by_day.get(day, _DailyStats())
            stats_by_day[day] = _DailyStats(
                *map(max, old_stats[:2], new_stats[:2]),
                *map(min, old_stats[2:], new_stats[2:]),
            )
            affected_days.add(day)

    first_open_day = -(
        (deadline_offset_ms - state.getCurrentWatermarkMs()) // _DAY_MILLIS
    )
    next_due_day = next(
        filter(_is_weekday, count(max(first_open_day, min(stats_by_day))))
    )
    state.update(
        ([[day, *stats] for day, stats in stats_by_day.items()], first_open_day)
    )
    state.setTimeoutTimestamp(next_due_day * _DAY_MILLIS + deadline_offset_ms)
    new_alerts = _compute_alerts(stats_by_day, first_open_day)
    affected_days |= {
        day for day in new_alerts if new_alerts[day] != old_alerts.get(day)
    }
    return [
        (day, *new_alerts.get(day, (0, None, _NEVER_TIMESTAMP)))
        for day in affected_days
    ]


def _compute_alerts(
    stats_by_day: dict[int, _DailyStats], first_open_day: int
) -> dict[int, tuple[int, str, int]]:
    """Map each overdue day before ``first_open_day`` to its attempts, cause and recovery time."""
    open_day_accept_times = (
        min(stats[2:]) for day, stats in stats_by_day.items() if day >= first_open_day
    )
    alerts = {}
    recovered_at = min(open_day_accept_times, default=_NEVER_TIMESTAMP)
    for day in reversed(
        range(min(stats_by_day, default=first_open_day), first_open_day)
    ):
        stats = stats_by_day.get(day, _DailyStats())
        recovered_at = min(recovered_at, stats.accepted_at, stats.late_at)
        if _is_weekday(day) and stats.accepted_at == _NEVER_TIMESTAMP:
            cause = (
                "stale"
                if stats.n_stale
                else "malformed" if stats.n_attempts else "silent"
            )
            alerts[day] = stats.n_attempts, cause, recovered_at
    return alerts


def _is_weekday(day: int) -> bool:
    """Return whether an epoch day is Monday to Friday. Day 0, 1970-01-01, was a Thursday."""
    return (day + 3) % 7 < 5
