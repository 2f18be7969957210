"""Tests for overdue market alerts across successive input batches. All payloads are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from crowdside.schemas import OVERDUE_MARKETS
from crowdside.streaming.overdue import stream_overdue_markets
from crowdside.streaming.runner import Run
from tests.documents import delimited, ratio_cells
from tests.support import create_df, utc, collect_sorted_values
from tests.test_streaming import inject_failure_before_commit

THURSDAY = date(2025, 4, 17)
FRIDAY = date(2025, 4, 18)
MONDAY = date(2025, 4, 21)
FRESH = delimited(ratio_cells("2025/4/30"))
STALE = delimited(ratio_cells("2025/4/1"))
SENDING, SILENT = 1, 2


@pytest.fixture
def alerts_after(spark, store, tmp_path):
    """Return a helper that appends payloads, runs the stream to completion and returns the alerts."""
    seed_row = (SILENT, date(2024, 1, 2), *[None] * 6, utc("2024-01-02"), 0)
    store.upsert_ratios(create_df(spark, "ratios", [seed_row]))

    def process_payloads(*payloads, checkpoint="checkpoint"):
        rows = [
            (payload_id, market_id, utc(fetched_at), body)
            for payload_id, market_id, fetched_at, body in payloads
        ]
        create_df(spark, "ratio_payloads", rows).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        run_config = Run(f"{tmp_path}/{checkpoint}", state_partitions=2)
        stream_overdue_markets(
            f"{tmp_path}/inbox", store, run_config
        ).awaitTermination()
        return collect_sorted_values(
            store.read(OVERDUE_MARKETS), *OVERDUE_MARKETS.types
        )

    return process_payloads


def test_silent_market_times_out_and_late_payloads_correct_alerts(
    alerts_after, monkeypatch
):
    payload_at_deadline = (1, SENDING, f"{FRIDAY}T08:05", "unreadable")
    assert alerts_after(payload_at_deadline) == []

    just_after_deadline = f"{FRIDAY}T08:05:00.000001"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch, OVERDUE_MARKETS)
        alerts_after((2, SENDING, just_after_deadline, FRESH))
    assert alerts_after(payload_at_deadline) == [
        (SENDING, FRIDAY, 1, "malformed", utc(just_after_deadline)),
        (SILENT, FRIDAY, 0, "silent", None),
    ]

    late_payloads = [
        (3, SENDING, f"{FRIDAY}T07:30", FRESH),
        (4, SENDING, f"{THURSDAY}T07:30", STALE),
    ]
    recovered_at = f"{MONDAY}T09:00"
    expected = [
        (SENDING, THURSDAY, 1, "stale", utc(f"{FRIDAY}T07:30")),
        (SENDING, MONDAY, 0, "silent", None),
        *(
            (SILENT, day, 0, "silent", utc(recovered_at))
            for day in (THURSDAY, FRIDAY, MONDAY)
        ),
    ]
    assert alerts_after(*late_payloads, (5, SILENT, recovered_at, FRESH)) == expected

    del expected[1]
    assert (
        alerts_after((6, SENDING, f"{MONDAY}T07:05", FRESH), checkpoint="anew")
        == expected
    )


def test_rejects_deadline_after_publication_day(store):
    with pytest.raises(ValueError, match="deadline"):
        stream_overdue_markets("inbox", store, Run("checkpoint"), grace_minutes=535)
