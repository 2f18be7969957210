"""Tests for point-in-time (as-of) position queries. All rows are synthetic."""

import re
from datetime import date

from crowdside.operators.history import positions_as_of
from crowdside.schemas import VERSION_COLUMNS
from tests.support import create_df, get_executed_plan, utc, collect_sorted_values

DAY = date(2024, 2, 1)
EARLIER = utc("2024-02-01")
MOMENT = utc("2024-03-01")
LATER = utc("2024-04-01")


def positions(spark, rows):
    full_rows = [
        (market_id, "mtx", DAY, net, 0, 0, fetched_at, payload_id)
        for market_id, net, fetched_at, payload_id in rows
    ]
    return create_df(spark, "positions", full_rows)


def test_as_of_aggregates_with_max_to_avoid_shuffling_ordering_key(spark):
    positions_df = positions(spark, [(1, 5, EARLIER, 1)])
    result_df = positions_as_of(positions_df, positions_df, MOMENT)
    assert re.findall(r"partial_(\w+)", get_executed_plan(result_df)) == ["max", "max"]


def test_as_of_preserves_precedence_with_null_keys_null_versions_and_duplicates(spark):
    stored = [
        (None, 1, EARLIER, 1),
        (1, 1, EARLIER, None),
        (2, None, MOMENT, 1),
        (3, 1, None, 1),
    ]
    updates = [
        (None, 2, LATER, 2),
        (None, 3, LATER, None),
        (1, 9, None, 9),
        (1, 8, EARLIER, None),
        (2, 7, MOMENT, 1),
        (2, None, LATER, 0),
        (3, 2, LATER, 2),
    ]
    result_df = positions_as_of(
        positions(spark, stored * 2), positions(spark, updates * 2), MOMENT
    )
    assert collect_sorted_values(
        result_df,
        "market_id",
        "prop_net",
        *VERSION_COLUMNS,
        "final_retail_net",
        "restated"
    ) == [
        (None, 1, EARLIER, 1, -2, True),
        (1, 1, EARLIER, None, -1, False),
        (2, None, MOMENT, 1, None, False),
    ]
