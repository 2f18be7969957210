"""The trading calendar, derived from report dates because no table stores it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct report dates, numbered from 1, with the previous and next trading day.

    There is at most one row per calendar day, a few hundred a year regardless of the number of
    markets, so it is safe to collect the dates into one array and broadcast the result.
    """

    def build_entries(days: Column) -> Column:
        return F.transform(
            days,
            lambda day, index: F.struct(
                day.alias("report_date"),
                (index + 1).alias("day_no"),
                F.get(days, index - 1).alias("day_before"),
                F.get(days, index + 1).alias("day_after"),
            ),
        )

    sorted_days = F.sort_array(F.collect_list("report_date")).alias("days")
    calendar = df.select("report_date").distinct().agg(sorted_days)
    return F.broadcast(calendar.select(F.inline(build_entries(F.col("days")))))
