"""Build the positioning report from each market's latest put/call ratio and retail positions.

A snapshot holds three records: ``mtx``, ``imtx`` and ``pc_ratio``. Each is selected independently,
so their dates may differ and any of them may be null. Records are structs that sort from oldest
to newest, so the same ``max`` aggregation works for both historical and streaming reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import cached_expression
from crowdside.functions.clock import time_of_day, timestamp_literal
from crowdside.functions.nets import inst_net, retail_net
from crowdside.functions.numbers import (
    nan_to_null,
    shortest_decimal,
    signed_text,
    two_decimals,
)
from crowdside.operators.merge import precedence
from crowdside.schemas import (
    FIGURE_COLUMNS,
    MARKET_DAY_KEY,
    MICRO,
    MINI,
    NET_COLUMNS,
    POSITION_KEY,
    PUBLISHED_RATIO_COLUMNS,
)

RATIO_RECORD = "pc_ratio"
REPORT_RECORDS = (MINI, MICRO, RATIO_RECORD)

# The user-facing report template, the breakdown appended when all three net positions are
# non-null, and the placeholder for missing values.
REPORT_TEMPLATE = (
    "📊 期貨籌碼報告 (%s)\n"
    "日期：%s\n"
    "🧮 PC ratio 未平倉比：%s\n"
    "\n"
    "💼 散戶未平倉（口數）\n"
    "小台：%s\n"
    "微台：%s"
)
BREAKDOWN_TEMPLATE = "\n\n📝 小台成分分解\n自營商：%s\n投信：%s\n外資：%s\n三大法人：%s"
MISSING_TEXT = "–"


def build_report_facts(
    positions: DataFrame,
    ratios: DataFrame,
    *passthrough_cols: str,
    versioned: bool = False,
) -> DataFrame:
    """Union positions and ratios into one table, with each row populating its matching record column.

    Rows for other products have only null records but keep their market in the output. Set
    ``versioned`` if the input may have several versions of a date. ``ratios`` may omit unused metrics.
    """

    def build_record(df: DataFrame, value_cols: tuple[str, ...]) -> Column:
        precedence_fields = [precedence(df).alias("precedence")] if versioned else []
        return F.struct(
            "report_date",
            *precedence_fields,
            *(name for name in value_cols if name in df.columns),
        )

    position_record = build_record(positions, NET_COLUMNS)
    futures_records = (
        F.when(F.col("product") == code, position_record).alias(code)
        for code in (MINI, MICRO)
    )
    return positions.select(
        "market_id", *passthrough_cols, *futures_records
    ).unionByName(
        ratios.select(
            "market_id",
            *passthrough_cols,
            build_record(ratios, FIGURE_COLUMNS).alias(RATIO_RECORD),
        ),
        allowMissingColumns=True,
    )


def drop_unreported_figures(ratios: DataFrame) -> DataFrame:
    """Drop the five metric columns that the report does not use."""
    return ratios.drop(*(name for name in FIGURE_COLUMNS if name != "pc_oi_ratio"))


def newest_records(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest value of each of the three record columns per key."""
    return facts.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in REPORT_RECORDS)
    )


def get_latest_snapshot(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return each market's latest ``mtx``, ``imtx`` and ``pc_ratio`` records from the stored tables.

    Net positions are read for the two futures only; other products just keep their market in the
    output. Fields are aggregated as scalar columns so that Spark uses hash aggregation, not a sort.
    """
    metric_cols = [name for name in FIGURE_COLUMNS if name in ratios.columns]
    futures = positions.where(F.col("product").isin(MINI, MICRO)).select(
        *POSITION_KEY, *NET_COLUMNS
    )
    combined_df = futures.unionByName(
        ratios.select(
            *MARKET_DAY_KEY, *metric_cols, F.lit(RATIO_RECORD).alias("product")
        ),
        True,
    ).unionByName(positions.select("market_id"), True)

    def aggregate_latest(name: str, value_cols: Sequence[str]) -> Column:
        record_date = F.when(F.col("product") == name, F.col("report_date"))
        fields = (
            F.max_by(col_name, record_date).alias(col_name) for col_name in value_cols
        )
        latest_record = F.struct(F.max(record_date).alias("report_date"), *fields)
        return F.when(F.max(record_date).isNotNull(), latest_record).alias(name)

    records = (
        aggregate_latest(MINI, NET_COLUMNS),
        aggregate_latest(MICRO, NET_COLUMNS),
        aggregate_latest(RATIO_RECORD, metric_cols),
    )
    return combined_df.groupBy("market_id").agg(*records)


def build_position_report(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the report metrics for each snapshot. Null fields are not filled from older records."""
    mini, micro, ratio = (F.col(name) for name in REPORT_RECORDS)
    return snapshots.select(
        *passthrough_cols,
        mini["report_date"].alias("report_date"),
        micro["report_date"].alias("imtx_date"),
        ratio["report_date"].alias("ratio_date"),
        nan_to_null(ratio["pc_oi_ratio"]).alias("pc_oi_ratio"),
        retail_net(mini).alias("mtx_retail_net"),
        retail_net(micro).alias("imtx_retail_net"),
        *(mini[name].alias(name) for name in NET_COLUMNS),
        inst_net(mini).alias("inst_net"),
    )


def daily_report(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the current report for every market in either stored table."""
    return build_position_report(
        get_latest_snapshot(positions, drop_unreported_figures(ratios)), "market_id"
    )


def build_report_history(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Build the report as of each date a market has data, forward-filling records with no age limit.

    Products are first aggregated to one row per market and day, so each window partition is
    bounded by the number of dates.
    """
    facts = build_report_facts(
        positions, drop_unreported_figures(ratios), "report_date"
    )
    daily_records = newest_records(facts, MARKET_DAY_KEY)
    cumulative_window = (
        Window.partitionBy("market_id")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled_df = daily_records.select(
        "market_id",
        F.col("report_date").alias("as_of_date"),
        *(
            F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in REPORT_RECORDS
        ),
    )
    return build_position_report(forward_filled_df, "market_id", "as_of_date")


def report_text(header_time: Column) -> Column:
    """Format a report row as text, with ``header_time`` as the time of day in the header."""

    def fill_missing(text: Column) -> Column:
        return F.coalesce(text, F.lit(MISSING_TEXT))

    def format_net(col_name: str) -> Column:
        return fill_missing(signed_text(F.col(col_name)))

    summary = F.format_string(
        REPORT_TEMPLATE,
        header_time,
        fill_missing(F.date_format("report_date", "yyyy/MM/dd (EEE)")),
        fill_missing(two_decimals(F.col("pc_oi_ratio"))),
        format_net("mtx_retail_net"),
        format_net("imtx_retail_net"),
    )
    breakdown = F.format_string(
        BREAKDOWN_TEMPLATE, *map(format_net, NET_COLUMNS), format_net("inst_net")
    )
    is_complete = F.forall(F.array(*NET_COLUMNS), lambda value: value.isNotNull())
    return F.concat(summary, F.when(is_complete, breakdown).otherwise(""))


def render_reports(reports: DataFrame, now: datetime) -> DataFrame:
    """Add ``report_text``, timestamped with ``now`` in the market time zone."""
    return reports.withColumn(
        "report_text", report_text(time_of_day(timestamp_literal(now)))
    )


def export_json(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each snapshot as compact JSON with a fixed key order and explicit nulls."""
    return snapshots.select(
        "market_id", _snapshot_json().alias("snapshot_json"), *passthrough_cols
    )


@cached_expression
def _snapshot_json() -> Column:
    def serialize_date(record: Column) -> Column:
        return F.format_string('"%s"', record["report_date"].cast("string"))

    def serialize_position(code: str) -> Column:
        record = F.col(code)
        fields = {"date": serialize_date(record), "product": F.lit(f'"{code}"')}
        fields |= {name: record[name] for name in NET_COLUMNS} | {
            "retail_net": retail_net(record)
        }
        return F.when(record.isNotNull(), _json_object(fields))

    ratio = F.col(RATIO_RECORD)
    metrics = {name: ratio[name] for name in FIGURE_COLUMNS}
    metrics |= {name: shortest_decimal(ratio[name]) for name in PUBLISHED_RATIO_COLUMNS}
    document = {
        MINI: serialize_position(MINI),
        MICRO: serialize_position(MICRO),
        RATIO_RECORD: F.when(
            ratio.isNotNull(), _json_object({"date": serialize_date(ratio), **metrics})
        ),
    }
    return _json_object(document)


def _json_object(fields: dict[str, Column]) -> Column:
    # Avoid ``to_json``, which writes very large and very small ratios in scientific notation.
    template = "{" + ",".join(f'"{name}":%s' for name in fields) + "}"
    return F.format_string(template, *fields.values())
