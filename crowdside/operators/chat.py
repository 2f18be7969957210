"""Transformations of the report bot's chat log: command parsing, replies and audience metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.functions.clock import local_day, time_of_day
from crowdside.functions.nets import retail_net
from crowdside.functions.numbers import nan_to_null
from crowdside.functions.text import WHITESPACE_PATTERN
from crowdside.operators import report
from crowdside.operators.merge import newest, union_stored_and_incoming
from crowdside.operators.skew import join_salted, join_broadcast_or_salted
from crowdside.operators.timeline import Timeline, apply_over_timelines
from crowdside.schemas import MARKET_DAY_KEY, MICRO, MINI, POSITION_KEY
from crowdside.sources.scratch import checkpoint

# Supported bot commands. Only the report commands are case-insensitive (ASCII only).
REPORT_COMMANDS = ("/today", "/report", "/籌碼")
RELOAD_COMMAND = "/reset_fut"
HELP_COMMAND = "/help"

# Static reply texts, keyed by reply kind.
_HELP_TEXT = (
    "📊 期貨籌碼機器人 📊\n\n可用指令：\n/today 或 /report - 顯示當日期貨籌碼報告\n"
    "/籌碼 - 同上\n/help - 顯示此幫助信息"
)
REPLY_TEXTS = {
    "help": _HELP_TEXT,
    "admin_help": _HELP_TEXT + "\n\n管理員指令：\n/reset_fut - 重新抓取期貨資料",
    "reload": "期貨資料已重新抓取完成！",
    "denied": "權限不足",
    "hint": "請使用 /today 或 /report 查看期貨籌碼報告\n或使用 /help 查看所有指令",
}

# Report figures that a later download can restate, mapped to their date columns.
FIGURE_DATE_COLUMNS = {
    "mtx_retail_net": "report_date",
    "imtx_retail_net": "imtx_date",
    "pc_oi_ratio": "ratio_date",
}

AUDIENCE_WINDOW_DAYS = (1, 7, 30)

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_text_messages(events: DataFrame) -> DataFrame:
    """Return text messages with the body parsed into ``command``: report, reload, help or null."""

    def body_matches(pattern: str) -> Column:
        return F.col("message.body").rlike(
            rf"\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z"
        )

    command = (
        F.when(body_matches(f"(?i:{'|'.join(REPORT_COMMANDS)})"), "report")
        .when(body_matches(RELOAD_COMMAND), "reload")
        .when(body_matches(HELP_COMMAND), "help")
    )
    text_messages = events.where(
        (F.col("message.kind") == "text") & F.col("message.body").isNotNull()
    )
    return text_messages.withColumn("command", command).drop("message")


def filter_report_requests(events: DataFrame) -> DataFrame:
    """Return the messages that request the report, including duplicate deliveries."""
    return (
        parse_text_messages(events).where(F.col("command") == "report").drop("command")
    )


def route_chat_commands(events: DataFrame, admin_users: DataFrame) -> DataFrame:
    """Assign a ``reply_kind`` to each text message. Only admins may trigger a reload."""
    command = F.col("command")
    is_admin = F.col("listed").isNotNull()
    reply_kind = (
        F.when(command == "report", "report")
        .when(command == "reload", F.when(is_admin, "reload").otherwise("denied"))
        .when(command == "help", F.when(is_admin, "admin_help").otherwise("help"))
        .otherwise("hint")
    )
    messages = parse_text_messages(events).dropDuplicates(["event_id"])
    admins = admin_users.select("user_id", F.lit(True).alias("listed"))
    return join_broadcast_or_salted(
        messages, admins, ["user_id"], admins.count(), "left"
    ).select(
        "event_id",
        "market_id",
        "user_id",
        "sent_at",
        is_admin.alias("is_admin"),
        reply_kind.alias("reply_kind"),
    )


def answer_report_requests(
    events: DataFrame,
    positions: DataFrame,
    position_updates: DataFrame,
    ratios: DataFrame,
    ratio_updates: DataFrame,
) -> DataFrame:
    """Answer each request with its market's report as of the time the request was sent.

    Requests and downloads are unioned into one timeline per market, and the latest records are
    forward-filled. This avoids a range join between requests and all earlier downloads.
    """
    facts = report.build_report_facts(
        union_stored_and_incoming(positions, position_updates).where(
            F.col("product").isin(MINI, MICRO)
        ),
        report.drop_unreported_figures(
            union_stored_and_incoming(ratios, ratio_updates)
        ),
        "fetched_at",
        versioned=True,
    ).withColumnRenamed("fetched_at", "sent_at")
    requests = filter_report_requests(events).select("event_id", "market_id", "sent_at")

    def forward_fill_records(rows: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_max(
            rows, **{name: F.col(name) for name in report.REPORT_RECORDS}
        )

    # Downloads have a null event id, so they sort before requests with the same timestamp.
    filled = apply_over_timelines(
        facts.unionByName(requests, allowMissingColumns=True),
        keys=["market_id"],
        order=["sent_at", "event_id"],
        look_back=forward_fill_records,
        collapse=report.newest_records,
    )
    filled_requests = filled.where(F.col("event_id").isNotNull())
    return report.build_position_report(
        filled_requests, "event_id", "market_id", "sent_at"
    )


def build_correction_notices(
    events: DataFrame,
    positions: DataFrame,
    position_updates: DataFrame,
    ratios: DataFrame,
    ratio_updates: DataFrame,
) -> DataFrame:
    """Return the shown and final values of figures restated since a user last saw them.

    Users who saw the final value in a later request are excluded, as are null user ids.
    """
    requesters = (
        filter_report_requests(events).select("event_id", "user_id").dropna().distinct()
    )
    answers = answer_report_requests(
        events, positions, position_updates, ratios, ratio_updates
    )
    figures = (
        F.struct(
            F.lit(name).alias("figure"),
            F.col(date_column).alias("figure_date"),
            F.col(name).cast("double").alias("shown_value"),
        )
        for name, date_column in FIGURE_DATE_COLUMNS.items()
    )
    shown_figures = answers.join(requesters, "event_id").select(
        "user_id", "market_id", "event_id", "sent_at", F.inline(F.array(*figures))
    )
    figure_key = ["market_id", "figure", "figure_date"]
    request_order = F.struct("sent_at", "event_id")
    last_shown = newest(
        shown_figures.dropna(subset="figure_date"),
        ["user_id", *figure_key],
        request_order,
    )

    def select_final_values(df: DataFrame, figure: Column, value: Column) -> DataFrame:
        selected = df.select(
            "market_id", figure, "report_date", value.cast("double"), "fetched_at"
        )
        return selected.toDF(*figure_key, "final_value", "final_fetched_at")

    futures = union_stored_and_incoming(positions, position_updates).where(
        F.col("product").isin(MINI, MICRO)
    )
    net_name = F.concat("product", F.lit("_retail_net"))
    latest_ratios = newest(
        report.drop_unreported_figures(
            union_stored_and_incoming(ratios, ratio_updates)
        ),
        MARKET_DAY_KEY,
    )
    final_values = select_final_values(
        newest(futures, POSITION_KEY), net_name, retail_net()
    ).union(
        select_final_values(
            latest_ratios, F.lit("pc_oi_ratio"), nan_to_null("pc_oi_ratio")
        )
    )
    return (
        join_salted(checkpoint(last_shown), final_values, figure_key)
        .where(~F.col("shown_value").eqNullSafe(F.col("final_value")))
        .select(*last_shown.columns, "final_value", "final_fetched_at")
    )


def render_chat_replies(
    routed_messages: DataFrame, answers: DataFrame, reloads: DataFrame | None = None
) -> DataFrame:
    """Render each reply as either a static text or the report stamped with the request time.

    The chat log does not record reload outcomes, so a reload is assumed to have succeeded unless
    ``reloads`` provides its actual ``reply_text``.
    """
    static_replies = literal_map(REPLY_TEXTS, "string")
    event_columns = ("event_id", "market_id", "sent_at")
    report_replies = answers.select(
        *event_columns,
        F.lit("report").alias("reply_kind"),
        report.report_text(time_of_day("sent_at")).alias("reply_text"),
    )
    other_messages = routed_messages.where(F.col("reply_kind") != "report")
    reply_text = static_replies[F.col("reply_kind")]
    if reloads is not None:
        other_messages = other_messages.join(
            reloads.select("event_id", "reply_text"), "event_id", "left"
        )
        reply_text = F.coalesce("reply_text", reply_text)
    return report_replies.union(
        other_messages.select(*event_columns, "reply_kind", reply_text)
    )


def approx_report_audience(events: DataFrame) -> DataFrame:
    """Estimate distinct users requesting a report per day and over trailing 7- and 30-day windows.

    Requests are aggregated into one HyperLogLog sketch per day, so only the sketches are exploded
    across the rolling windows.
    """
    age = F.col("age")
    # Hash first so that the empty user id is counted; the sketch would otherwise ignore it.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("users")), True)
        ).alias(f"users_{days}d")
        for days in AUDIENCE_WINDOW_DAYS
    )
    return (
        filter_report_requests(events)
        .where(F.col("user_id").isNotNull())
        .groupBy(local_day("sent_at").alias("day"))
        .agg(user_sketch.alias("users"))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(AUDIENCE_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("request_day"))
        .agg(F.min(age).alias("age"), *estimates)
        .where(age == 0)
        .drop("age")
    )
