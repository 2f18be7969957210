"""Queries on the report bot's chat log: command routing, replies and audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdside.operators import chat
from crowdside.plans.reloads import execute_reloads
from crowdside.queries.common import (
    COMBINED_POSITIONS_SQL,
    COMBINED_RATIOS_SQL,
    REPORT_COLUMNS_SQL,
    RETAIL_NET_SQL,
    TEXT_MESSAGES_SQL,
    create_scratch_store,
)
from crowdside.queries.reports import REPORT_TEXT_SQL
from crowdside.schemas import POSITIONS, RAW_PAGES
from crowdside.sources.inputs import read_table

_REQUEST_AND_FIGURE_TABLES = (
    "chat_events",
    "positions",
    "position_updates",
    "ratios",
    "ratio_updates",
)


def route_chat_commands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each text message by reply kind, allowing only admins to force a reload."""
    return chat.route_chat_commands(
        read_table(spark, sf_dir, "chat_events"),
        read_table(spark, sf_dir, "admin_users"),
    )


REPLY_KINDS_SQL = f"""
SELECT event_id, market_id, user_id, sent_at, is_admin,
    CASE WHEN is_request THEN 'report'
         WHEN said = '/reset_fut' THEN if(is_admin, 'reload', 'denied')
         WHEN said = '/help' THEN if(is_admin, 'admin_help', 'help') ELSE 'hint' END AS reply_kind
FROM (SELECT *, coalesce(user_id IN (SELECT user_id FROM admin_users), false) AS is_admin
    FROM ({TEXT_MESSAGES_SQL}))"""


def answer_report_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each report request to its market's figures as of the time it was sent."""
    tables = (read_table(spark, sf_dir, name) for name in _REQUEST_AND_FIGURE_TABLES)
    return chat.answer_report_requests(*tables)


ANSWERED_REQUESTS_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY report_date, fetched_at, payload_id, is_stored, row_idx) AS place
    FROM (FROM ({COMBINED_POSITIONS_SQL}) WHERE product IN ('mtx', 'imtx')
        UNION ALL BY NAME SELECT *, 'ratio' AS product FROM ({COMBINED_RATIOS_SQL}))),
best AS (
    SELECT DISTINCT fetched_at AS since,
        max(place) OVER (PARTITION BY market_id, product ORDER BY fetched_at) AS place
    FROM ranked),
known AS (SELECT * FROM best JOIN ranked USING (place))
SELECT e.event_id, e.market_id, e.sent_at, {REPORT_COLUMNS_SQL}
FROM (FROM ({TEXT_MESSAGES_SQL}) WHERE is_request) e
ASOF LEFT JOIN (FROM known WHERE product = 'mtx') m
    ON m.market_id = e.market_id AND m.since <= e.sent_at
ASOF LEFT JOIN (FROM known WHERE product = 'imtx') i
    ON i.market_id = e.market_id AND i.since <= e.sent_at
ASOF LEFT JOIN (FROM known WHERE product = 'ratio') r
    ON r.market_id = e.market_id AND r.since <= e.sent_at"""


def correction_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users whose last-seen figure was later restated, with the shown and final values."""
    tables = (read_table(spark, sf_dir, name) for name in _REQUEST_AND_FIGURE_TABLES)
    return chat.build_correction_notices(*tables)


CORRECTION_NOTICES_SQL = f"""
WITH answers AS (
    SELECT * FROM ({ANSWERED_REQUESTS_SQL})
    JOIN (SELECT DISTINCT event_id, user_id FROM chat_events WHERE user_id IS NOT NULL)
    USING (event_id)),
shown AS (
    SELECT user_id, market_id,
        unnest(['mtx_retail_net', 'imtx_retail_net', 'pc_oi_ratio']) AS figure,
        unnest([report_date, imtx_date, ratio_date]) AS figure_date, event_id, sent_at,
        unnest([mtx_retail_net, imtx_retail_net, pc_oi_ratio]) AS shown_value
    FROM answers),
last_shown AS (
    SELECT * FROM shown QUALIFY row_number() OVER (
        PARTITION BY user_id, market_id, figure, figure_date
        ORDER BY sent_at DESC, event_id DESC) = 1),
finals AS (
    SELECT market_id, figure, report_date AS figure_date,
        if(isnan(value), NULL, value) AS final_value, fetched_at AS final_fetched_at
    FROM (SELECT *, product || '_retail_net' AS figure, {RETAIL_NET_SQL}::DOUBLE AS value
        FROM ({COMBINED_POSITIONS_SQL})
        UNION ALL BY NAME
        SELECT *, 'pc_oi_ratio' AS figure, pc_oi_ratio AS value FROM ({COMBINED_RATIOS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY market_id, figure, report_date
        ORDER BY fetched_at DESC, payload_id DESC, is_stored DESC, row_idx DESC) = 1)
SELECT * FROM last_shown JOIN finals USING (market_id, figure, figure_date)
WHERE shown_value IS DISTINCT FROM final_value"""


def answer_reload_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execute each admin reload request and return a success reply or the failure cause."""
    return execute_reloads(
        route_chat_commands(spark, sf_dir),
        read_table(spark, sf_dir, "reload_downloads"),
        create_scratch_store(spark, sf_dir, POSITIONS, RAW_PAGES),
        read_table(spark, sf_dir, "products"),
    )


def render_chat_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the bot's reply text for each message: a report, help, a hint or a denial.

    Reloads always get the success reply; see ``answer_reload_requests`` for the actual outcomes.
    """
    return chat.render_chat_replies(
        route_chat_commands(spark, sf_dir), answer_report_requests(spark, sf_dir)
    )


_FIXED_REPLIES_SQL = ", ".join(
    f"('{kind}', '{text}')" for kind, text in chat.REPLY_TEXTS.items()
)

REPLY_TEXTS_SQL = f"""
SELECT event_id, market_id, sent_at, 'report' AS reply_kind, {REPORT_TEXT_SQL} AS reply_text
FROM (SELECT *, strftime(make_timestamp(epoch_us(sent_at)) + INTERVAL 8 HOUR, '%H:%M:%S') AS clock
    FROM ({ANSWERED_REQUESTS_SQL}))
UNION ALL SELECT event_id, market_id, sent_at, reply_kind, reply_text
FROM ({REPLY_KINDS_SQL})
JOIN (VALUES {_FIXED_REPLIES_SQL}) fixed(reply_kind, reply_text) USING (reply_kind)"""


def approx_report_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users requesting a report per day and over rolling 7/30-day windows."""
    return chat.approx_report_audience(read_table(spark, sf_dir, "chat_events"))
