"""Positioning report queries: metrics, formatted text, JSON export and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdside.operators import report
from crowdside.plans.daily_run import publish_reports, build_report_from_store
from crowdside.queries.common import (
    NETS_SQL,
    REPORT_TIMESTAMP,
    REPORT_COLUMNS_SQL,
    RETAIL_NET_SQL,
)
from crowdside.schemas import POSITIONS, RATIOS
from crowdside.sources import exports
from crowdside.sources.scratch import scratch_path
from crowdside.sources.store import Store


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's latest put/call ratio, retail positions and institutional breakdown."""
    return build_report_from_store(Store(spark, sf_dir))


_LATEST_ROWS_SQL = """
WITH newest AS (
    SELECT * FROM positions
    QUALIFY report_date = max(report_date) OVER (PARTITION BY market_id, product)),
newest_ratios AS (
    SELECT * FROM ratios QUALIFY report_date = max(report_date) OVER (PARTITION BY market_id)),
markets AS (SELECT market_id FROM positions UNION SELECT market_id FROM ratios)"""

DAILY_REPORT_SQL = f"""{_LATEST_ROWS_SQL}
SELECT market_id, {REPORT_COLUMNS_SQL}
FROM markets
LEFT JOIN (FROM newest WHERE product = 'mtx') m USING (market_id)
LEFT JOIN (FROM newest WHERE product = 'imtx') i USING (market_id)
LEFT JOIN newest_ratios r USING (market_id)"""


def daily_report_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each market's report as user-facing text and read it back."""
    published = publish_reports(
        Store(spark, sf_dir), scratch_path(spark, "reports"), REPORT_TIMESTAMP
    )
    return published.select("market_id", "report_text")


def _format_signed_sql(column: str) -> str:
    return f"coalesce(if({column} > 0, '+', '') || format('{{:,}}', {column}), '–')"


# SQL expression that formats a report row as text. The row must include a ``clock`` column.
REPORT_TEXT_SQL = f"""concat_ws(chr(10),
    '📊 期貨籌碼報告 (' || clock || ')',
    '日期：' || coalesce(strftime(report_date, '%Y/%m/%d (%a)'), '–'),
    '🧮 PC ratio 未平倉比：' || if(isfinite(pc_oi_ratio), printf('%.2f', pc_oi_ratio), '–'),
    '', '💼 散戶未平倉（口數）',
    '小台：' || {_format_signed_sql("mtx_retail_net")},
    '微台：' || {_format_signed_sql("imtx_retail_net")},
    CASE WHEN inst_net IS NOT NULL THEN concat_ws(chr(10), '', '📝 小台成分分解',
        '自營商：' || {_format_signed_sql("prop_net")},
        '投信：' || {_format_signed_sql("itf_net")},
        '外資：' || {_format_signed_sql("foreign_net")},
        '三大法人：' || {_format_signed_sql("inst_net")}) END)"""

DAILY_REPORT_TEXT_SQL = f"""
SELECT market_id, {REPORT_TEXT_SQL} AS report_text
FROM (SELECT *, '15:30:00' AS clock FROM ({DAILY_REPORT_SQL}))"""


def export_snapshot_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each market's latest mini, micro and ratio records as JSON Lines and read them."""
    store = Store(spark, sf_dir)
    folder = scratch_path(spark, "snapshots")
    snapshots = report.get_latest_snapshot(store.read(POSITIONS), store.read(RATIOS))
    exports.write_snapshots(report.export_json(snapshots), folder)
    return report.export_json(exports.read_snapshots(spark, folder))


SNAPSHOT_JSON_SQL = f"""{_LATEST_ROWS_SQL},
position_json AS (
    SELECT market_id, product, to_json(struct_pack(
        date := report_date, product, {NETS_SQL}, retail_net := {RETAIL_NET_SQL})) AS record
    FROM newest),
ratio_json AS (
    SELECT market_id, to_json(struct_pack(date := report_date,
        put_volume, call_volume,
        pc_volume_ratio := if(isfinite(pc_volume_ratio), pc_volume_ratio, NULL),
        put_oi, call_oi, pc_oi_ratio := if(isfinite(pc_oi_ratio), pc_oi_ratio, NULL))) AS record
    FROM newest_ratios)
SELECT market_id,
    json_object('mtx', m.record, 'imtx', i.record, 'pc_ratio', r.record)::VARCHAR AS snapshot_json
FROM markets
LEFT JOIN (FROM position_json WHERE product = 'mtx') m USING (market_id)
LEFT JOIN (FROM position_json WHERE product = 'imtx') i USING (market_id)
LEFT JOIN ratio_json r USING (market_id)"""


def report_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each market's report as of every historical report date."""
    store = Store(spark, sf_dir)
    return report.build_report_history(store.read(POSITIONS), store.read(RATIOS))


REPORT_HISTORY_SQL = f"""
SELECT d.market_id, d.report_date AS as_of_date, {REPORT_COLUMNS_SQL}
FROM (SELECT market_id, report_date FROM positions
    UNION SELECT market_id, report_date FROM ratios) d
ASOF LEFT JOIN (FROM positions WHERE product = 'mtx') m
    ON m.market_id = d.market_id AND m.report_date <= d.report_date
ASOF LEFT JOIN (FROM positions WHERE product = 'imtx') i
    ON i.market_id = d.market_id AND i.report_date <= d.report_date
ASOF LEFT JOIN ratios r ON r.market_id = d.market_id AND r.report_date <= d.report_date"""
