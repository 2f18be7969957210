"""Compare each query that has reference SQL with DuckDB's result on the same tables."""

import pytest

from crowdside.queries import (
    chat,
    extraction,
    history,
    loads,
    lookups,
    models,
    quality,
    reports,
    series,
    streams,
)
from tests.support import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (extraction.scan_landing_folder, extraction.LANDED_FILES_SQL),
    (extraction.route_ratio_payloads, extraction.PAYLOAD_FORMATS_SQL),
    (extraction.extract_report_dates, extraction.REPORT_DATES_SQL),
    (quality.find_duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.audit_published_ratios, quality.RATIO_FINDINGS_SQL),
    (quality.series_gaps, quality.SERIES_GAPS_SQL),
    (quality.unchanged_downloads, quality.UNCHANGED_DOWNLOADS_SQL),
    (quality.audit_landing_arrivals, quality.ARRIVALS_BY_DAY_SQL),
    (loads.upsert_positions, loads.MERGED_POSITIONS_SQL),
    (loads.upsert_ratios, loads.MERGED_RATIOS_SQL),
    (loads.count_position_changes, loads.POSITION_CHANGES_SQL),
    (loads.count_ratio_changes, loads.RATIO_CHANGES_SQL),
    (lookups.latest_per_product, lookups.LATEST_PER_PRODUCT_SQL),
    (lookups.latest_positions, lookups.LATEST_POSITIONS_SQL),
    (lookups.latest_ratios, lookups.LATEST_RATIOS_SQL),
    (lookups.lookup_raw_page, lookups.LOOKED_UP_PAGES_SQL),
    (reports.daily_report, reports.DAILY_REPORT_SQL),
    (reports.daily_report_text, reports.DAILY_REPORT_TEXT_SQL),
    (reports.export_snapshot_json, reports.SNAPSHOT_JSON_SQL),
    (reports.report_history, reports.REPORT_HISTORY_SQL),
    (history.position_version_history, history.POSITION_VERSIONS_SQL),
    (history.ratio_restatements, history.RATIO_RESTATEMENTS_SQL),
    (history.positions_as_of, history.POSITIONS_AS_OF_SQL),
    (chat.route_chat_commands, chat.REPLY_KINDS_SQL),
    (chat.answer_report_requests, chat.ANSWERED_REQUESTS_SQL),
    (chat.correction_notices, chat.CORRECTION_NOTICES_SQL),
    (chat.render_chat_replies, chat.REPLY_TEXTS_SQL),
    (series.retail_daily_change, series.RETAIL_CHANGES_SQL),
    (series.retail_rolling_zscore, series.RETAIL_ZSCORES_SQL),
    (series.retail_streaks, series.RETAIL_STREAKS_SQL),
    (series.smooth_retail_net, series.SMOOTHED_NETS_SQL),
    (series.monthly_retail_summary, series.MONTHLY_RETAIL_SQL),
    (series.top_retail_movers, series.TOP_MOVERS_SQL),
    (series.ratio_trailing_rank, series.RATIO_RANKS_SQL),
    (series.put_call_rollup, series.PUT_CALL_ROLLUP_SQL),
    (series.retail_ratio_lead_lag, series.LEAD_LAG_SQL),
    (models.comoving_products, models.PRODUCT_GROUPS_SQL),
    (loads.merge_totals, loads.MERGE_TOTALS_SQL),
    (loads.archive_footprint, loads.ARCHIVE_FOOTPRINT_SQL),
    (lookups.lookup_active_and_dormant, lookups.ACTIVE_AND_DORMANT_SQL),
    (streams.stream_landing_arrivals, extraction.LANDED_FILES_SQL),
    (streams.stream_latest_report, streams.STREAMED_REPORTS_SQL),
    (streams.stream_day_ready, streams.READY_DAYS_SQL),
    (streams.stream_report_demand, streams.REPORT_DEMAND_SQL),
]


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = run_sql(tables, sql)
    result_df = query(spark, tables)
    assert expected.num_rows
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
