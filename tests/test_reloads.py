"""Tests for admin-triggered reloads. All users, messages and pages are synthetic."""

from datetime import date

import pytest

from crowdside.operators import chat
from crowdside.plans.reloads import execute_reloads
from crowdside.queries.chat import answer_reload_requests, route_chat_commands
from crowdside.schemas import FAILED_RELOADS, POSITIONS, RAW_PAGES
from crowdside.sources.store import Store
from tests.documents import MICRO_NAME, PRODUCTS, block, page
from tests.support import create_df, utc, collect_sorted_values

DAY = date(2025, 4, 18)
SATURDAY = utc("2025-04-19T07:05")
LATER = utc("2025-04-19T08:00")
BOTH = page(block(), block(MICRO_NAME, "123"))
MINI_ONLY = page(block(nets="100"))
DOWNLOADS = [
    (10, 1, SATURDAY, 200, BOTH),
    (11, 1, SATURDAY, 500, None),
    (20, 2, LATER, 399, MINI_ONLY),
    (30, 3, LATER, 200, BOTH),
    (31, 3, SATURDAY, 400, BOTH),
    (40, 4, LATER, None, None),
    (60, 6, LATER, 200, ""),
    (70, 7, LATER, 200, page(block(), dated="日期2025/02/30")),
    (80, 8, LATER, 600, page(block(nets="-"))),
    (90, 9, LATER, 200, page(block("別的"))),
    (100, 10, LATER, 200, BOTH),
] * 2
EXPECTED_REPLIES = [
    (1, 7, 10, "reloaded", "期貨資料已重新抓取完成！", DAY, 2, 1),
    (2, 7, 20, "reloaded", "期貨資料已重新抓取完成！", DAY, 1, 1),
    (3, 7, 31, "download_failed", "抓取失敗：下載失敗: 400", None, 0, 0),
    (4, 7, 40, "download_failed", "抓取失敗：下載失敗: no response", None, 0, 0),
    (5, 7, None, "download_failed", "抓取失敗：下載失敗: no response", None, 0, 0),
    (6, 7, 60, "no_report_date", "抓取失敗：解析失敗: 找不到日期", None, 0, 0),
    (7, 7, 70, "bad_date", "抓取失敗：解析失敗: bad_date", None, 0, 0),
    (8, 7, 80, "bad_number", "抓取失敗：解析失敗: bad_number", None, 0, 0),
    (9, 7, 90, "no_products", "抓取失敗：未取得任何商品資料", None, 0, 0),
]


@pytest.fixture
def events(spark):
    users = enumerate(["admin"] * 9 + ["guest"], start=1)
    return create_df(
        spark,
        "chat_events",
        [(i, 7, u, SATURDAY, ("text", "/reset_fut")) for i, u in users],
    )


def test_rerun_after_failure_replies_to_every_request(
    spark, store, events, monkeypatch
):
    routed_df = chat.route_chat_commands(
        events.union(events), create_df(spark, "admin_users", [["admin"]])
    )
    downloads_df = create_df(spark, "reload_downloads", DOWNLOADS)
    products_df = create_df(spark, "products", PRODUCTS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "upsert_raw_pages", lambda *_: 1 / 0)
        execute_reloads(routed_df, downloads_df, store, products_df)
    result_df = execute_reloads(routed_df, downloads_df, store, products_df)

    assert collect_sorted_values(result_df, *result_df.columns) == EXPECTED_REPLIES
    assert collect_sorted_values(store.read(POSITIONS), "product", "payload_id") == [
        ("imtx", 10),
        ("mtx", 20),
    ]
    assert collect_sorted_values(
        store.read(RAW_PAGES), "market_id", "html_content"
    ) == [(7, MINI_ONLY)]
    assert collect_sorted_values(store.read(FAILED_RELOADS), "event_id", "outcome") == [
        (reply[0], reply[3]) for reply in EXPECTED_REPLIES[2:]
    ]

    table_names = ("positions", "position_updates", "ratios", "ratio_updates")
    reports_df = chat.answer_report_requests(
        events, *(create_df(spark, name, []) for name in table_names)
    )
    replies = collect_sorted_values(
        chat.render_chat_replies(routed_df, reports_df, result_df),
        "event_id",
        "reply_text",
    )
    assert replies == [(reply[0], reply[4]) for reply in EXPECTED_REPLIES] + [
        (10, "權限不足")
    ]


def test_query_returns_one_reply_per_authorised_request(spark, tables):
    authorised_df = route_chat_commands(spark, tables).where("reply_kind = 'reload'")
    result_df = answer_reload_requests(spark, tables)
    assert collect_sorted_values(
        result_df, "event_id", "market_id"
    ) == collect_sorted_values(authorised_df, "event_id", "market_id")
    assert {"reloaded", "download_failed"} <= set(
        collect_sorted_values(result_df, "outcome")
    )
    assert result_df.where(
        "rows_kept > rows_parsed OR (rows_parsed > 0) != (outcome = 'reloaded')"
    ).isEmpty()
