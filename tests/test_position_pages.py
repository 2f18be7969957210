"""Tests for position page parsing, using synthetic valid and malformed pages."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from crowdside.functions import markup
from crowdside.operators import position_pages, skew
from crowdside.operators.page_layout import PageLayout
from tests.documents import (
    MICRO_NAME,
    MINI_NAME,
    PRODUCTS,
    block,
    data_row,
    label_cell,
    page,
    value_cell,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_rows,
    utc,
    collect_sorted_values,
)

FRIDAY = utc("2025-04-18T07:05")
DEFAULT_EXPECTED_ROWS = [("mtx", -1200, 0, -3450, 4650)]
INT64_MAX = 2**63 - 1


def page_with_first_net(text):
    return page(block(nets=(text, "0", "0")))


def expected_rows_for_net(net):
    return [("mtx", net, 0, 0, -net)]


PAGE_CASES = {
    "plain": (page(block()), DEFAULT_EXPECTED_ROWS),
    "thousands": (page_with_first_net("1,234"), expected_rows_for_net(1234)),
    "padded": (page_with_first_net(" -56 "), expected_rows_for_net(-56)),
    "plus and unit": (page_with_first_net("+7 口"), expected_rows_for_net(7)),
    "full-width digits": (page_with_first_net("１２"), expected_rows_for_net(12)),
    "blank": (page_with_first_net(""), expected_rows_for_net(0)),
    "words": (page_with_first_net("n/a"), expected_rows_for_net(0)),
    "point is dropped": (page_with_first_net("12.5"), expected_rows_for_net(125)),
    "brackets are dropped": (page_with_first_net("(42)"), expected_rows_for_net(42)),
    "typographic minus is dropped": (
        page_with_first_net("\u221242"),
        expected_rows_for_net(42),
    ),
    "entities add no digits": (
        page_with_first_net("&#160;&#x2D;5&nbsp;"),
        expected_rows_for_net(-5),
    ),
    "digits in an entity's name": (
        page_with_first_net("&emsp13;500"),
        expected_rows_for_net(500),
    ),
    "entity without its semicolon": (
        page_with_first_net("&frac12500"),
        expected_rows_for_net(500),
    ),
    "name after an entity": (page(block("&Tab;" + MINI_NAME)), DEFAULT_EXPECTED_ROWS),
    "fifty nested fonts": (
        page_with_first_net("<font>" * 50 + "1" + "</font>" * 50 + "234"),
        expected_rows_for_net(1234),
    ),
    "empty comments": (page("<!--><!---><!-- --!>", block()), DEFAULT_EXPECTED_ROWS),
    "leading zeros": (page_with_first_net("0" * 30 + "7"), expected_rows_for_net(7)),
    "largest net": (page_with_first_net(INT64_MAX), expected_rows_for_net(INT64_MAX)),
    "sum overflows on the way only": (
        page(block(nets=(INT64_MAX, 5, -5))),
        [("mtx", INT64_MAX, 5, -5, -INT64_MAX)],
    ),
    "least retail net": (
        page(block(nets=(INT64_MAX, 1, 0))),
        [("mtx", INT64_MAX, 1, 0, -(2**63))],
    ),
    "retail net overflows": (page(block(nets=(INT64_MAX, 2, 0))), "bad_number"),
    "net overflows": (page_with_first_net(2**63), "bad_number"),
    "lone minus": (page_with_first_net("-"), "bad_number"),
    "inner minus": (page_with_first_net("1-2"), "bad_number"),
    "other script": (page_with_first_net("٤٢"), "bad_number"),
    "fault in an untracked product": (
        page(block("別的", "---"), block()),
        DEFAULT_EXPECTED_ROWS,
    ),
    "twelve cells": (page(block(before=9)), expected_rows_for_net(0)),
    "no font": (page(block()).replace("font>", "b>"), expected_rows_for_net(0)),
    "second font": (
        page(block()).replace("</font>", "</font><font>9</font>"),
        DEFAULT_EXPECTED_ROWS,
    ),
    "last block wins": (page(block(nets="123"), block()), DEFAULT_EXPECTED_ROWS),
    "page ends early": (page(block(nets=["-1,200"])), expected_rows_for_net(-1200)),
    "short block borrows a row": (
        page(block(nets="12"), block(MICRO_NAME, "345")),
        [("mtx", 1, 2, 3, -6), ("imtx", 3, 4, 5, -12)],
    ),
    "spacer rows": (
        page(block()).replace("</tr>", '</tr><tr class="12bkg"><td>x</td></tr>'),
        DEFAULT_EXPECTED_ROWS,
    ),
    "block in a comment": (
        page(block(), f"<!--{block(nets='123')}-->"),
        DEFAULT_EXPECTED_ROWS,
    ),
    "block in a script": (
        page(block(), f"<SCRIPT>'<!--{block(nets='123')}'</SCRIPT >"),
        DEFAULT_EXPECTED_ROWS,
    ),
    "comment never closed": (
        page(block(), "<!--", block(nets="123")),
        DEFAULT_EXPECTED_ROWS,
    ),
    "name with a suffix": (page(block(MINI_NAME + "週")), "no_products"),
    "name hidden by an earlier cell": (
        page(block()).replace(
            label_cell(MINI_NAME), label_cell(1) + label_cell(MINI_NAME)
        ),
        "no_products",
    ),
    "space before the date": (page(block(), dated="日期 2025/04/18"), "no_report_date"),
    "unpadded date": (page(block(), dated="日期2025/4/18"), "no_report_date"),
    "impossible date": (
        page(block(), dated="日期2025/02/30 日期2025/04/18"),
        "bad_date",
    ),
    "year zero": (page(block(nets="-"), dated="日期0000/01/01"), "bad_date"),
    "null body": (None, "no_report_date"),
    "empty body": ("", "no_report_date"),
    "tags that never end": (
        page(block()) + "<tr class=<td a " * 50_000,
        DEFAULT_EXPECTED_ROWS,
    ),
    "very long page": (
        page("<p>x</p>" * 100_000, "<!--" + "- " * 100_000 + "-->", block()),
        DEFAULT_EXPECTED_ROWS,
    ),
}

ROWS = {
    "upper case and no quotes": (
        "<TR CLASS=12bk><TD ALIGN=right NOWRAP><FONT>1",
        None,
        ["1"],
    ),
    "several classes": ("<tr id=a class='odd\n12bk x'>" + value_cell(1), None, ["1"]),
    "value must match exactly": (
        "<tr class=12bk><td align=RIGHT nowrap><font>1",
        None,
        [],
    ),
    "name inside a value": (
        '<tr class=12bk><td title="align=right x" nowrap><font>1',
        None,
        [],
    ),
    "longer attribute name": (
        "<tr class=12bk><td data-align=right nowrap><font>1",
        None,
        [],
    ),
    "first of two attributes": (
        "<tr class=12bk><td align=left align=right nowrap>",
        None,
        [],
    ),
    "markup inside a value": (
        """<tr class=12bk><td a="1>2" align = 'right' b='</tr><!--' nowrap=""><font>1""",
        None,
        ["1"],
    ),
    "empty and absent font": (
        "<tr class=12bk><td align=right nowrap>5" + value_cell("") + "<td><font>6",
        None,
        [None, ""],
    ),
    "nested fonts": (
        "<tr class=12bk>" + value_cell("<font>1</font>2</font>3"),
        None,
        ["12"],
    ),
    "nested divs": (
        "<tr class=12bk>" + label_cell("\u3000a<div><b>b</b></div> c</div>d"),
        "ab c",
        [],
    ),
    "deep nesting": (
        "<tr class=12bk>"
        + label_cell("<DIV>a" * 50 + "b</div >" * 50 + "c</div>d")
        + value_cell("<font>1" * 500 + "</font>2" * 500 + "</font><font>3")
        + value_cell("<font>4<font>5"),
        "a" * 50 + "b" * 50 + "c",
        ["1" * 500 + "2" * 500, "45"],
    ),
    "names from HTML5": (
        "<tr class=12bk>" + value_cell("1&comma;200&nbsp3"),
        None,
        ["1,200\xa03"],
    ),
    "div in a later cell": (
        "<tr class=12bk><td class=left_tit rowspan=3>1<td><div align=center>a</div>",
        None,
        [],
    ),
    "entities": (
        "<tr class=12bk>"
        + label_cell("&amp;lt; &lt;b&gt; &#x20000;&#26399 &#0;&#99999999999; &x; & <"),
        "&lt; <b> \U00020000期 \ufffd\ufffd &x; & <",
        [],
    ),
    "cells after the row": ("<tr class=12bk></table>" + value_cell(1), None, []),
}


def make_pages_df(spark, bodies, fetched_at=FRIDAY):
    return create_df(
        spark,
        "position_pages",
        [(i, 1, fetched_at, body) for i, body in enumerate(bodies)],
    )


@pytest.fixture(scope="module")
def products(spark):
    return create_df(spark, "products", PRODUCTS)


@pytest.fixture(scope="module")
def verdicts(spark, products):
    pages_df = make_pages_df(spark, [body for body, _ in PAGE_CASES.values()])
    validated_df = (
        position_pages.validate_pages(pages_df, products)
        .orderBy("payload_id")
        .drop("body")
    )
    return dict(zip(PAGE_CASES, validated_df.collect(), strict=True))


@pytest.fixture(scope="module")
def rows(spark):
    extracted_df = position_pages.extract_page_rows(
        make_pages_df(spark, [case[0] for case in ROWS.values()])
    )
    return dict(zip(ROWS, extracted_df.orderBy("payload_id").collect(), strict=True))


@pytest.mark.parametrize("case", PAGE_CASES)
def test_page_is_parsed_or_rejected(verdicts, case):
    assert (verdicts[case].reason or verdicts[case].records) == PAGE_CASES[case][1]


@pytest.mark.parametrize("case", ROWS)
def test_extracts_rows_from_irregular_html(rows, case):
    assert (rows[case].label, rows[case].cell_values) == ROWS[case][1:]


@pytest.mark.parametrize(
    "fetched_at, force, reason",
    [
        ("2025-04-18T15:59:59.999999", False, None),
        ("2025-04-18T16:00", False, "weekend"),
        ("2025-04-18T16:00", True, None),
        ("2025-04-20T16:00", False, None),
    ],
)
def test_weekend_check_uses_market_timezone(spark, products, fetched_at, force, reason):
    pages_df = make_pages_df(spark, [page(block())], utc(fetched_at))
    validated_df = position_pages.validate_pages(pages_df, products, force)
    assert collect_sorted_values(validated_df, "report_date", "reason") == [
        (date(2025, 4, 18), reason)
    ]


def test_audit_reports_first_issue_per_leg(spark, products):
    body = page(
        data_row(None, "自營商", MINI_NAME, after=0), data_row(None, "外資", after=0)
    )
    issues_df = position_pages.audit_role_labels(
        make_pages_df(spark, [body, page(block())]), products
    )
    assert collect_sorted_values(issues_df, "payload_id", "institution", "issue") == [
        (0, "foreign", "row_missing"),
        (0, "itf", "label_mismatch"),
        (0, "prop", "value_missing"),
    ]


def test_net_index_is_configurable(spark, products):
    pages_df = make_pages_df(spark, [page(block(before=3))])
    parsed_df = position_pages.parse_position_pages(
        pages_df, products, PageLayout(net_index=3)
    )
    assert collect_sorted_values(parsed_df, "retail_net") == [4650]


@pytest.mark.parametrize("broadcast_rows", [2000, 1000], ids=["broadcast", "joined"])
def test_product_lookup_too_large_to_inline_returns_same_rows(
    spark, products, configure, broadcast_rows
):
    configure(skew.BROADCAST_ROWS_CONF, broadcast_rows)
    padding_df = spark.range(position_pages.MAX_INLINE_PRODUCTS).select(
        F.concat(F.lit("name "), "id").alias("product_name"), F.col("id").cast("string")
    )
    pages_df = make_pages_df(spark, [body for body, _ in PAGE_CASES.values()])
    pages_df = pages_df.union(pages_df)
    expected = collect_rows(position_pages.parse_position_pages(pages_df, products))
    large_products_df = padding_df.union(products).toDF(*products.columns)
    assert_same_rows(
        position_pages.parse_position_pages(pages_df, large_products_df), expected
    )
    plan = get_executed_plan(position_pages.validate_pages(pages_df, large_products_df))
    assert ("Exchange" in plan) == (broadcast_rows == 1000)


def test_plain_numeric_cells_skip_html_cleanup(spark, monkeypatch):
    monkeypatch.setattr(markup, "text_of", lambda html: F.lit("cleaned"))
    cells = ["1,234", " -5&#160;", "&nbsp;1.5", "<b>6</b>", "7&#48;", "8 9"]
    rows_df = create_df(spark, "row string", [("".join(map(value_cell, cells)),)])
    layout, row_col = PageLayout(), F.col("row")
    result_df = rows_df.select(
        layout.cell_values(row_col), layout.cell_values(layout.abbreviate(row_col))
    )
    assert list(result_df.first()) == [["1,234", "-5", "1.5", *["cleaned"] * 3]] * 2


def test_cells_with_numeric_prefix_are_not_truncated(spark):
    expected_by_html = {
        "1<font>2</font>3": "123",
        "1 <b>2</b>": "1 2",
        "1</fonts>2": "12",
        "1&nbsp;2": "1\xa02",
        "1&#1600;": "1ـ",
        "　1&nbsp": "1",
        " &#160;": "",
        "": "",
    }
    row_html = (
        "".join(map(value_cell, expected_by_html))
        + "<td align=right nowrap>4<td align=right nowrap><font>5"
    )
    rows_df = create_df(
        spark, "id int, row string", [(0, row_html), (1, ""), (2, None)]
    )
    layout = PageLayout()
    for row_col in (F.col("row"), layout.abbreviate(F.col("row"))):
        actual = collect_sorted_values(
            rows_df.withColumn("cells", layout.cell_values(row_col)), "id", "cells"
        )
        assert actual == [
            (0, [*expected_by_html.values(), None, "5"]),
            (1, []),
            (2, None),
        ]
