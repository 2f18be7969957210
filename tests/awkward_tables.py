"""Generate a small dataset of all input tables, covering valid but rare edge cases.

The data is skewed towards market 1 and contains frequent fetch time ties, duplicate rows, and
null, NaN, infinite or constant values. All documents, users and messages are synthetic, and
the malformed documents are intentional.
"""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import documents
from tests.support import utc

MARKETS = (1, 1, 1, 1, 2, 3, -4, 2**40)
CODES = ("mtx", "imtx", "ab", "MTX", "", "Ｚ", "𝒵")
DAYS = [
    day for n in range(190) if (day := date(2023, 7, 3) + timedelta(n)).weekday() < 5
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "fetched_at": _TIMESTAMP_TYPE,
    "sent_at": _TIMESTAMP_TYPE,
    "report_date": pa.date32(),
    "row_idx": pa.int32(),
    "http_status": pa.int32(),
    "pc_volume_ratio": pa.float64(),
    "pc_oi_ratio": pa.float64(),
}
_EDGE_CASE_NETS = (
    "",
    "n/a",
    "-",
    "1-2",
    "12.5",
    "(42)",
    "+7 口",
    "−42",
    "１２",
    "٤٢",
    "9" * 19,
    "&#45;5",
)
_EDGE_CASE_FIGURES = (
    "",
    "NA",
    "N/A",
    "NaN",
    "null",
    "nan",
    "12.0",
    "12.5",
    "1e3",
    "-0",
    "+5",
    "9" * 19,
)
_CHAT_MESSAGES = (
    "/today",
    "/REPORT",
    "\u3000/籌碼\xa0",
    "/help",
    "/Help",
    "/reset_fut",
    "/reset_fut\n",
    "/today please",
    "／today",
    "",
    None,
)


def write_input_tables(output_dir):
    rng = random.Random(7)
    positions = _generate_positions(rng)
    ratios = _generate_ratios(rng)
    pages = _generate_downloads(rng, _random_position_page, 1000)
    payloads = _generate_downloads(rng, _random_ratio_payload, 1000)
    tables = {
        "positions": positions,
        "ratios": ratios,
        "raw_pages": _generate_raw_pages(rng),
        "position_pages": _with_duplicates(rng, pages),
        "ratio_payloads": _with_duplicates(rng, payloads),
        "landing_files": _generate_landing_files(rng),
        "position_updates": _with_duplicates(
            rng, _generate_position_updates(rng, positions)
        ),
        "ratio_updates": _with_duplicates(rng, _generate_ratio_updates(rng, ratios)),
        "chat_events": _with_duplicates(rng, _generate_chat_events(rng)),
        "products": [
            {"product_name": name, "product": code} for name, code in documents.PRODUCTS
        ],
        "admin_users": [{"user_id": "admin"}],
    }
    secondary_rng = random.Random(8)
    reloads = _generate_reload_downloads(secondary_rng, tables["chat_events"])
    tables["reload_downloads"] = _with_duplicates(secondary_rng, reloads)
    tables["raw_pages"] += _generate_early_pages(secondary_rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), f"{output_dir}/{name}.parquet")


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_timestamp(rng, day):
    """Pick a boundary timestamp on either side of market midnight or the session gap."""
    times = (
        "07:04:59.999999",
        "07:05",
        "07:35",
        "08:05:00.000001",
        "15:59:59.999999",
        "16:00",
    )
    return utc(f"{day}T{rng.choice(times)}")


def _random_nets(rng, baseline, spread):
    return {
        name: None if rng.random() < 0.02 else baseline + rng.randint(-spread, spread)
        for name in ("prop_net", "itf_net", "foreign_net")
    }


def _random_figures(rng, spread):
    def random_count():
        return rng.choice([None, 0, *[1000 + rng.randint(0, spread)] * 10])

    def random_ratio():
        edge_cases = [None, float("nan"), float("inf"), 2.675]
        return rng.choice([*edge_cases, *[100 + rng.randint(0, spread) / 4] * 20])

    return {
        "put_volume": random_count(),
        "call_volume": random_count(),
        "pc_volume_ratio": random_ratio(),
        "put_oi": random_count(),
        "call_oi": random_count(),
        "pc_oi_ratio": random_ratio(),
    }


def _generate_positions(rng):
    rows = []
    trend = {day: rng.randint(-900, 900) + 2000 * (day.month > 9) for day in DAYS}
    series_specs = [(1, code, idx % 2, 200) for idx, code in enumerate(CODES)]
    series_specs += [(market, "mtx", 1, 1) for market in (2, 3, -4, 2**40, 6, 7)]
    series_specs += [
        (2, "imtx", 0, 0),
        (3, "ab", 0, 1),
        (5, "ab", 1, 5),
        (8, "mtx", 0, 0),
    ]
    for market, code, trend_weight, spread in series_specs:
        for day in DAYS[rng.randint(0, 9) : -rng.randint(1, 9)]:
            if rng.random() < 0.93:
                key = {"market_id": market, "product": code, "report_date": day}
                version = {
                    "fetched_at": _random_timestamp(rng, day),
                    "payload_id": 10_000 + len(rows),
                }
                rows.append(
                    key | _random_nets(rng, trend_weight * trend[day], spread) | version
                )
    return rows


def _generate_ratios(rng):
    keys = [
        (market, day)
        for market in (1, 2, -4, 8, 9)
        for day in DAYS
        if rng.random() < 0.9
    ]
    return [
        {"market_id": market, "report_date": day}
        | _random_figures(rng, 0 if market == 2 else 40)
        | {"fetched_at": _random_timestamp(rng, day), "payload_id": 20_000 + idx}
        for idx, (market, day) in enumerate(keys)
    ]


def _random_later_download(rng, payload_id):
    day = rng.choice(
        [DAYS[-15], date(2024, 2, 29), date(2024, 3, 28), date(2024, 4, 1)]
    )
    day += timedelta(rng.choice([0, 0, 0, 1, 2, 3]))
    fetched_at = _random_timestamp(rng, day + timedelta(rng.choice([0, 0, 1, 7, 8])))
    download = {"payload_id": payload_id, "market_id": rng.choice(MARKETS)}
    return download | {"fetched_at": fetched_at}, day


def _get_download_metadata(row):
    return {name: row[name] for name in ("payload_id", "market_id", "fetched_at")}


def _generate_position_updates(rng, existing_rows):
    rows = []
    for payload_id in rng.sample(range(30_000, 40_000), 500):
        download, day = _random_later_download(rng, payload_id)
        for code in rng.sample(CODES[:4], rng.randint(1, 3)):
            nets = _random_nets(rng, day.day + rng.choice([0, 0, 1]), 0)
            rows.append(download | {"product": code, "report_date": day} | nets)
    for row in rng.sample(existing_rows, 40):
        key = {"product": row["product"], "report_date": row["report_date"]}
        rows.append(_get_download_metadata(row) | key | _random_nets(rng, 5, 1))
    return rows


def _generate_ratio_updates(rng, existing_rows):
    rows = []
    for payload_id in rng.sample(range(40_000, 50_000), 300):
        download, day = _random_later_download(rng, payload_id)
        for row_idx in range(rng.randint(1, 3)):
            key = {
                "row_idx": row_idx,
                "report_date": day - timedelta(rng.randint(0, 1)),
            }
            rows.append(download | key | _random_figures(rng, 0))
    for row in rng.sample(existing_rows, 40):
        key = {"row_idx": 0, "report_date": row["report_date"]}
        rows.append(_get_download_metadata(row) | key | _random_figures(rng, 1))
    return rows


def _generate_chat_events(rng):
    def random_message():
        return {
            "kind": rng.choice(["text"] * 8 + ["Text", None]),
            "body": rng.choice(_CHAT_MESSAGES),
        }

    return [
        {
            "event_id": event_id,
            "market_id": rng.choice([*MARKETS, 99]),
            "user_id": rng.choice(
                ["admin", "ADMIN", "", None, f"user-{rng.randint(0, 60)}"]
            ),
            "sent_at": rng.choice(
                [
                    _random_later_download(rng, 0)[0]["fetched_at"],
                    _random_timestamp(rng, DAYS[0]),
                ]
            ),
            "message": None if rng.random() < 0.05 else random_message(),
        }
        for event_id in range(-5, 600)
    ]


def _generate_downloads(rng, make_body, first_id, count=120):
    rows = []
    for payload_id in rng.sample(range(first_id, first_id + count), count):
        day = date(2023, 12, 28) + timedelta(rng.randint(0, 6))
        body = rng.choice(
            [None, "", *[make_body(rng, day - timedelta(rng.random() < 0.2))] * 18]
        )
        download = {"payload_id": payload_id, "market_id": rng.choice(MARKETS)}
        rows.append(
            download | {"fetched_at": _random_timestamp(rng, day), "body": body}
        )
    return rows


def _random_position_page(rng, day):
    def random_block():
        name = rng.choice(
            [name for name, _ in documents.PRODUCTS] * 3 + ["新測試期貨", "", "1"]
        )
        nets = [
            rng.choice(_EDGE_CASE_NETS) if rng.random() < 0.1 else rng.randint(-9, 9)
            for _ in "abc"
        ]
        html = documents.block(
            name.replace("&", "&amp;"),
            nets[: rng.choice([3, 3, 3, 2, 1])],
            before=rng.choice([12, 12, 12, 9]),
        )
        return rng.choice(
            [html] * 8 + [f"<!-- {html} -->", f"<script>x = '{html}'</script>"]
        )

    date_label = rng.choice(
        [f"日期{day:%Y/%m/%d}"] * 12 + ["日期2023/02/30", "日期 2024/01/02"]
    )
    html = documents.page(
        *(random_block() for _ in range(rng.randint(1, 3))), dated=date_label
    )
    return rng.choice(
        [html, html.replace("</td>", "").replace("</tr>", ""), html.replace('"', "")]
    )


def _random_ratio_payload(rng, day):
    def random_cells(days_ago):
        is_edge_case = rng.random() < 0.1
        value = (
            rng.choice(_EDGE_CASE_FIGURES) if is_edge_case else str(rng.randint(1, 3))
        )
        return documents.ratio_cells(
            f"{day - timedelta(days_ago):%Y/%m/%d}", value, value
        )

    rows = [random_cells(days_ago) for days_ago in (0, rng.randint(0, 1), 4)]
    rows += rng.choice(
        [[]] * 12
        + [[["頁尾"]], [["2024/2/30"]], [["1999/1/1"]], [[*random_cells(5), ""]]]
    )
    delimited_bodies = [
        documents.delimited(*rows),
        documents.delimited(*rows, separator=" \t"),
    ]
    return rng.choice(
        [*delimited_bodies, documents.html_table(*rows)] * 5 + ["<p>維護中</p>"]
    )


def _generate_raw_pages(rng):
    return [
        {
            "market_id": market,
            "report_date": day,
            "html_content": _random_position_page(rng, day),
        }
        | {
            "fetched_at": _random_timestamp(rng, day),
            "payload_id": rng.choice([1, 99_999]),
        }
        for market in (1, 2, 5, 10)
        for day in DAYS[-15:-9]
    ]


def _generate_early_pages(rng):
    """Generate the same page for two markets, fetched early so its date's downloads replace it."""
    page = {
        "report_date": DAYS[-8],
        "html_content": _random_position_page(rng, DAYS[-8]),
    }
    version = {"fetched_at": _random_timestamp(rng, DAYS[-10]), "payload_id": 1}
    return [{"market_id": market} | page | version for market in (1, 2)]


def _generate_landing_files(rng):
    rows = []
    for feed, make_body in (
        ("positions", _random_position_page),
        ("ratios", _random_ratio_payload),
        ("other/feed %", _random_ratio_payload),
    ):
        for row in _generate_downloads(rng, make_body, 60_000 + len(rows), count=25):
            raw_bytes = (row.pop("body") or "").encode(
                rng.choice(["utf-8", "utf-8-sig", "big5"]), "ignore"
            )
            rows.append(row | {"feed": feed, "raw_bytes": raw_bytes})
    return rows


def _generate_reload_downloads(rng, events):
    """Generate downloads for arbitrary events, to check that only authorised reloads apply."""
    return [
        {
            "payload_id": row["payload_id"],
            "event_id": rng.choice(events)["event_id"],
            "fetched_at": row["fetched_at"],
            "http_status": rng.choice([200] * 6 + [None, 399, 400, 599, 600]),
            "body": row["body"],
        }
        for row in _generate_downloads(rng, _random_position_page, 70_000, count=1500)
    ]
