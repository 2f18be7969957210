"""Pure Python reference implementation of the document rules, run row by row on an element tree.

Tests compare the library's results with it, so it shares no code or technique with the library.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from functools import cache
from html.parser import HTMLParser

NET_COLUMNS = ("prop_net", "itf_net", "foreign_net")
FIGURE_COLUMNS = (
    "put_volume",
    "call_volume",
    "pc_volume_ratio",
    "put_oi",
    "call_oi",
    "pc_oi_ratio",
)
ROLES = {"prop": "自營商", "itf": "投信", "foreign": "外資"}

_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_ALLOWED_PARENT_TAGS = {
    **dict.fromkeys(_TABLE_SECTION_TAGS, {"table"}),
    "tr": {"table", *_TABLE_SECTION_TAGS},
    **dict.fromkeys(("td", "th"), {"table", *_TABLE_SECTION_TAGS, "tr"}),
}


class HtmlNode:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.parent = parent
        self.children = []
        self.attributes = {key: value or "" for key, value in reversed(attributes)}

    def lineage(self):
        return [self, *self.parent.lineage()] if self.parent else [self]

    def find(self, name, css_class=None, **attributes):
        matches = []
        for child in self.children:
            if isinstance(child, HtmlNode):
                classes = [None, *child.attributes.get("class", "").split()]
                if child.name == name and css_class in classes:
                    matches += [child] * (
                        attributes.items() <= child.attributes.items()
                    )
                matches += child.find(name, css_class, **attributes)
        return matches

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class HtmlTreeBuilder(HTMLParser):
    def __init__(self, html, drop_hidden=False):
        super().__init__()
        self.root = self.open = HtmlNode("")
        self.drop_hidden = drop_hidden
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _ALLOWED_PARENT_TAGS:
            self.open = next(
                (n for n in self.open.lineage() if n.name in _ALLOWED_PARENT_TAGS[tag]),
                self.root,
            )
        node = HtmlNode(tag, attrs, self.open)
        is_hidden = "display:none" in "".join(
            node.attributes.get("style", "").lower().split()
        )
        if tag != "script" and not (is_hidden and self.drop_hidden):
            self.open.children.append(node)
        if tag not in ("br", "img", "input", "meta", "hr"):
            self.open = node

    def handle_endtag(self, tag):
        scope_tags = (
            set()
            if tag == "table"
            else _ALLOWED_PARENT_TAGS.get(tag, {"table", *_ALLOWED_PARENT_TAGS})
        )
        for node in self.open.lineage():
            if node.name == tag:
                self.open = node.parent
            if node.name == tag or node.name in scope_tags:
                return

    def handle_data(self, data):
        self.open.children.append(data)


def group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}


def version(row):
    return row["fetched_at"], row["payload_id"]


def distinct(downloads):
    return sorted({row["payload_id"]: row for row in downloads}.values(), key=version)


def to_market_date(timestamp):
    return (timestamp + timedelta(hours=8)).date()


def int64_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def retail(row):
    nets = [row[name] for name in NET_COLUMNS]
    return None if None in nets else int64_or_none(-sum(nets))


def parse_date_or_none(text):
    try:
        return date(
            *map(int, re.fullmatch(r"(\d{4})/(\d\d?)/(\d\d?)", text, re.ASCII).groups())
        )
    except (AttributeError, ValueError):
        return None


def upsert_rows(existing_rows, updates, *keys):
    latest_by_key = {}
    for row in sorted([*updates, *existing_rows], key=version):
        latest_by_key[tuple(row[key] for key in keys)] = row
    return list(latest_by_key.values())


@cache
def page_rows(body):
    def get_first_text(nodes):
        return nodes[0].text().strip() if nodes else None

    rows = []
    for row in HtmlTreeBuilder(body).root.find("tr", "12bk"):
        label_cells = row.find("td", "left_tit", rowspan="3")
        cells = [
            cell
            for cell in row.find("td", align="right")
            if "nowrap" in cell.attributes
        ]
        label = (
            get_first_text(label_cells[0].find("div", align="center"))
            if label_cells
            else None
        )
        values = [get_first_text(cell.find("font")) for cell in cells]
        rows.append({"label": label, "cell_values": values, "text": row.text()})
    return rows


def read_net(text):
    cleaned = "".join(c for c in text or "" if c == "-" or c.isdecimal())
    cleaned = (
        "".join(
            unicodedata.normalize("NFKC", c) if "０" <= c <= "９" else c
            for c in cleaned
        )
        or "0"
    )
    return int64_or_none(int(cleaned)) if re.fullmatch("-?[0-9]+", cleaned) else None


def legs(body, products, net_index=lambda width: 12):
    rows, parsed_legs = page_rows(body), []
    row_idx_by_label = {row["label"]: row_idx for row_idx, row in enumerate(rows)}
    for product in products:
        if product["product_name"] not in row_idx_by_label:
            continue
        for row_idx, institution in enumerate(
            ROLES, start=row_idx_by_label[product["product_name"]]
        ):
            row = rows[row_idx] if row_idx < len(rows) else None
            cells = dict(enumerate(row["cell_values"] if row else ()))
            text = cells.get(net_index(len(cells)))
            issues = {
                "row_missing": not row,
                "label_mismatch": row and ROLES[institution] not in row["text"],
                "value_missing": text is None,
            }
            parsed_legs.append(
                {
                    "product": product["product"],
                    "institution": institution,
                    "row_idx": row_idx if row else None,
                    "net_text": text,
                    "net": read_net(text),
                    "issue": next(
                        (issue for issue, applies in issues.items() if applies), None
                    ),
                }
            )
    return parsed_legs


def load_page(page, products, force=False, net_index=lambda width: 12):
    """Parse a position page into ``(reason, rows)``; ``reason`` is None unless it is rejected."""
    if to_market_date(page["fetched_at"]).weekday() >= 5 and not force:
        return "weekend", []
    date_match = re.search("日期([0-9]{4}/[0-9]{2}/[0-9]{2})", page["body"] or "")
    if not date_match or not parse_date_or_none(date_match[1]):
        return "bad_date" if date_match else "no_report_date", []
    rows = []
    for (product,), product_legs in group(
        legs(page["body"], products, net_index), "product"
    ).items():
        row = select_columns(page, "payload_id", "market_id", "fetched_at") | {
            "product": product
        }
        row |= {"report_date": parse_date_or_none(date_match[1])}
        row |= {f"{leg['institution']}_net": leg["net"] for leg in product_legs}
        rows.append(row | {"retail_net": retail(row)})
    if any(row["retail_net"] is None for row in rows):
        return "bad_number", []
    return None if rows else "no_products", rows


def is_html(body):
    prefix = (body or "").lstrip()[:4096]
    return prefix.startswith("<") or "<table" in prefix.lower()


def is_data_row_start(text):
    return bool(re.fullmatch(r"20\d\d/\d\d?/\d\d?", text, re.ASCII))


def split_commas(line):
    fields, in_quotes = [""], False
    for character in line:
        if character == '"':
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [field.strip() for field in fields]


def delimited_rows(body):
    """Parse delimited text into ``(error, rows)``, padding each row to seven fields."""
    lines = [line.strip() for line in (body or "").lstrip("\ufeff").splitlines()]
    data_lines = []
    for line in filter(None, lines):
        if data_lines or is_data_row_start(re.split(r"[,\s]", line)[0]):
            data_lines.append(line)
    if not data_lines:
        return "no_date_row", []
    rows = list(map(split_commas if "," in data_lines[0] else str.split, data_lines))
    if len(rows[0]) != 7 or max(map(len, rows)) > 7:
        return "bad_width", []
    return None, [row + [""] * (7 - len(row)) for row in rows]


@cache
def grids(body):
    def parse_span(cell, name):
        text = cell.attributes.get(name, "").strip()
        return max(1, int(text)) if text.isascii() and text.isdigit() else 1

    table_grids = []
    for table in HtmlTreeBuilder(body, drop_hidden=True).root.find("table"):
        rows = [
            r
            for r in table.find("tr")
            if next(n for n in r.lineage() if n.name == "table") is table
        ]
        cells = [
            [c for c in row.children if getattr(c, "name", "") in ("td", "th")]
            for row in rows
        ]
        grid = {}
        for y, row in enumerate(cells):
            for cell in row:
                for _ in range(parse_span(cell, "colspan")):
                    x = next(x for x in range(10_000) if (y, x) not in grid)
                    for spanned_y in range(
                        y, min(len(rows), y + parse_span(cell, "rowspan"))
                    ):
                        grid[spanned_y, x] = " ".join(cell.text().split())
        width = max((x + 1 for _, x in grid), default=0)
        is_header = [row.parent.name == "thead" for row in rows]
        if not any(is_header):
            is_header = [
                all(c.name == "th" for row in cells[: y + 1] for c in row)
                for y in range(len(rows))
            ]
        table_grids.append(
            [
                (
                    "header" if is_header[y] else "body",
                    [grid.get((y, x), "") for x in range(width)],
                )
                for y in range(len(rows))
            ]
        )
    return table_grids


def dated_table(body):
    """Return the index and rows of the ratio table, or ``(None, [])`` if there is none."""
    for table_idx, grid in enumerate(grids(body)):
        rows = [
            cells for section, cells in grid if section == "body" and len(cells) == 7
        ]
        rows = rows[1:] if rows and rows[0][0] == "日期" else rows
        if rows and is_data_row_start(rows[0][0]):
            return table_idx, rows
    return None, []


def parse_typed_rows(body):
    rows = []
    for row_idx, cells in enumerate(
        (dated_table if is_html(body) else delimited_rows)(body)[1]
    ):
        row = {"row_idx": row_idx, "report_date": parse_date_or_none(cells[0])}
        error = None
        for name, text in zip(FIGURE_COLUMNS, cells[1:]):
            row[name] = None
            number_match = re.fullmatch(
                r"([+-]?\d+)(?:\.(\d+))?", text.replace(",", ""), re.ASCII
            )
            if number_match and name.endswith("ratio"):
                row[name] = float(number_match[0])
            elif number_match and not int(number_match[2] or 0):
                row[name] = int64_or_none(int(number_match[1]))
            if row[name] is None and text not in ("", "NA", "N/A", "NaN", "null"):
                error = "bad_number"
        rows.append(row | {"error": error if row["report_date"] else "bad_date"})
    return rows


def load_payload(payload, allow_stale=False):
    """Parse a ratio payload into ``(reason, rows)``; ``reason`` is None unless it is rejected."""
    body = payload["body"]
    rows = parse_typed_rows(payload["body"])
    if not rows:
        return "no_table" if is_html(body) else delimited_rows(body)[0], []
    if errors := {row["error"] for row in rows} - {None}:
        return min(errors), []
    latest_date = max(row["report_date"] for row in rows)
    if latest_date < to_market_date(payload["fetched_at"]) and not allow_stale:
        return "stale", []
    metadata = select_columns(payload, "payload_id", "market_id", "fetched_at")
    return None, [
        metadata | select_columns(row, "row_idx", "report_date", *FIGURE_COLUMNS)
        for row in rows
    ]


def decoded(raw_bytes):
    try:
        return "utf-8", raw_bytes.decode("utf-8")
    except UnicodeDecodeError:
        return "big5", raw_bytes.decode("big5", "replace")


def apply_position_pages(existing_rows, pages, products, force=False):
    updates = [row for page in pages for row in load_page(page, products, force)[1]]
    merged_rows = upsert_rows(
        existing_rows, updates, "market_id", "product", "report_date"
    )
    return [row | {"retail_net": retail(row)} for row in merged_rows]


def apply_ratio_payloads(existing_rows, payloads, allow_stale=False):
    updates = [
        row for payload in payloads for row in load_payload(payload, allow_stale)[1]
    ]
    return [
        {
            name: value if value == value else None
            for name, value in row.items()
            if name != "row_idx"
        }
        for row in upsert_rows(existing_rows, updates, "market_id", "report_date")
    ]


def sessionize(payloads):
    summaries = []
    for (market_id,), attempts in group(distinct(payloads), "market_id").items():
        sessions = []
        for attempt in attempts:
            gap_cutoff = attempt["fetched_at"] - timedelta(minutes=30)
            if not sessions or sessions[-1][-1]["fetched_at"] < gap_cutoff:
                sessions.append([])
            sessions[-1].append(attempt)
        for session in sessions:
            reasons = [load_payload(attempt)[0] for attempt in session]
            summaries.append(
                {
                    "market_id": market_id,
                    "session_start": session[0]["fetched_at"],
                    "session_end": session[-1]["fetched_at"],
                    "n_attempts": len(session),
                    "n_stale": reasons.count("stale"),
                    "n_malformed": len(session)
                    - reasons.count("stale")
                    - reasons.count(None),
                    "succeeded": None in reasons,
                }
            )
    return summaries


def find_overdue_days(attempts, expected_markets, grace_minutes=60):
    """Yield an alert per missed deadline, given downloads with their rejection ``reason``."""
    latest_fetch = max(map(version, attempts))[0]
    by_market = group(distinct(attempts), "market_id")
    start_dates = {
        key: to_market_date(rows[0]["fetched_at"]) for (key,), rows in by_market.items()
    }
    start_dates |= dict.fromkeys(expected_markets, min(start_dates.values()))
    for market_id, day in start_dates.items():
        market_attempts = by_market[market_id,]
        deadline = datetime(*day.timetuple()[:3], 7, 5, tzinfo=timezone.utc)
        deadline += timedelta(minutes=grace_minutes)
        while deadline < latest_fetch:
            day = to_market_date(deadline)
            day_attempts = (
                row
                for row in market_attempts
                if to_market_date(row["fetched_at"]) == day
            )
            reasons = [
                row["reason"] for row in day_attempts if row["fetched_at"] <= deadline
            ]
            success_times = (
                row["fetched_at"] for row in market_attempts if row["reason"] is None
            )
            if day.weekday() < 5 and None not in reasons:
                cause = (
                    "stale"
                    if "stale" in reasons
                    else "malformed" if reasons else "silent"
                )
                yield {
                    "market_id": market_id,
                    "due_date": day,
                    "n_attempts": len(reasons),
                    "cause": cause,
                    "recovered_at": min(
                        (ts for ts in success_times if ts > deadline), default=None
                    ),
                }
            deadline += timedelta(days=1)


def extract_leg_cells(pages, products):
    for page in distinct(pages):
        rows = page_rows(page["body"])
        date_match = re.search(r"日期(\d{4}/\d\d/\d\d)", page["body"] or "", re.ASCII)
        for leg in legs(page["body"], products):
            if leg["row_idx"] is not None:
                cells = list(map(read_net, rows[leg["row_idx"]]["cell_values"]))
                day = date_match and parse_date_or_none(date_match[1])
                yield page | leg | {
                    "cells": cells,
                    "width": len(cells),
                    "report_date": day,
                }


def net_columns(all_legs, positions):
    join_keys = ("market_id", "product", "report_date")
    positions_by_key = group(positions, *join_keys)
    compared_counts = Counter()
    votes = defaultdict(Counter)
    for leg in all_legs:
        for row in positions_by_key[tuple(leg[name] for name in join_keys)]:
            if net := row[f"{leg['institution']}_net"]:
                compared_counts[leg["market_id"], leg["width"]] += 1
                for scope in (leg["market_id"], "all"):
                    matching_indices = (
                        idx for idx, cell in enumerate(leg["cells"]) if cell == net
                    )
                    votes[scope, leg["width"]].update(matching_indices)
    for (market_id, width), group_legs in group(all_legs, "market_id", "width").items():
        vote_counts = votes[market_id, width] or votes["all", width]
        best_index = min(
            vote_counts,
            key=lambda idx: (-vote_counts[idx], abs(idx - 12), idx),
            default=None,
        )
        yield {
            "market_id": market_id,
            "width": width,
            "n_legs": len(group_legs),
            "n_compared": compared_counts[market_id, width],
            "basis": (
                "market"
                if votes[market_id, width]
                else "pooled" if vote_counts else "none"
            ),
            "net_index": best_index,
            "n_votes": vote_counts[best_index],
            "shifted": best_index != 12 if vote_counts else None,
        }


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_nearest_product(label, products):
    distances = (
        (edit_distance(label, p["product_name"]), *p.values()) for p in products
    )
    candidates = sorted(
        row for row in distances if 2 * row[0] <= max(len(label), len(row[1]))
    )
    nearest = dict(
        zip(
            ("distance", "product_name", "product"), min(candidates, default=[None] * 3)
        )
    )
    return nearest | {
        "n_nearest": sum(row[0] == nearest["distance"] for row in candidates)
    }
