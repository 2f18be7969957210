"""Compare each document-parsing query with a pure Python reference implementation on the same tables."""

import hashlib
import math
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from crowdside.queries import extraction, loads, quality, streams
from tests import brute_force as rules
from tests.brute_force import (
    FIGURE_COLUMNS,
    NET_COLUMNS,
    group,
    to_market_date,
    select_columns,
    version,
)
from tests.support import assert_same_rows, load, utc

DOWNLOAD_COLUMNS = ("payload_id", "market_id", "fetched_at")
KEY_COLUMNS = ("market_id", "product", "report_date")
TEXT_COLUMNS = [f"{name}_text" for name in ("date", *FIGURE_COLUMNS)]

REFERENCE_IMPLEMENTATIONS = {}


def reference_for(query):
    def register(func):
        REFERENCE_IMPLEMENTATIONS[query] = func
        return func

    return register


def build_text_rows(payload, rows, error):
    error_rows = [{"row_idx": -1, **dict.fromkeys(TEXT_COLUMNS), "error": error}]
    parsed_rows = [
        {"row_idx": i, **dict(zip(TEXT_COLUMNS, row)), "error": None}
        for i, row in enumerate(rows)
    ]
    return [
        select_columns(payload, "payload_id") | row for row in parsed_rows or error_rows
    ]


@reference_for(extraction.decode_landing_files)
def decoded_files(given):
    for file in given.files:
        charset, body = rules.decoded(file["raw_bytes"])
        decoded_fields = {"charset": charset, "body": body, "damaged": "\ufffd" in body}
        yield select_columns(file, "payload_id", "feed") | decoded_fields


@reference_for(extraction.extract_delimited_rows)
def delimited_rows(given):
    for payload in given.payloads:
        if not rules.is_html(payload["body"]):
            error, rows = rules.delimited_rows(payload["body"])
            yield from build_text_rows(payload, rows, error)


@reference_for(extraction.extract_html_tables)
def html_tables(given):
    for payload in given.payloads:
        grids = rules.grids(payload["body"]) if rules.is_html(payload["body"]) else []
        for table_idx, grid in enumerate(grids):
            for row_idx, (section, cells) in enumerate(grid):
                indices = {"table_idx": table_idx, "row_idx": row_idx}
                yield select_columns(payload, "payload_id") | indices | {
                    "section": section,
                    "cells": cells,
                }


@reference_for(extraction.select_dated_table)
def dated_tables(given):
    for payload in given.payloads:
        if rules.is_html(payload["body"]):
            table_idx, rows = rules.dated_table(payload["body"])
            for row in build_text_rows(payload, rows, "no_table"):
                yield row | {"table_idx": table_idx}


@reference_for(extraction.type_ratio_rows)
def typed_rows(given):
    return [
        select_columns(p, "payload_id") | row
        for p in given.payloads
        for row in rules.parse_typed_rows(p["body"])
    ]


@reference_for(extraction.extract_page_rows)
def page_rows(given):
    for page in given.pages:
        for row_idx, row in enumerate(rules.page_rows(page["body"])):
            yield select_columns(page, "payload_id") | {
                "row_idx": row_idx
            } | select_columns(row, "label", "cell_values")


@reference_for(extraction.extract_position_legs)
def position_legs(given):
    for page in given.pages:
        for leg in rules.legs(page["body"], given.products):
            yield select_columns(
                page | leg,
                "payload_id",
                "product",
                "institution",
                "row_idx",
                "net_text",
                "net",
            )


@reference_for(quality.audit_role_labels)
def role_issues(given):
    for page in given.pages:
        for leg in rules.legs(page["body"], given.products):
            if leg["issue"]:
                yield select_columns(
                    page | leg,
                    "payload_id",
                    "market_id",
                    "product",
                    "institution",
                    "issue",
                )


@reference_for(extraction.parse_position_pages)
def parsed_pages(given):
    return [
        row
        for page in given.pages
        for row in rules.load_page(page, given.products, True)[1]
    ]


@reference_for(quality.quarantine_position_pages)
def refused_pages(given):
    for page in given.pages:
        if reason := rules.load_page(page, given.products)[0]:
            yield select_columns(page, *DOWNLOAD_COLUMNS) | {"reason": reason}


@reference_for(quality.quarantine_ratio_payloads)
def refused_payloads(given):
    for payload in given.payloads:
        if reason := rules.load_payload(payload)[0]:
            dates = [
                row["report_date"] for row in rules.parse_typed_rows(payload["body"])
            ]
            newest_date = max(dates) if reason == "stale" else None
            yield select_columns(payload, *DOWNLOAD_COLUMNS) | {
                "reason": reason,
                "newest_date": newest_date,
            }


@reference_for(quality.page_layout_drift)
def layout_changes(given):
    previous_by_market = {}
    for page in given.pages:
        width_counts = Counter(
            len(row["cell_values"]) for row in rules.page_rows(page["body"])
        )
        if width_counts:
            width = max(width_counts, key=lambda width: (width_counts[width], width))
            previous = previous_by_market.get(page["market_id"])
            if previous and previous["previous_width"] != width:
                yield select_columns(page, *DOWNLOAD_COLUMNS) | previous | {
                    "width": width,
                    "reads_as_zero": width < 13,
                }
            previous_by_market[page["market_id"]] = {
                "previous_payload_id": page["payload_id"],
                "previous_width": width,
            }


@reference_for(quality.untracked_products)
def untracked_labels(given):
    known_labels = {None, "", *(product["product_name"] for product in given.products)}
    occurrences = [
        page | {"label": label}
        for page in given.pages
        for label in {row["label"] for row in rules.page_rows(page["body"])}
        - known_labels
    ]
    for (label,), pages in group(occurrences, "label").items():
        yield {
            "label": label,
            "n_pages": len(pages),
            "n_markets": len(group(pages, "market_id")),
            "first_seen_at": pages[0]["fetched_at"],
            "last_seen_at": pages[-1]["fetched_at"],
        }


@reference_for(quality.ingest_health_daily)
def health_sheet(given):
    load_results = [
        ("positions", page, rules.load_page(page, given.products))
        for page in given.pages
    ]
    load_results += [
        ("ratios", payload, rules.load_payload(payload)) for payload in given.payloads
    ]
    documents = [
        row
        | {
            "feed": feed,
            "fetch_day": to_market_date(row["fetched_at"]),
            "outcome": reason or "accepted",
        }
        for feed, row, (reason, _) in load_results
    ]
    for daily_documents in group(documents, "feed", "fetch_day").values():
        for rows in group(daily_documents, "outcome").values():
            yield select_columns(rows[0], "feed", "fetch_day", "outcome") | {
                "n_documents": len(rows),
                "n_markets": len(group(rows, "market_id")),
                "n_bytes": sum(len((row["body"] or "").encode()) for row in rows),
                "day_share": len(rows) / len(daily_documents),
            }


@reference_for(quality.publication_delay)
def delays(given):
    dated_payloads = [
        payload | {"fetch_day": to_market_date(payload["fetched_at"])}
        for payload in given.payloads
    ]
    for (market_id, day), attempts in group(
        dated_payloads, "market_id", "fetch_day"
    ).items():
        reasons = [rules.load_payload(attempt)[0] for attempt in attempts]
        prior_rejections = reasons[: [*reasons, None].index(None)]
        first_accepted_at = (
            attempts[len(prior_rejections)]["fetched_at"] if None in reasons else None
        )
        yield {
            "market_id": market_id,
            "fetch_day": day,
            "n_attempts": len(attempts),
            "first_accepted_at": first_accepted_at,
            "stale_before": prior_rejections.count("stale"),
            "malformed_before": len(prior_rejections) - prior_rejections.count("stale"),
            "delay_seconds": first_accepted_at
            and math.floor((first_accepted_at - utc(f"{day}T07:05")).total_seconds()),
        }


@reference_for(loads.ingest_positions)
def loaded_positions(given):
    return rules.apply_position_pages(given.positions, given.pages, given.products)


@reference_for(streams.stream_ingest_positions)
def streamed_positions(given):
    return rules.apply_position_pages([], given.pages, given.products)


@reference_for(loads.ingest_ratios)
def loaded_ratios(given):
    return rules.apply_ratio_payloads(given.ratios, given.payloads)


@reference_for(streams.stream_ingest_ratios)
def streamed_ratios(given):
    return rules.apply_ratio_payloads([], given.payloads)


@reference_for(streams.stream_retry_sessions)
def retry_sessions(given):
    return rules.sessionize(given.payloads)


@reference_for(loads.dry_run_ratios)
def rows_to_load(given):
    return [row for payload in given.payloads for row in rules.load_payload(payload)[1]]


@reference_for(loads.ratio_load_status)
def market_statuses(given):
    for (market_id,), payloads in group(given.payloads, "market_id").items():
        reason_counts = Counter(rules.load_payload(payload)[0] for payload in payloads)
        n_accepted = reason_counts[None]
        n_stale = reason_counts["stale"]
        yield {
            "market_id": market_id,
            "n_accepted": n_accepted,
            "n_stale": n_stale,
            "n_malformed": len(payloads) - n_accepted - n_stale,
            "status": (
                "updated" if n_accepted else "not_updated_yet" if n_stale else "failed"
            ),
        }


@reference_for(loads.force_reload_positions)
def reload_counts(given):
    stored_by_key = group(given.positions, *KEY_COLUMNS)
    for (market_id,), pages in group(given.pages, "market_id").items():
        accepted_pages = [
            page for page in pages if not rules.load_page(page, given.products, True)[0]
        ]
        reloaded_by_key = group(
            rules.apply_position_pages([], pages, given.products, force=True),
            *KEY_COLUMNS,
        )
        matched_pairs = [
            (stored_by_key[key][0], row)
            for key, (row,) in reloaded_by_key.items()
            if key in stored_by_key
        ]
        yield {
            "market_id": market_id,
            "pages_accepted": len(accepted_pages),
            "pages_refused": len(pages) - len(accepted_pages),
            "weekend_pages": sum(
                to_market_date(page["fetched_at"]).weekday() >= 5
                for page in accepted_pages
            ),
            "rows_total": len(reloaded_by_key),
            "rows_inserted": len(reloaded_by_key) - len(matched_pairs),
            "rows_modified": sum(
                version(new) > version(old)
                and select_columns(new, *NET_COLUMNS)
                != select_columns(old, *NET_COLUMNS)
                for old, new in matched_pairs
            ),
        }


@reference_for(loads.archive_raw_pages)
def archived_pages(given):
    candidates = [
        select_columns(rows[0], *DOWNLOAD_COLUMNS, "report_date")
        | {"html_content": page["body"]}
        for page in given.pages
        if (rows := rules.load_page(page, given.products)[1])
    ]
    return rules.upsert_rows(given.raw_pages, candidates, "market_id", "report_date")


@reference_for(loads.backfill_history)
def backfilled_days(given):
    positions = rules.apply_position_pages([], given.pages, given.products, force=True)
    ratios = rules.apply_ratio_payloads([], given.payloads, allow_stale=True)
    for (market_id, day), rows in group(
        positions + ratios, "market_id", "report_date"
    ).items():
        retail_by_product = {
            row["product"]: row["retail_net"] for row in rows if "product" in row
        }
        if day >= date(2024, 1, 1):
            yield {
                "market_id": market_id,
                "report_date": day,
                "position_rows": len(retail_by_product),
                "mtx_retail_net": retail_by_product.get("mtx"),
                "imtx_retail_net": retail_by_product.get("imtx"),
                "has_ratios": len(rows) > len(retail_by_product),
                **{name: rows[-1].get(name) for name in FIGURE_COLUMNS},
            }


@reference_for(streams.stream_landing_to_report)
@reference_for(loads.landing_to_report)
def reports_after_the_run(given):
    files_by_feed = group(
        (file | {"body": rules.decoded(file["raw_bytes"])[1]} for file in given.files),
        "feed",
    )
    positions = rules.apply_position_pages(
        given.positions, files_by_feed["positions",], given.products
    )
    ratios = rules.apply_ratio_payloads(given.ratios, files_by_feed["ratios",])
    for (market_id,), rows in group(positions + ratios, "market_id").items():
        latest_by_product = {
            row.get("product"): row
            for row in sorted(rows, key=lambda row: row["report_date"])
        }
        mini, micro, ratio = (
            latest_by_product.get(product, {}) for product in ("mtx", "imtx", None)
        )
        yield {
            "market_id": market_id,
            "imtx_date": micro.get("report_date"),
            "ratio_date": ratio.get("report_date"),
            "pc_oi_ratio": ratio.get("pc_oi_ratio"),
            "mtx_retail_net": mini.get("retail_net"),
            "imtx_retail_net": micro.get("retail_net"),
            "inst_net": mini.get("retail_net") and -mini["retail_net"],
            **{name: mini.get(name) for name in ("report_date", *NET_COLUMNS)},
        }


@reference_for(loads.repair_positions_from_archive)
def disagreements(given):
    stored_by_key = group(given.positions, *KEY_COLUMNS)
    for page in given.raw_pages:
        for row in rules.load_page(
            page | {"body": page["html_content"]}, given.products, True
        )[1]:
            row |= select_columns(page, "report_date")
            (stored_row,) = stored_by_key.get(
                tuple(select_columns(row, *KEY_COLUMNS).values()), [None]
            )
            if not stored_row or select_columns(
                stored_row, *NET_COLUMNS
            ) != select_columns(row, *NET_COLUMNS):
                is_newer = stored_row and version(row) > version(stored_row)
                yield select_columns(row, *KEY_COLUMNS, *NET_COLUMNS, "retail_net") | {
                    "stored_retail_net": stored_row and rules.retail(stored_row),
                    "finding": (
                        "outdated"
                        if is_newer
                        else "conflict" if stored_row else "missing"
                    ),
                }


@reference_for(loads.replaced_raw_pages)
def replaced_pages(given):
    def get_distinct_contents(pages):
        return {(page["report_date"], page["html_content"]) for page in pages}

    for day, html in get_distinct_contents(given.raw_pages) - get_distinct_contents(
        REFERENCE_IMPLEMENTATIONS[loads.archive_raw_pages](given)
    ):
        digest = hashlib.sha256(html.encode()).hexdigest()
        yield {"report_date": day, "digest": digest, "html_content": html}


@reference_for(quality.suggest_label_products)
def suggested_products(given):
    for row in untracked_labels(given):
        yield select_columns(row, "label", "n_pages") | rules.find_nearest_product(
            row["label"], given.products
        )


@reference_for(quality.infer_net_column)
def net_columns(given):
    return rules.net_columns(
        list(rules.extract_leg_cells(given.pages, given.products)), given.positions
    )


@reference_for(quality.reread_position_legs)
def reread_legs(given):
    columns_by_layout = group(net_columns(given), "market_id", "width")
    for leg in rules.extract_leg_cells(given.pages, given.products):
        (column,) = columns_by_layout[leg["market_id"], leg["width"]]
        yield select_columns(leg, "payload_id", *KEY_COLUMNS, "institution") | {
            "net_index": column["net_index"] if column["shifted"] else 12,
            "loaded_net": leg["net"],
            "net": (
                leg["cells"][column["net_index"]] if column["shifted"] else leg["net"]
            ),
        }


@reference_for(loads.ingest_realigned_positions)
def realigned_positions(given):
    confirmed_by_market = group(
        (row for row in net_columns(given) if row["n_votes"] >= 3), "market_id"
    )

    def parse_page(page):
        net_index_by_width = {
            row["width"]: row["net_index"]
            for row in confirmed_by_market[page["market_id"],]
        }
        return rules.load_page(
            page,
            given.products,
            net_index=lambda width: net_index_by_width.get(width, 12),
        )[1]

    stored_rows = rules.apply_position_pages(given.positions, [], given.products)
    return rules.upsert_rows(
        stored_rows,
        [row for page in given.pages for row in parse_page(page)],
        *KEY_COLUMNS,
    )


@reference_for(quality.confirm_label_products)
def label_verdicts(given):
    positions_by_key = group(given.positions, *KEY_COLUMNS)
    nets_by_key = {
        key: [row[name] for name in NET_COLUMNS]
        for key, (row,) in positions_by_key.items()
    }
    for suggestion in suggested_products(given):
        if not suggestion["n_nearest"]:
            continue
        alias = [
            {"product_name": suggestion["label"], "product": suggestion["product"]}
        ]
        n_cooccurring = n_compared = n_equal = 0
        for page in given.pages:
            if page_nets := [leg["net"] for leg in rules.legs(page["body"], alias)]:
                n_cooccurring += bool(rules.legs(page["body"], [suggestion]))
                first_leg, *_ = rules.extract_leg_cells([page], alias)
                stored_nets = nets_by_key.get(
                    tuple(first_leg[name] for name in KEY_COLUMNS), [None]
                )
                if None not in stored_nets and any(stored_nets):
                    n_compared = n_compared + 1
                    n_equal = n_equal + (stored_nets == page_nets)
        fallback_verdict = (
            "refuted"
            if n_compared or 2 * n_cooccurring > suggestion["n_pages"]
            else "unproven"
        )
        yield select_columns(suggestion, "label", "product", "distance", "n_pages") | {
            "n_beside": n_cooccurring,
            "n_compared": n_compared,
            "n_equal": n_equal,
            "verdict": "confirmed" if 2 * n_equal > n_compared else fallback_verdict,
        }


@reference_for(loads.ingest_relabelled_positions)
def relabelled_positions(given):
    confirmed_aliases = (
        v
        for v in label_verdicts(given)
        if v["verdict"] == "confirmed" and not v["n_beside"]
    )
    code_by_label = {
        verdict["label"]: verdict["product"] for verdict in confirmed_aliases
    }
    code_by_label |= {
        product["product_name"]: product["product"] for product in given.products
    }

    def parse_page(page):
        labels = (row["label"] for row in rules.page_rows(page["body"]))
        last_label_by_code = {
            code_by_label[label]: label for label in labels if label in code_by_label
        }
        page_products = [
            {"product": code, "product_name": label}
            for code, label in last_label_by_code.items()
        ]
        return rules.load_page(page, page_products)[1]

    stored_rows = rules.apply_position_pages(given.positions, [], given.products)
    return rules.upsert_rows(
        stored_rows,
        [row for page in given.pages for row in parse_page(page)],
        *KEY_COLUMNS,
    )


@reference_for(streams.stream_overdue_markets)
def overdue_markets(given):
    attempts = [row | {"reason": rules.load_payload(row)[0]} for row in given.payloads]
    return rules.find_overdue_days(attempts, {row["market_id"] for row in given.ratios})


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, tables, query):
    given = SimpleNamespace(
        pages=rules.distinct(load(tables, "position_pages")),
        payloads=rules.distinct(load(tables, "ratio_payloads")),
        files=load(tables, "landing_files"),
        **{
            name: load(tables, name)
            for name in ("products", "positions", "ratios", "raw_pages")
        },
    )
    expected = list(REFERENCE_IMPLEMENTATIONS[query](given))
    assert expected
    assert_same_rows(query(spark, tables), expected)
