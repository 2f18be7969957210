"""Tests for detecting shifted net columns and misspelled labels. All pages and names are synthetic."""

import random
from datetime import date

import pytest

from crowdside.operators.edit_distance import (
    find_candidate_pairs,
    edit_distance_join,
    suggest_products,
)
from crowdside.operators.label_evidence import (
    confirm_label_products,
    with_confirmed_labels,
)
from crowdside.operators.net_columns import (
    extract_leg_cells,
    infer_net_columns,
    reread_nets,
)
from crowdside.operators.position_pages import validate_pages, position_rows
from crowdside.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from crowdside.schemas import NET_COLUMNS
from tests.brute_force import edit_distance
from tests.documents import MINI_NAME, PRODUCTS, block, page
from tests.support import create_df, utc, collect_sorted_values


def make_string_df(spark, column_name, values):
    return create_df(spark, f"{column_name} string", [(value,) for value in values])


def test_infers_shifted_net_column_by_vote_and_reparses_nets(spark):
    nets = ("5", "0", "-7")
    fetched_at = utc("2025-04-19")
    shifted = page(block(nets=nets, before=13))
    standard = page(block(nets=nets))
    tied = page(block(nets=nets, before=13, after=4))
    narrow = page(block(nets=nets, before=3))
    bodies = [(1, shifted), (1, standard), (2, shifted), (3, tied), (4, narrow)]
    pages_df = create_df(
        spark,
        "position_pages",
        [(i, m, fetched_at, b) for i, (m, b) in enumerate(bodies)] * 2,
    )
    stored = [(1, 5, 0, -7), (3, 5, None, 112)]
    rows = [
        (market_id, "mtx", date(2025, 4, 18), *stored_nets, fetched_at, 0)
        for market_id, *stored_nets in stored
    ]

    legs_df = extract_leg_cells(pages_df, create_df(spark, "products", PRODUCTS))
    inferred_df = infer_net_columns(legs_df, create_df(spark, "positions", rows))
    assert collect_sorted_values(inferred_df, *inferred_df.columns) == [
        (1, 15, 3, 2, "market", 12, 2, False),
        (1, 16, 3, 2, "market", 13, 2, True),
        (2, 16, 3, 0, "pooled", 13, 2, True),
        (3, 18, 3, 2, "market", 11, 1, True),
        (4, 6, 3, 0, "none", None, 0, None),
    ]
    reparsed_df = reread_nets(legs_df, inferred_df).where(
        "institution = 'foreign' AND market_id != 3"
    )
    assert collect_sorted_values(reparsed_df, "payload_id", "loaded_net", "net") == [
        (0, 113, -7),
        (1, -7, -7),
        (2, 113, -7),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_shifted_pages_are_parsed_and_validated_with_net_index_override(
    spark, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    nets = ("5", "0", "-7")
    fetched_at = utc("2025-04-18")
    shifted = page(block(nets=nets, before=13))
    dash_in_default_cell = shifted.replace("113", "-")
    dash_in_net_cell = page(block(nets=("-", "0", "0"), before=13))
    bodies = [
        shifted,
        dash_in_default_cell,
        dash_in_net_cell,
        page(block(nets=nets)),
        None,
    ]
    rows = [(payload_id, 1, fetched_at, body) for payload_id, body in enumerate(bodies)]
    pages_df = create_df(
        spark,
        "position_pages",
        [*rows, (5, 2, fetched_at, shifted), (6, None, fetched_at, shifted)],
    )
    overrides = [
        (1, 16, 13),
        (1, 16, 14),
        (1, 15, 15),
        (2, 16, None),
        (None, 16, 13),
        (2, None, 0),
    ]
    shifts_df = create_df(spark, "market_id long, width int, net_index int", overrides)

    validated_df = validate_pages(
        pages_df, create_df(spark, "products", PRODUCTS), shifts=shifts_df
    )
    assert collect_sorted_values(
        position_rows(validated_df), "payload_id", *NET_COLUMNS
    ) == [
        *((payload_id, 5, 0, -7) for payload_id in (0, 1, 3)),
        *((payload_id, 113, 113, 113) for payload_id in (5, 6)),
    ]


def test_stored_nets_confirm_renamed_product_and_refute_false_match(spark):
    renamed, false_match, cooccurring, not_stored, all_zero = (
        MINI_NAME + suffix for suffix in "abcde"
    )
    matching_nets = ("5", "0", "-7")
    fetched_at = utc("2025-04-18")
    bodies = [
        (
            1,
            page(
                block(renamed, matching_nets),
                block(false_match),
                block("nothing alike", matching_nets),
            ),
        ),
        (1, page(block(renamed, matching_nets), block(false_match, matching_nets))),
        (1, page(block(renamed, ("-", "0", "-7")))),
        (1, page(block(renamed, matching_nets), dated="")),
        (2, page(block(), block(cooccurring))),
        (2, page(block(not_stored))),
        (3, page(block(all_zero, "000"))),
        (3, None),
    ]
    pages_df = create_df(
        spark,
        "position_pages",
        [(i, m, fetched_at, b) for i, (m, b) in enumerate(bodies)] * 2,
    )
    stored = [(1, 5, 0, -7), (2, None, 0, -3450), (3, 0, 0, 0)]
    rows = [
        (market_id, "mtx", date(2025, 4, 18), *stored_nets, fetched_at, 0)
        for market_id, *stored_nets in stored
    ]
    verdicts_df = confirm_label_products(
        pages_df,
        create_df(spark, "products", PRODUCTS),
        create_df(spark, "positions", rows),
    )
    assert collect_sorted_values(verdicts_df, *verdicts_df.columns) == [
        (renamed, "mtx", 1, 4, 0, 3, 2, "confirmed"),
        (false_match, "mtx", 1, 2, 0, 2, 1, "refuted"),
        (cooccurring, "mtx", 1, 1, 1, 0, 0, "refuted"),
        (not_stored, "mtx", 1, 1, 0, 0, 0, "unproven"),
        (all_zero, "mtx", 1, 1, 0, 0, 0, "unproven"),
    ]


def test_only_unambiguous_confirmed_labels_become_aliases_and_their_pages_load(spark):
    verdict_rows = [
        *[("renamed", "mtx", 0, "confirmed")] * 2,
        ("companion", "mtx", 1, "confirmed"),
        ("namesake", "mtx", 0, "refuted"),
        ("unstored", "mtx", 0, "unproven"),
        *(("ambiguous", code, 0, "confirmed") for code in ("mtx", "imtx")),
        (MINI_NAME, "imtx", 0, "confirmed"),
    ]
    verdicts_df = create_df(
        spark,
        "label string, product string, n_beside long, verdict string",
        verdict_rows,
    )
    products_df = with_confirmed_labels(
        create_df(spark, "products", PRODUCTS), verdicts_df
    )
    assert collect_sorted_values(products_df, *products_df.columns) == sorted(
        [*PRODUCTS, ("renamed", "mtx")]
    )

    body = page(block("renamed", ("5", "0", "-7")), block("namesake"))
    pages_df = create_df(spark, "position_pages", [(1, 1, utc("2025-04-18"), body)])
    positions_df = position_rows(validate_pages(pages_df, products_df))
    assert collect_sorted_values(positions_df, "product", *NET_COLUMNS) == [
        ("mtx", 5, 0, -7)
    ]


@pytest.mark.parametrize("max_share", [0.15, 0.25, 0.5, 0.7])
def test_edit_distance_join_matches_brute_force(spark, configure, max_share):
    configure(HOT_KEY_ROWS_CONF, 20)
    rng = random.Random(max_share)
    alphabet = "aab期貨𝒵 \n"

    def add_typos(text):
        chars = (
            rng.choice([c] * 12 + ["", rng.choice(alphabet), c + "b"]) for c in text
        )
        return "".join(chars)

    names = [
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 30])))
        for _ in range(50)
    ]
    labels = [add_typos(name) for name in names for _ in range(3)]
    distances = {
        (a, b, edit_distance(a, b)) for a in filter(None, labels) for b in names
    }
    expected = sorted(
        row for row in distances if row[2] <= max_share * max(map(len, row[:2]))
    )
    input_dfs = make_string_df(spark, "label", [*labels, None, ""]), make_string_df(
        spark, "name", names
    )
    assert (
        collect_sorted_values(
            edit_distance_join(*input_dfs, max_share), "label", "name", "distance"
        )
        == expected
    )


def test_common_suffix_does_not_generate_extra_candidate_pairs(spark):
    stems = [
        "".join(chr(0x4E00 + 4 * stem_index + i) for i in range(4))
        for stem_index in range(300)
    ]
    labels_df = make_string_df(spark, "label", [f"{stem[1:]}x期貨" for stem in stems])
    names_df = make_string_df(spark, "name", [f"{stem}期貨" for stem in stems])
    assert find_candidate_pairs(labels_df, names_df, 0.5).count() == len(stems)
    with pytest.raises(ValueError, match="max_share"):
        find_candidate_pairs(labels_df, names_df, 1)


def test_suggest_products_returns_nearest_match_and_tie_count(spark):
    products_df = create_df(
        spark, "products", [("abcd", "1"), ("abc𝒵", "2"), ("abc！", "3")]
    )
    labels_df = make_string_df(
        spark, "label", ["abcde", "abc", "bacd", "ABCD", "x" * 50_000]
    )
    suggestions_df = suggest_products(labels_df, products_df)
    assert collect_sorted_values(
        suggestions_df, "label", "product", "distance", "n_nearest"
    ) == [
        ("ABCD", None, None, 0),
        ("abc", "1", 1, 3),
        ("abcde", "1", 1, 1),
        ("bacd", "1", 2, 1),
        ("x" * 50_000, None, None, 0),
    ]
