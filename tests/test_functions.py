"""Test column expressions against Python's formatting, parsing and datetime behavior."""

import html
import math
import random
import re
import struct
import sys
from datetime import timedelta
from decimal import Decimal
from html.entities import html5

from pyspark.sql import functions as F

from crowdside.functions import clock, markup, numbers
from tests.support import create_df, utc


def evaluate_expression(spark, data_type, values, expression):
    df = create_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    result = df.select("place", expression(F.col("value")).alias("result")).toArrow()
    return result.sort_by("place")["result"].to_pylist()


def generate_doubles():
    rng = random.Random(0)
    random_bit_patterns = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    near_ties = [n / 1000 for n in range(-3000, 20_000, 5)]
    wide_range = [rng.random() * 10 ** rng.randint(-8, 25) for _ in range(3000)]
    edge_cases = [
        0.0,
        -0.0,
        2.675,
        0.125,
        1e7,
        1e-3,
        1e-4,
        2e23,
        1e23,
        5e-324,
        12345678.9,
        -1e-9,
    ]
    return [
        value
        for value in edge_cases + random_bit_patterns + near_ties + wide_range
        if math.isfinite(value)
    ]


def test_two_decimals_matches_python_rounding(spark):
    values = generate_doubles() + [
        sys.float_info.max,
        2.0**62,
        2.0**63,
        1e13,
        1e13 + 0.125,
        1e13 + 0.998,
    ]
    expected = [f"{value:.2f}" for value in values]
    assert (
        evaluate_expression(spark, "double", values, numbers.two_decimals) == expected
    )


def test_shortest_decimal_round_trips_without_exponent(spark):
    for value, text in zip(
        generate_doubles(),
        evaluate_expression(
            spark, "double", generate_doubles(), numbers.shortest_decimal
        ),
    ):
        expected = Decimal(repr(value)).normalize()
        actual = Decimal(text).normalize()
        assert re.fullmatch(r"-?(0|[1-9][0-9]*)\.(0|[0-9]*[1-9])", text)
        assert float(text) == value
        assert len(actual.as_tuple().digits) == len(expected.as_tuple().digits)
        assert actual == expected or abs(value) > 2**53


def test_non_finite_numbers_format_as_null(spark):
    values = [None, math.nan, math.inf, -math.inf]
    for expression in (numbers.two_decimals, numbers.shortest_decimal):
        assert evaluate_expression(spark, "double", values, expression) == [None] * 4


def test_signed_text_adds_sign_and_thousands_separators(spark):
    texts = evaluate_expression(
        spark, "bigint", [4650, -12, 0, None, -(2**63)], numbers.signed_text
    )
    assert texts == ["+4,650", "-12", "0", None, "-9,223,372,036,854,775,808"]


def test_resolve_entities_matches_html_unescape(spark):
    texts = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "b;", "123")]
    texts += [f"&#{code_point};" for code_point in range(0x80, 0xA1)]
    texts += [
        "&#65;&#x42;&#X43",
        "&amp;#160;",
        "&&;&#;&#x;",
        "&#xD800;",
        "&#x110000;",
        "&apos;",
        "",
    ]
    assert evaluate_expression(spark, "string", texts, markup.resolve_entities) == list(
        map(html.unescape, texts)
    )


def test_market_time_offset_is_fixed_before_epoch_and_across_dst(spark):
    texts = [
        "1969-12-31T15:59:59.999999",
        "1969-12-31T16:00",
        "2024-03-10T05:45",
        "2024-03-09T18:30",
    ]
    timestamps = list(map(utc, texts))
    local_times = [timestamp + timedelta(hours=8) for timestamp in timestamps]
    assert evaluate_expression(spark, "timestamp", timestamps, clock.local_day) == [
        t.date() for t in local_times
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, clock.time_of_day) == [
        f"{t:%H:%M:%S}" for t in local_times
    ]


def test_lenient_integer_matches_reference_on_clean_and_malformed_input(spark):
    def parse_reference(text):
        cleaned = re.sub(r"[^\d-]", "", text or "") or "0"
        is_valid = (
            re.fullmatch("-?[0-9０-９]+", cleaned) and -(2**63) <= int(cleaned) < 2**63
        )
        return int(cleaned) if is_valid else None

    rng = random.Random(0)
    texts = [
        "".join(rng.choices("0019,,-+. \n７٤x", k=rng.randint(0, 6)))
        for _ in range(2000)
    ]
    texts += [
        None,
        *(f"{sign * 2**63 + offset:,}" for sign in (1, -1) for offset in (-1, 0)),
    ]
    assert evaluate_expression(spark, "string", texts, numbers.lenient_integer) == list(
        map(parse_reference, texts)
    )
