"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import re
import string
import zlib

import pytest

from crowdside.llm.secret_scan import find_secrets, has_bech32_checksum
from crowdside.llm.spans import redact
from tests.llm.corpora import as_tuples, collect_by_id, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "secretoken",
        "ſecret",
        "toKen",
        "api_key",
        "APIKEY",
    ),
    *("token=", "=", ": ", " = '", '":"', " ", "\n", "é", "𝒵", "İ", "AKIA", "akia"),
    *("0123456", "abcdef01", "ABCDEFG", "x", "0"),
]


def brute_force(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts):
    return list(
        map(
            as_tuples,
            collect_by_id(find_secrets(documents(spark, texts)), "spans").values(),
        )
    )


def with_crc32(body):
    base62_digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = zlib.crc32(body.encode())
    return body + "".join(
        base62_digits[checksum // 62**exponent % 62] for exponent in reversed(range(6))
    )


def test_prefiltered_scan_matches_brute_force_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)
    ]
    texts += [None, "é " * 500_000 + "f" * 100_000 + " token=" + "x" * 12]
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert run_secret_scan(spark, texts) == expected


def test_token_detection_requires_a_valid_checksum(spark):
    token = with_crc32("MadeUp" * 5)
    texts = [
        f"ghp_{token}",
        f"é npm_{token}.",
        f"ghp_{token.replace('M', 'N', 1)}",
        f"ghp_{token}x",
    ]
    assert run_secret_scan(spark, texts) == [
        [("github", 0, 40)],
        [("npm", 2, 42)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "text, is_valid",
    [
        ("A12UEL5L", True),
        ("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw", True),
        ("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxq", False),
    ],
)
def test_bech32_checksum_on_spec_test_vectors(text, is_valid):
    assert has_bech32_checksum(re.match(".*", text)) == is_valid


def test_redaction_masks_overlapping_spans_once(spark):
    pem_block = (
        "-----BEGIN EC PRIVATE KEY-----\n"
        + "MadeUp\n" * 9
        + "-----END EC PRIVATE KEY-----"
    )
    texts = [f"𝒵 token = {'f' * 20} and {'0' * 16}.", f"<{pem_block}>", "clean", None]
    redacted = collect_by_id(redact(find_secrets(documents(spark, texts))), "text")
    assert list(redacted.values()) == [
        "𝒵 [ASSIGN] and [HEX].",
        "<[PRIVATE_KEY]>",
        "clean",
        None,
    ]
