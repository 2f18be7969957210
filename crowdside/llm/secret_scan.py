"""Credential detection: keyword prefilter, regex matching at each hit, then checksum validation.

An Aho-Corasick automaton finds the keywords of all rules in one pass, so the cost of scanning clean
text does not grow with the number of rules. The scan is a narrow transformation with no shuffle.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdside.llm.corpus import with_batch_columns, valid_utf8_text
from crowdside.llm.spans import SPANS_SCHEMA, Span

# Keywords are matched against text normalised by one of these translation tables. A hex string
# has no keyword of its own, but becomes a run of zeros under HEX_FOLD_TABLE.
CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
HEX_FOLD_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_CHECKSUMMED_TOKEN_PATTERN = r"(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b"

# The alphabet and the generator of the Bech32 checksum (BIP 173).
_BECH32_CHARSET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Rule(NamedTuple):
    """Detection rule for one kind of secret. Each ``pattern`` match must start with a keyword."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    view: bytes = CASE_FOLD_TABLE


def has_crc32(match: re.Match) -> bool:
    """Return whether the ``check`` group is the base62-encoded CRC-32 of the ``body`` group."""
    checksum = 0
    for digit in match["check"]:
        checksum = checksum * 62 + _BASE62.index(digit)
    return checksum == zlib.crc32(match["body"].encode())


def has_bech32_checksum(match: re.Match) -> bool:
    """Return whether the match is a Bech32 string with a valid six-character checksum."""
    hrp, _, data = match[0].lower().rpartition("1")
    expanded_hrp = [*(ord(c) >> 5 for c in hrp), 0, *(ord(c) & 31 for c in hrp)]
    remainder = 1
    for value in [*expanded_hrp, *map(_BECH32_CHARSET.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


# Issuer-agnostic patterns. These have no checksum, so they are validated by length.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Rule("hex", ("0" * 16,), r"[0-9a-f]{16,}", view=HEX_FOLD_TABLE),
)

# Published issuer-specific formats.
ISSUER_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"\bgh[pousr]_{_CHECKSUMMED_TOKEN_PATTERN}",
        has_crc32,
    ),
    Rule("npm", ("npm_",), rf"\bnpm_{_CHECKSUMMED_TOKEN_PATTERN}", has_crc32),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32_CHARSET.upper()}]{{58}}\b",
        has_bech32_checksum,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z]+ |)PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}-----END \1PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = GENERIC_RULES + ISSUER_RULES
) -> DataFrame:
    """Add a ``spans`` column of the secrets in each text, sorted by start offset, then rule order.

    Matches of one rule are leftmost and non-overlapping; a match that fails validation is dropped
    and its text is not rescanned. Matches of different rules may overlap. A null or empty text has
    no spans. Rows are scanned independently, so ``doc_id`` may be null or duplicated. Use
    ``spans.redact`` to mask the findings.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        scanner = _Scanner(rules)
        return [[scanner.spans(text.as_py()) for text in texts]]

    return with_batch_columns(
        docs, valid_utf8_text(), scan_batch, f"spans {SPANS_SCHEMA}"
    )


class _Scanner:
    """Scans text for secrets, using keyword hits as the start offsets for regex matching.

    Each rule's keywords are truncated to the same length so that its hits arrive in start order.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_idx, rule in enumerate(rules):
            automaton, length = self._automata[rule.view], min(map(len, rule.keywords))
            for keyword in {
                _fold_text(keyword[:length], rule.view) for keyword in rule.keywords
            }:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (length, rule_idx)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        findings, min_starts = [], [0] * len(self._rules)
        for start, rule_idx in self._hits(text):
            if start >= min_starts[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                min_starts[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    findings.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        for fold_table, automaton in self._automata.items():
            for last_idx, entries in automaton.iter(_fold_text(text, fold_table)):
                for length, rule_idx in entries:
                    yield last_idx + 1 - length, rule_idx


def _fold_text(text: str, fold_table: bytes) -> str:
    """Translate the text with ``fold_table``, preserving code point offsets."""
    return text.encode("ascii", "replace").translate(fold_table).decode("ascii")
