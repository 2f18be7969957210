"""Pattern-based detection of PII seeds and of candidate tokens that might be identifiers."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

from crowdside.llm.spans import Span

SEED_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring at the first digit of a run finds the same addresses and keeps long runs linear-time.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS_AND_AT = string.digits + "@"
# Also matches email addresses obfuscated against scrapers, e.g. with "[at]" or "(dot)".
_TOKEN = re.compile(r"@?\w+(?:[-./@+]\w+|[\[({](?i:at|dot)[\])}]\w+)*")
_WORD = re.compile(r"[^\W\d_]+(?:[-/][^\W\d_]+)*|_+")
# Digits of all scripts, plus every code point above U+FFFF. An explicit class is faster than \d.
_POSSIBLE_DIGIT_CHARS = (
    "".join(filter(str.isdecimal, map(chr, range(0x10000)))) + "\U00010000-\U0010ffff"
)
# Every non-word token contains a digit, an underscore, or one of these symbols before a word
# character. A match extends from there to the next space.
_CANDIDATE_TOKEN_TAIL = re.compile(
    rf"[{_POSSIBLE_DIGIT_CHARS}_@.+\[({{](?:(?<=\w)|\w)[^ ]*"
)
_DIGIT_GROUP = re.compile(r"\d+(?:[-./]\d+)*")
_DIGIT_GROUP_SEPARATOR = re.compile(r"\)?(?:[-./]|[^\S\n]+(?:[-/][^\S\n]+)?)?\(?")
_HANDLE = re.compile(r"[@_]|[\[({](?i:at)[\])}]|^[^\W\d]\D*\d")
_DISTINCTIVE_CHARS, _DISTINCTIVE_DIGITS = 6, 3


def may_contain_seeds(text: str) -> bool:
    """Return whether the text contains a digit or an at sign, which every seed requires."""
    return any(char in text for char in _DIGITS_AND_AT)


def find_seed_spans(text: str) -> list[Span]:
    """Return email, IP, card and phone spans, ordered by kind and then by start offset.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and its text is not rescanned.
    """

    def find_valid_spans(
        pattern: re.Pattern, is_valid: Callable[[str], bool]
    ) -> Iterator[tuple[int, int]]:
        return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))

    spans_by_kind = (
        _find_email_spans(text),
        find_valid_spans(_IP, _is_ip),
        find_valid_spans(_CARD, _is_card),
        find_valid_spans(_PHONE, _is_phone),
    )
    return [
        (kind, *span)
        for kind, spans in zip(SEED_KINDS, spans_by_kind)
        for span in spans
    ]


def find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the span of every non-word token outside ``seeds``, ordered by start offset.

    Digit groups separated by whitespace or parentheses are merged into one candidate. Groups that
    are distinctive on their own are also yielded after it, since adjacent numbers may be unrelated.
    """
    for start, end, n_tokens in _iter_candidate_runs(text, seeds):
        if n_tokens == 1:
            yield start, end
        else:
            yield _expand_number_span(text, start, end)
            groups = _TOKEN.finditer(text, start, end)
            yield from (group.span() for group in groups if is_distinctive(group[0]))


def is_distinctive(value: str) -> bool:
    """Return whether a candidate is unambiguous without context, e.g. ``jdoe_42``, not ``42``."""
    is_long = (
        len(value) >= _DISTINCTIVE_CHARS
        and len(_extract_digits(value)) >= _DISTINCTIVE_DIGITS
    )
    return is_long or _HANDLE.search(value) is not None


def _iter_candidate_runs(
    text: str, seeds: list[Span]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, n_tokens)`` per non-word, non-seed token or run of digit groups."""
    seed_mask = bytearray(len(text))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    run, group_end = None, None
    for token in _tokens_near_signs(text):
        if (
            token[0].isalpha()
            or _WORD.fullmatch(token[0])
            or 1 in seed_mask[slice(*token.span())]
        ):
            continue
        is_digit_group = _DIGIT_GROUP.fullmatch(token[0])
        if (
            is_digit_group
            and group_end
            and _DIGIT_GROUP_SEPARATOR.fullmatch(text, group_end, token.start())
        ):
            run = run[0], token.end(), run[2] + 1
        else:
            if run:
                yield run
            run = *token.span(), 1
        group_end = token.end() if is_digit_group else None
    if run:
        yield run


def _tokens_near_signs(text: str) -> Iterator[re.Match]:
    """Tokenize only the space-delimited segments that may contain a non-word token."""
    for match in _CANDIDATE_TOKEN_TAIL.finditer(text):
        yield from _TOKEN.finditer(
            text, text.rfind(" ", 0, match.start()) + 1, match.end()
        )


def _expand_number_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Expand a span of digit groups to include a leading plus sign and matching parentheses."""
    parens = re.sub("[^()]", "", text[start:end])
    start -= text.endswith("+", 0, start)
    start -= parens.startswith(")") and text.endswith("(", 0, start)
    end += parens.endswith("(") and text.startswith(")", end)
    return start, end


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching ``@domain`` and extending left over the local part.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
