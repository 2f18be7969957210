"""Text helpers that handle Unicode whitespace, which Spark's ``trim`` does not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def utf8_length(text: Column | str) -> Column:
    """Return the UTF-8 length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
