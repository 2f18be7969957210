"""Regex patterns and column expressions for parsing loosely structured HTML.

Tag and attribute names are case-insensitive, attributes match in any order and quoting style, and
end tags may be omitted. The patterns expect markup preprocessed by ``clean_html``, in which a tag
simply runs from ``<`` to ``>``. Repeated groups are possessive, so the JVM regex engine does not
recurse on long pages; character runs use plain greedy classes, which it scans several times faster.
"""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdside.functions.binding import cached_expression, let, literal_map

_QUOTED = r"""(?:"[^"]*"|'[^']*')"""
_QUOTED_WITHOUT_BRACKETS = r"""(?:"[^"<>]*"|'[^'<>]*')"""
_ATTRIBUTE = rf"[^\s/<>=]+(?:\s*=\s*(?:{_QUOTED}|[^\s<>]*))?[\s/]*"
_TAG = r"<[a-zA-Z/!?][^>]*>?"

_NUMERIC_ENTITY = r"\A&(#[0-9]+|#[xX][0-9a-fA-F]+);?"

# Named entities end with a semicolon. Legacy ones may omit it, in which case the longest match wins.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_NAMED_ENTITIES = (r"\A&([a-zA-Z0-9]++;)", rf"\A&({'|'.join(_LEGACY_ENTITY_NAMES)})")

# HTML interprets numeric entities in the C1 control range as Windows-1252 bytes.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def tag_start_pattern(*names: str) -> str:
    """Return a pattern matching the start of any of the given tags; specify end tags as ``/td``."""
    return rf"<(?i:{'|'.join(names)})(?=[\s/>])"


def opening_tag_pattern(name: str, *conditions: str) -> str:
    """Return a pattern matching a complete opening tag whose attributes satisfy all conditions."""
    return rf"{tag_start_pattern(name)}[\s/]*+{''.join(conditions)}[^<>]*>"


def has_attribute(name: str, value: str | None = None) -> str:
    """Return a lookahead asserting that an attribute is present and equals ``value``, if given."""
    if value is None:
        return _attribute_lookahead(name, "")
    value = re.escape(value)
    return _attribute_lookahead(
        name, rf"""\s*=\s*(?:"{value}"|'{value}'|{value}[\s>])"""
    )


def has_class(name: str) -> str:
    """Return a lookahead asserting that ``name`` is one of the element's classes."""
    name = re.escape(name)
    quoted = "|".join(rf"{quote}(?:[^{quote}]*\s)?{name}[\s{quote}]" for quote in "\"'")
    return _attribute_lookahead("class", rf"\s*=\s*(?:{quoted}|{name}[\s>])")


def _attribute_lookahead(name: str, value_pattern: str) -> str:
    name_pattern = rf"(?i:{name})(?=[\s/>=])"
    return f"(?=(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}{value_pattern})"


def until_tags_pattern(*stop_patterns: str) -> str:
    """Return a pattern matching up to the next tag in ``stop_patterns``, or to the end of input."""
    return f"(?>[^<]*(?:(?!{'|'.join(stop_patterns)})<[^<]*)*+)"


def element_content_pattern(name: str, parent_end: str) -> str:
    """Return a pattern matching an element's content, up to its end tag or the end of its parent.

    A regex cannot track nesting depth, so if the element contains another of the same name, the
    match extends to the end of the parent and must be trimmed with ``truncate_at_end_tag``.
    """
    flat_content = until_tags_pattern(tag_start_pattern(f"/?{name}"), parent_end)
    return f"{flat_content}(?:(?={tag_start_pattern(name)}){until_tags_pattern(parent_end)})?"


def truncate_at_end_tag(element: Column, name: str) -> Column:
    """Truncate markup that starts with an opening tag at the matching end tag."""

    def truncate(segments: Column) -> Column:
        def track_depth(acc: Column, piece: Column) -> Column:
            depth = acc["depth"] + F.when(piece.startswith("</"), -1).otherwise(1)
            next_state = F.struct(depth.alias("depth"), (acc["read"] + 1).alias("read"))
            return F.when((acc["depth"] == 0) & (acc["read"] > 0), acc).otherwise(
                next_state
            )

        def slice_before_end_tag(acc: Column) -> Column:
            return F.slice(segments, 1, acc["read"] - (acc["depth"] == 0).cast("int"))

        initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("read"))
        return F.array_join(
            F.aggregate(segments, initial_state, track_depth, slice_before_end_tag), ""
        )

    tag_segments = F.split(element, f"(?={tag_start_pattern(f'/?{name}')})")
    return F.when(element.contains("</"), let(tag_segments, truncate)).otherwise(
        element
    )


def clean_html(html: Column) -> Column:
    """Strip comments, scripts and attribute values containing angle brackets from ``html``.

    An unclosed comment or script extends to the end of the input. Most pages contain none of the
    three and are returned unchanged after a single scan.
    """
    comment_or_script_start = f"<!--|{tag_start_pattern('script')}"
    clean_tag = rf"""(?!{comment_or_script_start})<(?>[^<>"']*)(?:{_QUOTED_WITHOUT_BRACKETS}[^<>"']*)*+>"""
    is_clean = html.rlike(rf"\A(?>[^<]*)(?:{clean_tag}[^<]*)*+\z")

    tag_rest = rf"(?:[^>=]+|=\s*(?:{_QUOTED}|[^\s>]*))*+>?"
    visible_markup = (
        rf"(?:[^<]+|(?!{comment_or_script_start})<(?:[a-zA-Z]{tag_rest})?)*+"
    )
    comment = r"<!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?)"
    script = f"{tag_start_pattern('script')}{tag_rest}{until_tags_pattern(tag_start_pattern('/script'))}(?:{_TAG})?"
    stripped_html = F.regexp_replace(
        html, rf"\G({visible_markup})(?:{comment}|{script})", "$1"
    )

    bracket_free_attributes = (
        rf"""(?:[^<>=]+|=\s*+(?:{_QUOTED_WITHOUT_BRACKETS}|(?!["'])[^\s<>]*))*+"""
    )
    value_with_brackets = (
        rf"((?:<[a-zA-Z]|\G(?!\A)){bracket_free_attributes})=\s*{_QUOTED}"
    )
    return F.when(is_clean, html).otherwise(
        F.regexp_replace(stripped_html, value_with_brackets, '$1=""')
    )


def text_of(html: Column) -> Column:
    """Extract the text from an HTML fragment by stripping tags and decoding entities."""
    return resolve_entities(F.regexp_replace(html, _TAG, ""))


def resolve_entities(text: Column) -> Column:
    """Decode numeric and named entities in ``text``, leaving unknown names unchanged."""

    def decode_entities(encoded_text: Column) -> Column:
        segments = F.transform(
            F.regexp_extract_all(encoded_text, F.lit("(&?[^&]*)")),
            _decode_leading_entity,
        )
        return F.when(encoded_text.contains("&"), F.array_join(segments, "")).otherwise(
            encoded_text
        )

    # Fast path: non-breaking space padding is by far the most common case and needs no regex.
    for nbsp_entity in ("&#160;", "&nbsp;"):
        text = F.replace(text, F.lit(nbsp_entity), F.lit("\xa0"))
    return let(text, decode_entities)


def _decode_leading_entity(piece: Column) -> Column:
    def decode_named_entity(name: Column) -> Column:
        return F.when(
            name != "",
            F.concat(_lookup_named_entity(name), F.substr(piece, F.length(name) + 2)),
        )

    names = F.array(
        *(F.regexp_extract(piece, pattern, 1) for pattern in _NAMED_ENTITIES)
    )
    decoded_named = F.get(F.array_compact(F.transform(names, decode_named_entity)), 0)
    character = let(
        let(F.regexp_extract(piece, _NUMERIC_ENTITY, 1), _parse_code_point),
        _decode_code_point,
    )
    decoded_numeric = F.concat(character, F.regexp_replace(piece, _NUMERIC_ENTITY, ""))
    return F.coalesce(
        F.when(piece.startswith("&#"), decoded_numeric).otherwise(decoded_named), piece
    )


def _lookup_named_entity(name: Column) -> Column:
    return F.try_element_at(_entity_map(), name)


@cached_expression
def _entity_map() -> Column:
    return literal_map(html5, "string")


def _parse_code_point(entity: Column) -> Column:
    parsed_hex = F.conv(F.regexp_extract(entity, r"\A#[xX]0*+(.{1,6})\z", 1), 16, 10)
    code_point = F.coalesce(parsed_hex, F.substr(entity, F.lit(2))).try_cast("int")
    return F.when(entity != "", F.coalesce(code_point, F.lit(0)))


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    decoded = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    character = F.translate(decoded, _C1_CONTROLS, _WINDOWS_1252)
    return F.when(is_valid, character).when(~is_valid, "\N{REPLACEMENT CHARACTER}")
