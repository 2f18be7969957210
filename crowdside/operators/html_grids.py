"""The tables of one HTML document as rectangular grids of text.

Nested tables, hidden elements and spans need a stack of open elements, which no built-in
function has. This is therefore the one step of the loads that runs in Python, on Arrow batches.
Spans can make a grid vastly larger than its markup, so a load lays a table out only as far as the
width that it looks for, and only the table that it chooses is ever copied out.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crowdside.functions.markup import clean_html
from crowdside.functions.text import WHITESPACE_CHARS

GRIDS_SCHEMA = "array<array<struct<section: string, cells: array<string>>>>"

Grid = list[tuple[str, list[str]]]

# From the HTML standard: the elements that have no content, and those whose start ends an open
# paragraph.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "blockquote center div dl form h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split()
)

# Depth of each part of a table. A part ends every open element that lies as deep or deeper.
_TABLE_TAG_DEPTH = {
    "table": 0,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_CELL, _CONTENT = 3, 4

_TAG_RE = re.compile(r"(<[a-zA-Z/!?][^>]*>?)")
_TAG_PARTS_RE = re.compile(r"<(/?)([^\s/>]*)([^>]*)")
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Twenty digits already reach past the end of any table.
_SPAN_RE = re.compile(r"\s*0*([1-9][0-9]{0,19})[0-9]*\s*")
_WHITESPACE_RE = re.compile(f"[{WHITESPACE_CHARS}]+")

# Eight digits are past the last code point already, and ``unescape`` fails on thousands of them.
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, slots=True)
class _Tag:
    name: str
    depth: int
    is_end: bool
    hides: bool
    colspan: int
    rowspan: int


@dataclass(slots=True, eq=False)
class _Element:
    """An element with the pieces of text that it covers; ``parts`` are its rows or cells.

    The places are those in the stack of the nearest table and table part, itself included.
    """

    tag: _Tag
    hidden: bool
    parts: list
    table_place: int
    part_place: int
    text_start: int
    text_end: int | None = None
    in_thead: bool = False


def parse_html_grids(html: Column) -> Column:
    """Per table of ``html``, in order of its opening tag, the rows as section and cell texts."""
    return select_from_grids(html, list, GRIDS_SCHEMA)


def select_from_grids(
    html: Column,
    choose: Callable[[Iterator[Grid]], object],
    result: str,
    width: int | None = None,
) -> Column:
    """What ``choose`` makes of the tables of ``html``, as a value of the type ``result``.

    With a ``width``, every table of another width is handed over without its rows.
    """
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def chosen(documents: pa.Array) -> pa.Array:
        texts = documents.to_pylist()
        choices = [
            None if text is None else choose(_parse_grids(text, width))
            for text in texts
        ]
        return pa.array(choices, arrow_type)

    return chosen(clean_html(html))


def _parse_grids(html: str, width: int | None) -> Iterator[Grid]:
    """The visible tables of one tidied document."""
    tokens = _TAG_RE.split(_NUMERIC_ENTITY_RE.sub(r"&#\1", html))
    known = {source: _parse_tag(source) for source in set(tokens[1::2])}
    document = _DocumentParser()
    for source, text in zip(tokens[1::2], tokens[2::2]):
        tag = known[source]
        if tag.is_end:
            document.end(tag.name)
        else:
            document.start(tag)
        if text and not document.stack[-1].hidden:
            document.texts.append(unescape(text))
    return (
        _build_grid(table.parts, document.texts, width) for table in document.tables
    )


def _parse_tag(source: str) -> _Tag:
    slash, name, rest = _TAG_PARTS_RE.match(source.lower()).groups()
    attributes = {
        key: "".join(values) for key, *values in reversed(_ATTRIBUTE_RE.findall(rest))
    }

    def span(key: str) -> int:
        valid = _SPAN_RE.fullmatch(attributes.get(key, ""))
        return int(valid[1]) if valid else 1

    return _Tag(
        name,
        depth=_TABLE_TAG_DEPTH.get(name, _CONTENT),
        is_end=bool(slash),
        hides="display:none" in _WHITESPACE_RE.sub("", attributes.get("style", "")),
        colspan=span("colspan"),
        rowspan=span("rowspan"),
    )


class _DocumentParser:
    """The visible text and tables read so far, and the elements that are still open."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.tables: list[_Element] = []
        # Rows and cells outside any table end up in this one, which is never laid out.
        self.stack = [_Element(_parse_tag("<table>"), False, [], 0, 0, 0)]
        self._places_of: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: _Tag) -> None:
        if 0 < tag.depth < _CONTENT:
            while self.stack[-1].tag.depth >= tag.depth:
                self._pop()
        elif tag.name in _BLOCK_TAGS:
            self.end("p")
        elif tag.name in ("li", "option") and self.stack[-1].tag.name == tag.name:
            self._pop()
        if tag.name not in _VOID_TAGS:
            self._push(tag)

    def end(self, name: str) -> None:
        """End the innermost ``name``, unless it lies outside the current table or table part."""
        places = self._places_of[name]
        top = self.stack[-1]
        if places and places[-1] >= (
            top.table_place if name in _TABLE_TAG_DEPTH else top.part_place
        ):
            for _ in range(len(self.stack) - places[-1]):
                self._pop()

    def _push(self, tag: _Tag) -> None:
        parent, place = self.stack[-1], len(self.stack)
        table_place = place if tag.name == "table" else parent.table_place
        part_place = place if tag.depth < _CONTENT else parent.part_place
        hidden = tag.hides or parent.hidden
        element = _Element(tag, hidden, [], table_place, part_place, len(self.texts))
        self.stack.append(element)
        self._places_of[tag.name].append(place)
        if hidden:
            return
        if tag.depth == _CELL and parent.tag.name == "tr":
            parent.parts.append(element)
        elif tag.name == "tr":
            element.in_thead = parent.tag.name == "thead"
            self.stack[table_place].parts.append(element)
        elif tag.name == "table":
            self.tables.append(element)

    def _pop(self) -> None:
        element = self.stack.pop()
        element.text_end = len(self.texts)
        self._places_of[element.tag.name].pop()


def _build_grid(rows: list[_Element], texts: list[str], width: int | None) -> Grid:
    places: list[dict[int, _Element]] = [{} for _ in rows]
    for top, row in enumerate(rows):
        column = 0
        for cell in row.parts:
            for _ in range(cell.tag.colspan):
                while column in places[top]:
                    column += 1
                if column >= (width or sys.maxsize):
                    return []
                for covered in places[top : top + cell.tag.rowspan]:
                    covered[column] = cell

    columns = range(max((max(row, default=-1) for row in places), default=-1) + 1)
    if width not in (None, len(columns)):
        return []
    text_of = {
        cell: _WHITESPACE_RE.sub(
            " ", "".join(texts[cell.text_start : cell.text_end])
        ).strip(" ")
        for row in rows
        for cell in row.parts
    }
    leading = not any(row.in_thead for row in rows)
    grid = []
    for row, filled in zip(rows, places):
        leading = leading and all(cell.tag.name == "th" for cell in row.parts)
        section = "header" if leading or row.in_thead else "body"
        grid.append(
            (section, [text_of.get(filled.get(column), "") for column in columns])
        )
    return grid
