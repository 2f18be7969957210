"""Column expressions that extract rows, product names and numeric values from a position page."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdside.functions import markup
from crowdside.functions.binding import let
from crowdside.functions.markup import (
    has_attribute,
    has_class,
    opening_tag_pattern,
    tag_start_pattern,
    until_tags_pattern,
)
from crowdside.functions.text import strip

# Placeholder tag that replaces the markup between two numbers: the closing tags of one cell, and
# the opening tags of the next value cell and its font element.
_CELL_SEPARATOR = "<v~>"

_FONT_TAG = opening_tag_pattern("font")
_ROW_END = tag_start_pattern("/?+t(?:r|head|body|foot)", "/table")
_CELL_END = f"{_CELL_SEPARATOR}|{tag_start_pattern('/?+t[dh]')}"

# Patterns for a number and its prefix in a font element that otherwise contains only padding.
# Digits are listed explicitly because the JVM matches a character class faster without a range.
_FIGURE, _PADDING = "[-,.0123456789]+", r"(?>\s*(?:&(?:#160|nbsp);\s*)*+)"
_FIGURE_PREFIX = f"<[^>]*>{_PADDING}(?={_FIGURE}{_PADDING}(?:{_CELL_SEPARATOR}|{tag_start_pattern('/font')}))"


@dataclass(frozen=True)
class PageLayout:
    """Tag patterns for each page element, and the index of the net position among the value cells."""

    row: str = opening_tag_pattern("tr", has_class("12bk"))
    label_cell: str = opening_tag_pattern(
        "td", has_class("left_tit"), has_attribute("rowspan", "3")
    )
    label_div: str = opening_tag_pattern("div", has_attribute("align", "center"))
    value_cell: str = opening_tag_pattern(
        "td", has_attribute("align", "right"), has_attribute("nowrap")
    )
    net_index: int = 12

    def abbreviate(self, body: Column) -> Column:
        """Replace the markup between value cells with a placeholder. Other methods accept either form.

        This markup makes up three quarters of a page and is nearly always identical throughout.
        A literal replacement is far cheaper than a regex match in every cell; cells with
        different markup are left unchanged.
        """
        boundary_pattern = (
            rf"</(?i:font)>\s*(?:</(?i:td)>\s*)?{self.value_cell}{_FONT_TAG}"
        )
        boundary_markup = F.regexp_extract(
            body, rf"\A{until_tags_pattern(boundary_pattern)}({boundary_pattern})", 1
        )
        escaped_body = F.replace(
            body, F.lit(_CELL_SEPARATOR), F.lit(_CELL_SEPARATOR.upper())
        )
        safe_body = F.when(body.contains(_CELL_SEPARATOR), escaped_body).otherwise(body)
        return F.replace(safe_body, boundary_markup, F.lit(_CELL_SEPARATOR))

    def data_rows(self, page: Column) -> Column:
        """Return the inner HTML of each data row, in page order."""
        row_pattern = rf"\G{_skip_to_tag(self.row)}({until_tags_pattern(_ROW_END)})"
        return F.coalesce(
            F.regexp_extract_all(markup.clean_html(page), F.lit(row_pattern)), F.array()
        )

    def label(self, row: Column) -> Column:
        """Return the product name in a row's first label cell, or null if there is none."""
        prefix_pattern = _skip_to_tag(self.label_cell) + until_tags_pattern(
            self.label_div, _CELL_END
        )
        div_pattern = self.label_div + markup.element_content_pattern("div", _CELL_END)
        return let(
            F.regexp_extract(row, rf"\A{prefix_pattern}({div_pattern})", 1),
            _make_text_extractor("div"),
        )

    def width(self, row: Column) -> Column:
        """Return the number of value cells in a row."""
        return F.size(
            F.regexp_extract_all(row, F.lit(rf"\G{_skip_to_tag(self._value_start)}()"))
        )

    def cell_values(self, row: Column) -> Column:
        """Return the text of each value cell's first font element, or null for a cell without one."""
        font_matches = F.regexp_extract_all(row, F.lit(rf"\G{self._next_font}"))
        return F.transform(font_matches, _font_text)

    def net_text(self, row: Column) -> Column:
        """Return the net position entry of ``cell_values`` without parsing the other cells."""
        prefix_pattern = f"(?:{_skip_to_tag(self._value_start)}){{{self.net_index}}}+"
        return let(
            F.regexp_extract(row, rf"\A{prefix_pattern}{self._next_font}", 1),
            _font_text,
        )

    @property
    def _value_start(self) -> str:
        return f"(?:{_CELL_SEPARATOR}|{self.value_cell})"

    @property
    def _next_font(self) -> str:
        """Pattern that advances to the next value cell and captures its first font element, if any.

        If the element contains only a number, just the number is captured, so it needs no cleanup.
        """
        unabbreviated_cell = (
            f"{self.value_cell}{until_tags_pattern(_FONT_TAG, _CELL_END)}"
        )
        content = markup.element_content_pattern("font", _CELL_END)
        captured = f"(?:{_FIGURE_PREFIX})?+({_FIGURE}|<[^>]*>{content})"
        cell_with_font = (
            f"(?:(?={_CELL_SEPARATOR})|{unabbreviated_cell}(?={_FONT_TAG})){captured}"
        )
        return f"{until_tags_pattern(self._value_start)}(?:{cell_with_font}|{self.value_cell})"


STANDARD_LAYOUT = PageLayout()


def _skip_to_tag(tag_pattern: str) -> str:
    """Return a pattern that skips to the end of the next tag matching ``tag_pattern``."""
    return f"{until_tags_pattern(tag_pattern)}<[^>]*>"


def _font_text(captured: Column) -> Column:
    """Return the text of a captured font element or number, or null if nothing was captured."""
    is_font = captured.startswith("<")
    return F.when(is_font, _make_text_extractor("font")(captured)).when(
        captured != "", captured
    )


def _make_text_extractor(tag_name: str) -> Callable[[Column], Column]:
    """Build a function that returns a ``tag_name`` element's trimmed text, or null if none was captured."""

    def extract_text(element: Column) -> Column:
        return F.when(
            element != "",
            strip(markup.text_of(markup.truncate_at_end_tag(element, tag_name))),
        )

    return extract_text
