"""Render HTML pages as layout-preserving plain text.

All visible text is emitted in reading order. Block elements start a new line; paragraphs, headings, lists
and tables are separated by blank lines; list items get a marker and a hanging indent; preformatted text
keeps its whitespace; and table cells are padded into columns. Lines are never wrapped.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.html_style import Styles
from crosscurrent.llm.html_tree import HEADINGS, LISTS, ROW_GROUPS, Element, parse
from crosscurrent.llm.rows import sanitise_text

_SPACED_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table", "table-row"}
)
_PRESERVE_WHITESPACE_MODES = frozenset({"break-spaces", "pre", "pre-line", "pre-wrap"})
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_COLUMN_GAP = 2

# Wider cells overflow their column, so that one long cell does not inflate the padding of every row.
_MAX_PADDED_WIDTH = 120

# Limit defined by the HTML standard.
_MAX_COLSPAN = 1000


class _Context(NamedTuple):
    """Rendering state inherited by child nodes. ``counter`` holds a list's next number, or is empty for bullets."""

    styles: Styles
    visible: bool = True
    preformatted: bool = False
    counter: list[int] | None = None

    def within(self, style: dict[str, str]) -> "_Context":
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        preformatted = (
            style["white-space"] in _PRESERVE_WHITESPACE_MODES
            if "white-space" in style
            else self.preformatted
        )
        return _Context(self.styles, visible, preformatted, self.counter)


class _Cell(NamedTuple):
    first: int
    last: int
    align: str
    lines: list[str]


class _TextFlow:
    """Line buffer that collapses adjacent spaces and breaks into the strongest separator."""

    def __init__(self):
        self._lines = []
        self._parts = []
        self._blank_due = False

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        line, self._parts = "".join(self._parts).replace("\xa0", " ").rstrip(" "), []
        if line or (self._lines and not self._blank_due):
            self.add_lines([line])

    def separate(self, add_blank_line: bool) -> None:
        if self._parts:
            self.break_line()
        self._blank_due |= add_blank_line

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._blank_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += lines
            self._blank_due = False

    def finish(self) -> list[str]:
        self.separate(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the monospace width. Wide East Asian characters take two columns and combining marks take none."""
    if line.isascii():
        return len(line)
    spacing_chars = (
        character
        for character in line
        if unicodedata.category(character) not in ("Mn", "Me", "Cf")
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in ("W", "F"))
        for character in spacing_chars
    )


def _lay_out_content(element: Element, flow: _TextFlow, context: _Context) -> _TextFlow:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    for child in children:
        if isinstance(child, Element):
            _lay_out(child, flow, context)
        else:
            flow.write(child if context.visible else " ", context.preformatted)
    return flow


def _lay_out(element: Element, flow: _TextFlow, context: _Context) -> None:
    tag = element.tag
    style = context.styles.of(element)
    if style.get("display") == "none":
        return
    context = context.within(style)
    if tag == "br":
        flow.break_line()
        return
    if style.get("display") not in _BLOCK_DISPLAYS and tag != "table":
        # Pad list items and cells that CSS places side by side so their text does not merge into one word.
        margin = " " if tag == "li" or style.get("display") == "table-cell" else ""
        flow.write(margin)
        _lay_out_content(element, flow, context).write(margin)
        return

    add_blank_line = tag in _SPACED_TAGS and not (
        tag in LISTS and context.counter is not None
    )
    flow.separate(add_blank_line)
    if tag in LISTS:
        context = context._replace(
            counter=[_parse_int_attribute(element, "start", 1)] if tag == "ol" else []
        )
    if tag == "table":
        flow.add_lines(_render_table(element, context))
    elif tag == "li" or tag in _INDENTED_TAGS:
        marker = _format_list_marker(element, context.counter) if tag == "li" else "  "
        lines = _lay_out_content(element, _TextFlow(), context).finish()
        flow.add_lines(
            [
                line and (" " * len(marker) if index else marker) + line
                for index, line in enumerate(lines)
            ]
        )
    else:
        _lay_out_content(element, flow, context)
    flow.separate(add_blank_line)


def _format_list_marker(item: Element, counter: list[int] | None) -> str:
    if not counter:
        return "* "
    number = _parse_int_attribute(item, "value", counter[0])
    counter[0] = number + 1
    return f"{number}. "


def _iter_visible_table_parts(
    parent: Element, context: _Context
) -> Iterator[tuple[Element, dict[str, str], _Context]]:
    """Yield each displayed child of a table, row group or row, with its style and context."""
    for part in parent.children:
        if (style := context.styles.of(part)).get("display") != "none":
            yield part, style, context.within(style)


def _assign_cell_columns(
    rows: list[tuple[Element, dict[str, str], _Context]],
) -> Iterator[list[_Cell]]:
    """Assign columns to the cells of a row group, skipping columns occupied by rowspans from earlier rows."""
    next_free_row = defaultdict(int)
    for row_index, (row, _, row_context) in enumerate(rows):
        cells, column = [], 0
        for cell, style, context in _iter_visible_table_parts(row, row_context):
            while next_free_row[column] > row_index:
                column += 1
            columns = range(
                column,
                column
                + min(max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN),
            )
            next_free_row.update(
                dict.fromkeys(
                    columns,
                    row_index + (_parse_int_attribute(cell, "rowspan", 1) or len(rows)),
                )
            )
            align = style.get("text-align") or cell.attributes.get("align", "").lower()
            cells.append(
                _Cell(
                    column,
                    columns[-1],
                    align,
                    _lay_out_content(cell, _TextFlow(), context).finish(),
                )
            )
            column = columns.stop
        yield cells


def _render_table(table: Element, context: _Context) -> list[str]:
    captions = []
    groups = {"thead": [], "tbody": [], "tfoot": []}
    for part, style, part_context in _iter_visible_table_parts(table, context):
        if part.tag in ROW_GROUPS:
            groups[part.tag] += _iter_visible_table_parts(part, part_context)
        elif part.tag == "tr":
            groups["tbody"].append((part, style, part_context))
        else:
            captions += _lay_out_content(part, _TextFlow(), part_context).finish()
    rows = [
        [cell for cell in row if cell.lines]
        for group in groups.values()
        for row in _assign_cell_columns(group)
    ]

    # Process narrow spans first, so a multi-column cell widens its last column only if it still does not fit.
    widths = [0] * max((row[-1].last + 1 for row in rows if row), default=0)
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.last - cell.first
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_PADDED_WIDTH) + _COLUMN_GAP
        )
        widths[cell.last] += max(
            required_width - sum(widths[cell.first : cell.last + 1]), 0
        )
    column_offsets = list(accumulate(widths, initial=0))
    return captions + [
        line for row in rows if row for line in _render_row(row, column_offsets)
    ]


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    height = max(len(cell.lines) for cell in row)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for index, line in enumerate(cell.lines):
            width = _display_width(line)
            slack = max(
                column_offsets[cell.last + 1]
                - _COLUMN_GAP
                - column_offsets[cell.first]
                - width,
                0,
            )
            start = column_offsets[cell.first] + {
                "right": slack,
                "center": slack // 2,
            }.get(cell.align, 0)
            padding = max(
                start - line_widths[index], _COLUMN_GAP if line_widths[index] else 0
            )
            line_parts[index].append(" " * padding + line)
            line_widths[index] += padding + width
    return ["".join(line).rstrip(" ") for line in line_parts]


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    body, stylesheets = parse(
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    return "\n".join(
        _lay_out_content(body, _TextFlow(), _Context(Styles(stylesheets))).finish()
    )


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's rendered text, in one pass without a shuffle.

    Null, empty or fully hidden pages produce an empty string. Text is still extracted from malformed,
    truncated and very deeply nested markup.
    """

    @F.arrow_udf("string")
    def render_pages(sources: pa.Array) -> pa.Array:
        return pa.array(
            (render(source.as_py()) for source in sources),
            pa.string(),
            size=len(sources),
        )

    return pages.withColumn("text", render_pages(sanitise_text(column)))
