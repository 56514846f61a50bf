"""Extract the visible content of HTML pages as formatted plain text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from flightstar.llm.frames import add_arrow_columns, to_valid_utf8
from flightstar.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)

# Default browser styles: elements that are hidden, have vertical margins, or preserve whitespace.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}

INDENT = "  "
# Wider cells are not truncated. They shift the rest of their own row instead of padding every other row.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 64

_LEFT_PADDING_RATIOS = {"center": 0.5, "right": 1}
_COLLAPSIBLE_WHITESPACE = "\t\n\f\r"
_CSS_DECLARATION_PATTERN = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add each page's `title` and visible `text`, extracted from the `html` column.

    Block elements start new lines and paragraphs are separated by a blank line. List items get bullets or numbers, and
    table cells are aligned in columns. Scripts, comments and content hidden by attributes or inline styles are omitted;
    stylesheets are not applied. Malformed markup is repaired. Null input yields nulls, and an empty page yields empty
    text and a null title. All rows are kept, including duplicates. Existing `title` and `text` columns are replaced.
    """

    def render_batch(column: pa.Array) -> list[pa.Array]:
        rendered = [
            (None, None) if html is None else render_page(html)
            for html in column.to_pylist()
        ]
        return [pa.array(values, pa.string()) for values in zip(*rendered)]

    utf8_pages = pages.withColumn("html", to_valid_utf8("html"))
    return add_arrow_columns(
        utf8_pages, "html", "title string, text string", lambda: render_batch
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return a page's title and visible text."""
    body = parse_html(
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    titles = (
        child
        for child in body.children
        if isinstance(child, Element) and child.tag == "title"
    )
    flow = _TextFlow()
    _render_element(body, flow, _Style())
    return next(
        (" ".join("".join(title.children).split()) for title in titles), None
    ), "\n".join(flow.finish())


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None


class _ListMarkers:
    """Generates the bullets or item numbers for one list."""

    def __init__(self, element: Element) -> None:
        self.number = (
            _parse_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )

    def take(self, item: Element) -> str:
        if self.number is None:
            return "- "
        self.number = _parse_int_attribute(item, "value", self.number) + 1
        return f"{self.number - 1}. "


class _TextFlow:
    """Buffer of rendered lines. Margins of adjacent blocks collapse into one blank line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.parts.append(line)
                self.new_line()
        else:
            for whitespace in _COLLAPSIBLE_WHITESPACE:
                text = text.replace(whitespace, " ")
            while "  " in text:
                text = text.replace("  ", " ")
            if not self.parts or self.parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def new_line(self) -> None:
        line, self.parts = "".join(self.parts), []
        self.add_lines([line.replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")])

    def end_block(self, has_margin: bool) -> None:
        if self.parts:
            self.new_line()
        self.margin |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        if any(lines) or lines and self.lines and not self.margin:
            if self.margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.margin = False

    def finish(self) -> list[str]:
        self.end_block(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _Cell(NamedTuple):
    span: int
    column: int
    lines: list[str]
    padding_before: float


def _render_element(element: Element, flow: _TextFlow, parent_style: _Style) -> None:
    tag = element.tag
    inline_style = _parse_inline_style(element)
    if (style := _compute_style(element, inline_style, parent_style)) is None:
        return
    if tag == "br":
        flow.new_line()
        return
    display = inline_style.get("display")
    if not (
        tag in LINE_BREAKING_TAGS
        if display is None
        else not display.startswith("inline")
    ):
        _render_children(element, flow, style)
        return

    has_margin = tag in MARGIN_TAGS and not (
        tag in LIST_TAGS and parent_style.markers is not None
    )
    flow.end_block(has_margin)
    if tag == "table":
        flow.add_lines(_render_table(element, style))
    elif tag in ("li", "dd", "blockquote"):
        marker = (
            (style.markers or _ListMarkers(element)).take(element)
            if tag == "li"
            else INDENT
        )
        lines = enumerate(_render_lines(element, style))
        flow.add_lines(
            [
                line and (" " * len(marker) if index else marker) + line
                for index, line in lines
            ]
        )
    else:
        _render_children(element, flow, style)
    flow.end_block(has_margin)


def _render_children(element: Element, flow: _TextFlow, style: _Style) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    for child in children:
        if isinstance(child, Element):
            _render_element(child, flow, style)
        elif style.visible:
            flow.write(child, style.preformatted)


def _render_lines(element: Element, style: _Style) -> list[str]:
    flow = _TextFlow()
    _render_children(element, flow, style)
    return flow.finish()


def _parse_inline_style(element: Element) -> dict[str, str]:
    return (
        dict(_CSS_DECLARATION_PATTERN.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _compute_style(
    element: Element, inline_style: dict[str, str], style: _Style
) -> _Style | None:
    """Return the element's computed style, or None if the element and all its descendants are hidden."""
    tag, attributes = element.tag, element.attributes
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if (
        tag in HIDDEN_TAGS
        or is_closed_dialog
        or "hidden" in attributes
        or inline_style.get("display") == "none"
    ):
        return None
    if inline_style.get("visibility") in ("visible", "hidden", "collapse"):
        style = style._replace(visible=inline_style["visibility"] == "visible")
    if tag in PREFORMATTED_TAGS or "white-space" in inline_style:
        style = style._replace(
            preformatted=inline_style.get("white-space", "pre").startswith("pre")
        )
    return style._replace(markers=_ListMarkers(element)) if tag in LIST_TAGS else style


def _render_table(table: Element, style: _Style) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    extra_content = Element("div")
    grid: list[list[_Cell]] = []
    rowspan_ends: dict[int, int] = {}
    for i, (row, row_style) in enumerate(
        _iter_table_parts(table, {"tr"}, style._replace(markers=None), extra_content)
    ):
        grid.append([])
        column = 0
        for cell, cell_style in _iter_table_parts(
            row, CELL_TAGS, row_style, extra_content
        ):
            while rowspan_ends.get(column, 0) > i:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(cell, name, 1), 1), MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            align = _parse_inline_style(cell).get(
                "text-align", cell.attributes.get("align", "").lower()
            )
            grid[-1].append(
                _Cell(
                    colspan,
                    column,
                    _render_lines(cell, cell_style),
                    _LEFT_PADDING_RATIOS.get(align, 0),
                )
            )
            rowspan_ends.update(
                dict.fromkeys(range(column, column + colspan), i + rowspan)
            )
            column += colspan

    widths: Counter[int] = Counter()
    for colspan, column, lines, _ in sorted(
        cell for row in grid for cell in row if cell.lines
    ):
        required_width = min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + len(
            INDENT
        )
        widths[column + colspan - 1] += max(
            required_width - sum(widths[j] for j in range(column, column + colspan)), 0
        )
    column_offsets = list(
        accumulate((widths[column] for column in range(len(rowspan_ends))), initial=0)
    )
    return [
        *_render_lines(extra_content, style),
        *(line for row in grid for line in _render_row(row, column_offsets)),
    ]


def _iter_table_parts(
    parent: Element, tags: set[str], style: _Style, extra_content: Element
) -> Iterator[tuple[Element, _Style]]:
    """Yield a table's visible rows or a row's visible cells, with their styles. Append the rest to `extra_content`."""
    for child in parent.children:
        if isinstance(child, str) or child.tag not in tags | ROW_GROUP_TAGS | {"form"}:
            extra_content.children.append(child)
        elif (
            child_style := _compute_style(child, _parse_inline_style(child), style)
        ) is not None:
            yield from (
                [(child, child_style)]
                if child.tag in tags
                else _iter_table_parts(child, tags, child_style, extra_content)
            )


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    lines = [""] * max((len(cell.lines) for cell in row), default=0)
    line_ends = [0] * len(lines)
    for colspan, column, cell_lines, pad_ratio in row:
        width = column_offsets[column + colspan] - column_offsets[column] - len(INDENT)
        for i, line in enumerate(cell_lines):
            start = max(
                column_offsets[column]
                + int(pad_ratio * max(width - _display_width(line), 0)),
                line_ends[i],
            )
            lines[i] += " " * (start - line_ends[i]) + line + INDENT
            line_ends[i] = start + _display_width(line) + len(INDENT)
    return [line.rstrip(" ") for line in lines]


def _display_width(line: str) -> int:
    """Return a line's width in monospace columns. Wide characters count as two and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in line
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
