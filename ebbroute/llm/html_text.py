"""Render HTML pages as plain text, preserving their layout."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from ebbroute.llm.frames import with_batch_columns
from ebbroute.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    Element,
    parse_visible_tree,
)

_COLUMN_GAP = 2
_INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
_SPACE_SEPARATED_TAGS = frozenset("button caption option select td th".split())
_SPACES = re.compile(r"  +")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")

# Longer lines overflow their column, so that one long cell does not add padding to all the others.
_MAX_COLUMN_WIDTH = 80
_MAX_CELL_SPAN = 100


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )


class _LayoutBox:
    """Accumulates the rendered lines of a page, list item, blockquote or table cell.

    Methods that descend into an element yield a generator for `render_page` to exhaust first, so
    nesting depth is not bound by Python's recursion limit.
    """

    def __init__(self, in_item: bool = False):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.wants_space = self.wants_gap = False
        self.in_item = in_item
        self.counters: list[list[int] | None] = [None]
        self.rows: list[list[tuple[Element, list[str]]]] | None = None

    def write(self, text: str, literal: bool = False) -> None:
        if literal:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.end_line(forced=True)
                self.put(part)
            return
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self.wants_space |= text.startswith(" ")
        self.put(_SPACES.sub(" ", text).strip(" ") if "  " in text else text.strip(" "))
        self.wants_space |= text.endswith(" ")

    def put(self, text: str) -> None:
        if text:
            self.line.append(f" {text}" if self.wants_space and self.line else text)
            self.wants_space = False

    def end_line(self, forced: bool = False, gap: bool = False) -> None:
        if self.line or (forced and self.lines):
            self.add(["".join(self.line).replace("\xa0", " ").rstrip(" ")])
        self.line, self.wants_space = [], False
        self.wants_gap |= gap

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.wants_gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.wants_gap = False

    def fill(self, element: Element, literal: bool) -> Iterator[Iterator]:
        yield self.flow(element, literal)
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def flow(self, parent: Element, literal: bool) -> Iterator[Iterator]:
        for i, child in enumerate(parent.children):
            if not isinstance(child, str):
                yield self.place(child, literal)
            elif i == 0 and parent.tag in PREFORMATTED:
                self.write(child.removeprefix("\n"), literal)
            else:
                self.write(child, literal)

    def place(self, element: Element, literal: bool) -> Iterator[Iterator]:
        tag = element.tag
        display = element.style.get("display", "")
        literal |= tag in PREFORMATTED or element.style.get(
            "white-space", ""
        ).startswith("pre")
        is_block = (
            not display.startswith(("inline", "contents")) if display else tag in BLOCKS
        )
        gap = tag in PARAGRAPHS and not (tag in LISTS and self.in_item)
        self.separate(tag, is_block, gap)
        if tag == "br":
            self.end_line(forced=True)
        elif tag == "table":
            outer_rows, self.rows = self.rows, []
            yield self.flow(element, literal)
            self.end_line()
            self.add(list(_render_table_lines(self.rows)))
            self.rows = outer_rows
        elif tag in CELLS and self.rows:
            cell = _LayoutBox()
            yield cell.fill(element, literal)
            self.rows[-1].append((element, cell.lines))
        elif is_block and (tag == "li" or tag in _INDENT_BY_TAG):
            marker = _INDENT_BY_TAG.get(tag) or self.next_marker(element)
            item = _LayoutBox(tag == "li")
            yield item.fill(element, literal)
            first, *rest = item.lines or [None]
            if first is not None:
                self.add(
                    [
                        marker + first,
                        *(line and " " * len(marker) + line for line in rest),
                    ]
                )
        elif tag in LISTS:
            self.counters.append(_get_list_counter(element))
            yield self.flow(element, literal)
            self.counters.pop()
        else:
            if tag == "tr" and self.rows is not None:
                self.rows.append([])
            yield self.flow(element, literal)
        self.separate(tag, is_block, gap)

    def separate(self, tag: str, is_block: bool, gap: bool) -> None:
        if is_block:
            self.end_line(gap=gap)
        self.wants_space |= tag in _SPACE_SEPARATED_TAGS

    def next_marker(self, item: Element) -> str:
        if (counter := self.counters[-1]) is None:
            return "* "
        number = _parse_int_attribute(item, "value", counter[0])
        counter[0] = number + counter[1]
        return f"{number}. "


def _get_list_counter(element: Element) -> list[int] | None:
    """Return `[start, step]` for an ordered list, or None for an unordered one."""
    if element.tag != "ol":
        return None
    if "reversed" not in element.attributes:
        return [_parse_int_attribute(element, "start", 1), 1]
    num_items = sum(
        not isinstance(child, str) and child.tag == "li" for child in element.children
    )
    return [_parse_int_attribute(element, "start", num_items), -1]


def _render_table_lines(rows: list[list[tuple[Element, list[str]]]]) -> Iterator[str]:
    """Lay out rendered cells in aligned columns, accounting for `colspan` and `rowspan`."""
    grid = []
    next_free_row = defaultdict(int)
    widths = defaultdict(int)
    for row_idx, row in enumerate(rows):
        column, grid_row = 0, []
        for cell, lines in row:
            while next_free_row[column] > row_idx:
                column += 1
            span = range(
                column,
                column
                + min(max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN),
            )
            next_free_row.update(
                dict.fromkeys(span, row_idx + _parse_int_attribute(cell, "rowspan", 1))
            )
            if lines:
                align = (
                    cell.style.get("text-align")
                    or cell.attributes.get("align", "").lower()
                )
                grid_row.append(
                    (span, lines, {"right": 1, "center": 0.5}.get(align, 0))
                )
            column = span.stop
        grid.append(grid_row)

    for span, lines, _ in sorted(
        (cell for row in grid for cell in row), key=lambda c: len(c[0])
    ):
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[span[-1]] += max(
            required_width - sum(widths[column] for column in span), 0
        )
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0) + 1)),
    ]

    for row in grid:
        line_idx = 0
        while row := [cell for cell in row if len(cell[1]) > line_idx]:
            span, lines, align_factor = row[0]
            if len(row) == 1 and not align_factor:
                indent = " " * offsets[span.start]
                yield from [line and indent + line for line in lines[line_idx:]]
                break
            parts, used_width = [], 0
            for span, lines, align_factor in row:
                if line := lines[line_idx]:
                    padding = (
                        offsets[span.stop]
                        - offsets[span.start]
                        - _COLUMN_GAP
                        - _display_width(line)
                    )
                    start = offsets[span.start] + int(max(padding, 0) * align_factor)
                    parts.append(
                        " " * max(start - used_width, _COLUMN_GAP if parts else 0)
                        + line
                    )
                    used_width += _display_width(parts[-1])
            yield "".join(parts)
            line_idx += 1


def render_page(html: str) -> str:
    """Return the visible text of an HTML page."""
    page = _LayoutBox()
    stack = [page.fill(parse_visible_tree(html), literal=False)]
    while stack:
        if child_iter := next(stack[-1], None):
            stack.append(child_iter)
        else:
            stack.pop()
    return "\n".join(page.lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's visible text.

    Block elements start a new line; paragraphs, headings, lists and tables are separated by blank
    lines. List items get a bullet or number and a hanging indent, and table cells are aligned in
    columns. Whitespace is collapsed except in preformatted text. Scripts, styles, titles, comments
    and content hidden by an attribute or inline style are dropped. Stylesheets are not applied.

    Null HTML produces null text, and empty HTML produces empty text. Malformed markup never raises,
    and pages are rendered in full regardless of length or nesting depth. Rows are processed
    independently, so duplicates are preserved and there is no shuffle. An existing `text` column is
    overwritten.
    """

    def render_batch(html: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [page and render_page(page) for page in html.to_pylist()], pa.string()
            )
        ]

    renamed_df = pages.drop("text").withColumnRenamed("html", "text")
    return with_batch_columns(renamed_df, ["text"], "text string", lambda: render_batch)
