"""Extract visible text from HTML, preserving block spacing, list markers and table alignment."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import Column

from termcast.functions.numbers import ColumnOrName
from termcast.llm.batches import map_slices
from termcast.llm.columns import utf8_bytes
from termcast.llm.html_style import StyleResolver
from termcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    HtmlDocument,
)

# Browser default styles: tags that are not rendered, preserve whitespace, or have vertical margins.
NON_RENDERED_TAGS = set(
    "audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript object rp script style"
    " template title video".split()
)
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
MARGIN_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
    *HEADING_TAGS,
    *LIST_TAGS,
}
_BLOCK_LAYOUT_TAGS = {"legend", "option", "textarea", *BLOCK_TAGS, *TABLE_PART_TAGS}
_INPUTS_WITHOUT_TEXT = {
    "checkbox",
    "color",
    "file",
    "hidden",
    "image",
    "password",
    "radio",
    "range",
}

BULLET, INDENT, COLUMN_GAP = "* ", "  ", 2

# These limits cap padding but never truncate text: a wider cell shifts the rest of its line, and columns past the
# limit are appended unaligned. Without them, page layout tables would fill the output with spaces.
MAX_CELL_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64

_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_visible_text(html: ColumnOrName = "html") -> Column:
    """Extract all text that a browser would display for a page, without a shuffle.

    Excludes scripts, the head, and content hidden by attributes, inline styles or simple CSS rules. Paragraphs
    are separated by blank lines, list items get bullets or numbers, and table cells are padded to align columns.
    Accepts any input: null or empty values produce an empty string, and invalid UTF-8 bytes become U+FFFD.
    """

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(
                [
                    render_text(page.decode(errors="replace"))
                    for page in pages.to_pylist()
                ],
                pa.string(),
            )

    return map_slices(utf8_bytes(html), render_batches, "string")


def render_text(html: str) -> str:
    """Render HTML as plain text. The body is always visible, since pages only hide it until a script has run."""
    page, flow = HtmlDocument(html), _TextFlow()
    _LayoutEngine(StyleResolver(page)).add_children(flow, page.body, _Inherited())
    return "\n".join(flow.finished())


class _TextFlow:
    """Buffer of rendered lines. Adjacent gaps between blocks collapse to the largest, like CSS margins."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(), []
        self.place([line])

    def end_block(self, spaced: bool) -> None:
        if self._pieces:
            self.break_line()
        self._wants_blank |= spaced

    def place(self, lines: Iterable[str]) -> None:
        for line in lines:
            if self._wants_blank and line and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or self._lines:
                self._lines.append(line)
            self._wants_blank = False

    def finished(self) -> list[str]:
        self.end_block(spaced=False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


@dataclass(frozen=True)
class _Inherited:
    visible: bool = True
    preformatted: bool = False

    def under(self, tag: str, style: dict[str, str]) -> "_Inherited":
        if not style and tag not in PREFORMATTED_TAGS:
            return self
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if self.preformatted or tag in PREFORMATTED_TAGS else "normal",
        )
        return _Inherited(visible, white_space.startswith("pre"))


@dataclass(frozen=True)
class _TableCell:
    first_column: int
    end_column: int
    lines: list[str]


@dataclass
class _Counter:
    """Tracks the next item number of an ordered list."""

    number: int
    step: int

    @classmethod
    def of(cls, ordered_list: Element) -> "_Counter":
        if "reversed" in ordered_list.attributes:
            return cls(
                _get_int_attribute(
                    ordered_list, "start", len(_children_with_tag(ordered_list, "li"))
                ),
                -1,
            )
        return cls(_get_int_attribute(ordered_list, "start", 1), 1)


class _LayoutEngine:
    """Lays out the elements of one page."""

    def __init__(self, styles: StyleResolver) -> None:
        self._styles = styles
        self._open_lists: list[_Counter | None] = []

    def _add(self, flow: _TextFlow, element: Element, inherited: _Inherited) -> None:
        if (style := self._style(element)) is None:
            return
        tag, attributes = element.tag, element.attributes
        inherited = inherited.under(tag, style)
        display = style.get(
            "display", "block" if tag in _BLOCK_LAYOUT_TAGS else "inline"
        )
        if tag == "br":
            flow.break_line()
        elif (
            tag == "input"
            and inherited.visible
            and attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
        ):
            flow.write(
                f" {attributes.get('value') or attributes.get('placeholder', '')} "
            )
        elif display.startswith(("inline", "contents")) and tag != "table":
            self.add_children(flow, element, inherited)
        else:
            has_margin = tag in MARGIN_TAGS and not (
                tag in LIST_TAGS and self._open_lists
            )
            flow.end_block(has_margin)
            self._add_block(flow, element, inherited)
            flow.end_block(has_margin)

    def _style(self, element: Element) -> dict[str, str] | None:
        """Return the element's declared CSS properties, or None if it isn't displayed."""
        tag = element.tag
        attributes = element.attributes
        style = self._styles.of(element)
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style.setdefault("display", "none")
        return (
            None
            if tag in NON_RENDERED_TAGS or style.get("display") == "none"
            else style
        )

    def _add_block(
        self, flow: _TextFlow, block: Element, inherited: _Inherited
    ) -> None:
        if block.tag == "table":
            flow.place(_align_table_rows(list(self._rows(flow, block, inherited))))
        elif block.tag in LIST_TAGS:
            self._open_lists.append(_Counter.of(block) if block.tag == "ol" else None)
            self.add_children(flow, block, inherited)
            self._open_lists.pop()
        elif block.tag in ("blockquote", "dd", "li"):
            marker = self._marker(block) if block.tag == "li" else INDENT
            for line_index, line in enumerate(self._lines(block, inherited)):
                flow.place(
                    [line and (" " * len(marker) if line_index else marker) + line]
                )
        else:
            self.add_children(flow, block, inherited)

    def add_children(
        self, flow: _TextFlow, parent: Element, inherited: _Inherited
    ) -> None:
        for child in _visible_children(parent):
            if isinstance(child, Element):
                self._add(flow, child, inherited)
            else:
                flow.write(child if inherited.visible else " ", inherited.preformatted)

    def _lines(self, parent: Element, inherited: _Inherited) -> list[str]:
        self.add_children(flow := _TextFlow(), parent, inherited)
        return flow.finished()

    def _marker(self, item: Element) -> str:
        if not self._open_lists or (counter := self._open_lists[-1]) is None:
            return BULLET
        number = _get_int_attribute(item, "value", counter.number)
        counter.number = number + counter.step
        return f"{number}. "

    def _parts(
        self,
        flow: _TextFlow,
        parent: Element,
        inherited: _Inherited,
        tags: Iterable[str],
    ) -> Iterator[tuple]:
        """Yield (child, inherited style) for displayed children in `tags`. Write others, e.g. captions, to `flow`."""
        for child in parent.children:
            if not (isinstance(child, Element) and child.tag in tags):
                self.add_children(flow, Element("div", children=[child]), inherited)
                flow.end_block(spaced=False)
            elif (style := self._style(child)) is not None:
                yield child, inherited.under(child.tag, style)

    def _rows(
        self, flow: _TextFlow, table: Element, inherited: _Inherited
    ) -> Iterator[list[_TableCell]]:
        groups = self._parts(flow, table, inherited, ROW_GROUP_TAGS)
        for group in sorted(
            groups, key=lambda part: {"thead": -1, "tfoot": 1}.get(part[0].tag, 0)
        ):
            rowspan_ends: dict[int, float] = {}
            for row_index, row in enumerate(self._parts(flow, *group, ["tr"])):
                cells, end = [], 0
                for cell, cell_style in self._parts(flow, *row, CELL_TAGS):
                    start = next(
                        column
                        for column in count(end)
                        if rowspan_ends.get(column, 0) <= row_index
                    )
                    end = start + max(_get_int_attribute(cell, "colspan", 1), 1)
                    end_row = row_index + (
                        _get_int_attribute(cell, "rowspan", 1) or float("inf")
                    )
                    rowspan_ends.update(
                        dict.fromkeys(
                            range(start, min(end, MAX_ALIGNED_COLUMNS)), end_row
                        )
                    )
                    cells.append(_TableCell(start, end, self._lines(cell, cell_style)))
                yield cells


def _visible_children(parent: Element) -> list:
    """Return the children to render. A closed <details> shows only its summary, a drop-down its selected option."""
    if parent.tag == "details" and "open" not in parent.attributes:
        return _children_with_tag(parent, "summary")[:1]
    if parent.tag == "select" and "multiple" not in parent.attributes:
        groups = [parent, *_children_with_tag(parent, "optgroup")]
        options = [
            option for group in groups for option in _children_with_tag(group, "option")
        ]
        return [option for option in options if "selected" in option.attributes][
            -1:
        ] or options[:1]
    return parent.children


def _children_with_tag(parent: Element, tag: str) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([+-]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _align_table_rows(rows: list[list[_TableCell]]) -> Iterator[str]:
    """Yield the aligned lines of a table. Each column starts after the widest cell that ends before it."""
    offsets = [0]
    for cell in sorted(
        (cell for row in rows for cell in row if cell.lines),
        key=lambda cell: cell.end_column,
    ):
        if cell.end_column <= MAX_ALIGNED_COLUMNS:
            offsets += offsets[-1:] * (cell.end_column + 1 - len(offsets))
            width = min(max(map(_display_width, cell.lines)), MAX_CELL_WIDTH)
            offsets[-1] = max(
                offsets[-1], offsets[cell.first_column] + width + COLUMN_GAP
            )
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        fragments = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            offset = offsets[min(cell.first_column, len(offsets) - 1)]
            for line_index, line in enumerate(cell.lines):
                if line:
                    padding = max(
                        offset - line_widths[line_index],
                        COLUMN_GAP if fragments[line_index] else 0,
                    )
                    fragments[line_index].append(" " * padding + line)
                    line_widths[line_index] += padding + _display_width(line)
        yield from map("".join, fragments)


def _display_width(line: str) -> int:
    """Return the width of the line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in line
    )
