"""A lenient, linear-time HTML tree builder that infers omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories from the parsing rules of the HTML standard.
VOID_TAGS = set(
    "area base basefont br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "colgroup", "tr", *CELL_TAGS, *ROW_GROUP_TAGS}
BLOCK_TAGS = {
    *"address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    *"form header hgroup hr li listing main nav p pre search section summary table xmp".split(),
    *HEADING_TAGS,
    *LIST_TAGS,
}
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")
_TABLE_SCOPE_TAGS = ("table", "template")
_TABLE_CONTAINER_TAGS = {"colgroup", "table", "tr", *ROW_GROUP_TAGS}
_DOCUMENT_TAGS = {"body", "head", "html"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that limit the search.
_IMPLIED_END_TAGS = {
    "a": (["a"], [*_SCOPE_TAGS, "div", "li", "p"]),
    "button": (["button"], _SCOPE_TAGS),
    "li": (["li"], [*_SCOPE_TAGS, *LIST_TAGS]),
    "option": (["option"], ["select"]),
    "optgroup": (["optgroup"], ["select"]),
    **dict.fromkeys(("dd", "dt"), (["dd", "dt"], [*_SCOPE_TAGS, "dl"])),
    **dict.fromkeys(("rp", "rt"), (["rp", "rt"], ["ruby"])),
}

# Elements nested deeper than this are flattened into siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z ) )
           | (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>] )*+) >?
           | [!?/][^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


def decode_entities(text: str) -> str:
    """Decode character references, truncating numeric ones to stay within Python's integer digit limit."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    reversed_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): decode_entities("".join(value))
        for name, *value in reversed_matches
    }


class HtmlDocument:
    """A parsed page, with all content under `body` and (media query, CSS) pairs in `style_sheets`."""

    def __init__(self, html: str) -> None:
        self.body = Element("body")
        self.root = Element("html", children=[self.body])
        self.style_sheets: list[tuple[str, str]] = []
        self._open = [self.body]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._block_places = [0]
        self._ended: set[Element] = set()
        self._before_table: dict[Element, Element] = {}

        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(decode_entities(html[pos : markup.start()]))
            pos, (is_end_tag, tag, raw_attributes) = markup.end(), markup.groups("")
            if is_end_tag:
                self._end_tag(tag.lower())
            elif tag := tag.lower():
                self._start_tag(tag, raw_attributes)
                if tag in RAW_TEXT_TAGS and self._open[-1].tag == tag:
                    start = pos
                    pos = _END_OF_RAW_TEXT[tag].search(html, pos).start()
                    self._add_text(
                        decode_entities(html[start:pos])
                        if tag in ("textarea", "title")
                        else html[start:pos]
                    )
                    if tag == "style" and not self._nearest(["template"]):
                        self.style_sheets.append(
                            (
                                self._open[-1].attributes.get("media", ""),
                                html[start:pos],
                            )
                        )
        self._add_text(decode_entities(html[pos:]))

    def _add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()
        ):
            self._parent(for_part=False).children.append(text)

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in ("body", "html"):
            implied_element = self.body if tag == "body" else self.root
            for name, value in _parse_attributes(raw_attributes).items():
                implied_element.attributes.setdefault(name, value)
        if tag in _DOCUMENT_TAGS or (
            tag in TABLE_PART_TAGS and not self._prepare_table_for(tag)
        ):
            return
        if tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS:
            self._close(["table"], _TABLE_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        self._push(Element(tag, _parse_attributes(raw_attributes)))
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and self._nearest(["math", "svg"])
        ):
            self._pop_to(len(self._open) - 1)

    def _end_tag(self, tag: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == self._open[-1].tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self._start_tag(tag, "")
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close([tag], _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            was_open = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                () if tag == "template" else _SCOPE_TAGS,
            )
            if tag == "p" and not was_open:
                self._parent(for_part=False).children.append(Element("p"))
        elif (depth := self._nearest([tag])) > self._block_places[-1]:
            self._pop_to(depth)
        elif depth > self._nearest(_SCOPE_TAGS):
            # An inline end tag can't close a nested block, so defer it until that block closes.
            self._ended.add(self._open[depth])

    def _prepare_table_for(self, tag: str) -> bool:
        """Close and open elements until the required parent of `tag` is open. Return False if no table is in scope."""
        if (depth := self._nearest(["table"])) <= self._nearest(["template"]):
            return False
        parents = [(ROW_GROUP_TAGS, "tbody"), (["tr"], "tr")][
            : 2 if tag in CELL_TAGS else tag == "tr"
        ]
        for parent_tags, implied_tag in parents:
            depth += 1
            if self._nearest(parent_tags) != depth:
                self._pop_to(depth)
                self._push(Element(implied_tag))
        self._pop_to(depth + 1)
        return True

    def _parent(self, for_part: bool) -> Element:
        """Return the parent for new content. Misplaced table content goes before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_CONTAINER_TAGS and not for_part:
            return self._before_table[self._open[self._nearest(["table"])]]
        if len(self._open) > MAX_DEPTH:
            sibling = Element(self._open[-1].tag, self._open[-1].attributes)
            self._open[MAX_DEPTH - 1].children.append(sibling)
            return sibling
        return self._open[-1]

    def _push(self, element: Element) -> None:
        siblings = self._parent(for_part=element.tag in TABLE_PART_TAGS).children
        if element.tag == "table":
            siblings.append(self._before_table.setdefault(element, Element(tag="")))
        siblings.append(element)
        if element.tag in BLOCK_TAGS:
            self._block_places.append(len(self._open))
        self._places[element.tag].append(len(self._open))
        self._open.append(element)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._places.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        if in_scope := (depth := self._nearest(tags)) > 0 and depth >= self._nearest(
            scope_tags
        ):
            self._pop_to(depth)
        return in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] in self._ended:
            self._places[self._open.pop().tag].pop()
            if self._block_places[-1] == len(self._open):
                self._block_places.pop()
