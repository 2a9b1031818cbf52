"""A minimal CSS cascade that resolves `display`, `visibility` and `white-space` for a desktop viewport.

Supports tag, class and ID selectors with descendant and child combinators. Unsupported selectors never match.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from termcast.llm.html_tree import Element, HtmlDocument

SCREEN_PIXELS, PIXELS_PER_EM = 1280, 16

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)[^;!]*(!\s*important)?"
)
_ARGUMENTS = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")
_COMPOUND_SELECTOR = re.compile(r"\*?(?:[.#]?[\w-]++)*+")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_MEDIA_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)\s*\)"
)

Declarations = list[tuple[str, str, str]]


@dataclass(frozen=True)
class _CssRule:
    """A single selector and its declarations.

    Attributes:
        subject: the simple selectors that the element itself must match.
        ancestors: each ancestor's simple selectors and whether it must be a direct parent, innermost first.
        precedence: the selector's specificity (ID, class and tag counts), followed by its source order.
    """

    subject: frozenset[str]
    ancestors: Sequence[tuple[frozenset[str], bool]]
    precedence: tuple[int, ...]
    declarations: Declarations

    def matches(self, path: Sequence[set[str]]) -> bool:
        """Match the rule against `path`, the simple selectors of each element from the root to the target."""
        depths = [len(path) - 1] if self.subject <= path[-1] else []
        for selectors, is_parent in self.ancestors:
            candidates = (
                [depth - 1 for depth in depths if depth]
                if is_parent
                else range(max(depths, default=0))
            )
            depths = [depth for depth in candidates if selectors <= path[depth]]
        return bool(depths)


class StyleResolver:
    """Resolves the declared CSS properties of each element in a page."""

    def __init__(self, page: HtmlDocument) -> None:
        self._rules_by_name: dict[str, list[_CssRule]] = defaultdict(list)
        self._from_sheets: dict[Element, Declarations] = {}
        for rule in _parse_rules(
            sheet for media, sheet in page.style_sheets if _matches_screen_media(media)
        ):
            self._rules_by_name[min(rule.subject, default="*")].append(rule)
        if self._rules_by_name:
            self._apply(page.root, [])

    def of(self, element: Element) -> dict[str, str]:
        """Return cascaded values, prioritizing `!important`, then inline styles, specificity and later rules."""
        declarations = self._from_sheets.get(element, [])
        if "style" in element.attributes:
            declarations = declarations + _DECLARATION.findall(
                _COMMENT.sub("", element.attributes["style"]).lower()
            )
        if not declarations:
            return {}
        return {
            name: value
            for name, value, _ in sorted(
                declarations, key=lambda declaration: bool(declaration[2])
            )
        }

    def _apply(self, element: Element, ancestors: list[set[str]]) -> None:
        classes = element.attributes.get("class", "").split()
        element_id = element.attributes.get("id", "")
        selectors = {
            "*",
            element.tag,
            f"#{element_id}",
            *(f".{name}" for name in classes),
        }
        path = [*ancestors, selectors]
        matching = [
            rule
            for name in selectors
            for rule in self._rules_by_name.get(name, ())
            if rule.matches(path)
        ]
        for rule in sorted(matching, key=lambda rule: rule.precedence):
            self._from_sheets.setdefault(element, []).extend(rule.declarations)
        for child in element.children:
            if isinstance(child, Element):
                self._apply(child, path)


def _parse_rules(sheets: Iterable[str]) -> Iterator[_CssRule]:
    for source_order, (selectors, body) in enumerate(
        block for sheet in sheets for block in _iter_rule_blocks(sheet)
    ):
        declarations = _DECLARATION.findall(body.lower())
        selectors = _ARGUMENTS.sub("?", selectors)
        if not declarations or "(" in selectors:
            continue
        for selector in selectors.split(","):
            parts = selector.replace(">", " > ").split()[::-1]
            compounds = [
                (part, previous == ">")
                for previous, part in zip(["", *parts], parts)
                if part != ">"
            ]
            if compounds and all(
                _COMPOUND_SELECTOR.fullmatch(part) for part, _ in compounds
            ):
                (subject, _), *ancestors = (
                    (_parse_compound_selector(part), is_parent)
                    for part, is_parent in compounds
                )
                n_ids, n_classes = selector.count("#"), selector.count(".")
                n_tags = len(_SIMPLE_SELECTOR.findall(selector)) - n_ids - n_classes
                yield _CssRule(
                    subject,
                    ancestors,
                    (n_ids, n_classes, n_tags, source_order),
                    declarations,
                )


def _parse_compound_selector(compound: str) -> frozenset[str]:
    return frozenset(
        name if name[0] in ".#" else name.lower()
        for name in _SIMPLE_SELECTOR.findall(compound)
    )


def _iter_rule_blocks(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, body) for each top-level rule and each rule in an @media block that matches the screen."""
    tokens = re.split(r"([{}])", _COMMENT.sub("", sheet))
    preludes, active_stack = [], [True]
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            preludes.append(prelude := text.rpartition(";")[2].strip())
            active_stack.append(
                active_stack[-1]
                and prelude[:6].lower() == "@media"
                and _matches_screen_media(prelude[6:])
            )
        elif preludes:
            prelude, _ = preludes.pop(), active_stack.pop()
            if active_stack[-1] and not prelude.startswith("@"):
                yield prelude, text


def _matches_screen_media(media: str) -> bool:
    return any(
        all(map(_matches_screen_condition, re.split(r"\band\b", query)))
        for query in media.lower().split(",")
    )


def _matches_screen_condition(condition: str) -> bool:
    if width_match := _MEDIA_WIDTH.fullmatch(condition.strip()):
        pixels = float(width_match[2]) * (
            1 if width_match[3] == "px" else PIXELS_PER_EM
        )
        return (
            pixels <= SCREEN_PIXELS
            if width_match[1] == "min"
            else pixels >= SCREEN_PIXELS
        )
    return " ".join(condition.split()) in (
        "",
        "all",
        "screen",
        "only screen",
        "not print",
    )
