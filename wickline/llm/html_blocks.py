"""Lenient parsing of HTML into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
# Block elements that mark up prose. BLOCK_TAGS adds those that may hold any kind of content.
PROSE_TAGS = HEADING_TAGS | _parse_name_set("blockquote dl figure ol p pre table ul")
BLOCK_TAGS = PROSE_TAGS | _parse_name_set(
    """address article aside body caption center dd details dialog div dt fieldset figcaption
    footer form header hgroup li main menu nav section summary tbody td tfoot th thead tr"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "li": _parse_name_set("li"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}
# Elements and roles that never hold article text.
_IGNORED_TAGS = _parse_name_set(
    """aside audio button canvas dialog footer iframe label menu nav noframes noscript object
    script select style svg template textarea title video"""
)
_IGNORED_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Keywords in classes and ids that indicate boilerplate or main content, respectively.
_BOILERPLATE_HINTS = _parse_name_set(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget"""
)
_CONTENT_HINTS = _parse_name_set("article articlebody content entry main post story")
# Class names such as has-sidebar describe the layout around an element, not the element.
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True, eq=False, slots=True)
class Node:
    """A block element, flagged as boilerplate (``furniture``) or content by its tag and attributes."""

    tag: str
    parent: Node | None = None
    classes: str = ""
    furniture: bool = False
    content: bool = False


class Block(NamedTuple):
    node: Node
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    silent: bool
    linked: bool


class Page(HTMLParser):
    """A parsed page, with ``nodes`` (parents before children) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes, self.blocks = [Node("")], []
        self._stack = [_OpenElement("", self.nodes[0], False, False)]
        self._open = Counter()
        self._text, self._link_chars = [], 0
        self.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).removeprefix("\ufeff"))
        # Unparsed input that starts like markup is a truncated tag or comment, so don't flush it.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].node.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        hints = (
            _extract_hints(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = tag in ("form", "header") or not hints.isdisjoint(
            _BOILERPLATE_HINTS
        )
        node = parent.node
        is_ignored = parent.silent or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            is_content = tag in ("article", "main") or not hints.isdisjoint(
                _CONTENT_HINTS
            )
            node = Node(
                tag,
                node,
                attributes.get("class", ""),
                is_boilerplate,
                is_content and not is_ignored,
            )
            self.nodes.append(node)
        else:
            is_ignored = is_ignored or is_boilerplate
        self._stack.append(
            _OpenElement(tag, node, is_ignored, parent.linked or "href" in attributes)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and not self._stack[-1].silent and tag != "a":
                    return
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.silent:
            self._text.append(data)
            self._link_chars += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(self._stack[-1].node, text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0


def _extract_hints(attributes: dict[str, str]) -> frozenset[str]:
    hint_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        word.lower()
        for word in _WORD_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", hint_text))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _IGNORED_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
