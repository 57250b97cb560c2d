"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags.

Real pages are often malformed, so the parser follows browser error recovery in the common cases: a block-level tag
closes an open paragraph, a new item closes the previous one, unmatched end tags are ignored, and truncated input is
accepted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Standard HTML element names, grouped by layout or parsing behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPAQUE_TAGS = "audio|button|canvas|iframe|noframes|noscript|script|select|style|svg|template|textarea|title|video"
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS["tr"] = ("td", "th", "tr")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]++)
    | <(?P<opaque>{_OPAQUE_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=opaque)\s*+>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+>?
    | (?P<stray><)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """A DOM element. `box` is the nearest enclosing block-level element, which may be the element itself."""

    tag: str
    attributes: str
    parent: Element | None
    box: Element | None = None


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalised text with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


@dataclass(slots=True)
class Page:
    """A parsed page. Blocks are in document order, and parent elements precede their children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page` in linear time. Malformed input never raises."""
    builder = _PageBuilder()
    for text, _, slash, tag, attributes, stray_bracket in _TOKEN_PATTERN.findall(html):
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        elif text or stray_bracket:
            builder.text(text or stray_bracket)
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._top = Element("", "", None)
        self._top.box = self._top
        self.page = Page([], [self._top])
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._chars = self._link_chars = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                self._top.box.tag == "p"
                or self._top.box.tag in _IMPLICIT_END_TAGS.get(tag, ())
            ):
                self._close(self._top.box.tag)
        elif tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS and (
            is_block or not attributes.endswith("/") or tag == "a"
        ):
            element = Element(tag, attributes, self._top, self._top.box)
            if is_block:
                element.box = element
            self._top = element
            self._open[tag] += 1
            self.page.elements.append(element)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and (self._open[tag] or tag == "p"):
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def text(self, text: str) -> None:
        self._parts.append(text)
        if n_chars := len(text.strip()):
            self._holder = (
                self._top if self._holder in (None, self._top) else self._top.box
            )
            self._chars += n_chars
            self._link_chars += n_chars if self._open["a"] else 0

    def end_block(self) -> None:
        if self._holder and (
            text := " ".join("".join(map(_decode_entities, self._parts)).split())
        ):
            self.page.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars)
            )
        self._parts, self._holder, self._chars, self._link_chars = [], None, 0, 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._top = self._top.tag, self._top.parent
            self._open[closed_tag] -= 1


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
