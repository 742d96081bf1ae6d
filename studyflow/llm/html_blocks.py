"""Split a web page into text blocks, each with its enclosing element.

The parser is lenient and makes a single linear-time pass. It tracks just enough element nesting to
locate each block, and does not build a full DOM.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories defined by the HTML standard.
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Long numeric references are truncated because int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False


@dataclass(eq=False, slots=True)
class Block:
    """A block of visible text.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    ``carriers`` holds the innermost element, inline or block-level, of each non-blank text run.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int
    carriers: list[Element]


class Page:
    """A parsed page: visible ``blocks`` in reading order, and ``elements`` with parents first."""

    def __init__(self, html: str) -> None:
        self._top = Element("html", {})
        self._top.box = self._top
        self.blocks: list[Block] = []
        self.elements = [self._top]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._carriers: list[Element] = []
        self._link_chars = self._shallowest = 0
        self._after_break = False
        self._read(html.lstrip("\ufeff"))

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not raw_attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
            elif tag:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._top.hidden:
            return
        if "&" in text:
            text = unescape(
                _LONG_CHAR_REFERENCE.sub(
                    lambda match: "&#0" + match[1].lstrip("0")[:8], text
                )
            )
        self._pieces.append(text)
        if text and not text.isspace():
            self._carriers.append(self._top)
            self._after_break = False
        if self._top.in_link:
            self._link_chars += len(" ".join(text.split()))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            if self._top.box.tag == "p":
                self._end("p")
        elif tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        implied_ends = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current := self._top if tag == "a" else self._top.box
        ).tag in implied_ends:
            self._end(current.tag)
        if (
            tag in _VOID_TAGS
            or (tag == "svg" or tag in _RAW_TEXT_ENDS)
            and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._top
        hidden = parent.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        in_link = (
            parent.in_link or tag == "a" and _is_outgoing_link(attributes, parent.box)
        )
        self._top = Element(
            tag, attributes, parent, parent.box, parent.depth + 1, in_link, hidden
        )
        if tag in _BLOCK_LEVEL_TAGS:
            self._top.box = self._top
        self._open[tag] += 1
        self.elements.append(self._top)

    def _end(self, tag: str) -> None:
        """Close the innermost ``tag``. An inline end tag does not close blocks opened inside it."""
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        elif self._top.box is self._top and not (self._top.hidden or self._top.in_link):
            return
        while self._open[tag]:
            closed = self._top
            if closed.box is closed:
                self._end_block()
            self._top = closed.parent
            self._open[closed.tag] -= 1
            self._shallowest = min(self._shallowest, self._top.depth)
            if closed.tag == tag:
                break

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._top.box
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(text, link_density, container, self._shallowest, self._carriers)
            )
            self._shallowest = container.depth
        self._pieces, self._carriers, self._link_chars = [], [], 0


def _is_outgoing_link(attributes: dict[str, str], container: Element) -> bool:
    """Return whether an anchor has an ``href``, excluding fragment links inside headings."""
    href = attributes.get("href")
    return href is not None and not (container.tag in HEADINGS and re.match("#.", href))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
