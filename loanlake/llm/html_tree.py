"""Lenient HTML parser that builds an element tree and text blocks from any input string."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their HTML layout and closing rules.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote body center details dialog div dl fieldset figure footer
    form header hgroup hr html main menu nav ol section table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to the open tags it implicitly closes and the ancestors that limit that scope.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Unterminated markup matches to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s>])(?![^<>]*/>)
      (?P<rest>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element at document-order index ``number``, whose subtree ends at index ``last``."""

    tag: str
    attributes: str
    parent: Element | None
    number: int
    last: int = 0

    def holds(self, other: Element | None) -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return other is not None and self.number <= other.number <= self.last


@dataclass
class Block:
    """The text runs between two block boundaries, each paired with its enclosing element."""

    holder: Element
    runs: list[tuple[str, Element]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return _collapse_whitespace("".join(run for run, _ in self.runs))


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class HtmlTree:
    """A parsed page: ``elements`` (synthetic root first) and ``blocks``, both in document order."""

    def __init__(self, html: str):
        root = Element("page", "", None, 0)
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._open = [root]
        self._holders = [root]
        self._block = None
        self._depths: dict[str, list[int]] = {}

        offset = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if tag := markup["tag"]:
                if markup["end"]:
                    self._end(tag.lower())
                else:
                    self._start(tag.lower(), markup["attributes"])
            elif not self.title and (markup["raw"] or "").lower() == "title":
                self.title = _collapse_whitespace(
                    _decode_entities(markup["rest"].partition(">")[2])
                )
        self._add_text(html[offset:])
        self._close_from(1)
        root.last = len(self.elements) - 1

    def _add_text(self, text: str) -> None:
        if text and (self._block or not text.isspace()):
            if not self._block:
                self._block = Block(self._holders[-1])
                self.blocks.append(self._block)
            self._block.runs.append((_decode_entities(text), self._open[-1]))

    def _depth(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._block = None
        if tag in BLOCK_TAGS and self._holders[-1].tag == "p":
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if (
            tag in VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        element = Element(tag, attributes, self._open[-1], len(self.elements))
        self._depths.setdefault(tag, []).append(len(self._open))
        self.elements.append(element)
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self._holders.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
        if depth := self._depth(HEADINGS if tag in HEADINGS else {tag}):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.last = len(self.elements) - 1
            self._depths[element.tag].pop()
            if element is self._holders[-1]:
                self._holders.pop()
                self._block = None
