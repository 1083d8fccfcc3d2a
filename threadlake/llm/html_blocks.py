"""Parse the visible text of an HTML page into blocks, each linked to its containing element."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements: block-level elements, void elements (no end tag),
# and elements whose content is not readable text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# A numeric character reference this long is invalid and can exceed Python's int conversion limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class Element:
    __slots__ = ("attributes", "block", "depth", "parent", "tag", "unread")

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag not in BLOCK_TAGS else self
        self.unread = bool(parent) and (
            parent.unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        )


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block tags, with its link density and containing element (`holder`)."""

    text: str
    link_share: float
    holder: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return all blocks and elements in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    # Flush any buffered text, but discard an incomplete tag or comment left by a truncated page.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("", {}, None)
        self.elements, self.blocks = [self.current], []
        self.open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self.link: Element | None = None
        self.parts: list[str] = []
        self.linked = 0
        self.holder: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._in_unread_inline():
            while self.current.block.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close(self.current.block)
            if not self.current.unread:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            # Ignore <html> and <body> attributes: some pages hide the body until a script has run.
            attributes = {} if tag in ("html", "body") else dict(attrs)
            self.current = Element(tag, attributes, self.current)
            self.elements.append(self.current)
            self.open_by_tag[tag].append(self.current)
            if tag == "a" and "href" in self.current.attributes:
                self.link = self.current

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if not self.open_by_tag[tag]:
            return
        element = self.open_by_tag[tag][-1]
        # The end tag of a formatting element does not close blocks that were opened inside it.
        if tag in BLOCK_TAGS or element.unread or element.block is self.current.block:
            self._close(element)

    def handle_data(self, data: str) -> None:
        if self.current.unread:
            return
        self.parts.append(data)
        if visible_length := len(data.strip()):
            self.linked += visible_length if self.link else 0
            if self.holder is None or self.current.depth < self.holder.depth:
                self.holder = self.current

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self.holder:
            text = " ".join("".join(self.parts).split())
            self.blocks.append(
                Block(text, min(1.0, self.linked / len(text)), self.holder)
            )
        self.parts, self.linked, self.holder = [], 0, None

    def _in_unread_inline(self) -> bool:
        return self.current.unread and not self.current.block.unread

    def _close(self, element: Element) -> None:
        if element.block is element and not element.unread:
            self.end_block()
        while self.current is not element.parent:
            if self.open_by_tag[self.current.tag].pop() is self.link:
                self.link = None
            self.current = self.current.parent
