"""Parse an HTML page into a sequence of leaf blocks: the runs of visible text between block-level tags."""

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The open block elements that each start tag implicitly closes. Any block-level start tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

_SEMANTIC_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


class Element:
    """A DOM node. ``names`` holds its semantic attribute values, and ``block`` is the nearest block-level node."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag, self.parent = tag, parent
        self.names = " ".join(filter(None, map(attributes.get, _SEMANTIC_ATTRIBUTES)))
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        style = (attributes.get("style") or "").replace(" ", "").lower()
        self.unseen = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or "display:none" in style
        )
        self.linked = tag == "a" and "href" in attributes
        self.depth = 0
        if parent:
            self.unseen |= parent.unseen
            self.linked |= parent.linked
            self.depth = parent.depth + 1


class LeafBlock(NamedTuple):
    """A run of visible text, its link density (``link_share``) and the innermost ``element`` containing all of it."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, so a parent comes before its children."""

    title: str
    blocks: list[LeafBlock]
    elements: list[Element]


def common_ancestor(left: Element, right: Element) -> Element:
    """Return the lowest common ancestor of two elements."""
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return left


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = Element("", {}, None)
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        self.title, self.blocks, self.elements = "", [], [self._open]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if self._open.unseen and not self._open.block.unseen:
                    break
                self.handle_endtag(self._open.block.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS and not self._open.unseen:
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open = Element(tag, dict(attrs), self._open)
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open.block is self._open and not self._open.unseen:
                self.end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._runs.append((data, self._open))
        elif self._open.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        non_blank_runs = [
            (len(data.strip()), element)
            for data, element in runs
            if data and not data.isspace()
        ]
        if non_blank_runs:
            link_density = sum(
                size for size, element in non_blank_runs if element.linked
            ) / sum(size for size, _ in non_blank_runs)
            text = " ".join("".join(data for data, _ in runs).split())
            self.blocks.append(
                LeafBlock(
                    text,
                    link_density,
                    common_ancestor(non_blank_runs[0][1], non_blank_runs[-1][1]),
                )
            )


def parse_page(html: str) -> Page:
    """Parse any text as HTML, decoding character references and collapsing whitespace within each block."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return Page(parser.title, parser.blocks, parser.elements)
