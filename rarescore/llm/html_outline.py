"""Parse a web page into an element tree and a list of text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by layout behaviour, plus the tags that contain boilerplate.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
FRAME_TAGS = frozenset("html head body".split())
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {"li": ["li"], "dd": ["dd", "dt"], "dt": ["dd", "dt"]}
IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"]}

# Class, id or role keywords that flag boilerplate, unless paired with a state word ("has-sidebar").
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
STATE_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]* (?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element. ``step`` is its path segment: tag plus first class or id, minus digits."""

    tag: str
    step: str
    parent: "Element | None" = None
    is_furniture: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with its enclosing element and link character count."""

    text: str
    element: Element
    link_chars: int


@dataclass
class Outline:
    """A page's elements in pre-order (root first, parents before children) and its text blocks."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page in a single pass, skipping scripts, styles, comments and inline boilerplate."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _OutlineParser:
    def __init__(self) -> None:
        self.page = Outline([Element("body", "body")])
        self.stack = self.page.elements[:]
        self.open_blocks = self.page.elements[:]
        self.n_open: Counter[str] = Counter()
        self.n_muting = self.link_chars = 0
        self.pieces: list[str] = []

    def add_text(self, text: str) -> None:
        if not self.n_muting:
            self.pieces.append(unescape(text))
            self.link_chars += len(text.strip()) if self.n_open["a"] else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append(
                    Block(text, self.open_blocks[-1], self.link_chars)
                )
            self.pieces, self.link_chars = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.open_blocks[-1].tag == implied_tag:
                    self.end_tag(implied_tag)
        elif tag == "a":
            self.end_tag("a")
        elif tag == "br":
            self.pieces.append(" ")
        if (
            tag in VOID_TAGS
            or tag in FRAME_TAGS
            or (attributes[-1:] == "/" and tag != "a")
        ):
            return
        element = self._describe(tag, attributes)
        self.stack.append(element)
        self.n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self.page.elements.append(element)
            self.open_blocks.append(element)
        else:
            self.n_muting += element.is_furniture

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        # An unclosed inline element is closed along with its block and never closes a block itself.
        while closed_tag != tag and self.n_open[tag]:
            element = self.stack[-1]
            if element.tag not in BLOCK_TAGS:
                self.n_muting -= element.is_furniture
            elif tag in BLOCK_TAGS or self.n_muting:
                self.open_blocks.pop()
            else:
                break
            closed_tag = self.stack.pop().tag
            self.n_open[closed_tag] -= 1

    def _describe(self, tag: str, attributes: str) -> Element:
        step = tag
        boilerplate_markers = BOILERPLATE_TAGS & {tag}
        if attributes:
            pairs = _ATTRIBUTE.findall(attributes.lower())
            attr_map = {name: value.strip("\"'") for name, value in pairs}
            labels = f"{attr_map.get('class', '')} {attr_map.get('id', '')}".split()
            step += "".join(f".{re.sub('[0-9]+', '', label)}" for label in labels[:1])
            for label in labels + attr_map.get("role", "").split():
                words = re.findall("[a-z]+", label)
                if STATE_WORDS.isdisjoint(words):
                    boilerplate_markers |= BOILERPLATE_WORDS.intersection(words)
            if "hidden" in attr_map or _HIDDEN_STYLE.search(attr_map.get("style", "")):
                boilerplate_markers |= {"hidden"}
        if self.n_open["article"]:
            boilerplate_markers -= {"header"}
        if self.n_open["pre"] or self.n_open["code"]:
            boilerplate_markers -= {"comment"}
        return Element(tag, step, self.open_blocks[-1], bool(boilerplate_markers))
