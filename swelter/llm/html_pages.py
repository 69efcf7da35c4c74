"""Lenient HTML parser that splits a page into block-level elements and text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from swelter.llm.html_furniture import BOILERPLATE_CAPTION, is_furniture

# Block-level tags, which delimit text blocks.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table tbody td tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 512

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
    | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False)
class Element:
    """A block-level element. ``role`` hashes its DOM path, so it is stable across pages that share a template."""

    tag: str
    role: int
    parent: "Element | None"
    place: int
    is_furniture: bool = False
    in_article: bool = False
    is_header: bool = False
    # Number of elements flagged as likely boilerplate among this element and its ancestors.
    doubts: int = 0


@dataclass
class Block:
    """A whitespace-normalized text block. ``token`` is a hash of the text and its element's role."""

    element: Element
    text: str
    token: int
    place: int
    link_chars: int


@dataclass
class Page:
    """A page's elements (root first, parents before children) and text blocks. Each ``place`` is a source offset."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", 0, None, -1)]
    )
    blocks: list[Block] = field(default_factory=list)
    headline: Block | None = None


def parse_page(source: str) -> Page:
    """Parse any string in one pass. Unclosed elements close with their parent; unmatched end tags are ignored."""
    parser, offset, title = _PageParser(), 0, ""
    for match in _MARKUP.finditer(source):
        start = match.start()
        if start > offset:
            parser.text(source[offset:start], offset)
        offset = match.end()
        hidden_tag, hidden_text, slash, tag, attributes = match.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes, start)
        elif hidden_tag and hidden_tag.lower() == "title":
            title = title or " ".join(_decode_entities(hidden_text).split())
    parser.text(source[offset:], offset)
    page = parser.finish()
    page.headline = _find_headline(page, title)
    _unmark_article_wrappers(page)
    for element in page.elements[1:]:
        element.is_furniture |= element.parent.is_furniture
    return page


def _find_headline(page: Page, title: str) -> Block | None:
    """Return the most likely headline among ``h1`` headings and headings that closely match the page title."""

    def matches_title(block: Block) -> bool:
        shorter, longer = sorted((block.text, title), key=len)
        return 2 * len(shorter) >= len(longer) and shorter in longer

    def score_heading(block: Block) -> tuple[int, int]:
        return 2 * matches_title(
            block
        ) + block.element.in_article - block.element.doubts, len(block.text)

    headings = [block for block in page.blocks if block.element.tag in HEADING_TAGS]
    return max(
        (h for h in headings if h.element.tag == "h1" or matches_title(h)),
        key=score_heading,
        default=None,
    )


def _unmark_article_wrappers(page: Page) -> None:
    """Clear the boilerplate flag on article wrappers and on headers that contain the headline but no menu."""
    prose_chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        prose_chars[block.element] += len(block.text) - block.link_chars
        link_chars[block.element] += 0 if block is page.headline else block.link_chars
    heading = page.headline and page.headline.element
    headline_wrappers = {heading}
    article_wrappers = {heading} if heading and heading.in_article else set()
    total_prose_chars = prose_chars.total()
    for element in page.elements[:0:-1]:
        prose_chars[element.parent] += prose_chars[element]
        link_chars[element.parent] += link_chars[element]
        if element in headline_wrappers:
            headline_wrappers.add(element.parent)
            if 2 * prose_chars[element] > total_prose_chars:
                article_wrappers.add(element)
            elif (
                element.is_header and element.parent.parent and not link_chars[element]
            ):
                element.is_furniture = False
        if element in article_wrappers or element.tag == "main":
            article_wrappers.add(element.parent)
            element.is_furniture = False


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.current = self.page.elements[0]
        self.open_tags, self.depth = Counter(), 0
        self.pieces = []
        self.place = 0
        self.link_chars = 0
        self.in_link = False
        self.namesakes = defaultdict(dict)
        self.past_caption = set()
        # State of the inline boilerplate being skipped: its tag, that tag's nesting depth, and the enclosing element.
        self.muted_by = None
        self.muted_depth = 0
        self.muted_in = None

    def text(self, raw_text: str, offset: int) -> None:
        if not self.muted_depth:
            self.pieces.append(_decode_entities(raw_text))
            self.place = offset
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in TEXT_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLIED_END_TAGS.get(tag, ())
                or self.depth == MAX_DEPTH
            ):
                self._leave()
            self._enter(tag, _parse_attributes(attributes), offset)
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_by
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            self.in_link |= tag == "a"
            if not attributes.endswith("/") and is_furniture(
                tag, _parse_attributes(attributes)
            ):
                self.muted_by, self.muted_depth, self.muted_in = tag, 1, self.current

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            self._end_block()
            while self._leave().tag != tag:
                pass
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_by

    def finish(self) -> Page:
        self._end_block()
        return self.page

    def _enter(self, tag: str, attributes: dict[str, str], offset: int) -> None:
        parent = self.current
        name = _stable_name(attributes)
        in_article = (
            parent.in_article
            or tag in ("article", "main")
            or attributes.get("role") == "main"
        )
        is_header = "header" in (tag, name.removeprefix("site-")) and not in_article
        # The id of a heading or paragraph is usually an anchor generated from its text.
        is_boilerplate = (
            is_header
            or parent in self.past_caption
            or is_furniture(tag, attributes, tag not in TEXT_TAGS)
        )
        role = _hash(
            f"<{tag} {name} {self._place_among_namesakes(tag, name, attributes, offset)}",
            parent.role,
        )
        self.current = Element(
            tag,
            role,
            parent,
            offset,
            is_boilerplate,
            in_article,
            is_header,
            parent.doubts + is_boilerplate,
        )
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1
        self.depth += 1

    def _place_among_namesakes(
        self, tag: str, name: str, attributes: dict[str, str], offset: int
    ) -> int:
        """Return an index that disambiguates siblings with the same tag and name.

        Siblings with identical classes share an index, and therefore a role. Siblings with different classes,
        articles, and unnamed ``div`` or ``td`` elements each get their own.
        """
        if tag in TEXT_TAGS:
            return 0
        needs_unique_role = tag == "article" or (not name and tag in ("div", "td"))
        sibling_indices = self.namesakes[self.current, tag, name]
        return sibling_indices.setdefault(
            offset if needs_unique_role else attributes.get("class"),
            len(sibling_indices),
        )

    def _leave(self) -> Element:
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        self.depth -= 1
        self.in_link = False
        if self.muted_depth and closed is self.muted_in:
            self.muted_depth = 0
        return closed

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            token = _hash(f">{text}", self.current.role)
            link_chars = min(self.link_chars, len(text))
            self.page.blocks.append(
                Block(self.current, text, token, self.place, link_chars)
            )
            if (
                self.current.tag in HEADING_TAGS
                and self.current.tag != "h1"
                and BOILERPLATE_CAPTION.fullmatch(text)
            ):
                self.current.is_furniture = True
                self.past_caption.add(self.current.parent)
        self.pieces, self.link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
    """
    return (
        html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def _stable_name(attributes: dict[str, str]) -> str:
    """Return the first CSS class, falling back to the id, with page-specific serial numbers removed."""
    if classes := attributes.get("class", "").lower().split():
        return re.sub(r"\d{3,}", "", classes[0])
    return re.sub(r"\d+", "", attributes["id"].lower()) if "id" in attributes else ""


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
