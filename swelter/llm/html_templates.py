"""Infer a host's page template from token equivalence classes, following Arasu and Garcia-Molina (2003).

A token is an element identified by its role (DOM path hash), or a text block identified by its text and its
element's role. Its occurrence vector holds its count on each page. Tokens emitted by the same part of a
template have the same vector, so the frequent, nested classes of equal vectors make up the template. All
other content fills the template's slots, one of which contains the article.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from swelter.llm.html_pages import CONTAINER_TAGS, HEADING_TAGS, Page

ROOT = 0
TEXT = ""

# Text that shares a role with variable content must appear on at least this many pages to count as static.
MIN_PAGES_AMONG_CONTENT = 8
MENU_LINK_SHARE = 0.8


@dataclass
class Token:
    """Token statistics aggregated over pages. An element's character counts cover all non-boilerplate text in it."""

    token: int
    parent: int
    tag: str
    pages: int = 1
    occurrences: int = 0
    vector: int = 0
    place: int = 0
    chars: int = 0
    link_chars: int = 0
    headline_chars: int = 0

    @property
    def equivalence_class(self) -> tuple[int, int, int]:
        """Grouping key for the occurrence vector. ``vector`` is its fingerprint, which is additive across pages."""
        return self.pages, self.occurrences, self.vector

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    def add_text(self, other: "Token", sign: int = 1) -> None:
        self.chars += sign * other.chars
        self.link_chars += sign * other.link_chars
        self.headline_chars += sign * other.headline_chars


@dataclass
class Template:
    """An inferred page template.

    ``main`` is the role of the main content slot, and ``skipped`` lists the roles to exclude from it.
    ``classes`` lists the tokens, in page order, of each equivalence class that contains static text.
    ``headlines`` holds the majority headline role, if there is one, and is None if the slot has no headlines.
    """

    main: int = ROOT
    skipped: list[int] = field(default_factory=list)
    classes: list[list[int]] = field(default_factory=list)
    headlines: list[int] | None = None

    def fits(self, page: Page) -> bool:
        """Return whether the page matches its host's dominant layout."""
        if (
            page.headline
            and self.headlines is not None
            and page.headline.element.role not in self.headlines
        ):
            return False
        return any(element.role == self.main for element in page.elements)

    def without_fixed_text(self, page: Page) -> Page:
        """Return the page without static text. A class is removed only if all its tokens appear in template order."""
        offsets = {block.token: block.place for block in reversed(page.blocks)}
        offsets |= {element.role: element.place for element in reversed(page.elements)}
        static_tokens = set()
        for members in self.classes:
            member_offsets = [offsets.get(token) for token in members]
            if None not in member_offsets and member_offsets == sorted(member_offsets):
                static_tokens.update(members)
        return replace(
            page,
            blocks=[block for block in page.blocks if block.token not in static_tokens],
        )


def extract_page_tokens(page: Page) -> dict[int, Token]:
    """Return a page's tokens, parents first. Boilerplate text is omitted because it is never extracted."""
    tokens = {}
    for element in page.elements:
        if element.role not in tokens:
            parent_role = element.parent.role if element.parent else ROOT
            tokens[element.role] = Token(
                element.role, parent_role, element.tag, place=element.place
            )
        tokens[element.role].occurrences += 1
    for block in page.blocks:
        if not block.element.is_furniture:
            token = tokens.setdefault(
                block.token,
                Token(block.token, block.element.role, TEXT, place=block.place),
            )
            token.occurrences += 1
            token.chars += len(block.text)
            if block is page.headline:
                token.headline_chars += len(block.text)
            else:
                token.link_chars += block.link_chars
    for token in list(tokens.values())[:0:-1]:
        tokens[token.parent].add_text(token)
    return tokens


def infer_template(frequent_tokens: Iterable[Token]) -> Template | None:
    """Infer a host's template, or return None if its pages are too similar to separate template from content."""
    tokens = _filter_reachable_tokens({token.token: token for token in frequent_tokens})
    total_prose_chars = {token_id: token.prose for token_id, token in tokens.items()}
    static_texts = _find_static_texts(tokens)
    for text in static_texts:
        for element in _ancestors(text, tokens):
            element.add_text(text, -1)

    elements = [token for token in tokens.values() if token.tag != TEXT]
    main = _find_main_slot(elements)
    if (
        2 * main.prose <= total_prose_chars[main.token]
        or 10 * main.prose < total_prose_chars[ROOT]
    ):
        return None
    classes = {text.equivalence_class: [] for text in static_texts}
    for token in sorted(
        elements + static_texts, key=lambda token: (token.place, token.token)
    ):
        if token.equivalence_class in classes:
            classes[token.equivalence_class].append(token.token)
    main_path_roles = {
        main.token,
        *(element.token for element in _ancestors(main, tokens)),
    }
    menus = {
        element.token for element in elements if _is_menu(element)
    } - main_path_roles
    dominant_headings = [
        el
        for el in elements
        if el.tag in HEADING_TAGS and 2 * el.headline_chars > main.headline_chars
    ]
    headlines = (
        [el.token for el in dominant_headings if main in _ancestors(el, tokens)]
        if main.headline_chars
        else None
    )
    return Template(
        main.token,
        sorted(menus | _find_article_siblings(main, elements)),
        sorted(classes.values()),
        headlines,
    )


def extract(page: Page, template: Template | None) -> str:
    """Extract the text of the page's main slot, excluding boilerplate, menus and static template text.

    If there is no template or the page doesn't match it, the slot is inferred from the page's remaining text.
    """
    if template:
        page = template.without_fixed_text(page)
    if template is None or not template.fits(page):
        template = _infer_single_page_template(page)
    content_elements = set()
    skipped_roles = set(template.skipped)
    for element in page.elements:
        in_main_slot = (
            element.role == template.main or element.parent in content_elements
        )
        if (
            in_main_slot
            and not element.is_furniture
            and element.role not in skipped_roles
        ):
            content_elements.add(element)
    return "\n\n".join(
        block.text for block in page.blocks if block.element in content_elements
    )


def _infer_single_page_template(page: Page) -> Template:
    """Infer a fallback template from a single page.

    Menus are only detected outside articles, since one page isn't enough to tell them from in-article link lists.
    """
    tokens = extract_page_tokens(page)
    elements = [token for token in tokens.values() if token.tag != TEXT]
    main = _find_main_slot(elements)
    non_article_roles = {
        element.role for element in page.elements if not element.in_article
    } - {main.token}
    menus = {role for role in non_article_roles if _is_menu(tokens[role])}
    return Template(main.token, sorted(menus | _find_article_siblings(main, elements)))


def _filter_reachable_tokens(tokens: dict[int, Token]) -> dict[int, Token]:
    """Return the tokens reachable from the root through other frequent tokens, parents first."""
    children = _group_by_parent(tokens.values())
    reachable = [tokens[ROOT]]
    for token in reachable:
        reachable += children[token.token]
    return {token.token: token for token in reachable}


def _group_by_parent(tokens: Iterable[Token]) -> dict[int, list[Token]]:
    children = defaultdict(list)
    for token in sorted(tokens, key=lambda token: token.token):
        if token.token != ROOT:
            children[token.parent].append(token)
    return children


def _ancestors(token: Token, tokens: dict[int, Token]) -> Iterable[Token]:
    while token.token != ROOT:
        token = tokens[token.parent]
        yield token


def _find_static_texts(tokens: dict[int, Token]) -> list[Token]:
    """Return the text tokens of valid equivalence classes, where every text has an ancestor in the same class.

    Widely quoted paragraphs and the blocks of a heavily duplicated article also form frequent classes. These
    are invalid because at least some of their texts are in elements whose content differs on other pages.
    """

    def is_nested(text: Token, ancestors: Iterable[Token]) -> bool:
        return any(
            element.equivalence_class == text.equivalence_class for element in ancestors
        )

    texts = [token for token in tokens.values() if token.tag == TEXT]
    invalid_classes = {
        text.equivalence_class
        for text in texts
        if not is_nested(text, _ancestors(text, tokens))
    }
    valid_texts = [
        text for text in texts if text.equivalence_class not in invalid_classes
    ]
    return [
        text
        for text in valid_texts
        if text.pages >= MIN_PAGES_AMONG_CONTENT
        or is_nested(text, [tokens[text.parent]])
    ]


def _is_menu(element: Token) -> bool:
    has_high_link_density = element.link_chars > MENU_LINK_SHARE * element.chars
    return (
        has_high_link_density
        and element.tag in CONTAINER_TAGS
        and not element.headline_chars
    )


def _find_main_slot(elements: list[Token]) -> Token:
    """Find the main slot by descending while a single container holds the article. The root must come first."""
    children = _group_by_parent(elements)
    semantic_elements = [
        element
        for element in elements
        if element.tag in ("article", "main") and element.prose > 0
    ]
    slot = max(
        semantic_elements,
        key=lambda element: (element.headline_chars > 0, element.prose),
        default=elements[0],
    )
    while slot.tag != "article":
        has_direct_paragraphs = any(
            child.tag == "p" and child.prose > 0 for child in children[slot.token]
        )
        candidates = [
            child
            for child in children[slot.token]
            if _contains_article(child, slot, has_direct_paragraphs)
        ]
        if not candidates:
            break
        slot = candidates[0]
    return slot


def _find_article_siblings(slot: Token, elements: list[Token]) -> set[int]:
    """Return the sibling container roles to skip when the headline is outside the ``article`` holding the body."""
    children = _group_by_parent(elements)[slot.token]
    if slot.tag == "article" or not any(
        child.tag == "article" and 3 * child.prose > slot.prose for child in children
    ):
        return set()
    return {
        child.token
        for child in children
        if child.tag in CONTAINER_TAGS - {"article"} and not child.headline_chars
    }


def _contains_article(child: Token, parent: Token, has_direct_paragraphs: bool) -> bool:
    """Return whether ``child`` contains the article.

    It must hold the headline and enough of the parent's non-link text, or most of that text if there is no
    headline. If the parent has paragraphs as direct children, only an ``article`` element qualifies.
    """
    if child.tag not in CONTAINER_TAGS or (
        has_direct_paragraphs and child.tag != "article"
    ):
        return False
    if parent.headline_chars:
        body_chars = child.prose - child.headline_chars
        parent_body_chars = parent.prose - parent.headline_chars
        has_body = body_chars > 0 and (
            child.tag == "article" or 4 * body_chars >= parent_body_chars
        )
        return 2 * child.headline_chars > parent.headline_chars and has_body
    return 3 * child.prose >= 2 * parent.prose > 0
