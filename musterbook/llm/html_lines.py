"""Extract text lines from a web page and classify them by their markup.

A line is the text of one block, with character references decoded and whitespace collapsed to
single spaces. The parser tolerates unclosed and unmatched tags and runs in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html import unescape
from typing import NamedTuple

# HTML tag names by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
FURNITURE = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " search share sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_IN_MAIN, _IN_ARTICLE = 1, 2


class LineType(Enum):
    """Classification of a line based on the page's markup."""

    FURNITURE = "furniture"
    ARTICLE_PROSE = "article prose"
    UNDECLARED = "undeclared"


class Line(NamedTuple):
    text: str
    zone: LineType


@dataclass(slots=True)
class _Element:
    name: str
    parent: "_Element | None" = None
    block: str = ""
    scope: int = 0
    in_prose: bool = False
    in_link: bool = False
    is_furniture: bool = False
    holds_headline: bool = False
    characters: int = 0


def extract_page_lines(html: str | None) -> list[Line]:
    """Return a page's lines in document order, or an empty list for null input."""
    parser = _PageParser()
    parser.read((html or "").removeprefix("\ufeff"))
    _propagate_boilerplate_flags(parser.elements)
    blocks = [
        block
        for text_nodes in parser.blocks
        if (block := _extract_block_text(text_nodes))
    ]
    scope = _find_article_scope(
        [block for block in blocks if not block[1].is_furniture]
    )

    def classify_line(element: _Element) -> LineType:
        is_out_of_scope = element.scope < scope and not (
            element.scope and element.block == "h1"
        )
        if element.is_furniture or is_out_of_scope or (element.in_link and not scope):
            return LineType.FURNITURE
        return (
            LineType.ARTICLE_PROSE
            if scope and element.in_prose
            else LineType.UNDECLARED
        )

    return [Line(text, classify_line(element)) for text, element in blocks]


class _PageParser:
    """Collects a page's elements and each block's text nodes as (text, parent element) pairs."""

    def __init__(self):
        self.elements = [_Element("")]
        self.blocks: list[list[tuple[str, _Element]]] = [[]]
        self._current = self.elements[0]
        self._open = Counter()

    def read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if tag in BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if tag == "br":
                self._text(" ")
            elif match[1]:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not match[3].endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag and tag not in VOID_TAGS and not match[3].endswith("/"):
                self._start(tag, match[3])
        self._text(html[pos:])
        while self._current.parent:
            self._close(self._current.name)

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((unescape(text), self._current))
            self._current.characters += len(text.strip())

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (tag in SIBLING_CLOSED_TAGS and self._current.block == tag):
            self._close(tag)
        parent = self._current
        scope, is_boilerplate = _classify_element(tag, attribute_text)
        self._current = _Element(
            tag,
            parent,
            block=tag if tag in BLOCK_TAGS else parent.block,
            scope=max(scope, parent.scope),
            in_prose=parent.in_prose or tag in PROSE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attribute_text.lower()),
            is_furniture=is_boilerplate,
            holds_headline=tag in ("h1", "main"),
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open.get(tag):
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            self._current.characters += element.characters
            self._current.holds_headline |= element.holds_headline
            if element.name == tag:
                return


def _classify_element(tag: str, attribute_text: str) -> tuple[int, bool]:
    """Return the scope an element opens and whether it is marked as boilerplate."""
    scope = {"main": _IN_MAIN, "article": _IN_ARTICLE}.get(tag, 0)
    if not attribute_text or tag in ("html", "body", "main"):
        return scope, tag in FURNITURE
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    if attrs.get("itemprop") == "articleBody":
        return _IN_ARTICLE, False
    if attrs.get("role") == "main":
        return max(scope, _IN_MAIN), False
    # Ignore ids on prose tags, since a heading's id is usually a slug of its text.
    keys = ("class", "role") if tag in PROSE_TAGS else ("class", "role", "id")
    words = _NAME_PART_PATTERN.findall(" ".join(attrs.get(key, "") for key in keys))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
    return scope, tag in FURNITURE or is_hidden or has_boilerplate_keyword


def _propagate_boilerplate_flags(elements: list[_Element]) -> None:
    """Propagate boilerplate flags to children, unflagging article headers and page wrappers."""
    root = elements[0]
    for element in elements[1:]:
        wraps_page = (
            2 * element.characters > root.characters and element.name != "header"
        )
        if element.holds_headline and (element.scope or wraps_page):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture


def _extract_block_text(
    text_nodes: list[tuple[str, _Element]],
) -> tuple[str, _Element] | None:
    """Return a block's text without inline boilerplate, and the element used to classify it."""
    candidates = [element for text, element in text_nodes if not text.isspace()]
    if not candidates:
        return None
    primary = min(
        candidates, key=lambda element: (element.is_furniture, element.in_link)
    )
    parts = (
        text
        for text, element in text_nodes
        if primary.is_furniture or not element.is_furniture
    )
    text = " ".join("".join(parts).split())
    return (text, primary) if text else None


def _find_article_scope(blocks: list[tuple[str, _Element]]) -> int:
    """Return the narrowest scope containing the headline or at least half of the text.

    This excludes article teasers, which contain neither.
    """
    total_chars = sum(len(text) for text, element in blocks if not element.in_link)
    for scope in (_IN_ARTICLE, _IN_MAIN):
        in_scope = [
            (text, element) for text, element in blocks if element.scope >= scope
        ]
        has_headline = any(element.block == "h1" for _, element in in_scope)
        if has_headline or (
            in_scope and 2 * sum(len(text) for text, _ in in_scope) >= total_chars
        ):
            return scope
    return 0
