"""Parse a web page into blocks of visible text, each linked to its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import cached_property, lru_cache

from shelfwatch.functions.html_text import decode_references

# HTML tag categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# ARIA roles, and words in class names and ids, that indicate an element's purpose.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts aside banner breadcrumb breadcrumbs byline comment commentlist "
    "comments cookie disqus footer login masthead menu modal nav navbar navigation newsletter pager pagination popup "
    "promo replies reply respond sidebar signup sponsor sponsored subscribe toolbar topbar".split()
)
# These can indicate boilerplate, but also a section's topic or a page builder's wrapper around the article.
AMBIGUOUS_WORDS = frozenset(
    "advertising consent cookies copyright discussion foot gdpr legal notice popular recommended related share sharing "
    "side social tags trending widget".split()
)
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Compound names with no separator, such as "topnav" or "adbox".
_COMPOUND_BOILERPLATE = re.compile(
    r"advert|breadcrumb|comment(?!a)|cookie|footer|newsletter|sidebar|(?:menu|nav)$"
    r"|^(?:ads?|nav)(?:banner|block|box|container|links|list|slot|unit|wrap)"
)
# Class names with these prefixes or suffixes ("has-sidebar", "comments-open") describe state rather than purpose.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
STATE_WORDS = frozenset("allowed closed disabled enabled free open".split())
# Classes that common style sheets use to hide an element, and those that show it again on wider screens.
HIDING_CLASSES = frozenset(
    "d-none hidden screen-reader-text sr-only visually-hidden".split()
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"(?:\w:|\bd-\w+-)(?:block|flex|grid|inline|table)"
)

# Sentence-ending punctuation in the major scripts, plus closing quotes.
SENTENCE_TERMINATORS = ".!?…:。！？।॥؟۔։።\"”'’»」』"
_FOOTNOTE_MARKS = re.compile(r"(?: ?\[\w{1,3}])+\Z")

# Matches the full text of the labels on adverts, share buttons and related-article lists.
BOILERPLATE_CAPTION = re.compile(
    r"(?:advertisements?|sponsored(?: content| links)?|share(?: this)? (?:article|page|post|story)|share this"
    r"|(?:related|recommended) (?:articles|content|posts|stories)|you (?:may|might) also like):?",
    re.IGNORECASE,
)

# Pairs of (tags that a start tag implicitly closes, tags that bound the search for them).
_PARAGRAPH_END = (("p",), ("button", "template"))
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Every branch consumes the rest of the page if its terminator is missing, so malformed markup parses in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>"
    r"(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS = re.compile(r"[^\W\d_]+")
_HOME_URL = re.compile(r"(?:(?:https?:)?//[^/]*+|\.)?(?:/[a-z]{2})?/?(?:index\.\w+)?")
_PERMALINK_SYMBOLS = frozenset("#¶§🔗\u200b")


class Role(Enum):
    """An element's purpose, inferred from its markup.

    ``JUMP`` is an in-page link, and ``PERMALINK`` is an in-page link in a heading. ``FURNITURE`` is boilerplate
    identified by tag, ARIA role or label, and ``NAMED_FURNITURE`` is a form or boilerplate identified by name.
    """

    PLAIN = auto()
    UNSEEN = auto()
    LINK = auto()
    JUMP = auto()
    PERMALINK = auto()
    HEADER = auto()
    FURNITURE = auto()
    NAMED_FURNITURE = auto()
    AMBIGUOUS = auto()
    NAMED_CONTENT = auto()
    MAIN = auto()
    ARTICLE = auto()


_BOILERPLATE_LIKE_ROLES = (Role.FURNITURE, Role.NAMED_FURNITURE, Role.AMBIGUOUS)
_NAME_BASED_ROLES = (Role.NAMED_FURNITURE, Role.AMBIGUOUS, Role.HEADER)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the element tree.

    ``container`` is the nearest block-level ancestor; ``unseen`` and ``linked`` are inherited from ancestors. Inline
    boilerplate gets a synthetic block-level element, ``box``, that contains any blocks nested in it. ``is_logo`` is
    set on a heading that links to the site's home page.
    """

    tag: str
    role: Role
    attribute_text: str = ""
    container: Element | None = None
    depth: int = 0
    is_block: bool = True
    unseen: bool = False
    linked: bool = False
    box: Element | None = None
    is_logo: bool = False

    def lineage(self) -> Iterator[Element]:
        """Yield the element and its containers, innermost first."""
        element = self
        while element:
            yield element
            element = element.container


@dataclass(slots=True, eq=False)
class Block:
    """Decoded, whitespace-normalised text. ``link_share`` is the fraction inside links and inline boilerplate."""

    text: str
    element: Element
    link_share: float
    plain_length: float = field(init=False)
    is_sentence: bool = field(init=False)

    def __post_init__(self) -> None:
        self.plain_length = len(self.text) * (1 - self.link_share)
        ending = (
            _FOOTNOTE_MARKS.sub("", self.text[-40:])
            if self.text[-1] == "]"
            else self.text
        )
        self.is_sentence = (
            bool(ending)
            and ending[-1] in SENTENCE_TERMINATORS
            and self.element.tag not in HEADING_TAGS
        )

    @property
    def level(self) -> int:
        """The heading level from 1 to 6, or 7 for any other block."""
        return int(self.element.tag[1]) if self.element.tag in HEADING_TAGS else 7


@dataclass
class Page:
    """A parsed page: its block-level elements (parents first) and text blocks, both in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", Role.PLAIN)])
    blocks: list[Block] = field(default_factory=list)
    title: str = ""

    def having(self, *roles: Role) -> set[Element]:
        return {element for element in self.elements if element.role in roles}

    def within(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements if roots else ():
            if element.container in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def totals(self, value_fn: Callable[[Block], float]) -> Counter[Element]:
        """Sum ``value_fn`` over the blocks in each element's subtree, skipping zero values."""
        totals: dict[Element, float] = {}
        for block in self.blocks:
            if value := value_fn(block):
                totals[block.element] = totals.get(block.element, 0) + value
        for element in self.elements[:0:-1] if totals else ():
            if element in totals:
                totals[element.container] = (
                    totals.get(element.container, 0) + totals[element]
                )
        return Counter(totals)

    @cached_property
    def spans(self) -> dict[Element, range]:
        """The range of block indices covered by each non-empty element."""
        starts: dict[Element, int] = {}
        stops: dict[Element, int] = {}
        # Each walk up the tree stops at the first element already visited.
        for index, block in enumerate(self.blocks):
            element = block.element
            while element and element not in starts:
                starts[element], element = index, element.container
        for index in range(len(self.blocks), 0, -1):
            element = self.blocks[index - 1].element
            while element and element not in stops:
                stops[element], element = index, element.container
        return {
            element: range(start, stops[element]) for element, start in starts.items()
        }

    def opener(self, element: Element) -> Block:
        """Return the first block of a non-empty element."""
        return self.blocks[self.spans[element].start]


def tokenize_names(names: str) -> set[str]:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    filtered = (
        words
        for words in tokenized
        if words and words[0] not in MODIFIER_WORDS and words[-1] not in STATE_WORDS
    )
    return {word for words in filtered for word in words}


def _has_boilerplate_label(attributes: dict[str, str]) -> bool:
    """Return whether an attribute for screen readers, search engines or advert scripts indicates boilerplate."""
    is_advert_slot = any(name.split("-")[:2] == ["data", "ad"] for name in attributes)
    is_captioned = bool(BOILERPLATE_CAPTION.fullmatch(attributes.get("aria-label", "")))
    return is_advert_slot or is_captioned or attributes.get("itemprop") == "comment"


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }


@lru_cache(maxsize=1024)
def _infer_role(tag: str, attribute_text: str, by_id: bool = True) -> Role:
    attributes = _parse_attributes(attribute_text)
    # aria-hidden is set on icons, but also on a whole page behind a dialog, so it only hides inline elements.
    is_aria_hidden = attributes.get("aria-hidden") == "true"
    is_hidden = (
        attributes.get("hidden", "until-found") != "until-found"
        or is_aria_hidden
        and tag not in BLOCK_TAGS
    )
    if (
        tag in NON_TEXT_TAGS
        or is_hidden
        or _HIDING_STYLE.search(attributes.get("style", ""))
    ):
        return Role.UNSEEN
    if tag == "a" and "href" in attributes or tag == "label":
        return (
            Role.JUMP
            if attributes.get("href", "").startswith("#") and attributes["href"] != "#"
            else Role.LINK
        )
    aria_role = attributes.get("role", "").lower()
    if (
        tag in BOILERPLATE_TAGS
        or aria_role in BOILERPLATE_ROLES
        or _has_boilerplate_label(attributes)
    ):
        return Role.FURNITURE
    if tag == "main" or aria_role == "main":
        return Role.MAIN
    # A heading's id is usually generated from its text, so it does not indicate the element's purpose.
    element_id = attributes.get("id", "") if by_id and tag not in HEADING_TAGS else ""
    classes = attributes.get("class", "")
    custom_tag = tag if "-" in tag else ""
    words = tokenize_names(f"{classes} {element_id} {custom_tag}")
    has_boilerplate_name = words & BOILERPLATE_WORDS or any(
        map(_COMPOUND_BOILERPLATE.search, words)
    )
    is_css_hidden = HIDING_CLASSES.intersection(
        classes.split()
    ) and not _RESPONSIVE_DISPLAY_CLASS.search(classes)
    if tag == "form" or has_boilerplate_name or is_css_hidden:
        return Role.NAMED_FURNITURE
    if tag == "header" or words & HEADER_WORDS and tag not in ("tr", "th", "td"):
        return Role.HEADER
    if "article" in (tag, aria_role) or attributes.get("itemprop") == "articleBody":
        return Role.ARTICLE
    if words & AMBIGUOUS_WORDS or is_aria_hidden:
        return Role.AMBIGUOUS
    return Role.NAMED_CONTENT if words & CONTENT_WORDS else Role.PLAIN


def _normalize_whitespace(text: str) -> str:
    """Strip and collapse whitespace. The plain space is the only printable whitespace, so most texts skip the split."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


class _PageParser:
    """Tracks open elements as a browser would for common malformed markup, and splits text at block boundaries.

    The stack of open elements is searched only when an end tag is missing or misplaced.
    """

    def __init__(self) -> None:
        self.page = Page()
        self._open = [self.page.elements[0]]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False

    def _container(self) -> Element:
        return self._open[-1] if self._open[-1].is_block else self._open[-1].container

    def _innermost(self, *tags: str) -> int:
        innermost = 0
        for tag in tags:
            if (indices := self._places.get(tag)) and indices[-1] > innermost:
                innermost = indices[-1]
        return innermost

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            self._places[self._open.pop().tag].pop()

    def _close_implied(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if (index := self._innermost(*tags_to_close)) and index > self._innermost(
            *scope_tags
        ):
            self._close_from(index)

    def end_block(self) -> None:
        if text := _normalize_whitespace("".join(self._parts)):
            link_share = self._link_length and min(self._link_length / len(text), 1)
            self.page.blocks.append(Block(text, self._container(), link_share))
        self._parts, self._link_length = [], 0

    def text(self, raw: str) -> None:
        if (parent := self._open[-1]).unseen:
            return
        text = decode_references(raw) if "&" in raw else raw
        if parent.role is Role.PERMALINK and text.strip() in _PERMALINK_SYMBOLS:
            return
        self._parts.append(text)
        if parent.linked or parent.box:
            self._link_length += len(text.strip())
        self._after_break = self._after_break and text.isspace()

    def _role_here(self, tag: str, attribute_text: str, container: Element) -> Role:
        """Infer the role in context: class names in code are syntax highlighting; a blockquote footer is a citation."""
        role = _infer_role(tag, "" if tag in ("html", "body") else attribute_text)
        if role is Role.JUMP:
            return Role.PERMALINK if container.tag in HEADING_TAGS else Role.LINK
        is_code_token = (
            tag not in BLOCK_TAGS
            and role in _NAME_BASED_ROLES
            and self._innermost("code", "pre")
        )
        return (
            Role.PLAIN
            if is_code_token or tag == "footer" and container.tag == "blockquote"
            else role
        )

    def start(self, tag: str, attribute_text: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            if self._parts:
                self.end_block()
            if self._places["p"]:
                self._close_implied(*_PARAGRAPH_END)
            if tag in _IMPLIED_END_TAGS:
                self._close_implied(*_IMPLIED_END_TAGS[tag])
        elif tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            self.end_block() if self._after_break else self.text(" ")
            self._after_break = True
        elif tag == "a" and self._places["a"]:
            self.end(tag)
        if (
            tag in VOID_TAGS
            or not is_block
            and tag != "a"
            and attribute_text.endswith("/")
        ):
            return
        self._push(tag, attribute_text, is_block)

    def _push(self, tag: str, attribute_text: str, is_block: bool) -> None:
        parent = self._open[-1]
        block_parent = self._container()
        role = self._role_here(tag, attribute_text, block_parent)
        enclosing = parent.box or block_parent
        container = enclosing if is_block else block_parent
        is_hidden = parent.unseen or role is Role.UNSEEN
        is_linked = parent.linked or role is Role.LINK
        element = Element(
            tag,
            role,
            attribute_text,
            container,
            container.depth + 1,
            is_block,
            is_hidden,
            is_linked,
        )
        if container.tag in HEADING_TAGS and role is Role.LINK:
            container.is_logo = bool(
                _HOME_URL.fullmatch(_parse_attributes(attribute_text).get("href", ""))
            )
        if is_block:
            self.page.elements.append(element)
        elif role in _BOILERPLATE_LIKE_ROLES:
            element.box = Element(
                tag, role, attribute_text, enclosing, enclosing.depth + 1
            )
            self.page.elements.append(element.box)
        else:
            element.box = parent.box
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        if self._parts and tag in BLOCK_TAGS:
            self.end_block()
        if self._open[-1].tag == tag:
            self._open.pop()
            self._places[tag].pop()
            return
        index = (
            self._innermost(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )
        if index and (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or self._open[index].container is self._container()
        ):
            self._close_from(index)


def _id_matches_heading(page: Page, element: Element) -> bool:
    if (
        "id" not in element.attribute_text
        or element not in page.spans
        or page.opener(element).level > 6
    ):
        return False
    id_words = _LETTERS.findall(
        _parse_attributes(element.attribute_text).get("id", "").lower()
    )
    return bool(id_words) and id_words == _LETTERS.findall(
        page.opener(element).text.lower()
    )


def _ignore_generated_ids(page: Page) -> None:
    """Re-infer roles without ids generated from a section heading, such as "login", which only reflect the topic.

    An id counts as generated if it matches the element's heading and either nearby elements follow the same pattern,
    or the element is a section followed by more article sections.
    """
    if candidates := [
        el for el in page.having(*_NAME_BASED_ROLES) if _id_matches_heading(page, el)
    ]:
        plain = [
            el for el in page.elements if el.role is Role.PLAIN and el in page.spans
        ]
        id_scopes = {
            (scope, el.tag)
            for el in plain
            if _id_matches_heading(page, el)
            for scope in (el, el.container)
        }
        prose_lengths = page.totals(
            lambda block: block.is_sentence and block.plain_length
        )
        sections = (
            el
            for el in plain
            if el.tag == "section" and prose_lengths[el] and page.opener(el).level <= 6
        )
        last_section_starts = {el.container: page.spans[el].start for el in sections}
        for element in candidates:
            has_later_section = page.spans[element].start < last_section_starts.get(
                element.container, 0
            )
            if (
                (element.container, element.tag) in id_scopes
                or element.tag == "section"
                and has_later_section
            ):
                element.role = _infer_role(
                    element.tag, element.attribute_text, by_id=False
                )


def parse_page(markup: str) -> Page:
    """Parse a page's visible text, skipping HTML comments, scripts, styles, controls and hidden elements."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        start, stop = match.span()
        if start > position:
            parser.text(markup[position:start])
        position = stop
        raw_tag, content, is_end_tag, tag, attribute_text = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
        elif raw_tag and not parser.page.title and raw_tag.lower() == "title":
            parser.page.title = _normalize_whitespace(decode_references(content))
    parser.text(markup[position:])
    parser.end_block()
    _ignore_generated_ids(parser.page)
    return parser.page
