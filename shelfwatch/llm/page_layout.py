"""Infer the regions of a web page from its markup and the distribution of its prose."""

from __future__ import annotations

import itertools
from collections import defaultdict

from shelfwatch.llm.page_blocks import (
    AMBIGUOUS_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_CAPTION,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    Role,
    tokenize_names,
)
from shelfwatch.llm.page_comments import COMMENTS_NAME_PATTERN, comment_cues

# Without semantic markup, the body is the innermost section with this share of the prose. The threshold is lower for
# a section with the headline, and lower still if it also has paragraphs, since comments can be longer than the article.
BODY_SHARE = 0.7
TITLED_SHARE = 0.35
STORY_SHARE = 0.1
# A container that starts with an advert label counts as an advert if it has less than this share of the page's text.
BOX_SHARE = 0.25

_SECTION_TAGS = frozenset(
    ("", "article", "body", "center", "div", "form", "main", "section", "td")
)
# Minimum length for a sentence to count as prose rather than a byline or a date.
LEAD_CHARS = 60
# A container with at least this many paragraphs may be the article, regardless of its class or id.
STORY_PARAGRAPHS = 3
# A block with a link density above this threshold is treated as link-only.
POINTER_SHARE = 0.9


def _is_ambiguous_boilerplate(mark: Element) -> bool:
    names = mark.attribute_text
    return bool(
        mark.tag == "form" or tokenize_names(names) & CONTENT_WORDS
    ) and not COMMENTS_NAME_PATTERN.search(names)


class Layout:
    """The regions of a page, as sets of elements. They are classifier features and do not label a block on their own.

    ``landmarks`` are boilerplate by tag, role or label. ``named`` elements only have a name or caption typical of
    boilerplate, and ``named_by_topic`` are those whose name appears to reflect their topic. ``comment_cues`` maps
    blocks to their reader-comment signals, if any. ``article`` is the content explicitly marked up as such, and
    ``body`` is the article or, failing that, the section that holds the prose. ``further_links`` are the link lists
    after the body's last sentence, with their headings.
    """

    def __init__(self, page: Page) -> None:
        self._page, self._root = page, page.elements[0]
        self.headlines = self._find_headlines()
        self.opening = next(
            (
                index
                for index, block in enumerate(page.blocks)
                if block in self.headlines
            ),
            0,
        )
        self._titled = page.totals(self.headlines.__contains__).keys()
        self._text = page.totals(lambda block: block.plain_length)
        self.landmarks = self._find_landmarks()
        self.comment_cues = comment_cues(page, self.opening, set(self._titled))

        self._mark_furniture(page.having(Role.MAIN))
        articles = page.having(Role.ARTICLE)
        if len(articles) == 1 and not any(
            block.is_sentence for block in page.blocks if self._is_unmarked(block)
        ):
            # No prose remains, so the page's only article must be inside a wrapper with a misleading name.
            self._mark_furniture(articles | page.having(Role.MAIN))
        if false_positives := self._misnamed():
            self._mark_furniture(
                articles & false_positives | page.having(Role.MAIN), false_positives
            )
        self._prose = page.totals(
            lambda block: block.plain_length * self._is_unmarked(block)
        )
        self.article = page.within(
            self._marked(Role.ARTICLE) or self._marked(Role.MAIN)
        )
        self.body = self.article or page.within(self._find_body())
        self.further_links = self._find_further_links()

    def opens_story(self, index: int) -> bool:
        """Return whether the headline at ``index`` is in or just before the body, and is not the site's logo."""
        window = self._page.blocks[index : index + 2]
        return not window[0].element.is_logo and any(
            block.element in self.body for block in window
        )

    def is_lead(self, block: Block) -> bool:
        """Return whether a block is prose in the article's own header."""
        return (
            block.element in self._own_headers
            and block.is_sentence
            and block.plain_length >= LEAD_CHARS
        )

    def is_header_line(self, block: Block) -> bool:
        element = block.element
        return element in self._headers and not (
            element.tag in HEADING_TAGS and element in self._own_headers
        )

    def _is_unmarked(self, block: Block) -> bool:
        has_boilerplate_name = (
            block.element in self.named and block.element not in self.named_by_topic
        )
        is_boilerplate = (
            block.element in self.landmarks
            or self.is_header_line(block)
            and not self.is_lead(block)
        )
        signals = self.comment_cues.get(block)
        return not (
            has_boilerplate_name
            or is_boilerplate
            or signals
            and "story_resumes" not in signals
        )

    def _find_headlines(self) -> set[Block]:
        """Return the headings that match at least half of the page title, falling back to the ``h1`` headings."""
        headings = [
            block for block in self._page.blocks if block.element.tag in HEADING_TAGS
        ]
        title = self._page.title
        title_matches = {
            block
            for block in headings
            if 2 * len(block.text) >= len(title) and block.text in title
        }
        return title_matches or {
            block for block in headings if block.element.tag == "h1"
        }

    def _find_landmarks(self) -> set[Element]:
        """Return the boilerplate landmarks, except any that hold the article, such as an unclosed tag or a dialog."""
        page = self._page
        boilerplate = self._page.having(Role.FURNITURE)
        landmarks = page.within(boilerplate)
        if not self.headlines or any(
            block.element not in landmarks for block in self.headlines
        ):
            return landmarks
        other_landmarks = page.within(boilerplate - self._titled)
        headline_landmarks = landmarks - other_landmarks
        prose = [
            block
            for block in page.blocks[self.opening :]
            if block.is_sentence and block.element in headline_landmarks
        ]
        inside_length = sum(block.plain_length for block in prose)
        outside_length = sum(
            block.plain_length
            for block in page.blocks
            if block.is_sentence and block.element not in landmarks
        )
        if page.having(Role.ARTICLE, Role.MAIN) & headline_landmarks & self._titled:
            return (
                other_landmarks
                if inside_length > BODY_SHARE * (inside_length + outside_length)
                else landmarks
            )
        return (
            other_landmarks
            if len(prose) >= STORY_PARAGRAPHS and not outside_length
            else landmarks
        )

    def _misnamed(self) -> frozenset[Element]:
        """Return a boilerplate-named container and its ancestors if it appears to be the article.

        Its own paragraphs must make up most of the prose, every boilerplate marker must be ambiguous (a form, or a
        name that also has a content word), and it must be inside an article or be the only text. Comment sections are
        boilerplate made of prose, so their names are always trusted.
        """
        after_headline = [
            block
            for block in self._page.blocks[self.opening :]
            if block not in self.comment_cues
        ]
        prose = [
            block
            for block in after_headline
            if block.is_sentence and block.element not in self.landmarks
        ]
        paragraph_lengths = defaultdict(list)
        for block in prose:
            paragraph_lengths[
                block.element.container if block.element.tag == "p" else block.element
            ].append(block.plain_length)
        container = max(
            paragraph_lengths, key=lambda el: sum(paragraph_lengths[el]), default=None
        )
        if (
            container not in self.named
            or len(paragraph_lengths[container]) < STORY_PARAGRAPHS
        ):
            return frozenset()
        ancestors = frozenset(container.lineage())
        flagged = ancestors & self._page.having(Role.NAMED_FURNITURE, Role.AMBIGUOUS)
        has_most_prose = sum(paragraph_lengths[container]) >= BODY_SHARE * sum(
            block.plain_length for block in prose
        )
        is_only_text = not any(
            self._is_unmarked(block) and block.element.tag not in HEADING_TAGS
            for block in after_headline
        )
        is_article = has_most_prose and (
            is_only_text or any(el.tag == "article" for el in ancestors)
        )
        return (
            ancestors
            if is_article and all(map(_is_ambiguous_boilerplate, flagged))
            else frozenset()
        )

    def _find_further_links(self) -> set[Block]:
        blocks, link_blocks = self._page.blocks, set()
        is_link_only = [block.link_share > POINTER_SHARE for block in blocks]
        sentence_indices = (
            i
            for i in reversed(range(len(blocks)))
            if blocks[i].is_sentence and not is_link_only[i]
        )
        last = next(
            (
                i
                for i in sentence_indices
                if blocks[i].element in self.body and self._is_unmarked(blocks[i])
            ),
            None,
        )
        for is_link_run, run in itertools.groupby(
            () if last is None else range(last, len(blocks)), is_link_only.__getitem__
        ):
            if is_link_run and len(indices := list(run)) > 1:
                has_heading = blocks[indices[0] - 1].element.tag in HEADING_TAGS
                link_blocks.update(blocks[indices[0] - has_heading : indices[-1] + 1])
        return link_blocks

    def _captioned(self) -> set[Element]:
        """Return the small containers that start with a boilerplate caption, such as an advert label."""
        page = self._page
        captions = (
            block
            for block in page.blocks
            if block.element.container and BOILERPLATE_CAPTION.fullmatch(block.text)
        )
        containers = {
            block.element.container
            for block in captions
            if page.opener(block.element.container) is block
        }
        return {
            el
            for el in containers - self._titled
            if self._text[el] < BOX_SHARE * self._text[self._root]
        }

    def _frames(self, ambiguous: set[Element], excluded: set[Element]) -> set[Element]:
        """Return the ambiguous elements named like the first paragraph's wrappers, if they hold most of the prose."""
        page = self._page
        after_headline = (
            block
            for block in page.blocks[self.opening :]
            if block not in self.comment_cues
        )
        prose = [
            block
            for block in after_headline
            if block.is_sentence and block.element not in excluded
        ]
        name_words = {
            el: frozenset(tokenize_names(el.attribute_text) & AMBIGUOUS_WORDS)
            for el in ambiguous
        }
        first_paragraph = next(
            (block for block in prose if block.plain_length >= LEAD_CHARS), None
        )
        wrapper_names = {
            name_words[el]
            for el in page.totals(lambda block: block is first_paragraph)
            if el in ambiguous
        }
        wrappers = {el for el in ambiguous if name_words[el] in wrapper_names}
        in_ambiguous = page.within(ambiguous)
        in_wrappers = page.within(wrappers)
        margin = sum(
            block.plain_length
            * ((block.element in in_wrappers) - (block.element not in in_ambiguous))
            for block in prose
        )
        return wrappers if margin > 0 else set()

    def _topical(self, ambiguous: set[Element]) -> set[Element]:
        """Return the ambiguous elements that are mostly prose and are sections or named after their own heading."""
        page, topical = self._page, set()
        prose_surplus = page.totals(
            lambda block: 2 * block.plain_length * block.is_sentence - len(block.text)
        )
        for element in (el for el in ambiguous if prose_surplus[el] > 0):
            first_block = page.opener(element)
            heading = (
                first_block.text if first_block.element.tag in HEADING_TAGS else ""
            )
            if element.tag == "section" or tokenize_names(heading) & tokenize_names(
                element.attribute_text
            ):
                topical.add(element)
        return topical

    def _mark_furniture(
        self,
        main_elements: set[Element],
        false_positives: frozenset[Element] = frozenset(),
    ) -> None:
        """Compute the name-based boilerplate regions and the header regions.

        Boilerplate names are ignored on ``false_positives``, on ancestors of ``main_elements``, and on elements that
        contain both the headline and a large share of the text.
        """
        page, text_lengths, main_elements = (
            self._page,
            self._text,
            self._page.within(main_elements),
        )
        main_ancestors = (
            page.totals(lambda block: block.element in main_elements).keys()
            - main_elements
        )
        wrappers = {
            el
            for el in self._titled
            if text_lengths[el] >= TITLED_SHARE * text_lengths[self._root]
        }
        wrappers |= main_ancestors | false_positives
        unambiguous = page.within(
            page.having(Role.NAMED_FURNITURE) - wrappers | self._captioned()
        )
        self.named, self.named_by_topic = unambiguous, set()
        if ambiguous := page.having(Role.AMBIGUOUS) - wrappers:
            ambiguous -= self._frames(ambiguous, unambiguous | self.landmarks)
            topical = self._topical(ambiguous)
            self.named = unambiguous | page.within(ambiguous)
            self.named_by_topic = (
                page.within(topical) - unambiguous - page.within(ambiguous - topical)
            )

        self._headers = page.within(page.having(Role.HEADER) - main_ancestors)
        paragraphs = {
            block.element
            for block in page.blocks
            if block.is_sentence and block.element.tag == "p"
        }
        prose_containers = {
            el.container
            for el in paragraphs - self.landmarks - self.named - self._headers
        }
        content = page.having(Role.ARTICLE, Role.MAIN, Role.NAMED_CONTENT)
        content |= {el for el in prose_containers if el.tag not in ("", "body")}
        self._own_headers = self._headers & page.within(content)

    def _is_banner(self, with_headline: set[Element], candidates: set[Element]) -> bool:
        blocks = self._page.blocks[self.opening :]
        headline_region = self._page.within(with_headline)
        if any(
            block.element in headline_region and block.element.tag not in HEADING_TAGS
            for block in blocks
        ):
            return False
        excluded = self._page.within(candidates)
        return (
            sum(
                block.is_sentence
                and block.element not in excluded
                and self._is_unmarked(block)
                for block in blocks
            )
            > 1
        )

    def _marked(self, role: Role) -> set[Element]:
        """Return the elements with this role, excluding teasers, which have no headline and little of the prose.

        If the headline's element holds only headings and other paragraphs follow it, it is a banner and none are returned.
        """
        candidates = {
            element for element in self._page.having(role) if self._prose[element]
        }
        if with_headline := candidates & self._titled:
            return (
                set() if self._is_banner(with_headline, candidates) else with_headline
            )
        max_prose_length = max(map(self._prose.get, candidates), default=0)
        large = {
            element
            for element in candidates
            if 3 * self._prose[element] >= max_prose_length
        }
        return (
            large
            if 4 * sum(map(self._prose.get, large)) >= self._prose[self._root]
            else set()
        )

    def _find_body(self) -> set[Element]:
        """Return the section that holds the prose, plus any siblings with identical attributes."""
        block_counts = self._page.totals(self._is_unmarked)
        paragraph_counts = self._page.totals(
            lambda block: block.is_sentence and self._is_unmarked(block)
        )
        sections = [
            element
            for element in self._page.elements
            if element.tag in _SECTION_TAGS and block_counts[element] > 1
        ]

        def has_prose_share(element: Element, min_share: float) -> bool:
            return self._prose[element] >= min_share * self._prose[self._root]

        with_headline = (
            el for el in sections if el in self._titled and el.tag not in ("", "body")
        )
        articles = [
            el
            for el in with_headline
            if has_prose_share(
                el, STORY_SHARE if paragraph_counts[el] > 1 else TITLED_SHARE
            )
        ]
        candidates = articles or [
            el for el in sections if has_prose_share(el, BODY_SHARE)
        ]
        body = max(
            candidates,
            key=lambda element: (element.depth, self._prose[element]),
            default=self._root,
        )
        siblings = (
            element
            for element in self._page.elements
            if element.container is body.container
        )
        return {body} | {
            el
            for el in siblings
            if el.attribute_text and el.attribute_text == body.attribute_text
        }
