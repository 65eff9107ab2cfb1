"""Detect signals of reader comments. Most rely on page structure, so they are language-independent."""

from __future__ import annotations

import bisect
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

from shelfwatch.llm.page_blocks import HEADING_TAGS, Block, Element, Page, Role

_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?|(?:add|leave|post) a (?:comment|reply)):?",
    re.IGNORECASE,
)
# Word stems found in the class names and ids of comment containers.
COMMENTS_NAME_PATTERN = re.compile(
    r"comment(?!a)|discussion|disqus|repl(?:y|ies)|respon(?:d|ses)", re.IGNORECASE
)
_POST_TAGS = frozenset(("article", "div", "li"))
_MAX_BYLINE_CHARS = 80
# Headings up to this level are article section titles; deeper ones may be the author name above a post.
_SECTION_HEADING_LEVEL = 3

CommentSignal = tuple[str, range]


def _find_heading_signals(page: Page, headline_index: int) -> Iterator[CommentSignal]:
    """Yield signals for blocks under a heading such as "Comments", including whether it is just an article section."""
    blocks, levels_seen, stop = page.blocks, set(), 0
    for index, heading in enumerate(blocks):
        if heading.element.tag not in HEADING_TAGS or index < stop:
            continue
        if heading.level == 1 or not _COMMENTS_HEADING.fullmatch(heading.text):
            levels_seen |= {heading.level} if index > headline_index else set()
            continue
        container_end, has_peers = (
            page.spans[heading.element.container].stop,
            heading.level in levels_seen,
        )
        stop = next(
            (
                i
                for i in range(index + 1, container_end)
                if blocks[i].level <= heading.level
            ),
            container_end,
        )
        signals = {"under_comment_heading": True, "among_sections": has_peers}
        if (
            (stop < container_end or has_peers)
            and stop + 1 < len(blocks)
            and blocks[stop].level <= heading.level
        ):
            signals["story_resumes"] = blocks[
                stop + 1
            ].is_sentence and not _COMMENTS_HEADING.fullmatch(blocks[stop].text)
        yield from (
            (signal, range(index, stop))
            for signal, is_present in signals.items()
            if is_present
        )


def _find_similar_sibling_runs(
    page: Page, first_sentence: int, headline_ancestors: set[Element]
) -> Iterator[list[Element]]:
    """Yield contiguous runs of sibling prose containers that follow the article's start and use different markup."""
    sentence_counts = page.totals(lambda block: block.is_sentence)
    sibling_groups = defaultdict(list)
    for el in page.elements:
        if (
            el.tag in _POST_TAGS
            and sentence_counts[el]
            and el not in headline_ancestors
            and page.opener(el).element is not el
        ):
            sibling_groups[el.container, el.tag].append(el)
    for siblings in sibling_groups.values():
        article_attributes = {
            el.attribute_text
            for el in siblings
            if page.spans[el].start <= first_sentence
        }
        run = [el for el in siblings if el.attribute_text not in article_attributes]
        if run and all(
            page.spans[prev].stop == page.spans[curr].start
            for prev, curr in itertools.pairwise(run)
        ):
            yield run


def _has_byline(page: Page, post: Element) -> bool:
    span = page.spans[post]
    boundary_blocks = page.blocks[span[0]], page.blocks[span[-1]]
    return any(
        not block.is_sentence and len(block.text) <= _MAX_BYLINE_CHARS
        for block in boundary_blocks
    )


def _find_thread_signals(
    page: Page, prose_indices: list[int], headline_ancestors: set[Element]
) -> Iterator[CommentSignal]:
    """Yield signals for the runs from ``_find_similar_sibling_runs`` that look like comment threads.

    A run is ``signed`` if every post has a byline, and ``announced`` if a heading introduces it. ``prose_indices`` are
    the indices of the page's sentence blocks. Nested ``<article>`` elements are the HTML convention for comments.
    """
    article_end = min(
        (
            page.spans[el].stop
            for el in headline_ancestors
            if prose_indices[0] in page.spans[el]
        ),
        default=len(page.blocks),
    )
    last_sentence = prose_indices[bisect.bisect_left(prose_indices, article_end) - 1]
    article_elements = page.within(
        {el for el in headline_ancestors if el.tag == "article"}
    )
    for posts in _find_similar_sibling_runs(page, prose_indices[0], headline_ancestors):
        start, stop = page.spans[posts[0]].start, page.spans[posts[-1]].stop
        heading = (
            page.blocks[start - 1].text
            if page.blocks[start - 1].element.tag in HEADING_TAGS
            else ""
        )
        follows_article = bisect.bisect_left(prose_indices, start) > 1
        is_last = stop > last_sentence
        are_sections = all(
            first.level <= _SECTION_HEADING_LEVEL or first.text.endswith("?")
            for first in map(page.opener, posts)
        )
        if posts[0].tag == "article" and posts[0] in article_elements:
            signals = {"signed": follows_article, "in_thread": follows_article}
        elif len(posts) > 1 and not are_sections:
            heading_has_count = str(len(posts)) in re.findall(r"\d+", heading)
            signals = {
                "signed": (follows_article or heading)
                and all(_has_byline(page, post) for post in posts),
                "announced": is_last
                and (
                    heading_has_count
                    or heading
                    and follows_article
                    and posts[0].tag != "li"
                ),
            }
            signals["in_thread"] = is_last and any(signals.values())
        else:
            continue
        yield from (
            (signal, range(start - bool(heading), stop))
            for signal, is_present in signals.items()
            if is_present
        )


def comment_cues(
    page: Page, headline_index: int, headline_ancestors: set[Element]
) -> dict[Block, set[str]]:
    """Map blocks to the names of their comment signals, for an article that starts at block ``headline_index``."""
    blocks = page.blocks
    boilerplate = page.within(
        page.having(Role.FURNITURE, Role.NAMED_FURNITURE) - headline_ancestors
    )
    prose_indices = [
        i
        for i in range(headline_index, len(blocks))
        if blocks[i].is_sentence and blocks[i].element not in boilerplate
    ]
    signals = [
        *_find_heading_signals(page, headline_index),
        *(
            _find_thread_signals(page, prose_indices, headline_ancestors)
            if prose_indices
            else ()
        ),
    ]
    signals_by_block = defaultdict(set)
    covered_until = defaultdict(int)
    # Threads can nest to any depth, so visit each block only for the outermost span of each signal.
    for signal, span in sorted(signals, key=lambda item: item[1].start):
        for block in blocks[max(span.start, covered_until[signal]) : span.stop]:
            signals_by_block[block].add(signal)
        covered_until[signal] = max(covered_until[signal], span.stop)
    return dict(signals_by_block)
