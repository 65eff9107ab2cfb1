"""Extract the main text of web pages by labelling text blocks with a minimum cut.

A linear classifier scores each text block with its log-odds of being content. The scores become the capacities of
arcs from the source or to the sink. Blocks that are adjacent in the page, or close in the DOM tree, are connected by
edges that penalise giving them different labels. As a result, a one-word line inside an article is kept, while a full
sentence surrounded by menus is dropped. Only landmarks such as ``nav`` override all other features; a class name or a
heading is a penalty that prose and neighbouring blocks can outweigh. The classifier's weights are hand-tuned because
the pages are unlabelled.
"""

from __future__ import annotations

import itertools
import math
import operator
import re
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.min_cut import find_source_side
from shelfwatch.llm.page_blocks import (
    BOILERPLATE_CAPTION,
    Block,
    Element,
    Page,
    parse_page,
)
from shelfwatch.llm.page_layout import Layout
from shelfwatch.llm.workers import map_texts

# Contribution to a block's content log-odds per unit of each feature.
WEIGHTS = {
    "bias": -3.5,
    "length": 0.7,
    "sentence": 0.6,
    "headline": 4.5,
    "above_headline": -1.5,
    "link_share": -5.0,
    "further_links": -4.5,
    "notice": -3.5,
    "in_body": 3.5,
    "body_prose": 0.6,
    "in_article": 2.5,
    "beside_article": -3.0,
    "in_landmark": -20.0,
    "caption": -7.0,
    "header_line": -7.0,
    "lead": 6.0,
    "named_furniture": -6.3,
    "named_by_topic": 5.3,
    "under_comment_heading": -6.0,
    "story_resumes": 5.0,
    "among_sections": 1.5,
    "in_thread": -3.0,
    "signed": -4.0,
    "announced": -3.0,
}

# Penalties, in log-odds, for labelling two sibling blocks differently; each extra step in the DOM halves ADJACENCY.
ADJACENCY, KINSHIP = 1.6, 0.8
# The cut is likely to fall on a region boundary, so neighbours that differ in one of these features get a weaker edge.
BORDERS = ("named_furniture", "under_comment_heading", "in_thread")
ACROSS_BORDER = 0.25

# Phrases typical of legal notices and calls to action.
_NOTICE = re.compile(
    r"©|all rights reserved|\bcookies\b|privacy policy|terms of (?:use|service)|newsletter|subscribe|sign (?:in|up)"
    r"|advertisement|sponsored|share (?:this|on)|read more|leave a (?:comment|reply)"
)
# The notice feature saturates at one matching phrase per this many characters.
_CHARS_PER_PHRASE = 250
_CAPACITY_UNITS = 16


def extract_block_features(page: Page) -> Iterator[dict[str, float]]:
    """Yield the classifier features of each block. Sparse features are omitted when they are zero."""
    layout = Layout(page)
    headline = next(iter(layout.headlines)) if len(layout.headlines) == 1 else None
    for index, block in enumerate(page.blocks):
        text = block.text
        element = block.element
        is_headline = block is headline
        features = (
            dict.fromkeys(layout.comment_cues[block], 1)
            if block in layout.comment_cues
            else {}
        )
        features["bias"] = 1
        features["length"] = min(math.log2(1 + len(text) / 40), 3)
        features["sentence"] = block.is_sentence
        if is_headline:
            features["headline"] = 1
        if index < layout.opening:
            features["above_headline"] = 1
        if block.link_share and not (is_headline and layout.opens_story(index)):
            features["link_share"] = block.link_share
        if block in layout.further_links:
            features["further_links"] = 1
        if (index < layout.opening or element not in layout.article) and (
            phrases := _NOTICE.findall(text.lower())
        ):
            features["notice"] = min(len(phrases) * _CHARS_PER_PHRASE / len(text), 1)
        if element in layout.body:
            features["in_body"], features["body_prose"] = 1, min(
                block.plain_length / 1000, 1
            )
        if element in layout.article:
            features["in_article"] = 1
        elif layout.article and not is_headline:
            features["beside_article"] = 1
        if element in layout.landmarks:
            features["in_landmark"] = 1
        if BOILERPLATE_CAPTION.fullmatch(text) and block not in layout.headlines:
            features["caption"] = 1
        if layout.is_header_line(block):
            features["header_line"] = 1
        if layout.is_lead(block):
            features["lead"] = 1
        if element in layout.named:
            features["named_furniture"] = 1
        if element in layout.named_by_topic:
            features["named_by_topic"] = 1
        yield features


def _dom_proximity(left: Element, right: Element) -> float:
    """Return 1 for siblings, halved for each extra step on the DOM path between the elements, or 0 for long paths."""
    for steps in range(7):
        if left is right:
            return 0.5 ** max(steps - 2, 0)
        left, right = (
            (left.container, right)
            if left.depth >= right.depth
            else (left, right.container)
        )
    return 0


def smoothness_edges(
    blocks: list[Block], features: list[dict[str, float]]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between consecutive blocks, and between same-tag siblings separated by other blocks."""
    regions = [
        [name for name in BORDERS if name in block_features]
        for block_features in features
    ]
    for index, (before, after) in enumerate(itertools.pairwise(blocks)):
        is_border = regions[index] != regions[index + 1]
        yield index, index + 1, ADJACENCY * _dom_proximity(
            before.element, after.element
        ) * ACROSS_BORDER**is_border
    last_indices: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = block.element.container, block.element.tag
        if last_indices.get(sibling_key, index) < index - 1:
            yield last_indices[sibling_key], index, KINSHIP
        last_indices[sibling_key] = index


def main_text(markup: str, weights: Mapping[str, float] = WEIGHTS) -> str:
    """Return the blocks of one page that the minimum cut labels as content, one per line."""
    page = parse_page(markup.removeprefix("\ufeff"))
    features = list(extract_block_features(page))
    log_odds = [
        sum(map(operator.mul, map(weights.__getitem__, row), row.values()))
        for row in features
    ]
    unscaled_edges = smoothness_edges(page.blocks, features)
    edges = [
        (left, right, round(weight * _CAPACITY_UNITS))
        for left, right, weight in unscaled_edges
    ]
    is_content = find_source_side(
        [round(odds * _CAPACITY_UNITS) for odds in log_odds], edges
    )
    return "\n".join(
        block.text for block in itertools.compress(page.blocks, is_content)
    )


def _extract_main_text_batch(pages: pa.Array, weights: Mapping[str, float]) -> pa.Array:
    return pa.array(
        [main_text(markup, weights) for markup in pages.to_pylist()], pa.string()
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return (page_id, url, text) with the article in each ``html`` page, without menus, notices, adverts or comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. A null, empty or all-boilerplate page produces an empty string, and a block whose labels tie is treated
    as boilerplate. Each input row produces one output row, including duplicates and rows with a null id, so an empty
    input returns no rows. Other columns are ignored.
    """
    text = map_texts(
        pages.sparkSession,
        partial(_extract_main_text_batch, weights=dict(weights)),
        "html",
        "string",
    )
    return pages.select("page_id", "url", text.alias("text"))
