"""Main-content extraction from web pages using tag paths.

The method follows Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). Article
paragraphs share a tag path from the DOM root and have high text and punctuation density per node.
Menus and captions have different paths and low density. Each page is processed independently, so
there is no shuffle and sites with many pages do not cause skew.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratechart.llm.documents import sanitize_text
from ratechart.llm.html_blocks import Block, Element, extract_blocks
from ratechart.llm.per_text import apply_text_udf

# Sentence and clause punctuation in Latin, Chinese, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# Weights for paths outside the content root, which is either the headline's landmark or inferred.
_OUTSIDE_LANDMARK_WEIGHT = 0.05
_OUTSIDE_INFERRED_ROOT_WEIGHT = 0.25

# Blocks that reach this link density are treated as navigation, even inside an article.
_MAX_LINK_DENSITY = 0.8

# Factor applied to a score each time it propagates up to a parent container.
_DECAY_PER_LEVEL = 0.25

_CONTAINER_TAGS = ("article", "main", "section", "div", "td", "body")

# Number of blocks to look ahead from a headline to its article, allowing for a byline and a date.
_MAX_HEADLINE_DISTANCE = 3


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add a `text` column with the article extracted from `html`, or an empty string if none.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Null is treated as an empty page. Rows are processed independently,
    including duplicates.

    Args:
        threshold: Minimum smoothed block score, as a fraction of the highest path score.
    """
    text = apply_text_udf(
        lambda html: extract_article(html, threshold), "string", sanitize_text("html")
    )
    return pages.withColumn("text", text)


def extract_article(html: str, threshold: float = 0.4) -> str:
    """Extract the article text from a single page."""
    blocks = extract_blocks(html)
    scores = _path_scores(blocks)
    min_score = threshold * max(scores, default=0)
    if not min_score:
        return ""
    scores = _propagate_scores_to_headings(blocks, _smooth_over_tree(blocks, scores))
    return " ".join(
        block.text for block, score in zip(blocks, scores) if score >= min_score
    )


def _path_scores(blocks: list[Block]) -> list[float]:
    """Score each block's tag path by the geometric mean of its length and punctuation ratios.

    Both ratios are computed per node and per container, because article paragraphs share one
    container while each user comment or teaser has its own.
    """
    content_root, outside_weight = _find_content_root(blocks)
    get_weight = _make_ancestor_max(
        lambda element: 1.0 if element is content_root else outside_weight
    )
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path, get_weight(block.element)].append(block)
    scores = {}
    for (path, weight), nodes in blocks_by_path.items():
        length = sum(len(node.text) * (1 - node.link_share) for node in nodes)
        punctuation_count = 1 + sum(
            len(_PUNCTUATION.findall(node.text)) for node in nodes
        )
        counts = len(nodes), len({node.element.parent for node in nodes})
        ratios = [
            total / count for total in (length, punctuation_count) for count in counts
        ]
        scores[path, weight] = weight * math.prod(ratios) ** (1 / len(ratios))
    return [scores[block.element.path, get_weight(block.element)] for block in blocks]


def _find_content_root(blocks: list[Block]) -> tuple[Element | None, float]:
    """Return the element expected to contain the article and the weight for text outside it."""
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    if not headlines:
        landmarks = [
            block.element.landmark for block in blocks if block.element.landmark
        ]
        return (
            max(landmarks, key=lambda el: el.characters, default=None),
            _OUTSIDE_INFERRED_ROOT_WEIGHT,
        )
    root = headline = max(headlines, key=lambda el: (bool(el.landmark), el.characters))
    if headline.landmark:
        return headline.landmark, _OUTSIDE_LANDMARK_WEIGHT
    while root.parent and root.characters == headline.characters:
        root = root.parent
    return root, _OUTSIDE_INFERRED_ROOT_WEIGHT


def _make_ancestor_max(
    get_value: Callable[[Element], float],
) -> Callable[[Element], float]:
    """Build a memoized function for the maximum `get_value` over an element and its ancestors."""
    cache: dict[Element | None, float] = {None: 0.0}

    def get_ancestor_max(element: Element) -> float:
        uncached = []
        while element not in cache:
            uncached.append(element)
            element = element.parent
        max_value = cache[element]
        for el in reversed(uncached):
            max_value = cache[el] = max(max_value, get_value(el))
        return max_value

    return get_ancestor_max


def _smooth_over_tree(blocks: list[Block], scores: list[float]) -> list[float]:
    """Propagate paragraph scores to nearby subheadings, lists and tables.

    A block's score is assigned to its container, decays as it propagates up, and is inherited by
    descendants without decay. There is no decay within an <article>. Link-heavy blocks do not
    inherit a score unless they are headings.
    """
    container_scores: dict[Element, float] = defaultdict(float)
    sibling_counts = Counter(
        (el.parent, el.path) for el in {block.element for block in blocks}
    )
    for score, block in sorted(zip(scores, blocks), key=lambda pair: -pair[0]):
        # Text directly inside a div uses it as its container, unless divs are used as paragraphs.
        element = block.element
        is_container = (
            element.tag in _CONTAINER_TAGS
            and sibling_counts[element.parent, element.path] == 1
        )
        container = element if is_container else element.parent
        while container and score > container_scores[container]:
            container_scores[container] = score
            landmark = container.landmark
            within_article = (
                landmark not in (None, container) and landmark.tag == "article"
            )
            score *= 1 if within_article else _DECAY_PER_LEVEL
            container = container.parent

    get_inherited_score = _make_ancestor_max(container_scores.__getitem__)
    inherit_mask = (
        block.link_share < _MAX_LINK_DENSITY or block.is_heading for block in blocks
    )
    return [
        max(score, get_inherited_score(block.element)) if can_inherit else score
        for block, score, can_inherit in zip(blocks, scores, inherit_mask)
    ]


def _propagate_scores_to_headings(
    blocks: list[Block], scores: list[float]
) -> list[float]:
    """Raise each heading's score to at least that of the content that follows it."""
    scores = list(scores)
    for position in reversed(range(len(blocks) - 1)):
        max_distance = (
            _MAX_HEADLINE_DISTANCE if blocks[position].element.tag == "h1" else 1
        )
        lookahead = slice(position + 1, position + 1 + max_distance)
        if blocks[position].is_heading and all(
            block.element.tag != "h1" for block in blocks[lookahead]
        ):
            scores[position] = max(scores[position], *scores[lookahead])
    return scores
