"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A text-to-tag ratio is computed for each line, ignoring link text and marked boilerplate. The ratios are smoothed,
and 2-means clustering gives the threshold above which a line is considered dense. Dense lines locate the content,
and the region is then expanded to their containing elements so that headings and short paragraphs are not lost.
Prose following a title is weighted higher, which distinguishes a short article from a long sidebar.
"""

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_lines import (
    BOILERPLATE_HEADING_PATTERN,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    parse_lines,
)
from tillhouse.llm.texts import with_computed_columns

_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)
_CLUSTERING_ITERATIONS = 20
# A title may be up to this many lines above the content, to allow for a date or byline in between.
_MAX_TITLE_DISTANCE = 3
# Weight of prose that directly follows a title, relative to dense text elsewhere.
_LEAD_WEIGHT = 4


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, one per line, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Null, empty and content-free pages yield an empty string. Long and malformed pages are parsed in full.
    Rows are processed independently, without a shuffle, and an existing ``text`` column is overwritten.
    """

    def extract_batch(column: pa.Array) -> list[list[str]]:
        return [[main_text(page or "") for page in column.to_pylist()]]

    return with_computed_columns(
        pages, F.make_valid_utf8(html), "text string", extract_batch
    )


def main_text(html: str) -> str:
    """Extract the main text from a single page."""
    lines, blocks = parse_lines(html)
    non_link_chars = np.array(
        [len(line.text) - line.link_chars for line in lines], float
    )
    eligible = _eligible_line_mask(lines, blocks, non_link_chars)
    ratios = eligible * non_link_chars / [max(line.n_tags, 1) for line in lines]
    if not ratios.any():
        return ""
    smoothed = np.convolve(np.sqrt(ratios), _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    region = _find_content_region(
        lines, np.flatnonzero((smoothed >= threshold) & (ratios > 0)).tolist(), eligible
    )
    return "\n".join(
        lines[i].text for i in region if eligible[i] and not _is_link(lines[i])
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary. A 0 is added to the low cluster to handle pages that are all content."""
    threshold = values.max() / 2
    for _ in range(_CLUSTERING_ITERATIONS):
        is_high = values >= threshold
        previous = threshold
        threshold = (
            values[is_high].mean() + values[~is_high].sum() / (np.sum(~is_high) + 1)
        ) / 2
        if threshold == previous:
            break
    return threshold


def _eligible_line_mask(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to the page's declared content if that looks reliable."""
    cum_titles = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    cum_chars = np.cumsum([0, *char_counts])

    def has_title(block: Block) -> bool:
        return cum_titles[block.end] > cum_titles[block.first]

    def is_page_wrapper(block: Block) -> bool:
        has_most_text = (
            cum_chars[block.end] - cum_chars[block.first] > cum_chars[-1] / 2
        )
        return has_most_text and has_title(block) and block.tag != "header"

    boilerplate = [
        block for block in blocks if block.is_furniture
    ] + _find_boilerplate_by_heading(lines)
    eligible = ~_block_line_mask(
        [block for block in boilerplate if not is_page_wrapper(block)], len(lines)
    )
    in_titled_article = _titled_article_mask(lines, eligible)
    if any(lines[i].block.tag == "p" for i in np.flatnonzero(in_titled_article)):
        return in_titled_article
    articles = [block for block in blocks if block.article is block]
    in_article = eligible & _block_line_mask(articles, len(lines))
    is_reliable = char_counts[in_article].sum() > (
        0 if any(map(has_title, articles)) else char_counts[eligible].sum() / 4
    )
    return in_article if is_reliable else eligible


def _find_boilerplate_by_heading(lines: list[Line]) -> list[Block]:
    """Return the elements that start with a boilerplate subheading such as "3 comments"."""
    return [
        line.block.layout
        for i, line in enumerate(lines)
        if line.block.layout.first == i
        and line.block.tag in _SUBHEADING_TAGS
        and BOILERPLATE_HEADING_PATTERN.fullmatch(line.text)
    ]


def _titled_article_mask(lines: list[Line], eligible: np.ndarray) -> np.ndarray:
    """Return a mask of lines in titled articles. Untitled sibling or nested articles are comments or teasers."""
    title_containers = {
        line.block.article
        for line in compress(lines, eligible)
        if line.block.tag == "h1"
    }
    titled_articles = {
        block for block in title_containers if block and block.tag == "article"
    }
    return eligible & np.array(
        [line.block.article in titled_articles for line in lines], bool
    )


def _block_line_mask(blocks: list[Block], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _find_content_region(
    lines: list[Line], dense_indices: list[int], eligible: np.ndarray
) -> list[int]:
    """Return the line indices of the element with the most dense text, its dense continuations and its title."""
    lead_indices = _find_lead_paragraphs(lines, eligible)
    candidate_indices = sorted(lead_indices.union(dense_indices))
    weights: Counter[Block] = Counter()
    for i in candidate_indices:
        weights[_get_container(lines[i].block)] += len(lines[i].text) * (
            _LEAD_WEIGHT if i in lead_indices else 1
        )
    [(main_block, _)] = weights.most_common(1)
    if main_block.parent is None:
        # The content has no container element, so extend the region over the prose around the dense lines.
        root_indices = [
            i for i in candidate_indices if _get_container(lines[i].block) is main_block
        ]
        start, end = root_indices[0], root_indices[-1] + 1
        while (
            start > 0
            and eligible[start - 1]
            and _is_prose(lines[start - 1], main_block)
        ):
            start -= 1
        while end < len(lines) and eligible[end] and _is_prose(lines[end], main_block):
            end += 1
    else:
        containers = {_get_container(lines[i].block) for i in dense_indices}
        sections = [
            main_block,
            *(
                block
                for block in containers
                if _is_continuation(block, main_block, lines, weights)
            ),
        ]
        start, end = min(block.first for block in sections), max(
            block.end for block in sections
        )
    title_indices = [
        i
        for i in range(max(start - _MAX_TITLE_DISTANCE, 0), end)
        if lines[i].block.tag == "h1"
    ]
    return [i for i in title_indices[-1:] if i < start] + list(range(start, end))


def _find_lead_paragraphs(lines: list[Line], eligible: np.ndarray) -> set[int]:
    """Return the indices of paragraphs that follow a title in the same element, up to the first non-prose line."""
    lead_indices, title_container = set(), None
    for i, line in compress(enumerate(lines), eligible):
        if line.block.tag == "h1":
            title_container = line.block.layout
        elif not _is_prose(line, title_container):
            title_container = None
        elif line.block.tag not in HEADING_TAGS:
            lead_indices.add(i)
    return lead_indices


def _is_continuation(
    block: Block, main_block: Block, lines: list[Line], weights: Counter[Block]
) -> bool:
    """Check if ``block`` has the shape of ``main_block``, or is all paragraphs of similar weight under its title."""
    if block.shape == main_block.shape:
        return True
    first_block = lines[main_block.parent.first].block
    shares_title = (
        first_block.tag == "h1"
        and first_block.layout is block.parent is main_block.parent
    )
    is_comparable = shares_title and 2 * weights[block] >= weights[main_block]
    return is_comparable and all(
        line.block.tag == "p" for line in lines[block.first : block.end]
    )


def _get_container(block: Block) -> Block:
    """Return the container element that a line's block belongs to."""
    if block.article and block.article.tag == "article":
        return block.article
    if block.tag in PROSE_TAGS:
        return block.layout
    is_single_line = block.end - block.first == 1 and block.article is not block
    return block.parent.layout if block.parent and is_single_line else block


def _is_prose(line: Line, container: Block | None) -> bool:
    return (
        line.block.tag in PROSE_TAGS
        and line.block.layout is container
        and not _is_link(line)
    )


def _is_link(line: Line) -> bool:
    return (
        line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
        and 3 * line.link_chars > 2 * len(line.text)
    )
