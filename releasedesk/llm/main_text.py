"""Main text extraction from HTML using tag-path ratios (Wu et al., CIKM 2013).

The paragraphs of an article share a tag path from the root, and that path has high text and punctuation
density per node. Both ratios are computed per path, smoothed over the path tree so that headings, lists and
short paragraphs are boosted by nearby prose, and combined into one score. Paths that score close to the
page's maximum are classified as content.

Pages are processed independently, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from releasedesk.llm.html_blocks import FLOW_TAGS, Block, Page, parse_page

# Sentence and clause punctuation in Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
# Decay factor for a ratio propagating into or out of a container such as a div. Flow tags apply no decay.
_CONTAINER_WEIGHT = 0.2
# Weight of paths outside the article or main element when that element contains text. If it also contains the
# headline, the markup is treated as authoritative and outside paths get zero weight.
_OUTSIDE_WEIGHT = 0.1


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the ``text`` that ``main_text`` extracts from its ``html``.

    Rows are processed independently: null ids and URLs pass through, and duplicate rows are preserved.
    """
    return pages.select(
        "page_id", "url", main_text(col("html").cast("string"), threshold).alias("text")
    )


def main_text(html: Column, threshold: float = 0.4) -> Column:
    """Extract the text of blocks whose path scores at least ``threshold`` times the page's highest score.

    Blocks are joined in page order, separated by blank lines. Character references are decoded, and whitespace
    within a block is collapsed to a single space. Tied paths are all kept. Returns the empty string for null
    input or a page with no qualifying block.
    """

    @arrow_udf("string")
    def extract_content(pages: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(
                select_content_blocks(parse_page(page.as_py() or ""), threshold)
            )
            for page in pages
        )
        return pa.array(texts, pa.string())

    return extract_content(make_valid_utf8(html))


def select_content_blocks(page: Page, threshold: float) -> list[str]:
    """Return the text of each block on a content path. Paths that are mostly link text are always dropped as menus."""
    blocks_by_path: dict[int, list[Block]] = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.element.path].append(block)
    candidates = {
        path: blocks for path, blocks in blocks_by_path.items() if not _is_menu(blocks)
    }
    article_tags = {
        blocks[0].element.tag
        for blocks in candidates.values()
        if blocks[0].element.in_article
    }
    outside_weight = (
        0
        if "h1" in article_tags and len(article_tags) > 1
        else _OUTSIDE_WEIGHT if article_tags else 1
    )
    text_ratios = [0.0] * len(page.paths)
    punctuation_ratios = [0.0] * len(page.paths)
    for path, blocks in candidates.items():
        weight = 1 if blocks[0].element.in_article else outside_weight
        # Paragraphs that share a parent score higher than individually wrapped teasers or comments.
        node_count = math.sqrt(
            len(blocks) * len({block.element.parent for block in blocks})
        )
        text_ratios[path] = (
            weight
            * sum(len(block.text) - block.link_chars for block in blocks)
            / node_count
        )
        punctuation_ratios[path] = (
            weight
            * (1 + sum(len(_PUNCTUATION.findall(b.text)) for b in blocks))
            / node_count
        )

    smoothed = zip(
        _smooth_path_ratios(text_ratios, page.paths),
        _smooth_path_ratios(punctuation_ratios, page.paths),
    )
    scores = [math.sqrt(text * punctuation) for text, punctuation in smoothed]
    min_score = threshold * max(scores)
    # Lower the threshold for headlines, which may be one container away from the body text.
    path_thresholds = [
        min_score * _CONTAINER_WEIGHT if tag == "h1" else min_score
        for _, tag in page.paths
    ]
    content_paths = {
        path for path in candidates if scores[path] >= path_thresholds[path]
    }
    return [block.text for block in page.blocks if block.element.path in content_paths]


def _is_menu(blocks: Sequence[Block]) -> bool:
    return 3 * sum(block.link_chars for block in blocks) > 2 * sum(
        len(block.text) for block in blocks
    )


def _smooth_path_ratios(
    ratios: Sequence[float], paths: Sequence[tuple[int, str]]
) -> list[float]:
    """Propagate ratios through the path tree, decaying at each container, and keep the maximum for each path."""
    weights = [1 if tag in FLOW_TAGS else _CONTAINER_WEIGHT for _, tag in paths]
    smoothed = list(ratios)
    for path in range(len(paths) - 1, 0, -1):
        parent, tag = paths[path]
        # A table inside an article is content, but an article in a layout table should not boost neighbouring cells.
        weight = _CONTAINER_WEIGHT if tag == "td" else weights[path]
        smoothed[parent] = max(smoothed[parent], weight * smoothed[path])
    for path in range(1, len(paths)):
        smoothed[path] = max(smoothed[path], weights[path] * smoothed[paths[path][0]])
    return smoothed
