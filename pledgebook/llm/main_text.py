"""Separate a web page's main content from its boilerplate using a minimum cut.

Each text block is a node. A classifier gives the cost of labelling it content or boilerplate, and these costs are its
capacities to the source and sink. Edges between blocks that are adjacent or close in the DOM tree penalise giving
them different labels. Maximum flow finds the minimum-cost labelling of the whole page, which keeps a short line
between paragraphs and drops a long one between links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.arrays import from_list_array, matrix_to_list_array
from pledgebook.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_texts,
    to_python_strings,
)
from pledgebook.llm.html_blocks import Block, parse_page
from pledgebook.llm.min_cut import find_source_side
from pledgebook.llm.page_zones import CORE, ELSEWHERE, FURNITURE, OUTSIDE, assign_zones
from pledgebook.llm.training import fit_logistic

# Weights for the `_extract_text_features` features before any training.
PRIOR_WEIGHTS = np.array([-2.5, 0.6, 0.8, -3.0])

# Log odds that a block is content. The text score is clipped so it only decides where the structure is ambiguous.
_ZONE_LOG_ODDS = {CORE: 4.5, ELSEWHERE: -2.0, OUTSIDE: -6.0, FURNITURE: -10.0}
_LINK_LOG_ODDS = -4.5
_MAX_TEXT_LOG_ODDS = 2.0

_ADJACENCY_COST = 0.6
_PROXIMITY_COST = 0.8
_ZONE_BORDER_DISCOUNT = 0.25
_CAPACITY_SCALE = 1000


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray = PRIOR_WEIGHTS,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's `keep` columns and the main `text` of its full `html`, with a blank line between blocks.

    The text is empty if the page is null, empty or all boilerplate. Malformed HTML is parsed on a best-effort basis.
    A block is dropped if both labels have the same cost. Duplicate rows get identical results.
    """

    def extract_batch(html_pages: list[str]) -> Columns:
        return {"text": [extract_page_text(html, weights) for html in html_pages]}

    return map_texts(pages, extract_batch, "text string", keep, text="html")


def fit_block_classifier(pages: DataFrame, max_pages: int = 1_000) -> np.ndarray:
    """Fit text feature weights on up to `max_pages` pages, using page structure to label the unambiguous blocks."""
    sampled_ids = (
        pages.select("page_id")
        .distinct()
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(max_pages)
    )
    sample = (
        pages.select("page_id", "html")
        .join(F.broadcast(sampled_ids), "page_id")
        .groupBy("page_id")
        .agg(F.make_valid_utf8(F.max("html")).alias("html"))
    )

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "html"):
            parsed_pages = [
                parse_page(html) for html in to_python_strings(chunk["html"])
            ]
            zones = np.array(
                [zone for page in parsed_pages for zone in assign_zones(page)], int
            )
            features = _extract_text_features(
                [block for page in parsed_pages for block in page.blocks]
            )
            yield {
                "wording": matrix_to_list_array(features[zones != ELSEWHERE]),
                "label": zones[zones != ELSEWHERE] == CORE,
            }

    # The features have low cardinality, so the aggregated table is small enough to collect for any number of pages.
    labelled_blocks = map_batches(
        sample, label_blocks, "wording array<long>, label boolean"
    )
    training_table = (
        labelled_blocks.groupBy("wording", "label")
        .count()
        .orderBy("wording", "label")
        .toArrow()
    )
    features = from_list_array(training_table["wording"])[1].reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    return fit_logistic(
        features,
        training_table["label"].to_numpy(),
        PRIOR_WEIGHTS,
        20.0,
        training_table["count"].to_numpy(),
    )


def extract_page_text(html: str, weights: np.ndarray = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks on the content side of the page's minimum cut."""
    page = parse_page(html)
    zones = assign_zones(page)
    log_odds = (_extract_text_features(page.blocks) @ weights).clip(
        -_MAX_TEXT_LOG_ODDS, _MAX_TEXT_LOG_ODDS
    )
    log_odds += [
        _ZONE_LOG_ODDS[zone] + _link_log_odds(block)
        for zone, block in zip(zones, page.blocks)
    ]
    cost_to_drop, cost_to_keep = (
        (np.logaddexp(0, [log_odds, -log_odds]) * _CAPACITY_SCALE).astype(int).tolist()
    )
    content_mask = find_source_side(
        cost_to_drop, cost_to_keep, _build_smoothness_edges(page.blocks, zones)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _extract_text_features(blocks: list[Block]) -> np.ndarray:
    """Return one row per block: intercept, log-scale word count, sentence-ending flag and copyright-sign flag."""
    rows = [
        (1, block.text.count(" ").bit_length(), block.ends_sentence, "©" in block.text)
        for block in blocks
    ]
    return np.array(rows, int).reshape(-1, len(PRIOR_WEIGHTS))


def _link_log_odds(block: Block) -> float:
    """Return the link density penalty. Headlines are exempt because they often link to their own article."""
    return 0.0 if block.element.tag == "h1" else _LINK_LOG_ODDS * block.link_share


def _build_smoothness_edges(
    blocks: list[Block], zones: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Connect each block to the next one, and to the next two if their elements are the same, siblings or nested."""
    for i, block in enumerate(blocks):
        element_and_parent = (block.element, block.element.parent)
        for j in range(i + 1, min(i + 3, len(blocks))):
            other = blocks[j].element
            is_close = other in element_and_parent or other.parent in element_and_parent
            cost = _ADJACENCY_COST * (j == i + 1) + _PROXIMITY_COST * is_close / (j - i)
            if zones[i] != zones[j]:
                cost *= _ZONE_BORDER_DISCOUNT
            yield i, j, round(cost * _CAPACITY_SCALE)
