"""Detect documents that contain a benchmark item, even if its passages are reordered or scattered.

A seed is an n-gram of `min_match` words. Documents are joined to items on shared seeds, and pairs with enough overlap
are aligned by greedy string tiling. A document is contaminated if its tiles cover enough of the item.

Document text is never shuffled. One scan reduces each document to the spans that pass a Bloom filter of all benchmark
seeds, since tiles cannot occur elsewhere. The filter has a fixed size, so a larger benchmark only sends more false
positives to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import alias_expressions
from pledgebook.llm.arrays import (
    KarpRabin,
    from_list_array,
    split_list_array,
    to_list_array,
)
from pledgebook.llm.batches import Columns, map_batches, map_texts, row_key
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.llm.selection import exclude_by_key
from pledgebook.llm.tiling import GAP_SENTINEL, greedy_string_tiling
from pledgebook.llm.words import TokenizedTexts, WordTokenizer

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_BLOOM_FILTER_WORDS = 2**19


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Check `documents` (`doc_id`, `text`) against `benchmark` (`item_id`, `text`), returning one row per input row.

    A document is `contaminated` by an item if tiles of at least `min_match` words cover at least `min_coverage` of
    the item's words, ignoring case and punctuation. `n_items` counts such items. `item_id`, `coverage` and the tile
    `spans` (`start` and exclusive `end`, in code points) describe the item with the highest coverage, with ties broken
    by smallest id. A clean document has a null `item_id`, a coverage of 0 and no spans.

    Null and empty texts are clean. Items with fewer than `min_match` words never match. Duplicate items count once,
    duplicate documents produce identical rows, and other columns are ignored.
    """
    excerpts, matches = _find_contaminated_pairs(
        documents, benchmark, min_match, min_coverage
    )
    best_match_expr = (
        "min_by(struct(item_id, coverage, spans), struct(-coverage, item_id, spans))"
    )
    best_matches = matches.groupBy("row_key").agg(
        *alias_expressions(n_items="count(*)", best=best_match_expr)
    )
    return excerpts.join(best_matches, "row_key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.spans, array()) AS spans",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    _, matches = _find_contaminated_pairs(documents, benchmark, min_match, min_coverage)
    return exclude_by_key(documents, matches)


def _find_contaminated_pairs(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return every document's excerpt, and the distinct contaminated (document, item) pairs."""
    items = checkpoint_and_free_shuffle(_prepare_benchmark_items(benchmark, min_match))
    seeds = items.selectExpr("item", "posexplode(seeds) AS (position, seed)")
    excerpts = checkpoint_and_free_shuffle(
        _extract_candidate_excerpts(
            documents, _build_seed_bloom_filter(seeds), min_match
        )
    )
    candidate_docs = excerpts.filter("size(seeds) > 0").dropDuplicates(["row_key"])
    candidate_pairs = (
        candidate_docs.select(
            "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        .join(
            checkpoint_and_free_shuffle(
                _prune_common_seeds(seeds, min_match, min_coverage)
            ),
            "seed",
        )
        .groupBy("row_key", "item", "missing")
        .agg(*alias_expressions(reach="sum(reach)"))
        .filter("reach >= missing")
        .join(candidate_docs.select("row_key", "excerpt", "starts", "ends"), "row_key")
        .join(items.drop("seeds"), "item")
    )
    return excerpts, _tile_candidate_pairs(candidate_pairs, min_match).filter(
        F.col("coverage") >= min_coverage
    )


def _extract_seeds(
    words: TokenizedTexts, hasher: KarpRabin, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of `min_match` words that lies within a single text."""
    starts = np.flatnonzero(words.positions >= min_match - 1) - (min_match - 1)
    return starts, hasher.read(words.hashes).windows(min_match)[starts]


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    tokenizer, hasher = WordTokenizer(), KarpRabin()

    def hash_items(texts: list[str]) -> Columns:
        words = tokenizer.split(texts)
        starts, seeds = _extract_seeds(words, hasher, min_match)
        return {
            "words": to_list_array(words.offsets, words.hashes),
            "seeds": to_list_array(np.searchsorted(starts, words.offsets), seeds),
        }

    distinct_items = benchmark.select("item_id", "text").distinct()
    hashed_items = map_texts(
        distinct_items, hash_items, "words array<long>, seeds array<long>", ["item_id"]
    )
    return hashed_items.withColumn("item", F.monotonically_increasing_id())


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds, packed into 64-bit words."""
    nonzero_words = (
        seeds.groupBy(
            *alias_expressions(word=f"shiftright(seed, 6) & {_BLOOM_FILTER_WORDS - 1}")
        )
        .agg(*alias_expressions(bits="bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
    )
    bits = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bits


def _prune_common_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as the dropped seeds alone cannot reach `min_coverage`.

    This keeps boilerplate, such as a prefix shared by all items, from joining every item to each document that contains
    it. A seed covers at most `reach` of the item's words, and every tiled word lies in a seed the document also has.
    A pair therefore only needs tiling if its total `reach` is at least `missing`, the number of words still required
    after counting those covered by the dropped seeds.
    """
    seeds_by_item = (
        seeds.join(seeds.groupBy("seed").count(), "seed")
        .groupBy("item")
        .agg(
            *alias_expressions(
                ordered="sort_array(collect_list(struct(count, position, seed)), false)"
            )
        )
        .selectExpr(
            "item",
            "ordered.count AS uses",
            "ordered.position AS positions",
            "ordered.seed AS seeds",
        )
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns = {"seeds": [], "reaches": [], "missing": []}
            for frequencies, positions, item_seeds in zip(
                *(
                    split_list_array(batch[name])
                    for name in ("uses", "positions", "seeds")
                )
            ):
                coverage = _cumulative_coverage(positions, min_match)
                required_words = np.searchsorted(
                    np.arange(coverage[-1] + 1) / coverage[-1], min_coverage
                )
                num_pruned = np.count_nonzero(
                    (frequencies > 1) & (coverage[1:] < required_words)
                )
                retained_seeds, counts = np.unique(
                    item_seeds[num_pruned:], return_counts=True
                )
                columns["seeds"].append(retained_seeds)
                columns["reaches"].append(counts * min_match)
                columns["missing"].append(required_words - coverage[num_pruned])
            yield {"item": batch["item"], **columns}

    retained = map_batches(
        seeds_by_item,
        prune_batches,
        "item long, seeds array<long>, reaches array<long>, missing long",
    )
    return retained.selectExpr(
        "item", "missing", "inline(arrays_zip(seeds, reaches)) AS (seed, reach)"
    )


def _cumulative_coverage(positions: np.ndarray, min_match: int) -> np.ndarray:
    """Count the item words covered by the first k seeds in the given order, for k from 0 to `len(positions)`."""
    seed_ranks = np.arange(1, len(positions) + 1)
    first_covering_rank = np.full(len(seed_ranks) + min_match - 1, len(seed_ranks))
    np.minimum.at(
        first_covering_rank,
        positions[:, None] + np.arange(min_match),
        seed_ranks[:, None],
    )
    return np.bincount(first_covering_rank, minlength=len(seed_ranks) + 1).cumsum()


def _extract_candidate_excerpts(
    documents: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract each document's `seeds` that pass the filter and the words they cover, with `GAP_SENTINEL` at gaps."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)
    tokenizer, hasher = WordTokenizer(), KarpRabin()

    def extract_excerpts(texts: list[str]) -> Columns:
        words = tokenizer.split(texts)
        starts, seeds = _extract_seeds(words, hasher, min_match)
        hits = np.flatnonzero(
            broadcast_filter.value[(seeds >> 6) & (_BLOOM_FILTER_WORDS - 1)]
            >> (seeds & 63)
            & 1
        )
        is_covered = np.zeros(len(words.hashes), bool)
        is_covered[starts[hits, None] + np.arange(min_match)] = True
        word_indices = np.flatnonzero(
            is_covered | (np.roll(is_covered, 1) & (words.positions > 0))
        )
        offsets = np.searchsorted(word_indices, words.offsets)
        return {
            "seeds": to_list_array(
                np.searchsorted(starts[hits], words.offsets), seeds[hits]
            ),
            "excerpt": to_list_array(
                offsets,
                np.where(
                    is_covered[word_indices], words.hashes[word_indices], GAP_SENTINEL
                ),
            ),
            "starts": to_list_array(offsets, words.local(words.starts, word_indices)),
            "ends": to_list_array(offsets, words.local(words.ends, word_indices)),
        }

    schema = (
        "seeds array<long>, excerpt array<long>, starts array<long>, ends array<long>"
    )
    return map_texts(
        documents.select("doc_id", row_key(), "text"),
        extract_excerpts,
        schema,
        ["doc_id", "row_key"],
    )


def _tile_candidate_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            covered_counts, spans = [], []
            columns = (
                split_list_array(batch[name])
                for name in ("words", "excerpt", "starts", "ends")
            )
            for item, excerpt, starts, ends in zip(*columns):
                tiles = sorted(
                    (offset, length)
                    for _, offset, length in greedy_string_tiling(
                        item, excerpt, min_match
                    )
                )
                covered_counts.append(sum(length for _, length in tiles))
                spans.append(
                    [
                        (starts[offset], ends[offset + length - 1])
                        for offset, length in tiles
                    ]
                )
            coverage = np.array(covered_counts) / np.diff(
                from_list_array(batch["words"])[0]
            )
            yield {
                "row_key": batch["row_key"],
                "item_id": batch["item_id"],
                "coverage": coverage,
                "spans": spans,
            }

    id_type = pairs.schema["item_id"].dataType.simpleString()
    spans_type = "array<struct<start: long, end: long>>"
    return map_batches(
        pairs,
        tile_batches,
        f"row_key binary, item_id {id_type}, coverage double, spans {spans_type}",
    )
