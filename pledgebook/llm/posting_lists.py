"""Inverted index over a block of MinHash signatures, used to find and verify near-duplicate candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from pledgebook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

_LISTS_PER_SKIP = 24


def compute_match_threshold(
    num_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the highest collision threshold (at least 1) that meets `false_negative_rate` at this `similarity`."""
    probabilities = (
        math.comb(num_hashes, collisions)
        * similarity**collisions
        * (1 - similarity) ** (num_hashes - collisions)
        for collisions in range(num_hashes)
    )
    return max(
        sum(
            cumulative <= false_negative_rate
            for cumulative in accumulate(probabilities)
        ),
        1,
    )


class PostingLists:
    """Inverted index from each (coordinate, value) pair to the sorted rows whose signature contains it."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._rows = len(signatures)
        pair_ids, pairs = pd.factorize(signatures.ravel())
        self._pairs = pd.Index(pairs)
        # Store all posting lists in one sorted array so that a single binary search call can probe many of them.
        # List 0 is always empty and represents pairs that are not in the index.
        entries = (pair_ids.reshape(signatures.shape) + 1) * self._rows + np.arange(
            self._rows
        )[:, None]
        self._entries = np.append(np.sort(entries, axis=None), np.iinfo(np.int64).max)
        self._lengths = np.bincount(pair_ids + 1, minlength=1)
        self._starts = lengths_to_offsets(self._lengths)

    def lists_of(self, signatures: np.ndarray) -> np.ndarray:
        """Return the posting list IDs for each signature, shortest list first."""
        list_ids = (
            self._pairs.get_indexer(signatures.ravel()).reshape(signatures.shape) + 1
        )
        return np.take_along_axis(
            list_ids, self._lengths[list_ids].argsort(axis=1), axis=1
        )

    def colliding_rows(
        self, list_ids: np.ndarray, threshold: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible rows that appear in at least `threshold` posting lists (Sarawagi and Kirpal, 2004).

        Any such row must appear outside the `threshold - 1` longest lists, so only the prefix of short lists is
        merged. The long lists are then binary-searched for the candidates that can still reach the threshold.
        """
        prefix, long_lists = np.split(list_ids, [len(list_ids) - threshold + 1])
        merged = np.sort(
            self._entries[concat_ranges(self._starts[prefix], self._lengths[prefix])]
            % self._rows
        )
        merged = merged[is_eligible[merged]]
        run_starts = find_run_starts(merged)
        rows = merged[run_starts]
        collisions = np.diff(run_starts, append=len(merged))
        while len(rows) and collisions.min() < threshold:
            list_batch = long_lists[:_LISTS_PER_SKIP]
            long_lists = long_lists[_LISTS_PER_SKIP:]
            search_keys = list_batch[:, None] * self._rows + rows
            collisions += (
                self._entries[np.searchsorted(self._entries, search_keys)]
                == search_keys
            ).sum(axis=0)
            can_reach_threshold = collisions + len(long_lists) >= threshold
            rows = rows[can_reach_threshold]
            collisions = collisions[can_reach_threshold]
        return rows


def verify_candidate_pairs(
    block: pa.Table, threshold: int, min_jaccard_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges between components linked by a probe row and an indexed row, verified by exact Jaccard similarity.

    `block` has the columns `is_host` (true for indexed rows, false for probe rows), `component`, `signature` and
    `shingles`. Rows already in the same component are not compared, so there are fewer edges than rows.
    """
    block = block.sort_by([("is_host", "descending")])
    num_indexed = int(block["is_host"].to_numpy().sum())
    if not num_indexed:
        return
    signatures = from_list_array(block["signature"])[1].reshape(len(block), -1)
    offsets, shingles = from_list_array(block["shingles"])
    shingles, vocabulary = pd.factorize(shingles)
    sizes = np.diff(offsets)
    components = block["component"].to_numpy().copy()
    index = PostingLists(signatures[:num_indexed])
    in_probe = np.zeros(len(vocabulary), bool)

    for probe_row, list_ids in enumerate(
        index.lists_of(signatures[num_indexed:]), start=num_indexed
    ):
        min_sizes = np.minimum(sizes[:num_indexed], sizes[probe_row])
        max_sizes = np.maximum(sizes[:num_indexed], sizes[probe_row])
        is_eligible = (components[:num_indexed] != components[probe_row]) & (
            100 * min_sizes >= min_jaccard_percent * max_sizes
        )
        candidates = index.colliding_rows(list_ids, threshold, is_eligible)
        if not len(candidates):
            continue
        probe_shingles = shingles[offsets[probe_row] : offsets[probe_row + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlaps
            >= min_jaccard_percent
            * (sizes[candidates] + len(probe_shingles) - overlaps)
        ]
        root, *others = sorted(
            {int(components[probe_row]), *components[matches].tolist()}
        )
        if others:
            components[np.isin(components, others)] = root
            yield from ((other, root) for other in others)
