"""Compute word shingle sets and their MinHash signatures (Broder, 1997)."""

from __future__ import annotations

import numpy as np

from pledgebook.llm.arrays import (
    KarpRabin,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from pledgebook.llm.words import WhitespaceTokenizer

SHINGLE_WORDS = 5


class Shingler:
    """Convert each text to its distinct shingles, represented as sorted 64-bit hashes.

    A text with fewer than `width` words produces a single shingle of all its words. A text without words produces
    none.
    """

    def __init__(self, width: int = SHINGLE_WORDS) -> None:
        self._width = width
        self._splitter = WhitespaceTokenizer()
        self._hasher = KarpRabin()

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        tokens = self._splitter.split(texts)
        widths = np.minimum(tokens.counts, self._width)
        shingle_counts = np.where(widths > 0, tokens.counts - widths + 1, 0)
        starts = concat_ranges(tokens.offsets[:-1], shingle_counts)
        hashes = self._hasher.read(tokens.hashes).between(
            starts, starts + np.repeat(widths, shingle_counts)
        )
        return [
            distinct(shingles)
            for shingles in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
        ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return one signature per set: its minimum under each of `num_hashes` fixed permutations, or zeros if empty.

    Each value is hashed with its coordinate in the signature, so it identifies a (coordinate, value) pair on its own.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.zeros((len(shingle_sets), num_hashes), np.int64)
    if sizes.any():
        shingles = np.concatenate(shingle_sets)
        non_empty_rows = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty_rows]
        permuted = np.empty_like(shingles)
        for coordinate, odd_multiplier in enumerate(
            mix64(np.arange(1, num_hashes + 1)) | 1
        ):
            np.multiply(shingles, odd_multiplier, out=permuted)
            signatures[non_empty_rows, coordinate] = np.minimum.reduceat(
                permuted, starts
            )
        signatures[non_empty_rows] = mix64(
            mix64(signatures[non_empty_rows]) + np.arange(num_hashes)
        )
    return signatures
