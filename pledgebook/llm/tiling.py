"""Running Karp-Rabin Greedy String Tiling (RKR-GST; Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pledgebook.llm.arrays import KarpRabin

# Tiled words are overwritten with these sentinels, which never match anything in the other sequence.
_TILED_PATTERN_SENTINEL = 0
GAP_SENTINEL = 1

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of untiled words until no run of at least `min_match` words remains.

    Ties are broken by the earliest position in the pattern, then in the text. Long matches are searched for first,
    and the search length is halved once they are exhausted.
    """
    pattern, text, tiles = pattern.copy(), text.copy(), []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            (-length, pattern_start, text_start)
            for pattern_start, text_start, length in _find_maximal_matches(
                pattern, text, search_length
            )
        )
        while heap:
            negative_length, pattern_start, text_start = heapq.heappop(heap)
            pattern_slice = pattern[pattern_start : pattern_start - negative_length]
            text_slice = text[text_start : text_start - negative_length]
            is_untiled = pattern_slice == text_slice
            if is_untiled.all():
                tiles.append(Tile(pattern_start, text_start, -negative_length))
                pattern_slice[:], text_slice[:] = _TILED_PATTERN_SENTINEL, GAP_SENTINEL
                continue
            for start, end in (
                np.flatnonzero(np.diff(is_untiled, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, pattern_start + start, text_start + start)
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[Tile]:
    """Yield the common runs of at least `search_length` words that can't be extended in either direction.

    Windows are indexed by both hash and preceding word, so matches that start mid-run are skipped in one step.
    """
    window_index = defaultdict(lambda: defaultdict(list))
    for pattern_start, (window_hash, prev_word) in enumerate(
        _hash_windows(pattern, search_length, _TILED_PATTERN_SENTINEL)
    ):
        window_index[window_hash][prev_word].append(pattern_start)
    for text_start, (window_hash, prev_word) in enumerate(
        _hash_windows(text, search_length, GAP_SENTINEL)
    ):
        for pattern_prev_word, pattern_starts in window_index.get(
            window_hash, {}
        ).items():
            for pattern_start in (
                pattern_starts if pattern_prev_word != prev_word else ()
            ):
                max_length = min(len(pattern) - pattern_start, len(text) - text_start)
                length = int(
                    np.append(
                        pattern[pattern_start : pattern_start + max_length]
                        == text[text_start : text_start + max_length],
                        False,
                    ).argmin()
                )
                if length >= search_length:
                    yield Tile(pattern_start, text_start, length)


def _hash_windows(
    words: np.ndarray, window_size: int, start_sentinel: int
) -> Iterator[tuple[int, int]]:
    return zip(
        KarpRabin().read(words).windows(window_size).tolist(),
        [start_sentinel, *words.tolist()],
    )
