"""Splits byte strings into segments so that identical windows fall into segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the smallest hash. It
depends only on the window's content. A segment is a run of consecutive windows that share an anchor, so every
window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from pledgebook.llm.arrays import (
    KarpRabin,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_by_size,
)

# Sentinel anchor start for a segment whose windows have their anchor at different positions. Only such a segment can
# contain duplicate windows.
MULTIPLE_LOCATIONS = -1

_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = 2**32 - 1


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment. `anchor_starts` are relative to the start of the segment."""

    strings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    anchor_starts: np.ndarray


class AnchorSegmenter:
    """Splits strings into segments shorter than `2 * window` bytes, processing the input in bounded chunks."""

    def __init__(self, window: int, anchor_bytes: int) -> None:
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._choices = window - anchor_bytes + 1
        self._hasher = KarpRabin()

    def cut(self, strings: list[bytes]) -> Iterator[Segments]:
        window_counts = np.array([len(string) for string in strings]) - (
            self._window - 1
        )
        chunk_counts = -(-window_counts.clip(0) // _WINDOWS_PER_BATCH)
        string_indices = np.repeat(np.arange(len(strings)), chunk_counts)
        chunk_starts = concat_ranges(0, chunk_counts) * _WINDOWS_PER_BATCH
        chunk_sizes = np.minimum(
            window_counts[string_indices] - chunk_starts, _WINDOWS_PER_BATCH
        ) + (self._window - 1)
        for batch_slice in split_by_size(chunk_sizes, _WINDOWS_PER_BATCH):
            spans = zip(
                string_indices[batch_slice],
                chunk_starts[batch_slice],
                chunk_sizes[batch_slice],
            )
            segments = self._cut_stretches(
                [strings[index][start : start + size] for index, start, size in spans]
            )
            chunk_indices = batch_slice.start + segments.strings
            yield segments._replace(
                strings=string_indices[chunk_indices],
                starts=segments.starts + chunk_starts[chunk_indices],
            )

    def _cut_stretches(self, chunks: list[bytes]) -> Segments:
        content = b"".join(chunks)
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        hashes = self._hasher.read(np.frombuffer(content, np.uint8)).windows(
            self._anchor_bytes
        )
        anchor_positions = (
            _sliding_minimum(
                (hashes & ~_POSITION_MASK) | np.arange(len(hashes)), self._choices
            )
            & _POSITION_MASK
        )

        # A run of windows ends where the anchor changes or where windows start to overlap the next chunk.
        run_starts = find_run_starts(anchor_positions)
        window_limits = offsets[1:] - (self._window - 1)
        boundaries = distinct(
            np.concatenate(
                [
                    run_starts[find_run_starts(hashes[anchor_positions[run_starts]])],
                    offsets[:-1],
                    window_limits,
                ]
            )
        )
        chunk_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        segment_counts = np.where(
            boundaries[:-1] < window_limits[chunk_indices],
            -(-np.diff(boundaries) // self._choices),
            0,
        )
        starts = (
            np.repeat(boundaries[:-1], segment_counts)
            + concat_ranges(0, segment_counts) * self._choices
        )
        last_window_starts = (
            np.minimum(
                starts + self._choices, np.repeat(boundaries[1:], segment_counts)
            )
            - 1
        )
        chunk_indices = np.repeat(chunk_indices, segment_counts)
        ends = last_window_starts + self._window

        digests = [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return Segments(
            strings=chunk_indices,
            starts=starts - offsets[chunk_indices],
            lengths=ends - starts,
            anchors=hashes[anchor_positions[starts]],
            digests=np.array(digests, np.uint64).view(np.int64),
            anchor_starts=np.where(
                anchor_positions[starts] == anchor_positions[last_window_starts],
                anchor_positions[starts] - starts,
                MULTIPLE_LOCATIONS,
            ),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
