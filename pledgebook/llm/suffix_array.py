"""External-memory suffix array construction for string collections, column by column with sequential I/O.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Each round consumes one more symbol from the end of every string, inserts the
suffixes that start there into the collection's Burrows-Wheeler transform (BWT), and updates the adjacent LCP values.
A round scans one file and writes the next, so only one collection's arrays are in memory at a time.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from pledgebook.llm.arrays import lengths_to_offsets

# Sentinel that marks the start of a string in the BWT. This byte never occurs in UTF-8.
_STRING_START = 0xFF

MAX_STRING_BYTES = 2**16 - 1

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SortedSuffixes(NamedTuple):
    """A collection's non-empty suffixes in ascending order, each with its LCP in bytes with the previous suffix."""

    strings: np.ndarray
    starts: np.ndarray
    common_prefixes: np.ndarray


def build_suffix_arrays(
    collections: list[list[bytes]], scratch_dir: str
) -> Iterator[SortedSuffixes]:
    """Yield the suffix array of each collection. Equal suffixes are ordered by string index.

    A collection stays in the scratch files until it and all earlier collections are complete, so pass those with short
    strings first. The files go in a temporary subdirectory of `scratch_dir` (a path or URI), which is deleted on exit.
    """
    fs, base_dir = FileSystem.from_uri(to_arrow_uri(scratch_dir))
    temp_dir = f"{base_dir}/suffixes-{uuid.uuid4().hex}"
    builders = deque(_SuffixArrayBuilder(strings) for strings in collections)
    fs.create_dir(temp_dir)
    try:
        with fs.open_output_stream(f"{temp_dir}/0") as sink:
            for builder in builders:
                _write(sink, *builder.start())
        completed_rounds = 0
        while builders:
            with (
                fs.open_input_stream(f"{temp_dir}/{completed_rounds}") as source,
                fs.open_output_stream(f"{temp_dir}/{completed_rounds + 1}") as sink,
            ):
                while builders and builders[0].rounds <= completed_rounds:
                    completed_builder = builders.popleft()
                    yield completed_builder.finish(
                        *_read_rows(source, completed_builder.rows)
                    )
                for builder in builders:
                    _write(
                        sink, *builder.insert_column(*_read_rows(source, builder.rows))
                    )
            fs.delete_file(f"{temp_dir}/{completed_rounds}")
            completed_rounds += 1
    finally:
        fs.delete_dir(temp_dir)


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to a URI or absolute path that Arrow can open. Spark paths aren't percent-encoded."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return os.path.abspath(path)
    return _ARROW_SCHEMES.get(scheme, scheme) + quote(path[len(scheme) :], safe=":/@")


def _write(sink: pa.NativeFile, bwt: np.ndarray, lcp: np.ndarray) -> None:
    sink.write(bwt)
    sink.write(lcp)


def _read_rows(source: pa.NativeFile, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(source.read(num_rows), np.uint8), np.frombuffer(
        source.read(2 * num_rows), np.uint16
    )


class _SuffixArrayBuilder:
    """One collection's state between rounds: its unfinished strings and the rows of their longest inserted suffixes.

    Each row represents a suffix, and the BWT stores the byte that precedes it. The empty suffixes occupy the first
    rows. A trailing sentinel row, which belongs to no string, ensures that every suffix has a next row.
    """

    def __init__(self, strings: list[bytes]) -> None:
        self._content = np.frombuffer(
            b"".join(bytes([_STRING_START]) + string for string in strings), np.uint8
        )
        self._offsets = lengths_to_offsets([1 + len(string) for string in strings])
        self._count = len(strings)
        self._cursors, self._places = self._offsets[1:] - 1, np.arange(self._count)
        self.rows = self._count + 1
        self.rounds = max(map(len, strings))

    def start(self) -> tuple[np.ndarray, np.ndarray]:
        return np.append(
            self._content[self._cursors], np.uint8(_STRING_START)
        ), np.zeros(self.rows, np.uint16)

    def insert_column(
        self, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unfinished = self._content[self._cursors] != _STRING_START
        cursors = self._cursors[is_unfinished]
        active_rows = self._places[is_unfinished]
        if not len(active_rows):
            return bwt, lcp

        # Prepending the same byte preserves suffix order, so a stable sort of the BWT ranks the extended suffixes.
        bwt_order = np.argsort(bwt, kind="stable")
        insertion_order = np.argsort(bwt[active_rows], kind="stable")
        is_extended = np.zeros(len(bwt), bool)
        is_extended[active_rows] = True
        ranks = np.empty_like(active_rows)
        ranks[insertion_order] = np.flatnonzero(is_extended.take(bwt_order))

        # A new suffix's neighbours come from the nearest rows with the same BWT byte. Its LCP with each is 1 plus the
        # minimum LCP over the range up to that row. Reversing the bounds makes every unused third range empty.
        prev_rows = bwt_order[ranks - 1]
        next_rows = bwt_order[ranks + 1]
        has_prev = bwt[prev_rows] == bwt[active_rows]
        has_next = bwt[next_rows] == bwt[active_rows]
        bounds = (
            np.column_stack(
                [
                    np.where(has_prev, prev_rows, active_rows),
                    active_rows,
                    np.where(has_next, next_rows, active_rows),
                ]
            )
            + 1
        )
        min_lcp = np.minimum.reduceat(lcp, bounds[::-1].ravel()).reshape(-1, 3)[::-1]

        new_rows = self._count + ranks
        self.rows += len(active_rows)
        is_existing = np.ones(self.rows, bool)
        is_existing[new_rows] = False
        new_bwt = np.empty(self.rows, np.uint8)
        new_lcp = np.empty(self.rows, np.uint16)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[new_rows] = self._content[cursors - 1]
        new_lcp[new_rows] = (min_lcp[:, 0] + 1) * has_prev
        new_lcp[new_rows + 1] = (min_lcp[:, 1] + 1) * has_next
        self._cursors, self._places = (
            cursors[insertion_order] - 1,
            new_rows[insertion_order],
        )
        return new_bwt, new_lcp

    def finish(self, bwt: np.ndarray, lcp: np.ndarray) -> SortedSuffixes:
        """Recover the suffix array from the final BWT by following the LF mapping backwards through every string."""
        lf_mapping = np.empty(self.rows, int)
        lf_mapping[np.argsort(bwt, kind="stable")] = self._count + np.arange(self.rows)
        positions = np.empty(self.rows, int)
        cursors = self._offsets[1:] - 1
        active_rows = np.arange(self._count)
        while len(active_rows):
            is_unfinished = bwt[active_rows] != _STRING_START
            cursors = cursors[is_unfinished]
            active_rows = lf_mapping[active_rows[is_unfinished]]
            positions[active_rows] = cursors
            cursors = cursors - 1
        positions = positions[self._count : -1]
        string_indices = np.searchsorted(self._offsets, positions) - 1
        return SortedSuffixes(
            string_indices,
            positions - self._offsets[string_indices] - 1,
            lcp[self._count : -1],
        )
