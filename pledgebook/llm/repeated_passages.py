"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

Removes every long byte string that occurs more than once in a corpus. Building a single suffix array column by
column would take one pass over the corpus per byte of its longest text. Instead, texts are split into short segments
such that identical windows fall in segments with the same anchor. Spark groups the segments by anchor, and each task
builds the suffix arrays for its groups. A window is a duplicate if its suffix shares a prefix of at least the window
length with an adjacent suffix in the array.

Only digests are shuffled until it is known which segments share an anchor. Identical segments are deduplicated before
suffix sorting, and a group needs no suffix array if each of its segments has an exact duplicate. A skewed anchor with
too many distinct segments, such as one in a widely quoted passage, is split by re-segmenting with longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.functions.expressions import alias_expressions
from pledgebook.llm.anchors import MULTIPLE_LOCATIONS, AnchorSegmenter
from pledgebook.llm.arrays import lengths_to_offsets, find_run_starts, split_by_size
from pledgebook.llm.batches import (
    Columns,
    iter_chunks,
    quoted_col,
    map_batches,
    map_groups,
    row_key,
)
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.llm.suffix_array import MAX_STRING_BYTES, build_suffix_arrays
from pledgebook.session import get_shared_folder

_COLLECTION_BYTES = 2**16
_CONTENT_EXPR = "binary(coalesce(make_valid_utf8(text), '')) AS content"
_SPAN_ROW_SCHEMA = "row_key binary, start long, end long"

# A hex ID delimited by two bytes that never occur in valid UTF-8.
_ANCHOR_TAG_FORMAT = b"\xfe%x\xfd"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Deduplication settings. `window` is the minimum match length in bytes; the rest don't affect the result.

    An anchor with more than `max_group` distinct segments is split, and each task sorts about `task_bytes` of
    segments. Temporary files are written to `scratch_dir` (by default the session's shared folder) and deleted when
    the task ends.
    """

    window: int = 400
    max_group: int = 1024
    task_bytes: int = 2**20
    scratch_dir: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.window <= MAX_STRING_BYTES // 2:
            raise ValueError(f"The window must have 1 to {MAX_STRING_BYTES // 2} bytes")

    @property
    def anchor_lengths(self) -> list[int]:
        """Increasing anchor lengths. The last is the window length, at which an anchor's segments are all identical."""
        return sorted(
            {math.ceil(self.window * fraction) for fraction in (0.7, 0.96, 1)}
        )


def remove_repeated_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove duplicated passages from each row's `text`.

    Returns the `keep` columns of every row, the original size `n_bytes`, the removed `spans` and the `remaining` bytes.

    A UTF-8 byte is removed if it lies in a window that also occurs at any other position in the input, in the same
    text or another, overlapping or not. All occurrences are removed, so duplicate rows lose all their windows. Spans
    are maximal, with a `start` and an exclusive `end` in bytes. They may split a multi-byte character, which is why
    `remaining` is binary.

    Null text is treated as empty, and texts shorter than the window are unchanged. IDs may be null or duplicated. An
    output column replaces a `keep` column of the same name.
    """
    config = replace(
        config,
        scratch_dir=config.scratch_dir or get_shared_folder(documents.sparkSession),
    )
    strings_df = documents.select(
        row_key(), F.lit(0).cast("long").alias("offset"), F.expr(_CONTENT_EXPR)
    )
    spans_df = reduce(DataFrame.union, _find_repeated_spans(strings_df, config))
    spans_by_row_df = checkpoint_and_free_shuffle(
        spans_df.groupBy("row_key").agg(
            *alias_expressions(covered="sort_array(collect_set(array(start, end)))")
        )
    )

    result_schema = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, remaining binary"
    )
    passthrough_col = F.struct(
        *(quoted_col(name) for name in keep if name.lower() not in result_schema.names)
    ).alias("kept")
    texts_df = documents.select(row_key(), passthrough_col, F.expr(_CONTENT_EXPR)).join(
        spans_by_row_df.hint("shuffle_hash"), "row_key", "left"
    )
    return map_batches(
        texts_df,
        _remove_spans_from_batches,
        StructType([texts_df.schema["kept"], *result_schema]),
    ).select("kept.*", *result_schema.names)


def _find_repeated_spans(
    strings_df: DataFrame, config: PassageDedupConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans covering the duplicate windows. Each input row is a text's `content` at an `offset`."""
    for anchor_bytes in config.anchor_lengths:
        segments_df = checkpoint_and_free_shuffle(
            _split_into_segments(
                strings_df, AnchorSegmenter(config.window, anchor_bytes)
            )
        )
        occurrences_expr = f"sum(IF(anchor_start = {MULTIPLE_LOCATIONS}, 2, 1))"
        repeated_anchors_df = (
            segments_df.groupBy("anchor")
            .agg(*alias_expressions(uses=occurrences_expr))
            .filter("uses > 1")
        )
        segments_df = checkpoint_and_free_shuffle(
            segments_df.join(
                checkpoint_and_free_shuffle(repeated_anchors_df.select("anchor")).hint(
                    "shuffle_hash"
                ),
                "anchor",
            )
        )
        variants_df = checkpoint_and_free_shuffle(
            segments_df.groupBy("anchor", "digest").agg(
                *alias_expressions(
                    copies="count(*)",
                    place="min(struct(row_key, offset, start, length, anchor_start))",
                )
            )
        )
        exact_duplicates_df = segments_df.join(
            variants_df.filter("copies > 1"), ["anchor", "digest"], "left_semi"
        )
        yield exact_duplicates_df.selectExpr(
            "row_key", "start", "start + length AS end"
        )

        unresolved_groups_df = (
            variants_df.groupBy("anchor")
            .agg(*alias_expressions(size="count(*)", rarest="min(copies)"))
            .filter("rarest = 1")
        )
        contents_df = checkpoint_and_free_shuffle(
            _join_variant_contents(
                variants_df.join(
                    checkpoint_and_free_shuffle(unresolved_groups_df), "anchor"
                ),
                strings_df,
            )
        )
        is_skewed = (F.col("size") > config.max_group) & F.lit(
            anchor_bytes < config.window
        )
        bytes_by_skew_flag = dict(
            contents_df.groupBy(is_skewed).agg(F.sum(F.length("content"))).collect()
        )
        if False in bytes_by_skew_flag:
            yield checkpoint_and_free_shuffle(
                _find_repeats_in_groups(
                    contents_df.filter(~is_skewed),
                    bytes_by_skew_flag[False],
                    anchor_bytes,
                    config,
                )
            )
        if True not in bytes_by_skew_flag:
            return
        strings_df = contents_df.filter(is_skewed).select(
            "row_key", "offset", "content"
        )


def _split_into_segments(
    strings_df: DataFrame, segmenter: AnchorSegmenter
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "content"):
            for segments in segmenter.cut(chunk["content"].to_pylist()):
                offsets = chunk["offset"].to_numpy()[segments.strings]
                yield {
                    "row_key": chunk["row_key"].take(segments.strings),
                    "offset": offsets,
                    "start": offsets + segments.starts,
                    "length": segments.lengths,
                    "anchor": segments.anchors,
                    "digest": segments.digests,
                    "anchor_start": segments.anchor_starts,
                }

    schema = "row_key binary, offset long, start long, length long, anchor long, digest long, anchor_start long"
    return map_batches(strings_df, segment_batches, schema)


def _join_variant_contents(variants_df: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Fetch each distinct segment's bytes from its representative occurrence (`place`).

    The result has the columns of `strings_df`, so it can be segmented again.
    """
    lookups_df = variants_df.groupBy("place.row_key", "place.offset").agg(
        *alias_expressions(
            wanted="collect_list(struct(anchor, size, place.start, place.length, place.anchor_start))"
        )
    )

    def extract_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "content"):
            source_rows = chunk["wanted"].value_parent_indices().to_numpy()
            anchors, sizes, starts, lengths, anchor_starts = map(
                np.asarray, chunk["wanted"].flatten().flatten()
            )
            contents, local_starts = (
                chunk["content"].to_pylist(),
                starts - chunk["offset"].to_numpy()[source_rows],
            )
            yield {
                "row_key": chunk["row_key"].take(source_rows),
                "offset": starts,
                "anchor": anchors,
                "anchor_start": anchor_starts,
                "size": sizes,
                "content": [
                    contents[row][start:end]
                    for row, start, end in zip(
                        source_rows, local_starts, local_starts + lengths
                    )
                ],
            }

    joined_df = strings_df.join(
        checkpoint_and_free_shuffle(lookups_df).hint("shuffle_hash"),
        ["row_key", "offset"],
    )
    schema = "row_key binary, offset long, anchor long, anchor_start long, size long, content binary"
    return map_batches(joined_df, extract_contents, schema).distinct()


def _find_repeats_in_groups(
    segments_df: DataFrame,
    total_bytes: int,
    anchor_bytes: int,
    config: PassageDedupConfig,
) -> DataFrame:
    num_tasks = math.ceil(total_bytes / config.task_bytes)
    # Suffix sorting is expensive per byte, so set the partition count explicitly instead of relying on shuffle size.
    partitioned_df = segments_df.withColumn(
        "task", F.pmod(F.xxhash64("anchor"), F.lit(num_tasks))
    ).repartition(2 * num_tasks, "task")
    return map_groups(
        partitioned_df,
        ["task"],
        lambda group: _find_repeated_windows(group, anchor_bytes, config),
        _SPAN_ROW_SCHEMA,
    )


def _sort_groups_by_length(segments: pa.Table) -> pa.Table:
    """Sort anchor groups by their longest segment so that groups of similar length are batched together.

    Building a collection's suffix array takes one iteration per byte of its longest string.
    """
    group_ids = np.unique(segments["anchor"].to_numpy(), return_inverse=True)[1]
    max_lengths = np.zeros(len(segments), np.int32)
    np.maximum.at(
        max_lengths, group_ids, pc.binary_length(segments["content"]).to_numpy()
    )
    return segments.take(np.lexsort((group_ids, max_lengths[group_ids])))


def _replace_anchors_with_tags(segments: pa.Table, anchor_bytes: int) -> list[bytes]:
    """Replace each segment's anchor with a short tag, saving one suffix array iteration per byte removed.

    Identical anchors get identical tags and every window contains its segment's anchor, so the same windows still
    match. A group is left unchanged if any of its segments contains the anchor at multiple positions.
    """
    anchors = segments["anchor"].to_numpy()
    starts = segments["anchor_start"].to_numpy()
    contents = segments["content"].to_pylist()
    tag_ids = {}
    for row in np.flatnonzero(~np.isin(anchors, anchors[starts == MULTIPLE_LOCATIONS])):
        content = contents[row]
        start = starts[row]
        end = starts[row] + anchor_bytes
        tag = _ANCHOR_TAG_FORMAT % tag_ids.setdefault(content[start:end], len(tag_ids))
        contents[row] = content[:start] + tag + content[end:]
    return contents


def _find_repeated_windows(
    segments: pa.Table, anchor_bytes: int, config: PassageDedupConfig
) -> Columns:
    """Build suffix arrays over whole anchor groups and return a span for each run of duplicate windows."""
    segments = _sort_groups_by_length(segments)
    contents = _replace_anchors_with_tags(segments, anchor_bytes)
    lengths = np.array([len(content) for content in contents])
    window_lengths = (
        config.window + lengths - pc.binary_length(segments["content"]).to_numpy()
    )
    offsets = lengths_to_offsets(lengths + 1)
    group_bounds = np.append(
        find_run_starts(segments["anchor"].to_numpy()), len(segments)
    )
    collection_starts = [
        group_bounds[part.start]
        for part in split_by_size(np.diff(offsets[group_bounds]), _COLLECTION_BYTES)
    ]
    collections = [
        contents[start:end]
        for start, end in zip(
            collection_starts, [*collection_starts[1:], len(segments)]
        )
    ]

    is_repeated = np.zeros(offsets[-1], bool)
    for suffix_array, collection_start in zip(
        build_suffix_arrays(collections, config.scratch_dir),
        collection_starts,
        strict=True,
    ):
        segment_indices = collection_start + suffix_array.strings
        matches_previous = (
            suffix_array.common_prefixes >= window_lengths[segment_indices]
        )
        matched_rows = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        is_repeated[
            offsets[segment_indices[matched_rows]] + suffix_array.starts[matched_rows]
        ] = True

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    shifts = segments["offset"].to_numpy()[segment_indices] - offsets[segment_indices]
    row_keys = segments["row_key"].combine_chunks().take(segment_indices)
    return {
        "row_key": row_keys,
        "start": starts + shifts,
        "end": stops + shifts + (config.window - 1),
    }


def _remove_spans_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "content"):
        contents = chunk["content"].to_pylist()
        spans = [
            _merge_spans(raw_spans or []) for raw_spans in chunk["covered"].to_pylist()
        ]
        remaining = [
            _remove_spans(content, row_spans)
            for content, row_spans in zip(contents, spans)
        ]
        yield {
            "kept": chunk["kept"],
            "n_bytes": list(map(len, contents)),
            "spans": spans,
            "remaining": remaining,
        }


def _merge_spans(sorted_spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
