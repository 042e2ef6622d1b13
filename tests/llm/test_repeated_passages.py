"""Test suffix arrays and repeated passage removal against brute-force suffix sorting and window counting."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm.anchors import AnchorSegmenter
from pledgebook.llm.repeated_passages import (
    PassageDedupConfig,
    remove_repeated_passages,
)
from pledgebook.llm.suffix_array import to_arrow_uri, build_suffix_arrays
from tests.llm.corpus_rows import (
    create_documents_df,
    edge_case_documents,
    generate_text,
)

strings = st.lists(
    st.text("ab\x00é", max_size=14).map(str.encode), min_size=1, max_size=6
)


def reference_repeated_passages(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(content[i : i + window])
        for content in contents
        for i in range(len(content) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), content in zip(rows, contents):
        is_removed = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if window_counts[hash(content[i : i + window])] > 1:
                is_removed[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
        expected[
            doc_id,
            len(content),
            tuple(zip(boundaries[0::2], boundaries[1::2])),
            remaining,
        ] += 1
    return expected


def run_passage_removal(spark, rows, config):
    result_rows = remove_repeated_passages(
        create_documents_df(spark, rows), config
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.remaining))
        for row in result_rows
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(strings, min_size=1, max_size=3))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, collections):
    scratch_dir = tmp_path_factory.mktemp("scratch")
    for suffix_array, contents in zip(
        build_suffix_arrays(collections, str(scratch_dir)), collections, strict=True
    ):
        sorted_entries = sorted(
            (content[offset:], index, offset)
            for index, content in enumerate(contents)
            for offset in range(len(content))
        )
        suffixes = [suffix for suffix, _, _ in sorted_entries]
        assert list(zip(suffix_array.strings, suffix_array.starts)) == [
            (index, offset) for _, index, offset in sorted_entries
        ]
        assert list(suffix_array.common_prefixes) == [
            len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
    assert not list(scratch_dir.iterdir())


def test_scratch_dir_accepts_spark_style_uris(tmp_path):
    assert to_arrow_uri("s3a://bucket/shared") == "s3://bucket/shared"
    assert to_arrow_uri("hdfs://host:8020/shared") == "hdfs://host:8020/shared"
    (suffix_array,) = build_suffix_arrays([[b"ba"]], f"file:{tmp_path}/shared földer")
    assert list(suffix_array.starts) == [1, 0] and (tmp_path / "shared földer").is_dir()


@settings(max_examples=100, deadline=None)
@given(strings, st.integers(1, 6))
def test_each_window_maps_to_one_segment_with_content_defined_anchor(
    contents, anchor_bytes
):
    positions, anchor_by_window = [], {}
    for segments in AnchorSegmenter(6, anchor_bytes).cut(contents):
        for index, start, length, anchor in zip(
            segments.strings, segments.starts, segments.lengths, segments.anchors
        ):
            for offset in range(start, start + length - 5):
                positions.append((index, offset))
                assert (
                    anchor_by_window.setdefault(
                        contents[index][offset : offset + 6], anchor
                    )
                    == anchor
                )
    assert positions == [
        (index, offset)
        for index, content in enumerate(contents)
        for offset in range(len(content) - 5)
    ]


def test_default_config_handles_duplicates_near_misses_and_edge_cases(spark):
    passage = generate_text(120, seed=1)
    other_passage = generate_text(120, seed=2)
    long_text = edge_case_documents()[4][1]
    texts = [
        f"{generate_text(40, seed=3)} {passage} {generate_text(40, seed=4)}",
        f"{passage[:450]}é{passage[450:]}",
        f"<{other_passage[:400]}>",
        f"[{other_passage[:400]}]",
        f"<{other_passage[500:899]}>",
        f"[{other_passage[500:899]}]",
        f"{generate_text(70, seed=5)} and again {generate_text(70, seed=5)}",
        "x" * 400,
        "y" * 401,
        "ähnlich " * 300,
        long_text[65_300:65_900],
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert run_passage_removal(
        spark, rows, PassageDedupConfig()
    ) == reference_repeated_passages(rows, 400)


def test_splits_skewed_anchor_groups_without_missing_duplicates(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    rows = [
        (doc_id, f"{generate_noise()}a line that very many quote{generate_noise()}")
        for doc_id in range(150)
    ]
    assert run_passage_removal(
        spark, rows, PassageDedupConfig(window=40, max_group=3, task_bytes=3000)
    ) == reference_repeated_passages(rows, 40)


def test_empty_input_returns_empty_result(spark):
    assert not run_passage_removal(spark, [], PassageDedupConfig())


def test_rejects_window_larger_than_max_lcp():
    with pytest.raises(ValueError, match="window"):
        PassageDedupConfig(window=40_000)
