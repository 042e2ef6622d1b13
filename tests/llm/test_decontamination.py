"""Tests for greedy string tiling, against a brute-force reference, and for contamination detection."""

from __future__ import annotations

from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm.decontamination import decontaminate, find_contamination
from pledgebook.llm.tiling import greedy_string_tiling
from tests.llm.corpus_rows import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

token_sequences = st.lists(st.integers(2, 4), max_size=45)


def reference_matches(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = zip(pattern[pattern_start:], text[text_start:])
        return len(
            list(
                takewhile(
                    lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
                )
            )
        )

    while True:
        candidates = [
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        negative_length, pattern_start, text_start = min(candidates, default=(0, 0, 0))
        if (length := -negative_length) < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@settings(max_examples=150, deadline=None)
@given(token_sequences, token_sequences, st.integers(1, 5), st.booleans())
def test_tiling_matches_reference(pattern, text, min_match, append_pattern):
    text = text + pattern[3:] * append_pattern
    tiles = greedy_string_tiling(np.array(pattern, int), np.array(text, int), min_match)
    assert tiles == reference_matches(pattern, text, min_match)


def test_detects_full_reordered_and_partial_matches_among_edge_cases(spark):
    item_words = words(40, seed=1)
    other_item = generate_text(20, seed=2)
    chunks = [" ".join(item_words[start : start + 5]) for start in range(0, 40, 5)]
    texts = {
        0: f"é {' '.join(item_words).upper()}!",
        1: f" {generate_text(9, seed=3)}. ".join(reversed(chunks)),
        2: " ".join(item_words[:20]),
        3: " ".join(item_words[:19]),
        4: " ".join(item_words[:10] * 4),
        5: " ".join(reversed(item_words)),
        6: f"{generate_text(90_000, seed=4)} {other_item} {' '.join(item_words[:30])}",
    }
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (3, other_item),
        (2, other_item),
        (4, None),
        (5, ""),
        (None, "too short"),
    ]
    documents_df = create_documents_df(spark, [*texts.items(), *edge_case_documents()])
    benchmark_df = create_benchmark_df(spark, items)

    results = find_contamination(documents_df, benchmark_df).collect()
    assert len(results) == len(texts) + len(edge_case_documents())
    contaminated = {
        row.doc_id: (row.n_items, row.item_id, row.coverage, len(row.spans))
        for row in results
        if row.contaminated
    }
    assert contaminated == {
        0: (1, 1, 1.0, 1),
        1: (1, 1, 1.0, 8),
        2: (1, 1, 0.5, 1),
        6: (3, 2, 1.0, 1),
    }
    assert [tuple(row.spans[0]) for row in results if row.doc_id == 0] == [
        (2, len(texts[0]) - 1)
    ]
    assert all(row[2:] == (0, None, 0.0, []) for row in results if not row.contaminated)

    decontaminated_df = decontaminate(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert sorted(row.doc_id or -1 for row in decontaminated_df.collect()) == sorted(
        row.doc_id or -1 for row in results if not row.contaminated
    )


def test_phrase_shared_by_all_items_counts_towards_coverage(spark):
    prefix = "which of the following is the best answer"
    items = [
        (item_id, f"{prefix} {generate_text(12, item_id)}") for item_id in range(30)
    ] + [(99, f"{prefix} of all")]
    rows = [(0, f"{prefix} then {' '.join(words(12, 7)[4:8])}"), (1, prefix)]
    results = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert {row.doc_id: row.n_items for row in results} == {0: 2, 1: 1}


@pytest.mark.parametrize("min_coverage", [0.3, 0.7])
def test_contamination_matches_all_pairs_tiling(spark, min_coverage):
    items = [words(5 + i, i, vocabulary=4) for i in range(25)]
    texts = [words(i, 100 + i, vocabulary=4) for i in range(70)]
    word_to_id = {word: word_id for word_id, word in enumerate(set(texts[-1]), start=2)}

    def compute_coverage(item, text):
        tiles = greedy_string_tiling(
            *(
                np.array([word_to_id[word] for word in tokens], int)
                for tokens in (item, text)
            ),
            4,
        )
        return sum(tile.length for tile in tiles) / len(item)

    expected = [
        sum(compute_coverage(item, text) >= min_coverage for item in items)
        for text in texts
    ]
    documents_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    results = (
        find_contamination(documents_df, benchmark_df, min_coverage=min_coverage)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_items for row in results] == expected and sum(expected) > 20


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "one two three four")]), ([(1, "one two three four")], [])],
)
def test_empty_tables_yield_no_contamination(spark, rows, items):
    results = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert [row.contaminated for row in results] == [False] * len(rows)
