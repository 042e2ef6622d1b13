"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pledgebook.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pledgebook.llm.posting_lists import PostingLists, compute_match_threshold
from pledgebook.llm.shingles import Shingler, compute_minhash_signatures
from tests.llm.corpus_rows import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    words,
)


def get_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_duplicates(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = Counter()
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        expected[
            doc_id,
            len(shingles),
            min(member_ids, default=None),
            doc_id == min(member_ids, default=None),
        ] += 1
    return expected


def apply_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for word in words(num_edits, seed):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


@pytest.mark.parametrize("threshold", [1, 20, 34, 64])
def test_prefix_filter_and_skip_merge_match_brute_force(threshold):
    rng = np.random.default_rng(threshold)
    signatures = rng.integers(0, 2, (200, 64)) + 10 * np.arange(64)
    probes = np.vstack(
        [signatures[:20], rng.integers(0, 3, (20, 64)) + 10 * np.arange(64)]
    )
    index = PostingLists(signatures)
    candidate_mask = np.arange(200) % 7 > 0
    for probe, posting_lists in zip(probes, index.lists_of(probes)):
        expected = np.flatnonzero(
            ((signatures == probe).sum(axis=1) >= threshold) & candidate_mask
        )
        assert list(
            index.colliding_rows(posting_lists, threshold, candidate_mask)
        ) == list(expected)


def test_minhash_collisions_at_similarity_threshold_follow_binomial_distribution():
    texts = [
        " ".join(words(44, seed)[:length])
        for seed in range(2000)
        for length in (44, 34)
    ]
    signatures = compute_minhash_signatures(Shingler().sets(texts), 128)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx((96, 4.9), abs=0.35)
    assert collisions.min() >= compute_match_threshold(128, 0.75, 1e-7) == 69


def test_default_config_handles_borderline_pairs_transitive_matches_and_edge_cases(
    spark,
):
    at_threshold = words(44, seed=1)
    below_threshold = words(45, seed=2)
    chain_tokens = words(400, seed=3)
    texts = [
        *(
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:34],
                below_threshold,
                below_threshold[:34],
            )
        ),
        *(
            " ".join(chain_tokens[start : start + 104])
            for start in (120, 0, 240, *range(12, 240, 12))
        ),
        "Two  WORDS",
        "two\twords\n",
        "ÄRGER im haus",
        "ärger im haus",
        "",
        edge_case_documents()[-2][1],
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert count_rows(
        near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_duplicates(rows)


def test_large_sparse_cluster_stays_connected_across_small_blocks(spark):
    base_tokens = words(120, seed=1)
    passage = generate_text(60, seed=2)
    texts = [apply_edits(base_tokens, 1 + seed % 5, seed) for seed in range(10, 190)]
    texts += [
        f"{passage} {generate_text(4 + seed % 16, seed)}" for seed in range(200, 260)
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), NearDuplicateConfig(block_values=6000)
    )
    assert count_rows(groups_df) == brute_force_duplicates(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, seed=1)
    unique_text = generate_text(100, seed=2)
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (5, f"{text} more"),
        (6, unique_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert count_rows(deduplicated_df.select("doc_id", "text")) == Counter(
        [(3, text), (6, unique_text), (7, None), (7, None), (8, "")]
    )


def test_empty_input_returns_empty_result(spark):
    assert not count_rows(near_duplicate_groups(create_documents_df(spark, [])))
