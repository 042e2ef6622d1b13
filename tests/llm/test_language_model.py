"""Tests for Stupid Backoff scoring, against a recursive reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from pledgebook.llm.language_model import score_documents
from tests.llm.corpus_rows import (
    create_documents_df,
    edge_case_documents,
    generate_text,
)


def words_of(text):
    return tuple(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def count_ngrams(texts, order):
    """Count n-grams up to length `order`. The empty n-gram is counted once per word."""
    end_positions = (
        (tokens, end)
        for tokens in map(words_of, texts)
        for end in range(1, len(tokens) + 1)
    )
    return Counter(
        tokens[end - n : end]
        for tokens, end in end_positions
        for n in range(min(order, end) + 1)
    )


def reference_log_score(text, corpus_counts, document_counts, order):
    def score(ngram):
        ngram_count, context_count = (
            corpus_counts[key] - document_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count:
            return ngram_count / context_count
        return 0.4 * (score(ngram[1:]) if len(ngram) > 1 else 1 / max(context_count, 1))

    tokens = words_of(text)
    return sum(
        math.log10(score(tokens[max(end - order, 0) : end]))
        for end in range(1, len(tokens) + 1)
    )


def assert_scores(results, rows, score_fn):
    expected = sorted(
        (doc_id or -1, len(words_of(text)), score_fn(text)) for doc_id, text in rows
    )
    actual = sorted((row.doc_id or -1, row.n_words, row.log10_score) for row in results)
    assert actual == [pytest.approx(row) for row in expected]


def test_leave_one_out_scores_match_reference(spark):
    rows = [
        *((seed, generate_text(seed, seed, vocabulary=12)) for seed in range(1, 60)),
        *edge_case_documents(),
    ]
    results = score_documents(
        create_documents_df(spark, rows), block_bytes=4000, partition_words=20_000
    ).collect()
    corpus_counts = count_ngrams([text for _, text in rows], 3)
    assert_scores(
        results,
        rows,
        lambda text: reference_log_score(
            text, corpus_counts, count_ngrams([text], 3), 3
        ),
    )
    for row in results:
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log10_score / row.n_words))
            if row.n_words
            else None
        )


def test_score_against_separate_corpus_matches_hand_computed_value(spark):
    corpus_df = create_documents_df(
        spark, [(1, "The cat sat."), (2, "the cat ran"), (3, "a dog sat, a dog")]
    )
    (row,) = score_documents(
        create_documents_df(spark, [(7, "the CAT sat a bird")]), corpus_df, order=4
    ).collect()
    word_scores = [2 / 11, 2 / 2, 1 / 2, 0.4**2 * 1 / 2, 0.4**3 * 0.4 / 11]
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_documents(spark, rows):
    assert_scores(
        score_documents(create_documents_df(spark, rows)).collect(),
        rows,
        lambda text: 0.0,
    )
