"""Test the linear-chain CRF against brute force, and toxicity scoring on held-out texts. The "insults" are made up."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from pledgebook.llm.chain_crf import LinearChainCRF
from pledgebook.llm.toxicity import (
    SPANS_SCHEMA,
    drop_toxic,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
)
from pledgebook.llm.words import WordTokenizer
from tests.llm.corpus_rows import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    words,
)

INSULTS = ["zork", "blarg", "snarfle"]


def generate_toxic_text(seed, num_words=60):
    rng = random.Random(seed)
    tokens = words(num_words, seed, vocabulary=3000)
    for i in range(5, 50, 15):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with many near-duplicates of one toxic text, plus null, duplicate and conflicting labels."""
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 8 == 0
                else generate_text(60, seed, vocabulary=3000)
            ),
        )
        for seed in range(240)
    ]
    near_duplicates = [
        (1000 + i, f"{generate_toxic_text(999)} {i}") for i in range(100)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed, _ in rows] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (9000, 0), (77777, 1)]
    documents_df = create_documents_df(
        spark, rows + near_duplicates + edge_case_documents()
    )
    return fit_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, label int")
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8, 9])
def test_crf_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    crf = LinearChainCRF(np.zeros(0), 0.0, rng.normal(size=(2, 2)))
    log_odds = rng.normal(size=length)
    is_first = np.isin(np.arange(length), [0, 3, 4])
    weights = np.zeros((2, 2, length))
    for tags in map(np.array, product((0, 1), repeat=length)):
        tag_pairs = np.roll(tags, 1), tags
        weights[(*tag_pairs, range(length))] += np.exp(
            log_odds @ tags + crf.transitions[tag_pairs][~is_first].sum()
        )
    exact = weights / weights.sum(axis=(0, 1))
    assert crf.marginals(log_odds, is_first) == pytest.approx(exact[:, 1].sum(axis=0))
    assert crf.pair_marginals(log_odds, is_first)[:, :, ~is_first] == pytest.approx(
        exact[:, :, ~is_first]
    )


def test_tagger_learns_context_dependent_toxicity_from_labeled_spans(spark):
    rows = [
        ("you zork face you", [(4, 13)]),
        ("wash your face now", []),
        (None, None),
    ] * 30
    tagger = fit_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    )
    _, marginals = tagger.marginals(
        WordTokenizer(), ["a zork face here", "a kind face here"]
    )
    assert list(marginals > 0.5) == [False, True, True, False] + [False] * 4


def test_classifies_held_out_texts_and_locates_toxic_spans(spark, model):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 2
                else generate_text(300, seed, vocabulary=3000)
            ),
        )
        for seed in range(2000, 2100)
    ]
    rows += [(3001, f"{generate_text(50_000, seed=1)} 😀 ZORK, blarg and Snarfle!")]
    results_by_id = {
        row.doc_id: row
        for row in score_toxicity(create_documents_df(spark, rows), model).collect()
    }
    assert all(
        (row.score >= 0.5) == doc_id % 2 == bool(row.spans)
        for doc_id, row in results_by_id.items()
    )
    assert [rows[-1][1][start:end] for start, end in results_by_id[3001].spans] == [
        "ZORK, blarg",
        "Snarfle",
    ]


def test_drop_toxic_keeps_edge_case_rows_and_preserves_columns(spark, model):
    documents_df = create_documents_df(
        spark, [*edge_case_documents(), (1, generate_toxic_text(5000))]
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row[:2] for row in filtered_df.collect()] == edge_case_documents()
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_untrained_model_scores_all_documents_as_non_toxic(spark):
    documents_df = create_documents_df(spark, [(1, generate_toxic_text(1)), (2, None)])
    untrained_model = fit_toxicity(
        documents_df, spark.createDataFrame([], "doc_id long, label int")
    )
    scored_rows = score_toxicity(documents_df, untrained_model).collect()
    assert [(0 <= row.score < 0.5, row.spans) for row in scored_rows] == [
        (True, [])
    ] * 2
