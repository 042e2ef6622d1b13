"""Test PII patterns, the skip-chain CRF and masking. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from pledgebook.llm.pii_examples import generate_synthetic_examples
from pledgebook.llm.pii_patterns import pattern_spans
from pledgebook.llm.skip_chain import UNLABELED, Graph, SkipChainCRF
from pledgebook.llm.words import WordTokenizer
from tests.llm.corpus_rows import count_rows, create_documents_df, edge_case_documents

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    ".",
    " ",
    "-",
    "+",
    "(",
    ")",
    "1",
    "25.",
    "0256",
    "4111",
    "111111111111",
    "é",
]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger()


def find_pii(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.tag(WordTokenizer(), [text])[1][0]
    ]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "a@b.c", "1.2.3."]), max_size=14).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_rejects_long_character_runs_without_excessive_backtracking():
    assert pattern_spans(f"{'a' * 500_000}@ {'9' * 500_000}.1.1.1") == []


@pytest.mark.parametrize(("skip_edge", "tolerance"), [((2, 3), 1e-4), ((0, 2), 0.03)])
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skip_edge, tolerance
):
    rng = np.random.default_rng(1)
    crf = SkipChainCRF(rng.normal(size=(3, 4)), rng.normal(scale=0.5, size=(2, 3, 3)))
    edges = (np.array([[0, 1], [1, 2]]), np.array(skip_edge)[:, None])
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            coupling[labels[endpoints[0]], labels[endpoints[1]]].sum()
            for coupling, endpoints in zip(crf.couplings, edges)
        )
        exact[labels, range(4)] += np.exp(
            crf.weights[labels, range(4)].sum() + pairwise_score
        )
    graph = Graph(np.arange(4)[None], np.full(4, UNLABELED), edges)
    marginals, _ = crf.propagate(graph, tolerance=1e-9, from_all_nodes=True)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("We asked Wonder about Paris in 1999, under order 555-7209.", []),
        (
            "We asked Wonder about Paris. " + "so on " * 500 + "said Dr. Alice Wonder.",
            ["Wonder", "Alice Wonder"],
        ),
        (
            "Write to jane.porter@example.com. Porter is away, ask Tom.",
            ["jane.porter@example.com", "Porter"],
        ),
        (
            "Ask Dr. J. Smith or Mr O'Brien. Plan B. Then Smith left.",
            ["J. Smith", "O'Brien", "Smith"],
        ),
        ("Write to info@example.com. The Info desk is closed.", ["info@example.com"]),
        (
            "+1 (487) 555-7209 or 555-7209 or 4875557209, not 555-1234",
            ["+1 (487) 555-7209", "555-7209", "4875557209"],
        ),
        (
            "Paid by 4242 4242 4242 4242, ending in 4242. Order 9807915762804491.",
            ["4242 4242 4242 4242", "4242"],
        ),
        (
            "card 9807 9157 6280 4491, call me at 030 1234567 or call 5 friends",
            ["9807 9157 6280 4491", "030 1234567"],
        ),
        (
            "Hello, my name is Bob Stone. " + "It is Monday. Then Stone ran. " * 30,
            ["Bob Stone", *["Stone"] * 30],
        ),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_labels_propagate_to_all_mentions_without_false_positives(
    tagger, text, expected
):
    assert [value for _, value in find_pii(tagger, text)] == expected


@pytest.mark.parametrize("place", [0, 1500, 3000])
@pytest.mark.parametrize(
    ("cue", "mention"), [("ask Mr", "Stone"), ("call me at", "5557209123")]
)
def test_single_cue_propagates_to_thousands_of_mentions(tagger, place, cue, mention):
    sentences = [f"and so {mention} again"] * 3000
    assert find_pii(tagger, " ".join(sentences)) == []
    sentences.insert(place, f"{cue} {mention} now")
    assert [value for _, value in find_pii(tagger, " ".join(sentences))] == [
        mention
    ] * 3001


def test_labels_do_not_propagate_across_documents(tagger):
    _, spans = tagger.tag(
        WordTokenizer(), ["ask Mr Wonder", "Wonder is a word", "ask Mr", "Wonder"]
    )
    assert list(map(len, spans)) == [1, 0, 0, 0]


def test_tagger_accuracy_on_held_out_sentences(tagger):
    def get_labeled_offsets(text, spans):
        return {
            (kind, i)
            for kind, start, end in spans
            for i in range(start, end)
            if text[i].isalnum()
        }

    texts, gold_spans = map(
        list, zip(*generate_synthetic_examples(per_template=20, seed=99))
    )
    results = zip(texts, gold_spans, *tagger.tag(WordTokenizer(), texts))
    is_correct = [
        get_labeled_offsets(text, set(spans) - set(matches))
        == get_labeled_offsets(text, gold)
        for text, gold, matches, spans in results
    ]
    assert np.mean(is_correct) > 0.9


def test_corpus_without_cues_yields_few_spans_beyond_pattern_matches(
    tagger, sample_dir
):
    matches, spans = tagger.tag(
        WordTokenizer(), list(pd.read_parquet(f"{sample_dir}/documents.parquet").text)
    )
    assert all(
        bool(doc_spans) == bool(doc_matches)
        for doc_spans, doc_matches in zip(spans, matches)
    )
    assert 0 < sum(map(len, spans)) <= 1.05 * sum(map(len, matches))


def test_tagger_learns_new_cues_from_annotated_rows(spark, tagger):
    rows = [
        (f"seen by nurse {name} today", [("name", 14, 17)])
        for name in "Ana Bea Cem Dov Eli Fay".split()
    ]
    custom_tagger = fit_tagger(
        spark.createDataFrame(
            [*rows, (None, None)], f"text string, spans {SPANS_SCHEMA}"
        )
    )
    assert (
        find_pii(tagger, "ask nurse Gil"),
        find_pii(custom_tagger, "ask nurse Gil"),
    ) == ([], [("name", "Gil")])


def test_detection_and_masking_handle_edge_cases(spark, tagger):
    text = "😀 a@1.2.3.4 and Mrs Quill at 10.0.0.7"
    documents_df = create_documents_df(spark, [(1, text), *edge_case_documents()])
    result_rows = find_personal_data(documents_df, tagger).collect()
    matches = [("email", 2, 11), ("ip", 4, 11), ("ip", 29, 37)]
    assert [
        (row.doc_id, row.pattern_spans, row.spans) for row in result_rows if row.spans
    ] == [(1, matches, [*matches, ("name", 20, 25)])]
    assert len(result_rows) == 1 + len(edge_case_documents())
    masked_df = mask_personal_data(documents_df, tagger)
    assert masked_df.columns == documents_df.columns
    expected = [(1, "😀 [EMAIL] and Mrs [NAME] at [IP]"), *edge_case_documents()]
    assert count_rows(masked_df.select("doc_id", "text")) == Counter(expected)
    assert find_personal_data(create_documents_df(spark, []), tagger).isEmpty()
