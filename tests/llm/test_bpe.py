"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import json
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgebook.llm.bpe import (
    RankSegmentTrees,
    Vocabulary,
    decode_ids,
    decode_column,
    encode_documents,
    encode_texts,
)
from pledgebook.llm.corpus import read_vocabulary
from tests.llm.corpus_rows import (
    create_documents_df,
    edge_case_documents,
    generate_text,
)

FRAGMENTS = [
    *"aé漢😀1²!' \n\t\r\x00\x1c\x85\xa0 ​́",
    "  ",
    "'s",
    "'LL",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_segment_trees_return_leftmost_min_rank_after_updates():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 5, (6, 16))
    rows = np.arange(6)
    trees = RankSegmentTrees(ranks)
    for _ in range(200):
        columns = rng.integers(0, 16, 6)
        values = rng.integers(0, 5, 6)
        ranks[rows, columns] = values
        trees.update(16 * rows + columns, values)
        assert np.array_equal(
            trees.lowest(rows), [ranks.min(axis=1), 16 * rows + ranks.argmin(axis=1)]
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=30),
        min_size=1,
    )
)
def test_token_ids_match_reference_and_round_trip(vocabulary, library, texts):
    ids = encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert decode_ids(ids, vocabulary) == texts


def test_pre_tokenization_matches_reference_across_unicode_planes(vocabulary, library):
    for plane in range(4):
        code_points = (
            code_point
            for code_point in range(plane << 16, plane + 1 << 16)
            if not 0xD800 <= code_point < 0xE000
        )
        text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [match.span() for match in vocabulary.pieces.finditer(text)] == expected


def test_contractions_after_recent_unicode_characters_match_reference(
    vocabulary, library
):
    texts = [
        f"{character}'s{character}'ll"
        for character in "\u088f\u1c89\ua7ce\U00010d40\U00011de0\U000323b0"
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_long_pre_tokens_with_repeated_pairs_match_reference(vocabulary, library):
    texts = [
        "a" * 100_001,
        "=" * 255,
        "=" * 256,
        "ab" * 512,
        " " * 300,
        "9" * 127,
        generate_text(900, seed=1).replace(" ", ""),
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_edge_cases_round_trip_in_array_and_packed_formats(spark, vocabulary, library):
    documents_df = create_documents_df(spark, edge_case_documents())
    expected = Counter(
        (doc_id, tuple(reference_token_ids(library, text)), text or "")
        for doc_id, text in edge_case_documents()
    )
    array_rows = (
        encode_documents(documents_df, vocabulary)
        .select("*", decode_column(F.col("ids"), vocabulary))
        .collect()
    )
    assert (
        Counter((doc_id, tuple(ids), text) for doc_id, ids, text in array_rows)
        == expected
    )
    packed_rows = encode_documents(
        documents_df, vocabulary, packed=True, with_decoded=True
    ).collect()
    assert (
        Counter(
            (doc_id, struct.unpack(f"<{len(ids) // 4}I", ids), text)
            for doc_id, ids, text in packed_rows
        )
        == expected
    )
    assert encode_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_decode_handles_null_unknown_and_truncated_ids(spark, vocabulary, library):
    partial_char_ids = reference_token_ids(library, "😀")[:1]
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6, 64],), (partial_char_ids,)], "ids array<int>"
    )
    assert [
        text
        for (text,) in ids_df.select(decode_column(ids_df.ids, vocabulary)).collect()
    ] == ["", "a", "�"]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            {"model": {"type": "Unigram"}, "pre_tokenizer": None, "normalizer": None}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(str(path))
