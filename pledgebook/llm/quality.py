"""Score document quality with k-nearest neighbours (kNN) in a latent semantic space.

A text's terms are its words, their shapes and the punctuation between them, hashed into a fixed number of features
and weighted by inverse document frequency (IDF) over the whole corpus. The latent space comes from a truncated SVD
of the labelled texts (Deerwester et al., 1990). Their vectors are broadcast, and every document is compared with all
of them, one block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.arrays import combine_hashes, from_list_array, matrix_to_list_array
from pledgebook.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_texts,
    to_python_strings,
)
from pledgebook.llm.training import sample_labelled_documents
from pledgebook.llm.words import WordTokenizer

_NUM_WORD_FEATURES = 512
_NUM_SHAPE_FEATURES = 480
_NUM_LENGTH_FEATURES = 32
_NUM_FEATURES = _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES + _NUM_LENGTH_FEATURES

# Unit vectors are scaled to this norm and rounded. Their dot products are then exact in float32, so a document's
# score doesn't depend on which block it is in.
_VECTOR_NORM = 2048
_BLOCK_ROWS = 256


class QualityModel(NamedTuple):
    """IDF term weights, the latent space axes, and the `vectors` and `labels` of the training examples."""

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents (`doc_id`, `text`) with `labels` (`doc_id`, `label`: 1 is good).

    IDF weights are computed over all documents. See `sample_labelled_documents` for null and duplicate labels.
    """
    idf = _compute_idf(documents)
    tokenizer = WordTokenizer()

    def vectorize(texts: list[str]) -> Columns:
        return {
            "terms": matrix_to_list_array(_compute_tfidf_vectors(tokenizer, texts, idf))
        }

    # Deduplicate so that copies of one text can't dominate a neighbourhood.
    sample_df = (
        sample_labelled_documents(documents, labels, max_examples)
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("id"))
    )
    examples = (
        map_texts(sample_df, vectorize, "terms array<float>", ["id", "label"])
        .toArrow()
        .sort_by("id")
    )
    tfidf = from_list_array(examples["terms"])[1].reshape(-1, _NUM_FEATURES)
    # The right singular vectors of the TF-IDF matrix are the eigenvectors of its Gram matrix.
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    axes = eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    return QualityModel(
        idf,
        axes,
        _project_to_latent_space(tfidf, axes),
        examples["label"].to_numpy().astype(float),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of every row with a quality `score` (0 to 1) for its full `text`.

    The score is the mean label of the nearest examples, each weighted by a power of its cosine similarity. Examples
    tied with the k-th neighbour are all included. Null text is treated as empty, and empty text is closest to other
    texts without words. A text with no similar examples gets the mean training label, or 0.5 if the model has no
    examples. Scores depend only on the text, so duplicate rows get identical scores.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    tokenizer = WordTokenizer()

    def score_texts(texts: list[str]) -> Columns:
        local_model = QualityModel(*broadcast_model.value)
        vectors = _project_to_latent_space(
            _compute_tfidf_vectors(tokenizer, texts, local_model.term_weights),
            local_model.axes,
        )
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return {
            "score": np.concatenate(
                [
                    knn_vote(block, local_model.vectors, local_model.labels, neighbours)
                    for block in blocks
                ]
            )
        }

    return map_texts(documents, score_texts, "score double", keep)


def knn_vote(
    queries: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    power: int = 4,
) -> np.ndarray:
    """Return the weighted mean label of each query's nearest examples. A higher `power` favours closer neighbours."""
    if not len(examples):
        return np.full(len(queries), 0.5)
    similarities = queries @ examples.T
    similarities /= _lengths(examples).T
    similarities /= _lengths(queries)
    kth = max(len(examples) - neighbours, 0)
    query_indices, neighbour_indices = np.nonzero(
        similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
    )
    weights = (
        similarities[query_indices, neighbour_indices].astype(float).clip(0) ** power
    )
    weighted_sum, total_weight = (
        np.bincount(query_indices, values, len(queries))
        for values in (weights * labels[neighbour_indices], weights)
    )
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(queries), labels.mean()),
        where=total_weight > 0,
    )


def _count_terms(tokenizer: WordTokenizer, texts: list[str]) -> np.ndarray:
    """Return one row per text with hashed counts of words, shapes and separators, plus a one-hot length bucket."""
    tokens = tokenizer.split(texts)
    separator_hashes = tokenizer.hash_between(tokens.ends, tokens.gap_ends())
    repeats_previous = (tokens.hashes == np.roll(tokens.hashes, 1)) & (
        tokens.positions > 0
    )
    shape_hashes = combine_hashes(
        tokens.shapes(),
        np.minimum(tokens.ends - tokens.starts, 24) // 3,
        repeats_previous,
    )
    feature_ids = [
        tokens.hashes % _NUM_WORD_FEATURES,
        *(
            _NUM_WORD_FEATURES + hashes % _NUM_SHAPE_FEATURES
            for hashes in (separator_hashes, shape_hashes)
        ),
    ]
    flat_indices = np.concatenate(
        [tokens.texts * _NUM_FEATURES + ids for ids in feature_ids]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_FEATURES).reshape(
        len(texts), _NUM_FEATURES
    )
    counts[
        np.arange(len(texts)),
        _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES + np.frexp(tokens.counts)[1],
    ] = 1
    return counts


def _compute_idf(documents: DataFrame) -> np.ndarray:
    tokenizer = WordTokenizer()

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches, "text"):
            doc_freqs += np.count_nonzero(
                _count_terms(tokenizer, to_python_strings(chunk["text"])), axis=0
            )
        yield {"term": np.arange(_NUM_FEATURES), "holders": doc_freqs}

    partial_counts_df = map_batches(
        documents.selectExpr("make_valid_utf8(text) AS text"),
        count_doc_freqs,
        "term long, holders long",
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), _NUM_FEATURES
    )
    # Each document is in exactly one length bucket, so those frequencies sum to the document count.
    return 1 + np.log((1 + doc_freqs[-_NUM_LENGTH_FEATURES:].sum()) / (1 + doc_freqs))


def _compute_tfidf_vectors(
    tokenizer: WordTokenizer, texts: list[str], idf: np.ndarray
) -> np.ndarray:
    tfidf = np.sqrt(_count_terms(tokenizer, texts)) * idf
    return (tfidf / _lengths(tfidf)).astype(np.float32)


def _project_to_latent_space(tfidf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    latent = tfidf @ axes
    return np.rint(_VECTOR_NORM * latent / _lengths(latent)).astype(np.float32)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm as a column vector, clamped to avoid division by zero."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[:, None]
