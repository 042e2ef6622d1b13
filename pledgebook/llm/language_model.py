"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) by joining against count tables.

For each order, the documents are exploded into n-grams, the n-grams are hash-partitioned and aggregated into a count
table, and that table is joined back to them. Word scores are computed from the joined counts and summed per
document.

One row per n-gram would make the shuffle many times larger than the corpus. Documents are therefore batched into
blocks, and one row holds all of a block's distinct n-grams for one partition. This also prevents skew from frequent
n-grams. The orders are joined sequentially, so only one order's shuffle files are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.arrays import (
    KarpRabin,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from pledgebook.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_cogroups,
    map_groups,
    to_python_strings,
)
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.llm.words import WordTokenizer


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 2**22,
    partition_words: int = 2**21,
) -> DataFrame:
    """Return `doc_id`, `n_words`, the summed `log10_score` and `perplexity` for each (`doc_id`, `text`) row.

    N-gram counts come from the `text` column of `corpus`. Without a corpus, scoring is leave-one-out: each document is
    scored against all other rows, including its own duplicates. Words are lowercased runs of letters and digits.

    A word's score is its relative frequency given the longest context it was seen with, multiplied by `backoff` for
    each context word dropped. An unseen word scores `backoff` times as much as a word seen once. The first words of a
    text use shorter contexts without a penalty.

    A null text, or one without words, has a `log10_score` of 0 and a null perplexity. Null and duplicate ids are
    passed through, and other columns are ignored. Each task holds `block_bytes` of text or `partition_words` n-grams.
    """
    leave_one_out = corpus is None
    blocks = checkpoint_and_free_shuffle(_encode_blocks(documents, block_bytes))
    corpus_blocks = (
        blocks
        if leave_one_out
        else checkpoint_and_free_shuffle(
            _encode_blocks(corpus.selectExpr("0 AS doc_id", "text"), block_bytes)
        )
    )
    corpus_word_count = _count_words(corpus_blocks)
    num_partitions = math.ceil(
        (1 + corpus_word_count + (0 if leave_one_out else _count_words(blocks)))
        / partition_words
    )

    joined_by_order = []
    for n in range(1, order + 1):
        ngrams = _partition_ngrams(blocks, n, num_partitions)
        # Leave-one-out can prune singleton n-grams: they are unseen once their own document is excluded.
        count_table = (
            _build_count_table(ngrams, 2)
            if leave_one_out
            else _build_count_table(
                _partition_ngrams(corpus_blocks, n, num_partitions), 1
            )
        )
        joined_by_order.append(
            checkpoint_and_free_shuffle(_join_counts(ngrams, count_table)).withColumn(
                "n", F.lit(n)
            )
        )

    def score_block(block: pa.Table, joined_counts: pa.Table) -> Columns:
        lengths, word_hashes = _decode_block(block.to_pylist()[0])
        doc_indices = offsets_to_row_indices(lengths_to_offsets(lengths))
        counts = [
            _align_counts_to_words(
                word_hashes, lengths, n, joined_counts, leave_one_out
            )
            for n in range(1, order + 1)
        ]
        totals = np.maximum(corpus_word_count - leave_one_out * lengths, 1)[doc_indices]
        word_scores = _compute_word_scores(
            counts, totals, concat_ranges(0, lengths), backoff
        )
        doc_scores = np.bincount(
            doc_indices, np.log10(word_scores), len(lengths)
        ).astype(float)
        return {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "log10_score": doc_scores,
        }

    schema = f"doc_id {_get_doc_id_type(documents)}, n_words long, log10_score double"
    scored = map_cogroups(
        blocks, reduce(DataFrame.union, joined_by_order), "block", score_block, schema
    )
    return scored.withColumn(
        "perplexity", F.expr("power(10, try_divide(-log10_score, n_words))")
    )


def _compute_word_scores(
    counts: list[np.ndarray], totals: np.ndarray, positions: np.ndarray, backoff: float
) -> np.ndarray:
    """Return each word's backoff score. `counts[n - 1]` holds the count of the n-gram ending at each word."""
    scores = np.where(counts[0] > 0, counts[0], backoff) / totals
    for context_length, (context_counts, ngram_counts) in enumerate(
        zip(counts, counts[1:]), start=1
    ):
        scores[positions >= context_length] *= backoff
        seen = np.flatnonzero(ngram_counts)
        scores[seen] = ngram_counts[seen] / np.maximum(
            context_counts[seen - 1], ngram_counts[seen]
        )
    return scores


def _get_doc_id_type(documents: DataFrame) -> str:
    return documents.select("doc_id").schema[0].dataType.simpleString()


def _count_words(blocks: DataFrame) -> int:
    return blocks.selectExpr("coalesce(sum(n_words), 0)").first()[0]


def _encode_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Pack consecutive documents into one row per block, with word hashes dictionary-encoded per block."""
    tokenizer = WordTokenizer()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_chunks(batches, "text", block_bytes):
            tokenized_chunks = (
                tokenizer.split(to_python_strings(chunk["text"]))
                for chunk in iter_chunks([block], "text")
            )
            lengths, hashes = map(
                np.concatenate,
                zip(*((tokens.counts, tokens.hashes) for tokens in tokenized_chunks)),
            )
            codes, dictionary = pd.factorize(hashes)
            packed = {
                "lengths": [_compress_ints(lengths)],
                "dictionary": [_compress_ints(dictionary)],
                "words": [_compress_ints(codes)],
            }
            yield {
                "doc_ids": [block["doc_id"].to_pylist()],
                "n_words": [len(hashes)],
                **packed,
            }

    schema = f"doc_ids array<{_get_doc_id_type(documents)}>, n_words long, lengths binary, dictionary binary, words binary"
    texts = documents.selectExpr("doc_id AS doc_id", "make_valid_utf8(text) AS text")
    return map_batches(texts, encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return (
        _decompress_ints(block["lengths"]),
        _decompress_ints(block["dictionary"])[_decompress_ints(block["words"])],
    )


def _extract_ngrams(
    word_hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-word index and the hash of each n-gram that does not cross a document boundary."""
    end_indices = np.flatnonzero(concat_ranges(0, lengths) >= n - 1)
    return end_indices, KarpRabin().read(word_hashes).windows(n)[end_indices - (n - 1)]


def _partition_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return one row per block and hash-range `partition`, with its sorted distinct `ngrams` and their `counts`."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            lengths, word_hashes = _decode_block(block)
            ngrams, counts = np.unique(
                _extract_ngrams(word_hashes, lengths, n)[1], return_counts=True
            )
            partition_ids = ((ngrams >> 32) + 2**31) * num_partitions >> 32
            partition_starts = find_run_starts(partition_ids)
            yield {
                "partition": partition_ids[partition_starts],
                "block": np.full(len(partition_starts), block["block"]),
                "ngrams": [
                    _compress_ints(np.diff(part, prepend=0))
                    for part in np.split(ngrams, partition_starts)[1:]
                ],
                "counts": [
                    _compress_ints(part)
                    for part in np.split(counts, partition_starts)[1:]
                ],
            }

    return map_batches(
        blocks.drop("doc_ids"),
        explode_ngrams,
        "partition long, block long, ngrams binary, counts binary",
    )


def _decode_ngrams(partitioned_ngrams: pa.Table) -> list[np.ndarray]:
    return [
        _decompress_ints(deltas).cumsum()
        for deltas in partitioned_ngrams["ngrams"].to_pylist()
    ]


def _build_count_table(partitioned_ngrams: DataFrame, min_count: int) -> DataFrame:
    """Return `partition`, `ngram` and `count` for each n-gram that occurs at least `min_count` times."""

    def aggregate_counts(group: pa.Table) -> Columns:
        codes, ngrams = pd.factorize(np.concatenate(_decode_ngrams(group)))
        counts = np.bincount(codes, _decompress_column(group["counts"])).astype(
            np.int64
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        partition = np.full(len(frequent_indices), group["partition"][0].as_py())
        return {
            "partition": partition,
            "ngram": ngrams[frequent_indices],
            "count": counts[frequent_indices],
        }

    return map_groups(
        partitioned_ngrams,
        ["partition"],
        aggregate_counts,
        "partition long, ngram long, count long",
    )


def _join_counts(partitioned_ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left hash join the counts within each partition. Counts stay in n-gram order, so the n-grams can be dropped."""

    def lookup_counts(group: pa.Table, lookup_table: pa.Table) -> Columns:
        ngram_index = pd.Index(lookup_table["ngram"].to_numpy())
        counts = np.append(lookup_table["count"].to_numpy(), 0)
        joined_counts = [
            _compress_ints(counts[ngram_index.get_indexer(ngrams)])
            for ngrams in _decode_ngrams(group)
        ]
        return {
            "block": group["block"].to_numpy(),
            "partition": group["partition"].to_numpy(),
            "counts": joined_counts,
        }

    return map_cogroups(
        partitioned_ngrams,
        count_table,
        "partition",
        lookup_counts,
        "block long, partition long, counts binary",
    )


def _align_counts_to_words(
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    n: int,
    joined_counts: pa.Table,
    leave_one_out: bool,
) -> np.ndarray:
    """Map a block's joined counts of order `n` back to the word at which each n-gram ends."""
    end_indices, ngram_hashes = _extract_ngrams(word_hashes, lengths, n)
    ranks = np.unique(ngram_hashes, return_inverse=True)[1]
    counts = np.zeros(len(word_hashes), np.int64)
    counts[end_indices] = _decompress_column(
        joined_counts.filter(joined_counts["n"].to_numpy() == n).sort_by("partition")[
            "counts"
        ]
    )[ranks]
    if leave_one_out:
        matched = np.flatnonzero(counts[end_indices])
        ngram_doc_codes = pd.factorize(
            ranks[matched] * len(lengths)
            + offsets_to_row_indices(lengths_to_offsets(lengths))[end_indices[matched]]
        )[0]
        counts[end_indices[matched]] -= np.bincount(ngram_doc_codes)[ngram_doc_codes]
    return counts


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, which shrinks small values to roughly their entropy."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def _decompress_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.int64), *map(_decompress_ints, column.to_pylist())]
    )
