"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or non-toxic based on the word, its stems and the adjacent tags. Runs of words with a
forward-backward marginal of at least 0.5 form the toxic spans, and a logistic regression maps the summed marginals to
a document score.

`fit_tagger` trains on texts with labelled spans. When only document-level labels are available, `fit_toxicity` first
derives weak word labels: in each toxic document, it tags the words that are significantly overrepresented in toxic
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.expressions import alias_expressions
from pledgebook.llm.arrays import (
    distinct,
    from_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    to_list_array,
    to_struct_array,
)
from pledgebook.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_texts,
    to_python_strings,
    pack_non_text_columns,
    unpack_non_text_columns,
)
from pledgebook.llm.chain_crf import LinearChainCRF
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.llm.shingles import Shingler, compute_minhash_signatures
from pledgebook.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from pledgebook.llm.words import TokenizedTexts, WordTokenizer

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_STEM_LENGTHS = (4, 5, 6, 7)
_NO_FEATURE = 0
_MAX_NEAR_DUPLICATES = 2
_EXCERPT_WORDS = 8
_PASSAGE_WORDS = 200

# Prior weights for `_compute_score_features`: about three toxic words in one passage classify a text as toxic.
_PRIOR_SCORE_WEIGHTS = np.array([-5.0, 3.5, 15.0])


@dataclass(frozen=True)
class ToxicSpanTagger:
    """A linear-chain CRF and its feature vocabulary of word and stem hashes."""

    features: pd.Index
    field: LinearChainCRF

    def marginals(
        self, tokenizer: WordTokenizer, texts: list[str]
    ) -> tuple[TokenizedTexts, np.ndarray]:
        words, word_ids, features = _extract_word_features(tokenizer, texts)
        log_odds = self.field.log_odds(
            _lookup_feature_indices(self.features, features)
        )[word_ids]
        return words, self.field.marginals(log_odds, words.positions == 0)


@dataclass(frozen=True)
class ToxicityModel:
    tagger: ToxicSpanTagger
    score_weights: np.ndarray


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns with the toxicity `score` (0 to 1) and toxic `spans` of its full `text`.

    Each span has a `start` and an exclusive `end`, in code points. Results depend only on the text, so duplicate rows
    get identical results. A null or empty text gets no spans and the baseline score of a text with no toxic words.
    """
    tokenizer = WordTokenizer()

    def score_texts(texts: list[str]) -> Columns:
        words, marginals = model.tagger.marginals(tokenizer, texts)
        scores = sigmoid(
            _compute_score_features(words, marginals) @ model.score_weights
        )
        return {"score": scores, "spans": _tags_to_spans(words, marginals >= 0.5)}

    return map_texts(
        documents, score_texts, f"score double, spans {SPANS_SCHEMA}", keep
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below `max_score`, preserving all columns."""
    scored_df = score_toxicity(pack_non_text_columns(documents), model, ["row", "text"])
    return unpack_non_text_columns(
        scored_df.where(F.col("score") < max_score), F.col("text")
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> ToxicityModel:
    """Train on at most `max_examples` documents (`doc_id`, `text`) with `labels` (`doc_id`, `label`: 1 is toxic).

    Without valid labels, the model flags nothing as toxic. See `sample_labelled_documents` for how null and duplicate
    labels are handled.
    """
    examples = checkpoint_and_free_shuffle(
        _limit_near_duplicates(
            sample_labelled_documents(documents, labels, max_examples)
        )
    )
    tagger = fit_tagger(_with_cue_spans(examples, _select_cue_features(examples)))
    tokenizer = WordTokenizer()

    def featurize(texts: list[str]) -> Columns:
        return {
            "evidence": matrix_to_list_array(
                _compute_score_features(*tagger.marginals(tokenizer, texts))
            )
        }

    feature_table = (
        map_texts(examples, featurize, "evidence array<double>", ["doc_id", "label"])
        .toArrow()
        .sort_by("doc_id")
    )
    score_features = from_list_array(feature_table["evidence"])[1].reshape(
        -1, len(_PRIOR_SCORE_WEIGHTS)
    )
    return ToxicityModel(
        tagger,
        fit_logistic(
            score_features, feature_table["label"].to_numpy(), _PRIOR_SCORE_WEIGHTS, 0.1
        ),
    )


def fit_tagger(
    annotated_df: DataFrame, max_features: int = 100_000, max_excerpts: int = 20_000
) -> ToxicSpanTagger:
    """Train a tagger on rows with a `text` and its toxic `spans`. A word is toxic if it starts inside a span.

    The vocabulary is the `max_features` most frequent features of toxic words. The CRF is fitted on at most
    `max_excerpts` short excerpts, sampled uniformly from all those that contain such a feature, toxic or not.
    """
    spans_expr = f"coalesce(spans, CAST(array() AS {SPANS_SCHEMA}))"
    # Checkpoint to avoid two Python UDFs in one task. That would double each executor's Python workers, which stay
    # alive for the rest of the session.
    annotated_df = checkpoint_and_free_shuffle(
        annotated_df.select(
            *alias_expressions(text="make_valid_utf8(text)", spans=spans_expr)
        )
    )
    vocabulary = _select_toxic_features(annotated_df, max_features)
    excerpts = (
        _extract_training_excerpts(annotated_df, vocabulary)
        .orderBy("draw", "text")
        .limit(max_excerpts)
        .toArrow()
    )
    words, word_ids, features = _extract_word_features(
        WordTokenizer(), excerpts["text"].to_pylist()
    )
    tags = from_list_array(excerpts["tags"])[1].astype(int)
    return ToxicSpanTagger(
        vocabulary,
        LinearChainCRF.fit(
            _lookup_feature_indices(vocabulary, features)[:, word_ids],
            words.positions == 0,
            tags,
            len(vocabulary),
        ),
    )


def _extract_word_features(
    tokenizer: WordTokenizer, texts: list[str]
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words, their indices among the distinct words, and a column of feature hashes per distinct word."""
    words = tokenizer.split(texts)
    word_ids, hashes = pd.factorize(words.hashes)
    occurrence_indices = np.empty(len(hashes), int)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices]
    ends = words.ends[occurrence_indices]
    features = np.full((1 + len(_STEM_LENGTHS), len(hashes)), _NO_FEATURE)
    features[0] = hashes
    for stem_hashes, stem_length in zip(features[1:], _STEM_LENGTHS):
        stemmable_ids = np.flatnonzero(ends - starts > stem_length)
        stem_hashes[stemmable_ids] = ~tokenizer.hash_between(
            starts[stemmable_ids], starts[stemmable_ids] + stem_length
        )
    return words, word_ids, features


def _lookup_feature_indices(vocabulary: pd.Index, features: np.ndarray) -> np.ndarray:
    return vocabulary.get_indexer(features.ravel()).reshape(features.shape)


def _compute_score_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return the logistic regression features of each text.

    These are an intercept, log1p of the highest expected toxic word count in any passage (a sliding window), and the
    square root of the expected fraction of toxic words in the whole text. The passage feature prevents a long clean
    text from diluting a single toxic section.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(marginals)])
    passage_starts = np.arange(len(marginals)) - np.minimum(
        words.positions, _PASSAGE_WORDS - 1
    )
    non_empty_texts = np.flatnonzero(words.counts)
    max_passage_sums = np.zeros(len(words.counts))
    max_passage_sums[non_empty_texts] = np.maximum.reduceat(
        prefix_sums[1:] - prefix_sums[passage_starts], words.offsets[non_empty_texts]
    )
    toxic_fraction = np.bincount(
        words.texts, marginals, len(max_passage_sums)
    ) / np.maximum(words.counts, 1)
    # Round away the floating-point error that other texts in the chunk introduce through the prefix sums.
    return np.column_stack(
        [
            np.ones(len(max_passage_sums)),
            np.log1p(max_passage_sums.round(6)),
            np.sqrt(toxic_fraction).round(6),
        ]
    )


def _tags_to_spans(words: TokenizedTexts, is_toxic: np.ndarray) -> pa.ListArray:
    """Merge consecutive toxic words into spans, returning one list of spans per text."""
    toxic_indices = np.flatnonzero(is_toxic)
    run_starts = find_run_starts(
        toxic_indices - np.arange(len(toxic_indices)), words.texts[toxic_indices]
    )
    first_words = toxic_indices[run_starts]
    last_words = toxic_indices[np.roll(run_starts, -1) - 1]
    spans = to_struct_array(
        start=words.local(words.starts, first_words),
        end=words.local(words.ends, last_words),
    )
    return to_list_array(np.searchsorted(first_words, words.offsets), spans)


def _spans_to_tags(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that start inside one of their text's spans."""
    text_indices = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().to_numpy())
    )
    text_lengths = np.diff(words.text_starts)[text_indices]

    def count_preceding_boundaries(field_name: str) -> np.ndarray:
        boundaries = (
            spans.flatten()
            .field(field_name)
            .fill_null(0)
            .to_numpy()
            .clip(0, text_lengths)
        )
        return np.searchsorted(
            np.sort(words.text_starts[text_indices] + boundaries),
            words.starts,
            side="right",
        )

    return count_preceding_boundaries("start") > count_preceding_boundaries("end")


def _limit_near_duplicates(examples: DataFrame, num_bands: int = 4) -> DataFrame:
    """Cap near-duplicates using MinHash LSH, since every rare word in a heavily copied text would look like a cue."""
    shingler = Shingler()

    def compute_band_hashes(texts: list[str]) -> Columns:
        signatures = compute_minhash_signatures(shingler.sets(texts), 2 * num_bands)
        return {
            "bands": matrix_to_list_array(
                signatures[:, :num_bands] ^ signatures[:, num_bands:]
            )
        }

    banded_df = checkpoint_and_free_shuffle(
        map_texts(examples, compute_band_hashes, "bands array<long>", examples.columns)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("band", "label").orderBy("doc_id")
    )
    excess_duplicates_df = (
        banded_df.select("doc_id", "label", F.explode("bands").alias("band"))
        .select("doc_id", rank_in_bucket.alias("turn"))
        .where(F.col("turn") > _MAX_NEAR_DUPLICATES)
    )
    return banded_df.join(
        F.broadcast(excess_duplicates_df), "doc_id", "left_anti"
    ).drop("bands")


def _select_cue_features(
    examples: DataFrame, min_odds_ratio: float = 15.0, max_cues: int = 100_000
) -> pd.Index:
    """Select the words and stems that are overrepresented in toxic documents, counting each word once per document.

    A cue must occur in several toxic documents, and its log-likelihood ratio must exceed the log of the number of
    features tested. This multiple-testing correction makes false positives rare.
    """
    tokenizer = WordTokenizer()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            words, word_ids, features = _extract_word_features(
                tokenizer, to_python_strings(chunk["text"])
            )
            feature_ids, hashes = pd.factorize(features.ravel())
            doc_word_ids, text_indices = np.divmod(
                distinct(word_ids * len(chunk) + words.texts), len(chunk)
            )
            doc_feature_ids = feature_ids.reshape(features.shape)[:, doc_word_ids]
            is_toxic = chunk["label"].to_numpy()[text_indices] == 1
            toxic_doc_feature_ids = distinct(
                (
                    doc_feature_ids[:, is_toxic] * len(chunk) + text_indices[is_toxic]
                ).ravel()
            ) // len(chunk)
            ids_by_column = {
                "total": doc_feature_ids,
                "toxic": doc_feature_ids[:, is_toxic],
                "toxic_texts": toxic_doc_feature_ids,
            }
            counts = {
                name: np.bincount(ids.ravel(), minlength=len(hashes))
                for name, ids in ids_by_column.items()
            }
            yield {"feature": hashes, **counts}

    schema = "feature long, total long, toxic long, toxic_texts long"
    counts_df = checkpoint_and_free_shuffle(
        map_batches(examples.select("text", "label"), count_features, schema)
        .groupBy("feature")
        .agg(
            *alias_expressions(
                total="sum(total)", toxic="sum(toxic)", toxic_texts="sum(toxic_texts)"
            )
        )
        .where(f"feature <> {_NO_FEATURE} AND total >= 3")
    )
    num_features, base_rate = counts_df.selectExpr(
        "count(*)", "coalesce((sum(toxic) + 0.5D) / (sum(total) + 1), 0.5D)"
    ).first()
    toxic_count = F.col("toxic")
    clean_count = F.col("total") - F.col("toxic")
    log_likelihood_ratio = toxic_count * F.log(
        toxic_count / F.col("total") / base_rate
    ) + F.coalesce(
        clean_count * F.log(clean_count / F.col("total") / (1 - base_rate)), F.lit(0.0)
    )
    is_overrepresented = (F.col("toxic_texts") > _MAX_NEAR_DUPLICATES) & (
        toxic_count * (1 - base_rate) >= clean_count * base_rate * min_odds_ratio
    )
    cues_df = counts_df.where(
        is_overrepresented & (log_likelihood_ratio > math.log1p(num_features))
    )
    return _collect_feature_index(
        cues_df.orderBy(log_likelihood_ratio.desc(), "feature").limit(max_cues)
    )


def _with_cue_spans(examples: DataFrame, cues: pd.Index) -> DataFrame:
    tokenizer = WordTokenizer()

    def find_cue_spans(texts: list[str]) -> Columns:
        words, word_ids, features = _extract_word_features(tokenizer, texts)
        return {
            "spans": _tags_to_spans(
                words,
                (_lookup_feature_indices(cues, features) >= 0).any(axis=0)[word_ids],
            )
        }

    spans_df = map_texts(
        examples, find_cue_spans, f"spans {SPANS_SCHEMA}", ["text", "label"]
    )
    return spans_df.selectExpr("text", "IF(label = 1, spans, NULL) AS spans")


def _select_toxic_features(annotated_df: DataFrame, max_features: int) -> pd.Index:
    tokenizer = WordTokenizer()

    def extract_toxic_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            words, word_ids, features = _extract_word_features(
                tokenizer, to_python_strings(chunk["text"])
            )
            toxic_features = features[
                :, word_ids[_spans_to_tags(words, chunk["spans"])]
            ]
            yield {"feature": toxic_features[toxic_features != _NO_FEATURE]}

    counts_df = (
        map_batches(
            annotated_df.where("size(spans) > 0"),
            extract_toxic_features,
            "feature long",
        )
        .groupBy("feature")
        .count()
    )
    return _collect_feature_index(
        counts_df.orderBy(F.desc("count"), "feature").limit(max_features)
    )


def _extract_training_excerpts(
    annotated_df: DataFrame, vocabulary: pd.Index
) -> DataFrame:
    """Split texts into short excerpts and keep those that contain a feature in `vocabulary`.

    The result has `text`, `tags` and `draw`, a hash used for deterministic sampling.
    """
    tokenizer = WordTokenizer()

    def split_into_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            texts = to_python_strings(chunk["text"])
            words, word_ids, features = _extract_word_features(tokenizer, texts)
            tags = _spans_to_tags(words, chunk["spans"])
            matched_words = np.flatnonzero(
                (_lookup_feature_indices(vocabulary, features) >= 0).any(axis=0)[
                    word_ids
                ]
            )
            excerpt_starts = np.unique(
                matched_words - words.positions[matched_words] % _EXCERPT_WORDS
            )
            excerpt_ends = np.minimum(
                excerpt_starts + _EXCERPT_WORDS,
                words.offsets[words.texts[excerpt_starts] + 1],
            )
            char_ranges = zip(
                words.texts[excerpt_starts],
                words.local(words.starts, excerpt_starts),
                words.local(words.ends, excerpt_ends - 1),
            )
            yield {
                "text": [
                    texts[text_index][start:end]
                    for text_index, start, end in char_ranges
                ],
                "tags": [
                    tags[start:end] for start, end in zip(excerpt_starts, excerpt_ends)
                ],
                "position": words.positions[excerpt_starts],
            }

    excerpts_df = map_batches(
        annotated_df,
        split_into_excerpts,
        "text string, tags array<boolean>, position long",
    )
    return excerpts_df.select(
        "text", "tags", F.xxhash64("text", "tags", "position").alias("draw")
    )


def _collect_feature_index(top_features_df: DataFrame) -> pd.Index:
    return pd.Index(top_features_df.select("feature").toArrow()["feature"].to_numpy())
