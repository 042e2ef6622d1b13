"""Detect and mask personal data (PII) using regexes and a skip-chain conditional random field (CRF).

Regexes detect email addresses, IP addresses, card numbers and international phone numbers. The CRF covers what they
miss: names, and numbers in local, mistyped or shortened formats. Its nodes are a document's capitalized words and
numbers, plus the tokens inside regex matches, whose labels are fixed. Chain edges connect adjacent tokens. Skip edges
connect repeated or similar tokens at any distance: identical words, a name and the email address derived from it, and
numbers with the same trailing digits. A name or number detected once is therefore detected throughout its document.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.arrays import combine_hashes, find_run_starts
from pledgebook.llm.batches import (
    Columns,
    map_texts,
    pack_non_text_columns,
    unpack_non_text_columns,
)
from pledgebook.llm.pii_examples import generate_synthetic_examples
from pledgebook.llm.pii_patterns import Span, pattern_spans
from pledgebook.llm.skip_chain import UNLABELED, Graph, SkipChainCRF
from pledgebook.llm.words import (
    ALL_CAPITALS,
    CAPITALIZED,
    NUMBER,
    PLAIN,
    TokenizedTexts,
    WordTokenizer,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_LABELS = ("other", *PATTERN_KINDS, "name")
_JOINER_CODE_POINTS = [ord(char) for char in " -./)"]
_AFTER_INITIAL_CODE_POINTS = [ord(char) for char in ".'’"]
_SENTENCE_END_CODE_POINTS = [ord(char) for char in ".!?\n"]
_NO_FEATURE = 0
_SIMILAR_DIGITS = 4
_MIN_LINKED_WORD_LENGTH = 3


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF (`field`) and the hashes of the features it has weights for."""

    features: pd.Index
    field: SkipChainCRF

    def tag(
        self, tokenizer: WordTokenizer, texts: list[str]
    ) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's regex spans and its combined regex and CRF spans, both sorted by kind and start."""
        nodes = _CandidateNodes.of(tokenizer, texts)
        marginals, _ = self.field.propagate(nodes.graph(self.features))
        spans = [list(text_spans) for text_spans in nodes.matches]
        for text_idx, span in nodes.spans(
            np.where(nodes.fixed == UNLABELED, marginals.argmax(axis=0), 0)
        ):
            spans[text_idx].append(span)
        return nodes.matches, [
            sorted(text_spans, key=lambda span: (_LABELS.index(span.kind), span.start))
            for text_spans in spans
        ]


def fit_tagger(
    annotated_df: DataFrame | None = None, max_examples: int = 1_000
) -> PersonalDataTagger:
    """Train a tagger on the synthetic examples plus up to `max_examples` rows of `annotated_df` (`text`, `spans`)."""
    examples = generate_synthetic_examples()
    if annotated_df is not None:
        sample_df = (
            annotated_df.select("text", "spans")
            .dropna()
            .orderBy(F.xxhash64("text"), "text")
            .limit(max_examples)
        )
        examples += [
            (text, [Span(*span) for span in spans])
            for text, spans in sample_df.collect()
        ]
    texts, spans = map(list, zip(*examples))
    nodes = _CandidateNodes.of(WordTokenizer(), texts)
    labels = np.where(
        nodes.fixed == UNLABELED,
        _spans_to_labels(nodes.words, spans)[nodes.places].clip(0),
        nodes.fixed,
    )

    # Select a context feature as a cue only if it occurs several times, mostly before PII.
    context_ids, context_hashes = pd.factorize(
        nodes.surroundings[:, nodes.fixed == UNLABELED].ravel()
    )
    is_pii = np.tile(labels[nodes.fixed == UNLABELED] > 0, len(nodes.surroundings))
    pii_counts = np.bincount(context_ids, is_pii)
    total_counts = np.bincount(context_ids)
    is_cue = (pii_counts >= 5) & (pii_counts >= 0.9 * total_counts)
    # Drop bigrams whose last word is already a cue: they are redundant and would take half of its weight.
    unigram_ids, bigram_ids = context_ids.reshape(len(nodes.surroundings), -1)
    is_cue[bigram_ids[is_cue[unigram_ids]]] = False
    cue_features = context_hashes[is_cue]
    shape_features = np.setdiff1d(nodes.forms, [_NO_FEATURE])
    features = pd.Index(np.concatenate([cue_features, shape_features]))
    # A penalty on every mention would accumulate until a frequent name scored better unlabelled. To avoid this,
    # don't penalize matching labels or a name that follows another capitalized word.
    penalty_mask = np.array([~np.eye(len(_LABELS), dtype=bool)] * 2)
    penalty_mask[0, 0, _LABELS.index("name")] = False
    crf = SkipChainCRF.fit(
        nodes.graph(features),
        labels,
        np.arange(len(features)) < len(cue_features),
        penalty_mask,
    )
    return PersonalDataTagger(features, crf)


def find_personal_data(
    documents: DataFrame, tagger: PersonalDataTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Detect PII in each row's full `text` and return the `keep` columns with `pattern_spans` and `spans`.

    `pattern_spans` holds the regex matches, and `spans` holds those plus the CRF predictions. Each span has a `kind`
    (email, ip, card, phone or name), a `start` and an exclusive `end` in code points, and spans are sorted in that
    order. Null or empty texts have no spans. Duplicate rows get identical results.
    """
    tokenizer = WordTokenizer()

    def detect_spans(texts: list[str]) -> Columns:
        return dict(zip(("pattern_spans", "spans"), tagger.tag(tokenizer, texts)))

    return map_texts(
        documents,
        detect_spans,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        keep,
    )


def mask_personal_data(documents: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], preserving all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without spans, including
    nulls, are unchanged.
    """
    tokenizer = WordTokenizer()

    def mask_texts(texts: list[str]) -> Columns:
        return {
            "masked": [
                _mask_spans(*text_and_spans)
                for text_and_spans in zip(texts, tagger.tag(tokenizer, texts)[1])
            ]
        }

    masked_df = map_texts(
        pack_non_text_columns(documents), mask_texts, "masked string", ["row", "text"]
    )
    return unpack_non_text_columns(masked_df, F.coalesce("masked", "text"))


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _spans_to_labels(tokens: TokenizedTexts, spans: list[list[Span]]) -> np.ndarray:
    """Return a label per token: that of the span it overlaps, or UNLABELED if there is none."""
    labels = np.full(len(tokens.starts), UNLABELED)
    for offset, text_spans in zip(tokens.text_starts, spans):
        for kind, start, end in reversed(text_spans):
            first = tokens.ends.searchsorted(offset + start, "right")
            stop = tokens.starts.searchsorted(offset + end)
            labels[first:stop] = _LABELS.index(kind)
    return labels


@dataclass(frozen=True)
class _CandidateNodes:
    """CRF nodes for the tokens that could be PII, whose indices are in `places`.

    All other tokens are treated as non-PII and break the chains. `forms` (shape features) and `surroundings` (context
    features) each have one column of feature hashes per node.
    """

    words: TokenizedTexts
    matches: list[list[Span]]
    places: np.ndarray
    fixed: np.ndarray
    forms: np.ndarray
    surroundings: np.ndarray
    follows_previous: np.ndarray
    skip_edges: np.ndarray

    @classmethod
    def of(cls, tokenizer: WordTokenizer, texts: list[str]) -> _CandidateNodes:
        tokens = tokenizer.split(texts)
        matches = [pattern_spans(text) for text in texts]
        fixed_labels = _spans_to_labels(
            tokens,
            [[*_find_names_in_emails(*pair), *pair[1]] for pair in zip(texts, matches)],
        )
        shapes = tokens.shapes()
        token_indices = np.flatnonzero((shapes != PLAIN) | (fixed_labels != UNLABELED))
        fixed_labels = fixed_labels[token_indices]
        shapes = shapes[token_indices]
        positions = tokens.positions[token_indices]
        starts = tokens.starts[token_indices]
        ends = tokens.ends[token_indices]
        gap_starts = np.where(positions > 0, tokens.ends[token_indices - 1], starts)

        is_initial = (
            (shapes == ALL_CAPITALS)
            & (ends - starts == 1)
            & np.isin(tokens.points[ends], _AFTER_INITIAL_CODE_POINTS)
        )
        shapes[is_initial] = CAPITALIZED
        is_number = shapes == NUMBER
        separators = tokens.points[gap_starts]
        is_joined = np.isin(separators, _JOINER_CODE_POINTS) & (
            starts - gap_starts <= 1 + (separators == ord(")"))
        )
        is_joined |= (
            np.roll(is_initial, 1) & (starts - gap_starts <= 2) & (positions > 0)
        )
        is_compatible = (
            (is_number == np.roll(is_number, 1))
            & (fixed_labels == UNLABELED)
            & (np.roll(fixed_labels, 1) == UNLABELED)
        )
        follows_previous = (
            (np.diff(token_indices, prepend=-2) == 1) & is_joined & is_compatible
        )

        can_link = np.where(
            is_number,
            ends - starts >= _SIMILAR_DIGITS,
            ends - starts >= _MIN_LINKED_WORD_LENGTH,
        )
        can_link &= fixed_labels != _LABELS.index("email")
        link_keys = tokenizer.hash_between(
            np.where(is_number & can_link, ends - _SIMILAR_DIGITS, starts), ends
        )
        skip_edges = _build_mention_trees(
            combine_hashes(link_keys, tokens.texts[token_indices]),
            np.flatnonzero(can_link),
        )

        run_ids = np.cumsum(~follows_previous)
        digits_in_run = np.minimum(
            np.bincount(run_ids, is_number * (ends - starts)), 20
        ).astype(int)[run_ids]
        digit_bucket = np.searchsorted([0, 3, 4, 6, 12, 19], digits_in_run)
        is_sentence_start = (positions == 0) | np.isin(
            separators, _SENTENCE_END_CODE_POINTS
        )
        shape_features = np.array(
            [
                combine_hashes(np.ones_like(shapes)),
                combine_hashes(shapes + 1, digit_bucket, follows_previous),
                combine_hashes(
                    shapes + 1,
                    digit_bucket,
                    is_sentence_start,
                    np.roll(follows_previous, -1),
                ),
            ]
        )
        # Linked mentions share one shape potential, so only the first mention keeps its shape features.
        shape_features[:, skip_edges[1]] = _NO_FEATURE
        prev_hashes, prev2_hashes = (
            np.where(positions >= n, tokens.hashes[np.maximum(token_indices - n, 0)], 0)
            for n in (1, 2)
        )
        unigram_context = combine_hashes(
            prev_hashes, separators, shapes, digits_in_run > 6
        )
        context_features = np.array(
            [unigram_context, combine_hashes(unigram_context, prev2_hashes)]
        )
        return cls(
            tokens,
            matches,
            token_indices,
            fixed_labels,
            shape_features,
            context_features,
            follows_previous,
            skip_edges,
        )

    def graph(self, feature_index: pd.Index) -> Graph:
        features = np.vstack([self.forms, self.surroundings])
        successors = np.flatnonzero(self.follows_previous)
        feature_ids = feature_index.get_indexer(features.ravel()).reshape(
            features.shape
        )
        return Graph(
            feature_ids,
            self.fixed,
            (np.array([successors - 1, successors]), self.skip_edges),
        )

    def spans(self, labels: np.ndarray) -> Iterable[tuple[int, Span]]:
        """Return a (text index, span) pair for each run of chained nodes with the same non-zero label."""
        run_starts = find_run_starts(labels, np.cumsum(~self.follows_previous))
        run_ends = np.roll(run_starts, -1) - 1
        pii_runs = np.flatnonzero(labels[run_starts])
        kinds = [_LABELS[label] for label in labels[run_starts[pii_runs]]]
        run_starts, run_ends = (
            self.places[run_starts[pii_runs]],
            self.places[run_ends[pii_runs]],
        )
        starts = self.words.local(self.words.starts, run_starts)
        ends = self.words.local(self.words.ends, run_ends)
        return zip(
            self.words.texts[run_starts],
            map(Span, kinds, starts.tolist(), ends.tolist()),
        )


def _find_names_in_emails(text: str, matches: list[Span]) -> Iterable[Span]:
    """Yield the email local parts that look like a full name. The rest of an address is no evidence of a name."""
    for start, end in (
        (span.start, text.index("@", span.start))
        for span in matches
        if span.kind == "email"
    ):
        if (
            sum(part.isalpha() for part in text[start:end].replace("_", ".").split("."))
            >= 2
        ):
            yield Span("name", start, end)


def _build_mention_trees(keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return edges that connect the nodes of each key in a balanced binary tree rooted at the first node.

    Linking all pairs would be quadratic, and evidence would decay along a long chain of mentions.
    """
    nodes = nodes[np.argsort(keys[nodes], kind="stable")]
    ranks = np.arange(len(nodes)) - np.searchsorted(keys[nodes], keys[nodes])
    children = np.flatnonzero(ranks)
    return np.array(
        [
            nodes[children - ranks[children] + (ranks[children] - 1) // 2],
            nodes[children],
        ]
    )
