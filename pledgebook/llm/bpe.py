"""Byte-level BPE encoding and decoding, using a segment tree over the merge ranks of adjacent symbol pairs.

Text is pre-tokenized into pieces (roughly words), and each distinct piece in a chunk is encoded once. The tree's root
gives the leftmost lowest-rank pair in a piece, and a merge updates three leaves and their paths to the root, so a
piece of n bytes takes O(n log n). Pieces of similar length are merged in vectorized batches, one tree per row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.arrays import (
    distinct,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_by_size,
    split_list_array,
    to_list_array,
)
from pledgebook.llm.batches import Columns, map_texts
from pledgebook.llm.split_rule import piece_pattern

_CHUNK_BYTES = 2**20
_LEAVES_PER_BATCH = 2**16
_MAX_ROW_WIDTH = 256
_NO_SYMBOL = -1
_NO_RANK = 2**30


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `pairs` lists the mergeable token id pairs by rank, and `merged` the id each one produces."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    token_bytes: pa.BinaryArray
    special_ids: dict[str, int]
    pieces: re.Pattern[str]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a byte-level BPE tokenizer saved in the JSON format of the `tokenizers` library."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if model["type"] != "BPE" or tokenizer["normalizer"] or not is_supported:
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalizer and prefix space"
            )
        ids = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        if any(" " in token for token in special_ids):
            raise ValueError(f"{path} has a special token with a space")
        byte_chars = _bytes_to_unicode()
        to_latin = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            idx: token.translate(to_latin).encode("latin-1", "replace")
            for token, idx in ids.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in special_ids.items()}
        return cls(
            byte_ids=np.array([ids[char] for char in byte_chars]),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int64),
            token_bytes=pa.array(
                [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
            ),
            special_ids=special_ids,
            pieces=piece_pattern(),
        )

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, _NO_RANK, indices)


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text` and return the `keep` columns plus the token `ids`. Duplicate rows are retained.

    Null or empty text produces no ids. Special tokens are never added, but any that appear literally in the text are
    encoded to their ids. `ids` is an array or, if `packed`, the little-endian uint32 bytes that training shards store.
    `with_decoded` also decodes the ids into a `decoded` column in the same pass.
    """

    def encode(texts: list[str]) -> Columns:
        ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
        columns = {
            "ids": (
                [row_ids.astype("<u4").tobytes() for row_ids in split_list_array(ids)]
                if packed
                else ids
            )
        }
        return (
            columns | {"decoded": decode_ids(ids, vocabulary)}
            if with_decoded
            else columns
        )

    schema = (
        f"ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * with_decoded
    )
    return map_texts(documents, encode, schema, keep, max_bytes=_CHUNK_BYTES)


def decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text. See `decode_ids`."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(decode_ids(id_lists, vocabulary), pa.string())

    return F.arrow_udf(decode, "string")(ids)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """Decode token id lists. Null lists and null or unknown ids produce no text; invalid UTF-8 becomes U+FFFD."""
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    token_ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
    is_unknown = (token_ids < 0) | (token_ids >= len(vocabulary.token_bytes))
    tokens = vocabulary.token_bytes.take(
        pa.array(token_ids, mask=is_unknown)
    ).fill_null(b"")
    joined = pc.binary_join(to_list_array(offsets, tokens), pa.scalar(b""))
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode_texts(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text to token ids. Words and pieces are deduplicated, so each is split or merged only once."""
    text_offsets, words = _split_before_spaces(texts)
    words = words.dictionary_encode()
    pieces_by_word = list(
        map(
            _splitter(words.dictionary, vocabulary),
            words.dictionary.to_numpy(zero_copy_only=False),
        )
    )
    pieces = pa.array(
        list(chain.from_iterable(pieces_by_word)), pa.string()
    ).dictionary_encode()
    piece_ids = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    word_ids = _concat_lists(
        piece_ids, lengths_to_offsets(list(map(len, pieces_by_word)))
    ).take(words.indices)
    return _concat_lists(word_ids, text_offsets)


def _to_byte_buffer(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    buffer = b"".join(strings.cast(pa.binary()).to_numpy(zero_copy_only=False))
    return lengths_to_offsets(pc.binary_length(strings).to_numpy()), np.frombuffer(
        buffer, np.uint8
    )


def _split_before_spaces(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Split texts into words and return each text's offset into the word array, along with that array.

    Splitting before a space that follows a visible ASCII character is safe because no piece crosses that boundary.
    """
    offsets, buffer = _to_byte_buffer(texts)
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[1:-1] = (
        (buffer[1:] == ord(" ")) & (buffer[:-1] >= ord("!")) & (buffer[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(buffer)
    )
    return np.searchsorted(boundaries, offsets), words


def _splitter(
    words: pa.StringArray, vocabulary: Vocabulary
) -> Callable[[str], list[str]]:
    """Build a function that splits any of `words` into pieces, keeping each special token as a single piece."""
    special_tokens = [
        token
        for token in vocabulary.special_ids
        if pc.any(pc.match_substring(words, token)).as_py()
    ]
    split = vocabulary.pieces.findall
    if not special_tokens:
        return split
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))})"
    )
    return lambda word: [
        piece
        for part in special_pattern.split(word)
        for piece in ([part] if part in special_tokens else split(part))
    ]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    list_offsets, values = from_list_array(lists)
    return to_list_array(list_offsets[offsets], values)


def _encode_pieces(pieces: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece to token ids, starting from one symbol per byte.

    A merge overwrites the left symbol with the result and sets the right symbol to `_NO_SYMBOL`.
    """
    offsets, buffer = _to_byte_buffer(pieces)
    lengths = np.diff(offsets)
    symbols = vocabulary.byte_ids[buffer]
    for token, token_id in vocabulary.special_ids.items():
        if (piece_idx := pc.index(pieces, token).as_py()) >= 0:
            symbols[offsets[piece_idx] : offsets[piece_idx + 1]] = _NO_SYMBOL
            symbols[offsets[piece_idx]] = token_id
    widths = 2 ** np.frexp(lengths)[1].astype(int)
    for piece_idx in np.flatnonzero(widths > _MAX_ROW_WIDTH):
        piece_symbols = symbols[offsets[piece_idx] : offsets[piece_idx + 1]]
        piece_symbols[:] = _merge_long_piece(piece_symbols.tolist(), vocabulary)
    for width in distinct(widths[widths <= _MAX_ROW_WIDTH]):
        bucket = np.flatnonzero(widths == width)
        for batch in split_by_size(widths[bucket], _LEAVES_PER_BATCH):
            indices = concat_ranges(offsets[bucket[batch]], lengths[bucket[batch]])
            is_filled = np.arange(width) < lengths[bucket[batch], None]
            rows = np.full(is_filled.shape, _NO_SYMBOL)
            rows[is_filled] = symbols[indices]
            symbols[indices] = _merge_rows(rows, vocabulary)[is_filled]
    is_token = symbols != _NO_SYMBOL
    return to_list_array(
        lengths_to_offsets(is_token)[offsets], symbols[is_token].astype(np.int32)
    )


def _merge_rows(rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row until no mergeable pair remains.

    Each row is a circular doubly linked list, with `_NO_SYMBOL` padding as the sentinel between its tail and head.
    """
    symbols = rows.flatten()
    indices = np.arange(rows.size).reshape(rows.shape)
    prev_idx = np.roll(indices, 1, axis=1).ravel()
    next_idx = np.roll(indices, -1, axis=1).ravel()
    trees = RankSegmentTrees(vocabulary.ranks(rows, np.roll(rows, -1, axis=1)))
    active_rows = np.arange(len(rows))
    while True:
        ranks, left = trees.lowest(active_rows)
        can_merge = ranks != _NO_RANK
        if not can_merge.any():
            return symbols.reshape(rows.shape)
        active_rows = active_rows[can_merge]
        left = left[can_merge]
        right = next_idx[left]
        predecessor = prev_idx[left]
        successor = next_idx[right]
        symbols[left], symbols[right] = vocabulary.merged[ranks[can_merge]], _NO_SYMBOL
        next_idx[left], prev_idx[successor] = successor, left
        changed = np.stack([predecessor, left, right])
        for leaves, new_ranks in zip(
            changed, vocabulary.ranks(symbols[changed], symbols[next_idx[changed]])
        ):
            trees.update(leaves, new_ranks)


def _merge_long_piece(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Scalar `_merge_rows` for one piece. Long pieces are too rare to amortize an array operation per step."""
    length = len(symbols)
    width = 1 << len(symbols).bit_length()
    get_rank = vocabulary.rank_of_pair.get
    symbols = [*symbols, _NO_SYMBOL]
    prev_idx = [length, *range(length)]
    next_idx = [*range(1, length + 1), 0]
    tree = [_NO_RANK << 32] * (2 * width)

    def update(leaf: int) -> None:
        node = width + leaf
        min_key = (
            get_rank(symbols[leaf] << 32 | symbols[next_idx[leaf]], _NO_RANK) << 32
            | leaf
        )
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    for leaf in range(length):
        update(leaf)
    while (rank := tree[1] >> 32) != _NO_RANK:
        left = tree[1] & 0xFFFFFFFF
        right = next_idx[left]
        symbols[left], symbols[right] = int(vocabulary.merged[rank]), _NO_SYMBOL
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for leaf in (prev_idx[left], left, right):
            update(leaf)
    return symbols[:length]


class RankSegmentTrees:
    """One min segment tree per row of ranks. Leaves are identified by their index in the flattened rows.

    Each node packs a rank into its high bits and a leaf index into its low bits, so ties go to the leftmost leaf.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        num_rows, self._width = ranks.shape
        self._levels = np.arange(self._width.bit_length())[:, None]
        nodes = np.zeros((num_rows, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << 32 | np.arange(ranks.size).reshape(
            ranks.shape
        )
        for level_start in self._width >> self._levels[1:, 0]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each of `rows` and the leftmost leaf with that rank."""
        roots = self._nodes[2 * self._width * rows + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, leaves: np.ndarray, ranks: np.ndarray) -> None:
        """Update at most one leaf per row. Each ancestor becomes the minimum of the leaf and its path's siblings."""
        columns = leaves & (self._width - 1)
        tree_starts = 2 * (leaves - columns)
        paths = (columns + self._width) >> self._levels
        values = self._nodes[tree_starts + (paths ^ 1)]
        values[1:] = values[:-1]
        values[0] = ranks << 32 | leaves
        self._nodes[tree_starts + paths] = np.minimum.accumulate(values)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to their vocabulary file characters: visible Latin-1 is unchanged, the rest count up from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
