"""Vectorized word tokenization for batches of texts, with each word identified by a 64-bit hash."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pledgebook.llm.arrays import KarpRabin, lengths_to_offsets, offsets_to_row_indices

# All letters, digits and whitespace are within the first four Unicode planes.
_CODE_POINT_TABLE_SIZE = 0x40000

PLAIN, CAPITALIZED, ALL_CAPITALS, NUMBER, CODE = range(5)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, whose code points are concatenated in `points` with a newline after each text.

    `starts` and `ends` index into `points`. The words of text i have indices `offsets[i]:offsets[i + 1]`.
    """

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], self.counts)

    def local(self, boundaries: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Convert the `starts` or `ends` of the given words to code point offsets within their own texts."""
        return boundaries[word_indices] - self.text_starts[self.texts[word_indices]]

    def gap_ends(self) -> np.ndarray:
        """Return the end offset of the gap after each word: the start of the next word, or the end of the text."""
        next_starts = np.append(self.starts, len(self.points))[1:]
        return np.minimum(next_starts, np.repeat(self.text_starts[1:] - 1, self.counts))

    def shapes(self) -> np.ndarray:
        """Classify each word's shape (capitalization and digits) from its first and last characters."""
        first_chars = self.points[self.starts].view("U1")
        last_chars = self.points[self.ends - 1].view("U1")
        starts_with_digit = np.char.isdigit(first_chars)
        ends_with_digit = np.char.isdigit(last_chars)
        starts_with_upper = np.char.isupper(first_chars)
        shape_conditions = {
            NUMBER: starts_with_digit & ends_with_digit,
            CODE: starts_with_digit | ends_with_digit,
            ALL_CAPITALS: starts_with_upper & np.char.isupper(last_chars),
            CAPITALIZED: starts_with_upper,
        }
        return np.select(list(shape_conditions.values()), list(shape_conditions), PLAIN)


class WordTokenizer:
    """Splits text into runs of letters and digits in any script. Word hashes are case-insensitive."""

    def __init__(self) -> None:
        self._hasher = KarpRabin()

    def split(self, texts: list[str]) -> TokenizedTexts:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        is_word_char, lowercased = self._classify(code_points)
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        hashes = self._hasher.read(lowercased + 1).between(starts, ends)
        return TokenizedTexts(
            code_points,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            hashes,
        )

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash arbitrary substrings, such as word stems or punctuation, of the texts last passed to `split`."""
        return self._hasher.between(starts, ends)

    def _classify(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of word characters and the lowercased code points."""
        entries = self._character_table.take(code_points, mode="clip")
        return (entries & 1).astype(bool), entries >> 1

    @cached_property
    def _character_table(self) -> np.ndarray:
        code_points = np.arange(_CODE_POINT_TABLE_SIZE, dtype=np.uint32)
        is_word_char = np.char.isalnum(code_points.view("U1"))
        uppercase_code_points = np.flatnonzero(np.char.isupper(code_points.view("U1")))
        code_points[uppercase_code_points] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase_code_points
        ]
        return code_points << 1 | is_word_char


class WhitespaceTokenizer(WordTokenizer):
    """Splits text on ASCII whitespace and lowercases only A to Z."""

    def _classify(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_space = (code_points == ord(" ")) | (
            (code_points >= ord("\t")) & (code_points <= ord("\r"))
        )
        is_upper = (code_points >= ord("A")) & (code_points <= ord("Z"))
        return ~is_space, code_points + is_upper * np.uint32(ord("a") - ord("A"))
