"""The pre-tokenization rule of byte-level BPE, which splits text into pieces that are merged independently."""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


@cache
def piece_pattern() -> re.Pattern[str]:
    """Return a regex that matches a contraction or a run of letters, digits, other symbols or whitespace.

    Each Unicode version adds letters and digits, so the character classes are expanded to explicit ranges using the
    `tokenizers` library. Splits then match that library regardless of the Unicode version of an executor's Python.
    """
    all_chars = "".join(
        map(
            chr,
            chain(
                range(_SURROGATE_CODE_POINTS.start),
                range(_SURROGATE_CODE_POINTS.stop, sys.maxunicode + 1),
            ),
        )
    )
    letter, digit, space = (
        _get_char_class_ranges(char_class, all_chars)
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _get_char_class_ranges(char_class: str, all_chars: str) -> str:
    """Expand a named character class into code point ranges for use inside regex brackets."""
    matching_chars = Replace(Regex(f"[^{char_class}]+"), "").normalize_str(all_chars)
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
