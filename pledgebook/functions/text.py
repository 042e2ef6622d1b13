"""String parsing expressions. Malformed input yields null and never fails a job."""

from __future__ import annotations

import re

from pledgebook.functions.expressions import all_of, literal

# Validate before casting, because Spark's casts also accept values such as 'NaN' and partial dates such as '2024'.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def non_empty(*columns: str) -> str:
    """Return a predicate that checks that no column is null or ''. Exports use both for missing values."""
    return all_of(*(f"{column} <> ''" for column in columns))


def number(text: str, as_type: str = "DOUBLE") -> str:
    """Parse a decimal number from a string."""
    return f"IF({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({text} AS {as_type}), NULL)"


def wall_clock(text: str) -> str:
    """Parse an ISO-8601 string as TIMESTAMP_NTZ, discarding any UTC offset without applying it."""
    # A failing try_cast throws and catches an exception internally, so convert malformed strings to null first.
    return f"try_cast({_extract_first_match(text, _ISO_TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"


def second_split_part(text: str, separator: str) -> str:
    """Extract the untrimmed substring between the first and second separators, or null if there is no separator."""
    sep_literal = literal(separator)
    return f"IF(contains({text}, {sep_literal}), substring_index(substring_index({text}, {sep_literal}, 2), {sep_literal}, -1), NULL)"


def first_word(text: str) -> str:
    return f"substring_index({text}, ' ', 1)"


def text_between(text: str, start_delimiter: str, end_delimiter: str) -> str:
    """Extract the text between the first `start_delimiter` and next `end_delimiter`, or null if either is missing."""
    return _extract_first_match(
        text, f"(?s){re.escape(start_delimiter)}(.*?){re.escape(end_delimiter)}"
    )


def _extract_first_match(text: str, pattern: str) -> str:
    """Extract the capture group of the first match. Unlike `regexp_extract`, yields null instead of '' on no match."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, 1), 0)"
