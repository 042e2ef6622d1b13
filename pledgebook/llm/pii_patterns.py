"""Rule-based PII detection using regexes and validation checks."""

from __future__ import annotations

import re
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span. `start` and the exclusive `end` are code point offsets."""

    kind: str
    start: int
    end: int


# The leading assertions don't affect the matches. They avoid retrying a long non-matching run at every character.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start.

    A match that fails validation is discarded entirely. Matches of different kinds may overlap.
    """
    spans = (
        [Span("email", *match.span()) for match in _EMAIL_PATTERN.finditer(text)]
        if "@" in text
        else []
    )
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Check that the number has 16 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(number)) <= 15
