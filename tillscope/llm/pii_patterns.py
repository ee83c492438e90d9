"""Regex-based PII detection for email and IP addresses, card and international phone numbers.

In patterns with an optional capture group, the prefix consumes a failed candidate in full. This
finds the same leftmost matches as retrying at every character, but in linear time.
"""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


class PiiPattern(NamedTuple):
    """A regex and validator. The capture group must match; texts with no ``signs`` are skipped."""

    signs: str
    pattern: re.Pattern
    accepts: Callable[[str], bool]


DIGITS = "0123456789"
PATTERNS = {
    "email": PiiPattern(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        bool,
    ),
    "ip": PiiPattern(DIGITS, re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_ip),
    "card": PiiPattern(DIGITS, re.compile(r"[0-9]((?:[ -]?[0-9])+)"), _is_card),
    "phone": PiiPattern("+", re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in PATTERNS.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
