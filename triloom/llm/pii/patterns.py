"""Regex matching and validation for emails, IPv4 addresses, card numbers and phone numbers."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labeled text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return regex.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    """Validate a card number's length and Luhn checksum."""
    digits = _extract_digits(match)
    if not 16 <= len(digits) <= 19:
        return False
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# A match that fails at the start of a character run also fails at every later position in it.
# (*SKIP) avoids those retries, keeping the search linear on texts with very long runs.
_PATTERNS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches that pass validation, for each kind in order."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
