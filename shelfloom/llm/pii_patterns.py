"""Detect emails, IP addresses, card numbers and phone numbers using regexes and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Where the capture group is optional, a match without it only advances the scan. This keeps the search linear
# on very long words and numbers.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"([0-9](?:[ -]?[0-9])++)")
PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, dropping those that fail validation."""
    detectors = (
        (EMAIL, "@", lambda _: True),
        (IP, ".", _is_ip),
        (
            CARD,
            "",
            lambda found: 12 <= len(digits := _extract_digits(found)) <= 19
            and _passes_luhn(digits),
        ),
        (PHONE, "+", lambda found: 9 <= len(_extract_digits(found)) <= 15),
    )
    for kind, (pattern, required_substring, is_valid) in zip(
        PATTERN_KINDS, detectors, strict=True
    ):
        if required_substring in line:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(line)
                if match[1] and is_valid(match[0])
            )


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]
