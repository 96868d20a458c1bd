"""Regex patterns for fixed-format PII, and validation checks for each kind of span."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "ssn")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED_EMAIL = re.compile(
    r"\w\W{0,2}(?:@|\bat\b)\W{0,2}\w[\w-]*(?:\.|\W{1,2}dot\W{1,2})\w", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, ordered by kind and then start.

    Runs in time linear in the text length, even on long runs of letters or digits.
    """
    spans = list(_find_emails(text))
    spans += [
        Span("ip", *match.span()) for match in IP.finditer(text) if _is_ipv4(match[0])
    ]
    spans += [
        Span("card", *match.span())
        for match in CARD.finditer(text)
        if _is_card(match[0])
    ]
    spans += [
        Span("phone", *match.span())
        for match in PHONE.finditer(text)
        if 9 <= len(extract_digits(match[0])) <= 15
    ]
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a tagger prediction is plausible for its kind. The network cannot verify checksums itself."""
    digit_count = len(extract_digits(value))
    if kind == "email":
        return SPELLED_EMAIL.search(value) is not None
    if kind == "ip":
        return _is_ipv6(value) or _is_ipv4(value.replace("[.]", "."))
    if kind == "card":
        return _is_card(value)
    if kind == "phone":
        return (
            9 <= digit_count <= 15 and not value.isdigit() and not IP.fullmatch(value)
        )
    if kind == "ssn":
        return digit_count == 9 and len(value) == 11
    return (
        len(value) >= 16
        and digit_count > 0
        and any(map(str.isalpha, value))
        and len(value.split()) == 1
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 when the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans: a local part of `MAILBOX_CHARACTERS` followed by `DOMAIN`.

    Scanning backwards from each domain match avoids regex backtracking.
    """
    search_start = 0
    for domain in DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ipv4(value: str) -> bool:
    octets = (part.lstrip("0").zfill(3) for part in value.split("."))
    return IP.fullmatch(value) is not None and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
