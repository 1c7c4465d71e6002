"""Regex-based detection and validation of PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# Emails are matched from the '@' and extended to the left, and the other patterns avoid backtracking,
# so long runs of letters or digits are scanned in linear time.
_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span in code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and then by start.

    IP octets must be at most 255, card numbers need 13 to 19 digits and a valid Luhn check digit, and phone
    numbers must start with '+' and have 9 to 15 digits. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def masked_spans(text: str, matches: list[Span]) -> list[Span]:
    """Mask ``matches`` and rescan for numbers that `find_pattern_spans` missed because they adjoin another match.

    For example, a phone number followed by an IP address parses as one overlong number until the address is masked.
    """
    parts, cursor = [], 0
    for _, start, end in sorted(matches, key=lambda span: span.start):
        parts.append(text[cursor:start].ljust(end - cursor, "\n"))
        cursor = max(cursor, end)
    return find_pattern_spans("".join(parts) + text[cursor:]) if matches else []


def is_card(number: str) -> bool:
    """Return whether ``number`` has a valid card length and passes the Luhn check."""
    reversed_digits = [int(char) for char in reversed(number) if char in digits]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_phone(number: str) -> bool:
    return 9 <= sum(char in digits for char in number) <= 15
