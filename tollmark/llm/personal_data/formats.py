"""Detect fixed-format PII in linear time. Matches are always reported, regardless of the model's predictions."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

FIXED_FORMAT_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind after the first digit avoids retrying the match at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A PII entity span. Offsets are in code points and ``end`` is exclusive."""

    start: int
    end: int
    kind: str


def find_fixed_formats(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return the valid ones, ordered by start, then kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, has_octets),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid number."""
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
    )


def is_card(text: str) -> bool:
    """Check whether the text has 14 to 19 digits with a valid Luhn checksum."""
    return 14 <= len(digits := extract_digits(text)) <= 19 and luhn_sum(digits) == 0


def has_octets(text: str) -> bool:
    """Check whether the text consists of four dot-separated IPv4 octets (0 to 255)."""
    octets = [
        octet.lstrip("0").zfill(3)
        for octet in text.split(".")
        if octet.isascii() and octet.isdigit()
    ]
    return len(octets) == 4 == text.count(".") + 1 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def iban_remainder(account: str) -> int:
    """Compute the ISO 7064 remainder of an ASCII alphanumeric account number, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward for its local part without overlapping the previous address."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
        min_start = domain.end() if start < domain.start() else domain.start()
