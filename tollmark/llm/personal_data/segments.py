"""Enumerates the segments of a text that could be personal data and extracts segment-level features.

A token is a run of letters and digits, of any length. Every run of up to ``MAX_TOKENS`` tokens in a line is a
candidate. ``screening`` computes an upper bound on the score, so it must account for every feature defined here.
"""

import ipaddress
import re
from collections.abc import Iterator
from functools import lru_cache

from tollmark.llm.personal_data.formats import has_octets, iban_remainder, is_card

MAX_TOKENS = 9
WORDS_BEFORE = 3
TOKEN = re.compile(r"((?:(?<!\w)(?:\+(?=[0-9])|\((?=[0-9]+\))))?[^\W_]+)")

_LINE = re.compile(r"[^\n]+")
_RUNS = re.compile(r"(.)\1+")
_LETTER_RUNS = re.compile(r"([aA])\1+")
_ALPHANUMERIC_RUNS = re.compile(r"[aA0]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Region:
    """Consecutive tokens within a single line."""

    def __init__(self, text: str, tokens: list[tuple[int, int]]):
        self._text = text
        self.tokens = tokens
        self._words = [word_key(text[start:end]) for start, end in tokens]

    def candidates(self, stop: int) -> range:
        """Return the first token index of each candidate whose exclusive end is ``stop``."""
        return range(max(stop - MAX_TOKENS, 0), stop)

    def features(self, first: int, stop: int) -> list[tuple]:
        """Extract a segment's shape, validation and same-line context features. The feature count is fixed."""
        start = self.tokens[first][0]
        end = self.tokens[stop - 1][1]
        span_text = self._text[start:end]
        family = get_shape_family(shape := get_shape(span_text))
        return [
            *shape_features(shape),
            ("check", _get_check_result(span_text), family),
            before_feature(self._text[max(start - 2, 0) : start]),
            after_feature(self._text[end : end + 2]),
            ("first", self._word(first), stop - first == 1),
            ("last", self._word(stop - 1), stop - first == 1),
            ("previous", self._word(first - 1), family),
            ("next", self._word(stop)),
            *[
                ("earlier", self._word(index))
                for index in range(first - WORDS_BEFORE, first)
            ],
        ]

    def _word(self, index: int) -> str:
        return self._words[index] if 0 <= index < len(self._words) else ""


def find_regions(text: str) -> Iterator[Region]:
    """Yield a region for each line that contains at least one token."""
    for line in _LINE.finditer(text):
        if tokens := [token.span() for token in TOKEN.finditer(text, *line.span())]:
            yield Region(text, tokens)


def shape_features(shape: str) -> list[tuple]:
    """Return the features that depend only on a segment's shape."""
    frame = _ALPHANUMERIC_RUNS.sub("x", shape)
    family = get_shape_family(shape)
    return [
        ("any",),
        ("shape", _LETTER_RUNS.sub(r"\1", shape)),
        ("outline", _RUNS.sub(r"\1", shape)),
        ("frame", frame),
        ("alphabet", "".join(sorted(set(shape)))),
        ("digits", shape.count("0"), family),
        ("length", min(len(shape) // 6, 4), frame == "x", family),
    ]


def before_feature(characters: str) -> tuple:
    """Return the context feature for the two characters before a segment."""
    return "before", get_shape(characters.rpartition("\n")[2])


def after_feature(characters: str) -> tuple:
    """Return the context feature for the two characters after a segment."""
    return "after", get_shape(characters.partition("\n")[0])


def word_key(word: str) -> str:
    """Normalise a token for feature lookup: lowercase if alphabetic, else the shape of its first five characters."""
    return word.lower() if word.isalpha() else get_shape(word[:5])


def get_shape(text: str) -> str:
    """Replace each digit with ``0``, each uppercase letter with ``A`` and any other letter with ``a``."""
    return "".join(map(_get_character_shape, text))


def get_shape_family(shape: str) -> tuple[bool, bool, bool]:
    """Return flags for whether a shape contains digits, letters and spaces."""
    return "0" in shape, "a" in shape or "A" in shape, " " in shape


def get_possible_check_results(alphabet: str) -> list[str]:
    """Return the possible validation results for a segment whose shape consists of the characters in ``alphabet``."""
    possible_formats = (
        ["iban", "address", "luhn"]
        if "0" in alphabet
        else ["address"] if ":" in alphabet else []
    )
    return [*possible_formats, "at sign" if "@" in alphabet else ""]


@lru_cache(maxsize=1 << 12)
def _get_character_shape(character: str) -> str:
    if not character.isalpha():
        return "0" if character.isdigit() else character
    return "A" if character.isupper() else "a"


def _get_check_result(span_text: str) -> str:
    if (
        _IBAN.fullmatch(account := span_text.replace(" ", ""))
        and iban_remainder(account) == 1
    ):
        return "iban"
    if has_octets(span_text) or span_text.count(":") >= 2 and _is_ipv6(span_text):
        return "address"
    return "luhn" if is_card(span_text) else "at sign" if "@" in span_text else ""


def _is_ipv6(span_text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(span_text))
    except ValueError:
        return False
