"""Text matching and normalisation of taxpayer document numbers and tag codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, ltrim, translate, upper

from tollmark.settings import UNKNOWN_TAG


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case. ``%`` and ``_`` are matched literally."""
    return lower(text).contains(substring.lower())


def strip_leading_zeros(document: Column | str) -> Column:
    """Remove leading zeros from a document number. An all-zero value becomes the empty string."""
    return ltrim(document, lit("0"))


def strip_punctuation(document: Column | str) -> Column:
    """Remove dots and hyphens from a document number."""
    return translate(document, ".-", "")


def clean_document(document: Column | str) -> Column:
    """Remove punctuation, then leading zeros, from a document number."""
    return strip_leading_zeros(strip_punctuation(document))


def normalize_document(padded: Column | str, punctuated: Column | str) -> Column:
    """Build the join key from orders to customers and cards: the order's document, falling back to the sale's."""
    return coalesce(strip_leading_zeros(padded), clean_document(punctuated))


def tag_or_unknown(code: Column | str) -> Column:
    """Upper-case the tag code, replacing null with the unknown-tag placeholder."""
    return coalesce(upper(code), lit(UNKNOWN_TAG))
