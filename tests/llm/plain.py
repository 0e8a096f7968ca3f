"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np

from tests.llm.corpus import alphanumeric_words, find_connected_components, spaced_words


def compute_contamination(text, benchmark_items):
    """Return the text's word count, matched word count, matched benchmark item IDs and contamination flag."""
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_words = alphanumeric_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def find_fixed_format_spans(text):
    """Find email, IP address, card number and phone number spans using simple regular expressions."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def repeats(texts, min_length):
    """Map each distinct text to the byte spans of its duplicate substrings and the bytes left after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        encoded[start : start + min_length]
        for encoded in encoded_texts
        for start in range(len(encoded) - min_length + 1)
    )
    results = {}
    for text, encoded in zip(texts, encoded_texts, strict=True):
        duplicate_mask = np.zeros(len(encoded), bool)
        for start in range(len(encoded) - min_length + 1):
            if substring_counts[encoded[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(encoded)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[text] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            encoded, "u1"
        )[~duplicate_mask].tobytes()
    return results


def get_shingles(text, shingle_size):
    """Return the set of word shingles (n-grams) in the text."""
    words = spaced_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def compute_near_duplicates(rows, shingle_size):
    """Return a Counter of each row's (document ID, shingle count, component ID) tuple."""
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if doc_id is not None and shingles
        ],
        2,
    )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    components = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )
