"""Builds sparse document feature vectors from hashed words, hashed metadata and binned text statistics."""

import string
from typing import NamedTuple, Self

import numpy as np

from tollmark.llm.support.arrays import GOLDEN_RATIO, sizes_to_offsets, expand_ranges
from tollmark.llm.support.words import WHITESPACE_TRANSLATION, WordBatch

_WORD_BITS = 16
_METADATA_SLOTS = 1 << 12
_NUM_BINS = 12
# The word features together have a smaller norm than one statistic, to avoid overfitting to words unique to a text.
_WORDS_NORM = 0.5

# ASCII character classes whose relative frequencies in a text are used as features.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, characters in enumerate(_BYTE_KINDS)
            if chr(byte) in characters
        ),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 7

_METADATA_OFFSET = 1 << _WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + _METADATA_SLOTS
FEATURE_COUNT = _STATISTICS_OFFSET + _NUM_STATISTICS * (_NUM_BINS + 2)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``. No row is empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = expand_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )


def featurize(texts: list[bytes], metadata: list[list[int]]) -> SparseRows:
    """Build one sparse row per document from its full text and hashed metadata values.

    Word values are proportional to the square root of relative term frequency, so their L2 norm is independent of text
    length. Each statistic is interpolated between its two nearest bins, which lets the model learn nonlinear effects.
    """
    num_texts = len(texts)
    words = WordBatch(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(num_texts), words.counts)
    term_keys, term_counts = np.unique(
        text_ids << _WORD_BITS | (hashes >> 64 - _WORD_BITS).view(np.int64),
        return_counts=True,
    )
    term_text_ids = term_keys >> _WORD_BITS

    bin_positions = (
        np.clip(_compute_text_statistics(texts, words, hashes, text_ids), 0, 1)
        * _NUM_BINS
    )
    lower_bins = (
        _STATISTICS_OFFSET
        + np.arange(_NUM_STATISTICS) * (_NUM_BINS + 2)
        + bin_positions.astype(np.int64)
    )
    metadata_features = (
        _METADATA_OFFSET + np.array(metadata, np.int64) % _METADATA_SLOTS
    )
    features = np.hstack([lower_bins, lower_bins + 1, metadata_features])
    values = np.hstack(
        [1 - bin_positions % 1, bin_positions % 1, np.ones(metadata_features.shape)]
    )

    row_indices = np.append(
        term_text_ids, np.repeat(np.arange(num_texts), features.shape[1])
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        np.append(term_keys & _METADATA_OFFSET - 1, features)[order].astype(np.int32),
        np.append(
            _WORDS_NORM * np.sqrt(term_counts / words.counts[term_text_ids]), values
        )[order].astype(np.float32),
        sizes_to_offsets(np.bincount(row_indices)),
    )


def _compute_text_statistics(
    texts: list[bytes], words: WordBatch, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Compute one row of statistics per text, scaled to lie mostly between 0 and 1."""
    num_texts = len(texts)
    sizes = np.array([max(len(text), 1) for text in texts])
    word_counts = np.maximum(words.counts, 1)
    kinds = [text.translate(_KIND_OF_BYTE) for text in texts]
    kind_counts = np.array(
        [
            [text_kinds.count(kind) for kind in range(len(_BYTE_KINDS))]
            for text_kinds in kinds
        ]
    )
    lines = [text.split(b"\n") for text in texts]

    term_text_ids, term_counts = _count_hashes_per_text(hashes, text_ids)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)
    is_bigram = text_ids[:-1] == text_ids[1:]
    bigram_text_ids, _ = _count_hashes_per_text(
        (hashes[:-1] * GOLDEN_RATIO + hashes[1:])[is_bigram], text_ids[1:][is_bigram]
    )
    consecutive_repeats = np.bincount(
        text_ids[1:][is_bigram & (hashes[:-1] == hashes[1:])], minlength=num_texts
    )
    return np.column_stack(
        [
            np.sqrt(kind_counts / sizes[:, None]),
            np.log2(word_counts) / 16,
            np.log2(sizes / word_counts) / 6,
            np.bincount(term_text_ids, minlength=num_texts) / word_counts,
            np.bincount(bigram_text_ids, minlength=num_texts) / word_counts,
            np.sqrt(max_term_counts / word_counts),
            np.sqrt(consecutive_repeats / word_counts),
            [len(set(text_lines)) / len(text_lines) for text_lines in lines],
        ]
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    unique_keys, counts = np.unique(
        text_ids << 36 | (hashes >> 28).view(np.int64), return_counts=True
    )
    return unique_keys >> 36, counts
