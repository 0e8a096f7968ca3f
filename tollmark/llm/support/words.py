"""Vectorised word splitting and hashing that avoids allocating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tollmark.llm.support.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    expand_ranges,
    hash_uint64,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Split on ASCII whitespace, or on all non-alphanumeric ASCII. Non-ASCII characters are always part of a word.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def split_words(text: bytes, translation_table: bytes) -> list[bytes]:
    """Split a text into lowercase words."""
    return text.translate(translation_table).split()


class WordBatch:
    """The words in a batch of texts, indexed consecutively. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        # Trailing padding makes it safe to load eight bytes from any position in a word.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def spelled(self, start: int, stop: int) -> Iterator[bytes]:
        """Lazily yield the bytes of each word in the index range ``[start, stop)``."""
        return (self.data[self.starts[i] : self.ends[i]] for i in range(start, stop))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = hash_uint64(heads + sizes.view(np.uint64) * GOLDEN_RATIO)

        long_words = np.flatnonzero(sizes > 8)
        num_tail_blocks = (sizes[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_tail_blocks)
        offsets = expand_ranges(1, num_tail_blocks) << 3
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            hash_uint64(tails - offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes


def ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes of all word n-grams of that length."""
    hashes = word_hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[length:]
