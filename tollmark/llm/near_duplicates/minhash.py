"""Shingle sets and b-bit MinHash sketches, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np

from tollmark.llm.support.arrays import (
    sizes_to_offsets,
    matrix_to_list_column,
    hash_uint64,
)
from tollmark.llm.support.tasks import Columns
from tollmark.llm.support.words import WHITESPACE_TRANSLATION, WordBatch, ngram_hashes

SKETCH_FIELDS = (
    "n_shingles long, fingerprint binary, signature array<long>, buckets array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds 64-bit hashes of its n-grams of
    ``shingle_words`` words; a shorter text forms a single shingle. Two sets are linked if their Jaccard similarity
    is at least ``min_percent`` percent.

    A signature stores the low ``bits`` of each of ``permutations`` MinHash values. The LSH banding and the estimate
    cutoff are each tuned to a false negative rate of about ``miss_rate`` for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 384
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bits) < 1
        ):
            raise ValueError(
                "Use a multiple of 64 permutations, 1 to 100 percent, and at least one word and bit."
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, using the longest bands that satisfy ``miss_rate``."""
        for rows in range(self.permutations, 0, -1):
            for bands in range(1, self.permutations // rows + 1):
                if (1 - (self.min_percent / 100) ** rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError(
            "There are too few permutations for this threshold and miss rate."
        )

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact comparison."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return (
            threshold
            + NormalDist().inv_cdf(self.miss_rate) * std_error
            - 2 / self.permutations
        )

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to several others, correcting for random b-bit collisions."""
        bit_planes = (
            (signature ^ other_signatures)
            .view(np.uint64)
            .reshape(len(other_signatures), self.bits, self.permutations // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.permutations / (1 - 0.5**self.bits)

    def sketches(self, texts: list[bytes]) -> Columns:
        """Compute ``SKETCH_FIELDS`` for each text, with one bucket per band. Identical sets share a fingerprint."""
        shingle_sets = self.shingle_sets(texts)
        min_hashes = self._minima(shingle_sets)
        bands, rows = self.banding
        buckets = (
            min_hashes[:, : bands * rows].reshape(len(texts), bands, rows).sum(axis=2)
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": matrix_to_list_column(self._signatures(min_hashes)),
            "buckets": matrix_to_list_column(buckets.view(np.int64)),
        }

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = WordBatch(texts, WHITESPACE_TRANSLATION)
        hashes_by_length = dict(ngram_hashes(words.hashes(), self.shingle_words))
        sets = []
        for start, word_count in zip(
            words.bounds.tolist(), words.counts.tolist(), strict=False
        ):
            length = max(min(word_count, self.shingle_words), 1)
            shingles = np.sort(
                hashes_by_length[length][start : start + word_count - length + 1]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash value per set and permutation, rehashed so that any subset of its bits is usable."""
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        permutation_ids = np.arange(1, self.permutations + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        shingles, multipliers = (
            hash_uint64(values).astype(np.uint32) | 1
            for values in (np.concatenate(shingle_sets), permutation_ids)
        )
        starts = offsets[nonempty_indices]
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        min_hashes[nonempty_indices] = np.transpose(
            [
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        )
        return hash_uint64(min_hashes | permutation_ids << 32)

    def _signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit integers by bit plane, least significant first."""
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(bit_planes).view(np.int64)
