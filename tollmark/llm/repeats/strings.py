"""Vectorised hashing, ranking and comparison of substrings of a byte string."""

from functools import lru_cache

import numpy as np

from tollmark.llm.support.arrays import GOLDEN_RATIO

_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * min(count, _KEY_BYTES)) for count in range(9)],
    np.uint64,
)


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of ``width`` bytes. Only the high bits are well mixed."""
    powers, inverse_powers = _hash_base_powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * inverse_powers[: len(data)], out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width : len(data) + 1]


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def rank_strings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the dense rank of each ``data[start:end]`` in lexicographic order.

    Each pass sorts the groups of strings that are still tied by their next seven bytes.
    """
    blocks = _as_64bit_windows(data, ">u8")
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    tied, depth = order.copy(), 0
    while len(tied):
        string_idx = order[tied]
        is_start = is_group_start[tied]
        positions = starts[string_idx] + depth
        # The key's last byte holds the remaining length, so a prefix sorts before any longer string it starts.
        remaining = np.minimum(ends[string_idx] - positions, 8)
        keys = blocks[positions] & _HIGH_BYTE_MASKS[remaining] | remaining.view(
            np.uint64
        )

        group_ids = np.cumsum(is_start)
        needs_sort = np.zeros(len(tied) + 1, bool)
        needs_sort[group_ids[1:][(keys[1:] != keys[:-1]) & ~is_start[1:]]] = True
        unsorted = np.flatnonzero(needs_sort[group_ids])
        by_key = unsorted[np.argsort(keys[unsorted])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(unsorted))) & 0xFFFFFFFF
        ]
        order[tied[unsorted]], keys[unsorted] = string_idx[by_group], keys[by_group]

        is_start[1:] |= keys[1:] != keys[:-1]
        is_group_start[tied] = is_start
        is_singleton = is_start & np.append(is_start[1:], True)
        tied = tied[~is_singleton & (keys & 0xFF > _KEY_BYTES)]
        depth = depth + _KEY_BYTES
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_group_start) - 1
    return ranks


def common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, up to ``limit`` rounded up to a multiple of 8."""
    blocks = _as_64bit_windows(data + bytes(limit), "<u8")
    lengths = np.zeros(len(left), np.int64)
    matching = np.arange(len(left))
    for depth in range(0, limit, 8):
        diff_bits = blocks[left[matching] + depth] ^ blocks[right[matching] + depth]
        lengths[matching] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        matching = matching[diff_bits == 0]
    return lengths


def _as_64bit_windows(data: bytes, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded past the end of the data."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))


@lru_cache(maxsize=4)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = GOLDEN_RATIO, pow(int(GOLDEN_RATIO), -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
