"""NumPy and Arrow array utilities."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the positions ``start, ..., start + size - 1`` of every range."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def spans_to_rows(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Convert start and end arrays to a ``SPANS_TYPE`` value."""
    return [
        {"start": start, "end": end}
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def spans_to_arrays(spans: list[dict[str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Convert a ``SPANS_TYPE`` value to start and end arrays."""
    return np.array([span["start"] for span in spans], np.int64), np.array(
        [span["end"] for span in spans], np.int64
    )


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from a text. The spans must be sorted and disjoint."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the list offsets into them."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def list_column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
