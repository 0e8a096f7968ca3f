"""Uses a model's weights to prune segments that cannot be part of the highest-scoring segmentation of a text.

An entity that scores lower than its tokens would as non-entity text, for any adjacent labels, is never chosen.
A few vectorised operations give an upper bound on each segment's score, and a segment is pruned only if that bound
is below the non-entity score. Decoding the remaining segments therefore gives the same entities as decoding them all.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import repeat

import numpy as np

from tollmark.llm.personal_data import segments
from tollmark.llm.personal_data.segments import MAX_TOKENS, WORDS_BEFORE, Region
from tollmark.llm.support.arrays import sizes_to_offsets

# A bitmask encodes what a shape contains: one bit for each of these characters, one for any other character, one for
# a token that starts with a lowercase letter and one for a line break.
_SHAPE_BITS = {
    character: 1 << bit_index for bit_index, character in enumerate("0Aa @.,:")
}
_OTHER, _SMALL_WORD, _LINE_BREAK = (
    1 << len(_SHAPE_BITS) + bit_index for bit_index in range(3)
)
_ALPHANUMERIC_MASK = (
    _SHAPE_BITS["0"] | _SHAPE_BITS["A"] | _SHAPE_BITS["a"] | _SMALL_WORD
)
_FAMILY_MASK = _SHAPE_BITS["0"] | _SHAPE_BITS["A"] | _SHAPE_BITS["a"] | _SHAPE_BITS[" "]
_WORD = re.compile(r"[^\W_]+")
_WORD_FEATURES = ("first", "last", "previous", "next", "earlier")
_BLOCK_TOKENS = 4_096
# Well above the float32 rounding error in a sum of weights.
_ROUNDING_TOLERANCE = 1e-2
_PADDING = "\n\n"


class _Tokens:
    """All tokens of a text, stored as arrays. Offsets index into ``shape``, the shape of the padded text."""

    def __init__(self, text: str, vocabulary: dict[str, int]):
        parts = segments.TOKEN.split(text := f"{_PADDING}{text}{_PADDING}")
        boundaries = sizes_to_offsets(np.fromiter(map(len, parts), np.int64))[1:-1]
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.words = np.fromiter(
            map(vocabulary.get, map(segments.word_key, parts[1::2]), repeat(0)),
            np.int32,
        )
        del parts

        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        char_counts = np.bincount(code_points)
        shapes = np.zeros(len(char_counts), "<u4")
        bits = np.zeros(len(char_counts), np.int16)
        for code_point in np.flatnonzero(char_counts).tolist():
            shape = segments.get_shape(chr(code_point))
            shapes[code_point], bits[code_point] = ord(shape), (
                _LINE_BREAK if shape == "\n" else _SHAPE_BITS.get(shape, _OTHER)
            )
        self.shape = shapes[code_points].tobytes().decode("utf-32-le", "surrogatepass")
        masks = np.bitwise_or.reduceat(bits[code_points], boundaries)
        self.masks = masks[::2] | np.int16(_SMALL_WORD) * (
            shapes[code_points[self.starts]] == ord("a")
        )
        self.gap_masks = masks[1::2]
        self.lines = sizes_to_offsets(self.gap_masks >= _LINE_BREAK)[:-1]
        self.before, self.after = (
            shapes[code_points[offsets]].astype(np.int64) << 32
            | shapes[code_points[offsets + 1]]
            for offsets in (self.starts - 2, self.ends)
        )


class CandidateFilter:
    """Prunes candidates using lookup tables of model weights by word and by mask, with one column per entity kind."""

    def __init__(
        self,
        feature_index: dict[tuple, int],
        weights: np.ndarray,
        transitions: np.ndarray,
    ):
        self._rows = feature_index
        self._weights = weights.astype(np.float32)
        words = [
            None,
            *sorted(
                {
                    "",
                    *(
                        feature[1]
                        for feature in feature_index
                        if feature[0] in _WORD_FEATURES
                    ),
                }
            ),
        ]
        self._vocabulary = {word: word_id for word_id, word in enumerate(words)}

        def get_word_weights(name: str, *feature_args: object) -> np.ndarray:
            return self._weigh((name, word, *feature_args) for word in words)

        self._first = get_word_weights("first", False)
        self._last = get_word_weights("last", False)
        self._alone = get_word_weights("first", True) + get_word_weights("last", True)
        self._next = get_word_weights("next")
        self._earlier = get_word_weights("earlier")
        previous_weights = np.array(
            [
                get_word_weights(
                    "previous", segments.get_shape_family(_mask_to_alphabet(mask))
                )
                for mask in range(_FAMILY_MASK + 1)
            ]
        )
        self._previous = previous_weights.max(axis=0)
        self._previous_excess = self._previous - previous_weights

        # For each length, an upper bound on the transition score an entity gains over non-entity tokens.
        entry_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0)
        exit_gain = (transitions[1:] - transitions[0]).max(axis=1)
        self._favour = (
            entry_gain
            + exit_gain
            - np.arange(MAX_TOKENS)[:, None] * transitions[0, 0]
            + _ROUNDING_TOLERANCE
        )
        self._checks = np.array(
            [
                self._check_ceiling(_mask_to_alphabet(mask))
                for mask in range(_LINE_BREAK)
            ]
        )
        self._ceilings = np.full(
            (MAX_TOKENS, 2 * _LINE_BREAK, weights.shape[1]), -np.inf, np.float32
        )
        self._ceilings[:, :_LINE_BREAK] = (
            self._shape_ceilings() + self._checks + self._favour[:, None]
        )

    def regions(self, text: str) -> Iterator[tuple[Region, dict[int, list[int]]]]:
        """Yield a region, including context, for each run of overlapping or adjacent candidates left after pruning.

        Each region is paired with a mapping from exclusive stop index to the first token indices of its candidates.
        """
        tokens = _Tokens(text, self._vocabulary)
        run = []
        run_stop = 0
        score_shape = cache(
            lambda shape: self._weigh(segments.shape_features(shape)).sum(axis=0)
        )
        for block in range(0, len(tokens.starts), _BLOCK_TOKENS):
            for first, stop in sorted(self._remaining(tokens, block, score_shape)):
                if run and (
                    first > run_stop
                    or tokens.lines[first] != tokens.lines[run_stop - 1]
                ):
                    yield _build_region(text, tokens, run, run_stop)
                    run = []
                run.append((first, stop))
                run_stop = max(run_stop, stop)
        if run:
            yield _build_region(text, tokens, run, run_stop)

    def _remaining(
        self, tokens: _Tokens, block: int, score_shape: Callable
    ) -> Iterator[tuple[int, int]]:
        """Yield the segments starting in a block that survive pruning, first by mask and then by exact shape."""
        indices = np.arange(
            block, min(block + _BLOCK_TOKENS + MAX_TOKENS - 1, len(tokens.starts))
        )
        words = tokens.words[indices]
        token_masks = tokens.masks[indices]
        gap_masks = tokens.gap_masks[indices]
        preceding_words = [
            self._beside(tokens, indices, -lag - 1) for lag in range(WORDS_BEFORE)
        ]
        left_scores = self._weigh_pairs(
            tokens.before[indices], segments.before_feature
        ) + self._previous.take(preceding_words[0], 0)
        left_scores += sum(
            self._earlier.take(word_ids, 0) for word_ids in preceding_words
        )
        right_scores = self._weigh_pairs(tokens.after[indices], segments.after_feature)
        right_scores += self._next.take(self._beside(tokens, indices, 1), 0)
        start_scores = left_scores + self._first.take(words, 0)
        end_scores = right_scores + self._last.take(words, 0)

        masks = token_masks
        context_scores = left_scores + right_scores + self._alone.take(words, 0)
        for last_offset in range(min(MAX_TOKENS, len(indices))):
            if last_offset:
                masks = (
                    masks[:-1]
                    | gap_masks[last_offset - 1 : -1]
                    | token_masks[last_offset:]
                )
                context_scores = start_scores[:-last_offset] + end_scores[last_offset:]
            bounds = (context_scores + self._ceilings[last_offset].take(masks, 0))[
                :_BLOCK_TOKENS
            ]
            candidates = np.unique(np.flatnonzero(bounds >= 0) // bounds.shape[1])
            if len(candidates):
                starts, ends = (
                    tokens.starts[block + candidates].tolist(),
                    tokens.ends[block + candidates + last_offset].tolist(),
                )
                shape_scores = np.array(
                    [
                        score_shape(tokens.shape[start:end])
                        for start, end in zip(starts, ends, strict=True)
                    ]
                )
                bounds = (
                    context_scores[candidates]
                    + shape_scores
                    + self._checks[masks[candidates]]
                    + self._favour[last_offset]
                )
                bounds -= self._previous_excess[
                    masks[candidates] & _FAMILY_MASK, preceding_words[0][candidates]
                ]
                yield from (
                    (first, first + last_offset + 1)
                    for first in indices[candidates[bounds.max(axis=1) >= 0]].tolist()
                )

    def _beside(self, tokens: _Tokens, indices: np.ndarray, offset: int) -> np.ndarray:
        """Return the word id at ``offset`` from each token, or the empty word's id if that is outside the line."""
        neighbours = np.clip(indices + offset, 0, len(tokens.words) - 1)
        is_valid = (neighbours == indices + offset) & (
            tokens.lines[neighbours] == tokens.lines[indices]
        )
        return np.where(is_valid, tokens.words[neighbours], self._vocabulary[""])

    def _weigh(self, features: Iterable[tuple]) -> np.ndarray:
        return self._weights.take(
            [self._rows.get(feature, 0) for feature in features], 0
        )

    def _weigh_pairs(
        self, pairs: np.ndarray, feature_fn: Callable[[str], tuple]
    ) -> np.ndarray:
        unique_pairs = np.unique(pairs)
        weights = self._weigh(
            feature_fn(chr(pair >> 32) + chr(pair & 0xFFFFFFFF))
            for pair in unique_pairs.tolist()
        )
        return weights.take(np.searchsorted(unique_pairs, pairs), 0)

    def _check_ceiling(self, alphabet: str) -> np.ndarray:
        family = segments.get_shape_family(alphabet)
        return self._weigh(
            ("check", check, family)
            for check in segments.get_possible_check_results(alphabet)
        ).max(axis=0)

    def _shape_ceilings(self) -> np.ndarray:
        """Compute upper bounds on the sum of shape feature weights, by length and mask. Unknown features add zero."""
        masks = np.arange(_LINE_BREAK)
        dims = MAX_TOKENS, len(masks), self._weights.shape[1]
        max_weights = {name: np.zeros(dims) for name in ("shape", "outline", "frame")}
        alphabet_rows, digit_rows, length_rows = (
            defaultdict(lambda: [0]) for _ in range(3)
        )
        for (name, *values), row in self._rows.items():
            if name in max_weights:
                index = len(_WORD.findall(values[0])) - 1, _mask(
                    values[0].replace("x", "")
                )
                max_weights[name][index] = np.maximum(
                    max_weights[name][index], self._weights[row]
                )
            elif name == "alphabet":
                alphabet_rows[_mask(values[0]) | _SMALL_WORD].append(row)
            elif name == "digits":
                digit_rows[values[1]].append(row)
            elif name == "length":
                length_rows[values[1], values[2]].append(row)

        upper_bounds = (
            max_weights["shape"]
            + max_weights["outline"]
            + max_weights["frame"][:, masks & ~_ALPHANUMERIC_MASK]
        )
        for mask in masks.tolist():
            family = segments.get_shape_family(alphabet := _mask_to_alphabet(mask))
            candidate_rows = (
                (
                    alphabet_rows[mask | _SMALL_WORD]
                    if mask & _OTHER
                    else [self._rows.get(("alphabet", alphabet), 0)]
                ),
                (
                    digit_rows[family]
                    if "0" in alphabet
                    else [self._rows.get(("digits", 0, family), 0)]
                ),
                length_rows[not mask & ~_ALPHANUMERIC_MASK, family],
            )
            upper_bounds[:, mask] += sum(
                self._weights[rows].max(axis=0) for rows in candidate_rows
            )
        return upper_bounds


def _build_region(
    text: str, tokens: _Tokens, run: list[tuple[int, int]], run_stop: int
) -> tuple[Region, dict[int, list[int]]]:
    line_first, line_stop = tokens.lines.searchsorted(
        tokens.lines[run_stop - 1] + np.arange(2)
    ).tolist()
    window = slice(
        max(run[0][0] - WORDS_BEFORE, line_first), min(run_stop + 1, line_stop)
    )
    starts, ends = (
        (offsets[window] - len(_PADDING)).tolist()
        for offsets in (tokens.starts, tokens.ends)
    )
    first_tokens_by_stop = defaultdict(list)
    for first, stop in run:
        first_tokens_by_stop[stop - window.start].append(first - window.start)
    return Region(text, list(zip(starts, ends, strict=True))), first_tokens_by_stop


def _mask(shape: str) -> int:
    has_lowercase_word = any(word[0] == "a" for word in _WORD.findall(shape))
    return (
        sum({_SHAPE_BITS.get(character, _OTHER) for character in shape})
        | _SMALL_WORD * has_lowercase_word
    )


def _mask_to_alphabet(mask: int) -> str:
    return "".join(
        sorted(character for character, bit in _SHAPE_BITS.items() if mask & bit)
    )
