"""Suffix sorting via prefix-free parsing, after Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

A trigger is a short window whose rolling hash is below a threshold. A phrase runs from one trigger through the next,
so repeated text yields identical phrases. For repetitive text, the dictionary (the distinct phrases) and the parse
(the sequence of phrase ranks) are much smaller than the input. No phrase suffix longer than a trigger is a prefix of
another, so text suffixes can be ordered by their phrase suffixes, with ties broken by the parse suffixes that follow.
"""

import numpy as np

from tollmark.llm.repeats.strings import (
    common_prefix_lengths,
    rank_strings,
    rolling_hashes,
)
from tollmark.llm.support.arrays import sizes_to_offsets, expand_ranges

_TRIGGER_BYTES = 10
_MEAN_PHRASE_BYTES = 32


class PrefixFreeParse:
    """Prefix-free parse of the texts concatenated in ``data``. Phrases never cross text boundaries."""

    def __init__(
        self,
        texts: list[bytes],
        trigger_bytes: int = _TRIGGER_BYTES,
        mean_bytes: int = _MEAN_PHRASE_BYTES,
    ):
        self.data = b"".join(texts)
        self.text_bounds = sizes_to_offsets([len(text) for text in texts])
        is_start = (
            rolling_hashes(self.data + bytes(trigger_bytes - 1), trigger_bytes)
            <= ((1 << 64) - 1) // mean_bytes
        )
        tail_sizes = np.minimum(np.diff(self.text_bounds), trigger_bytes - 1)
        is_start[expand_ranges(self.text_bounds[1:] - tail_sizes, tail_sizes)] = False
        is_start[self.text_bounds[:-1]] = True

        # Each position maps to the last phrase starting at or before it. Adjacent phrases overlap by one trigger.
        self.starts = np.append(np.flatnonzero(is_start), len(self.data))
        self._phrase_at = np.cumsum(is_start) - 1
        self._text_ends = self.text_bounds[
            np.searchsorted(self.text_bounds, self.starts[:-1], side="right")
        ]
        self.ends = np.minimum(self.starts[1:] + trigger_bytes, self._text_ends)
        self.parse = rank_strings(self.data, self.starts[:-1], self.ends)

    def sort_suffixes(
        self, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``positions`` by their first ``depth`` bytes.

        ``positions`` must be ascending, and each must have at least ``depth`` bytes left in its text.
        Returns the sort order, as indexes into ``positions``, and a mask of sorted suffixes tied with the previous one.
        """
        phrases = self._phrase_at[positions]
        dictionary_ranks = self._rank_in_dictionary(positions, phrases, depth)
        order = np.argsort(
            dictionary_ranks << 32 | self._rank_rest_of_parse(depth)[phrases]
        )

        same_rank_idx = np.flatnonzero(np.diff(dictionary_ranks[order]) == 0)
        prev_phrases = np.full(len(positions), -1)
        prev_phrases[order[same_rank_idx + 1]] = phrases[order[same_rank_idx]]
        # The sort predecessors of consecutive suffixes usually lie in the same phrase, so the longest common prefix
        # (LCP) of the following text is computed once per run.
        suffixes = np.flatnonzero(prev_phrases >= 0)
        left = self.starts[phrases[suffixes] + 1]
        right = self.starts[prev_phrases[suffixes] + 1]
        is_new_pair = (np.diff(left, prepend=-1) != 0) | (
            np.diff(right, prepend=-1) != 0
        )
        lcp = common_prefix_lengths(
            self.data, left[is_new_pair], right[is_new_pair], depth
        )[np.cumsum(is_new_pair) - 1]
        ties = np.zeros(len(positions), bool)
        match_ends = np.maximum(left + lcp, self.ends[phrases[suffixes]])
        ties[suffixes] = match_ends - positions[suffixes] >= depth
        return order, ties[order]

    def _rank_in_dictionary(
        self, positions: np.ndarray, phrases: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the rank of each position's phrase suffix in the dictionary's suffix array."""
        sizes = np.zeros(self.parse.max() + 1, np.int64)
        sizes[self.parse] = self.ends - self.starts[:-1]
        entry_offsets = sizes_to_offsets(sizes)
        dictionary_positions = (
            positions + (entry_offsets[self.parse] - self.starts[:-1])[phrases]
        )
        # A dictionary suffix can be read from any of its occurrences in the text.
        occurrence = np.full(entry_offsets[-1], -1)
        occurrence[dictionary_positions] = positions
        used_idx = np.flatnonzero(occurrence >= 0)
        starts = occurrence[used_idx]
        ranks = np.empty_like(occurrence)
        ranks[used_idx] = rank_strings(
            self.data,
            starts,
            np.minimum(self.ends[self._phrase_at[starts]], starts + depth),
        )
        return ranks[dictionary_positions]

    def _rank_rest_of_parse(self, depth: int) -> np.ndarray:
        """Return the rank of the parse suffix after each phrase, truncated to the phrases covering ``depth`` bytes."""
        starts = np.arange(1, len(self.parse) + 1)
        stops = np.searchsorted(
            self.starts, np.minimum(self.starts[1:] + depth, self._text_ends)
        )
        return rank_strings(self.parse.astype(">u4").tobytes(), 4 * starts, 4 * stops)
