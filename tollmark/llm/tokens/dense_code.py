"""A variable-length byte encoding that gives frequent tokens shorter codewords.

Implements the (s, c)-dense code of Brisaboa et al., "Lightweight natural language text compression" (2007). Byte
values are split into reserved control bytes; stoppers, which end a codeword; and continuers, which precede a stopper.
The most frequent tokens are encoded as a single stopper, the next as a continuer and a stopper, and so on.
"""

import json
from typing import Self

import numpy as np

from tollmark.llm.support.arrays import sizes_to_offsets

# Control bytes marking the end of a document's tokens, the start of its id, and the start of its tokens.
END, DOCUMENT, TOKENS = b"\x00", b"\x01", b"\x02"

_NUM_CONTROL_BYTES = 3
_NUM_DIGITS = 256 - _NUM_CONTROL_BYTES
_MAX_CODE_BYTES = 4


class DenseCode:
    """Dense code for the token ranking in ``ranked_ids``. ``stoppers`` is the number of stopper byte values."""

    def __init__(self, ranked_ids: np.ndarray, stoppers: int):
        self.ranked_ids = np.asarray(ranked_ids, np.int32)
        self.stoppers = stoppers
        self._continuers = _NUM_DIGITS - stoppers
        digits = np.arange(256, dtype=np.int32) - _NUM_CONTROL_BYTES
        # Each byte's contribution to a rank as a stopper or as a (1-based) continuer; 0 for bytes of the other kind.
        self._stopper_value = np.where(digits < stoppers, digits, 0)
        self._continuer_value = np.maximum(digits - stoppers + 1, 0)

        # Left-pad each codeword to four bytes. The padding is a control byte, so it is easy to strip.
        codewords = np.zeros((len(ranked_ids), _MAX_CODE_BYTES), np.uint8)
        quotient, remainder = np.divmod(np.argsort(self.ranked_ids), stoppers)
        codewords[:, -1] = _NUM_CONTROL_BYTES + remainder
        for pos in range(_MAX_CODE_BYTES - 2, -1, -1):
            codewords[:, pos] = np.where(
                quotient > 0,
                _NUM_CONTROL_BYTES + stoppers + (quotient - 1) % self._continuers,
                0,
            )
            quotient = np.maximum(quotient - 1, 0) // self._continuers
        self._spelled = codewords.view(np.uint32).ravel()

    @classmethod
    def fit(cls, counts: np.ndarray) -> Self:
        """Build the code with the smallest encoded size for the given token counts. Frequency ties are broken by id."""
        ranked_ids = np.argsort(-counts, kind="stable")
        tail_counts = counts.sum() - sizes_to_offsets(counts[ranked_ids])
        stoppers = np.arange(1, _NUM_DIGITS)[:, None]
        capacities = np.cumsum(
            stoppers * (_NUM_DIGITS - stoppers) ** np.arange(_MAX_CODE_BYTES), axis=1
        )
        extra_bytes = tail_counts[np.minimum(capacities, len(counts))].sum(axis=1)
        fits_vocab = capacities[:, -1] >= len(counts)
        return cls(
            ranked_ids, int(stoppers[fits_vocab, 0][np.argmin(extra_bytes[fits_vocab])])
        )

    @classmethod
    def from_json(cls, payload: bytes) -> Self:
        """Deserialize a code written by ``to_json``."""
        config = json.loads(payload)
        return cls(config["ranked_ids"], config["stoppers"])

    def to_json(self, **metadata: int) -> bytes:
        """Serialize the code and any extra ``metadata`` to JSON."""
        return json.dumps(
            {
                **metadata,
                "stoppers": self.stoppers,
                "ranked_ids": self.ranked_ids.tolist(),
            }
        ).encode()

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a sequence of token ids as bytes."""
        return self._spelled.take(ids).tobytes().translate(None, END)

    def decode(self, sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode the sequences and return their concatenated token ids and the sequence offsets into them."""
        # Prepend a non-continuer sentinel to terminate the backward scan from the first stopper.
        data = np.frombuffer(b"".join([TOKENS, *sequences]), np.uint8)
        ends = sizes_to_offsets([len(sequence) for sequence in sequences])
        if (data[1:] < _NUM_CONTROL_BYTES).any() or self._continuer_value[
            data[ends]
        ].any():
            raise ValueError(
                "The data holds a stray control byte or an unfinished token."
            )
        stopper_positions = np.flatnonzero(data < _NUM_CONTROL_BYTES + self.stoppers)[
            1:
        ]
        ranks = self._stopper_value.take(data[stopper_positions])
        multibyte_idx = np.flatnonzero(np.diff(stopper_positions, prepend=0) > 1)
        place_value = self.stoppers
        for lookback in range(1, _MAX_CODE_BYTES):
            values = self._continuer_value.take(
                data[stopper_positions[multibyte_idx] - lookback]
            )
            ranks[multibyte_idx] += values * place_value
            multibyte_idx = multibyte_idx[values > 0]
            place_value = place_value * self._continuers
        return self.ranked_ids.take(ranks), np.searchsorted(
            stopper_positions, ends, side="right"
        )
