"""A semi-Markov conditional random field (CRF), based on Sarawagi and Cohen (2004).

A region is segmented into single non-entity tokens and entities of up to ``MAX_TOKENS`` tokens. A segmentation's score
is the sum of each entity's feature weights for its kind, plus a transition weight for each pair of adjacent labels.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

from tollmark.llm.personal_data.formats import Span
from tollmark.llm.personal_data.screening import CandidateFilter
from tollmark.llm.personal_data.segments import MAX_TOKENS, Region, find_regions

_OUTSIDE_LABEL = 0
_BATCH_REGIONS = 32
_LEARNING_RATE = 0.5
_REGULARIZATION = 1e-3
_MIN_FEATURE_COUNT = 3


class _Example(NamedTuple):
    """A region's candidates and gold segmentation, as (last token index, length - 1) rows. Gold rows add a label."""

    candidates: np.ndarray
    features: list[list[tuple]]
    division: np.ndarray


@dataclass
class SegmentModel:
    """A semi-Markov CRF for entity recognition.

    Label 0 is non-entity text and label ``i`` is ``kinds[i - 1]``. Row 0 of ``weights`` is reserved for unknown
    features and is always zero.
    """

    kinds: list[str]
    rows: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        training_data: Iterable[tuple[str, list[Span]]],
        epochs: int = 6,
        seed: int = 0,
    ) -> Self:
        """Train the model with AdaGrad to maximise the likelihood of the annotated spans.

        Spans are rejected unless they cover at most ``MAX_TOKENS`` whole tokens on one line and do not overlap.
        """
        training_data = list(training_data)
        kinds = sorted({span.kind for _, spans in training_data for span in spans})
        examples = list(_build_examples(training_data, kinds))
        feature_counts = Counter(
            feature
            for example in examples
            for features in example.features
            for feature in features
        )
        vocabulary = [
            feature
            for feature, count in feature_counts.items()
            if count >= _MIN_FEATURE_COUNT
        ]
        feature_index = {feature: row for row, feature in enumerate(vocabulary, 1)}
        model = cls(
            kinds,
            feature_index,
            np.zeros((len(feature_index) + 1, len(kinds))),
            np.zeros((len(kinds) + 1,) * 2),
        )

        features = [model._rows_of(example.features) for example in examples]
        parameters = model.weights, model.transitions
        squared_gradients = [np.ones_like(parameter) for parameter in parameters]
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(examples)), -(-len(examples) // _BATCH_REGIONS)
            ):
                gradients = model._gradients(
                    [examples[i] for i in batch],
                    np.vstack([features[i] for i in batch]),
                )
                for parameter, gradient, accumulator in zip(
                    parameters, gradients, squared_gradients, strict=True
                ):
                    accumulator += np.square(gradient)
                    parameter -= (
                        _LEARNING_RATE
                        * (gradient + _REGULARIZATION * parameter)
                        / np.sqrt(accumulator)
                    )
        return model

    def find(self, text: str) -> list[Span]:
        """Return the entities in the highest-scoring segmentation of each line, sorted by position."""
        return sorted(
            span
            for region, starts_by_stop in self._screen.regions(text)
            for span in self.decode(region, starts_by_stop)
        )

    def find_all(self, texts: Sequence[str]) -> list[list[Span]]:
        """Run ``find`` on a batch of texts in a single pass and return the spans for each text."""
        offsets = [0, *accumulate(len(text) + 1 for text in texts)]
        spans_by_text = [[] for _ in texts]
        for start, end, kind in self.find("\n".join(texts)):
            text_index = bisect_right(offsets, start) - 1
            spans_by_text[text_index].append(
                Span(start - offsets[text_index], end - offsets[text_index], kind)
            )
        return spans_by_text

    def scores(self, region: Region, starts: list[int], stop: int) -> np.ndarray:
        """Score each candidate segment for every entity kind."""
        return self.weights[
            self._rows_of([region.features(start, stop) for start in starts])
        ].sum(axis=1)

    def decode(
        self, region: Region, starts_by_stop: Mapping[int, list[int]] | None = None
    ) -> Iterator[Span]:
        """Jointly decode segment boundaries and entity kinds with the Viterbi algorithm.

        ``starts_by_stop`` maps each stop index to the candidate start indices to score. Defaults to all candidates.
        """
        shape = len(region.tokens) + 1, len(self.transitions)
        # Best prefix score for starting a segment at each token with each label, plus backpointers.
        start_scores = np.zeros(shape)
        previous_labels = np.zeros(shape, int)
        segment_starts = np.zeros(shape, int)
        start_scores[0] = self.transitions[_OUTSIDE_LABEL]
        for stop in range(1, shape[0]):
            end_scores = np.full(shape[1], -np.inf)
            end_scores[_OUTSIDE_LABEL], segment_starts[stop, _OUTSIDE_LABEL] = (
                start_scores[stop - 1, _OUTSIDE_LABEL],
                stop - 1,
            )
            if starts := (
                list(region.candidates(stop))
                if starts_by_stop is None
                else starts_by_stop.get(stop)
            ):
                total_scores = start_scores[starts, 1:] + self.scores(
                    region, starts, stop
                )
                end_scores[1:], segment_starts[stop, 1:] = total_scores.max(
                    axis=0
                ), np.take(starts, total_scores.argmax(axis=0))
            next_scores = end_scores[:, None] + self.transitions
            start_scores[stop], previous_labels[stop] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        stop, label = shape[0] - 1, _OUTSIDE_LABEL
        while stop:
            label = previous_labels[stop, label]
            start = segment_starts[stop, label]
            if label != _OUTSIDE_LABEL:
                yield Span(
                    region.tokens[start][0],
                    region.tokens[stop - 1][1],
                    self.kinds[label - 1],
                )
            stop = start

    @cached_property
    def _screen(self) -> CandidateFilter:
        return CandidateFilter(self.rows, self.weights, self.transitions)

    def _rows_of(self, features: list[list[tuple]]) -> np.ndarray:
        return np.array(
            [[self.rows.get(feature, 0) for feature in segment] for segment in features]
        )

    def _gradients(
        self, batch: list[_Example], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed counts with forward-backward. Regions are padded with non-entity tokens."""
        n_tokens = max(example.division[-1, 0] for example in batch) + 2
        n_labels = len(self.transitions)
        example_indices = np.repeat(
            np.arange(len(batch)), [len(example.candidates) for example in batch]
        )
        candidate_indices = (
            *np.vstack([example.candidates for example in batch]).T,
            example_indices,
            slice(1, None),
        )
        potentials = np.zeros((n_tokens, MAX_TOKENS, len(batch), n_labels))
        exp_transitions = np.exp(self.transitions)
        potentials[:, 0, :, _OUTSIDE_LABEL] = 1
        potentials[candidate_indices] = np.exp(self.weights[features].sum(axis=1))

        alpha_end, alpha_start, beta = np.zeros((3, n_tokens + 1, len(batch), n_labels))
        alpha_end[0, :, _OUTSIDE_LABEL] = beta[n_tokens, :, _OUTSIDE_LABEL] = 1
        starts = np.maximum(np.arange(n_tokens)[:, None] - np.arange(MAX_TOKENS), 0)
        # Divide all segments covering a token by the same scale factor to avoid overflow on long lines.
        inverse_scales = np.ones((MAX_TOKENS, len(batch), 1))
        for last in range(n_tokens):
            alpha_start[last] = alpha_end[last] @ exp_transitions
            unnormalized_alpha = (
                alpha_start[starts[last]] * potentials[last] * inverse_scales
            ).sum(axis=0)
            scale = unnormalized_alpha.sum(axis=1, keepdims=True)
            alpha_end[last + 1] = unnormalized_alpha / scale
            potentials[last] *= inverse_scales / scale
            inverse_scales[1:] = inverse_scales[:-1] / scale
        beta[n_tokens] /= alpha_end[n_tokens] @ exp_transitions[:, [_OUTSIDE_LABEL]]
        for last in reversed(range(n_tokens)):
            potentials[last] *= beta[last + 1] @ exp_transitions.T
            beta[starts[last, : last + 1]] += potentials[last, : last + 1]
        segment_grads = potentials * alpha_start[starts]
        transition_grads = exp_transitions * np.einsum(
            "tbi,tbj->ij", alpha_end[:-1], beta[:-1]
        )

        for example_index, example in enumerate(batch):
            last_indices, extents, gold_labels = example.division.T
            segment_grads[last_indices, extents, example_index, gold_labels] -= 1
            gold_path = np.concatenate(
                [
                    [_OUTSIDE_LABEL],
                    gold_labels,
                    np.full(n_tokens - last_indices[-1] - 1, _OUTSIDE_LABEL),
                ]
            )
            np.subtract.at(transition_grads, (gold_path[:-1], gold_path[1:]), 1)
        errors = np.repeat(segment_grads[candidate_indices], features.shape[1], axis=0)
        weight_grads = np.column_stack(
            [
                np.bincount(features.ravel(), error, len(self.weights))
                for error in errors.T
            ]
        )
        weight_grads[0] = 0
        return weight_grads, transition_grads


def _build_examples(
    training_data: list[tuple[str, list[Span]]], kinds: list[str]
) -> Iterator[_Example]:
    """Yield one training example per line. Features are interned because most occur many times."""
    feature_cache: dict[tuple, tuple] = {}
    for text_index, (text, spans) in enumerate(training_data):
        unmatched_spans = set(spans)
        for region in find_regions(text):
            example = _build_example(region, spans, kinds)
            for last, extent, label in example.division[
                example.division[:, 2] != _OUTSIDE_LABEL
            ]:
                unmatched_spans.remove(
                    Span(
                        region.tokens[last - extent][0],
                        region.tokens[last][1],
                        kinds[label - 1],
                    )
                )
            yield example._replace(
                features=[
                    list(map(feature_cache.setdefault, features, features))
                    for features in example.features
                ]
            )
        if unmatched_spans:
            raise ValueError(
                f"In text {text_index}, {min(unmatched_spans)} overlaps another span or is not up to {MAX_TOKENS} tokens of a line."
            )


def _build_example(region: Region, spans: list[Span], kinds: list[str]) -> _Example:
    labels = {(span.start, span.end): kinds.index(span.kind) + 1 for span in spans}
    candidates, features, segmentation = [], [], []
    for last, (_, end) in enumerate(region.tokens):
        segmentation.append((last, 0, _OUTSIDE_LABEL))
        for first in region.candidates(last + 1):
            candidates.append((last, last - first))
            features.append(region.features(first, last + 1))
            if label := labels.get((region.tokens[first][0], end)):
                segmentation[first - last - 1 :] = [(last, last - first, label)]
    return _Example(np.array(candidates), features, np.array(segmentation))
