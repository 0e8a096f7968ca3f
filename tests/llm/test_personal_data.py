"""All names, numbers, addresses and keys in this module are synthetic test data."""

from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.personal_data import screening
from tollmark.llm.personal_data.examples import generate_examples
from tollmark.llm.personal_data.formats import Span, find_fixed_formats
from tollmark.llm.personal_data.model import SegmentModel, _build_example
from tollmark.llm.personal_data.scan import (
    default_model,
    find_personal_data,
    mask_personal_data,
)
from tollmark.llm.personal_data.segments import find_regions


def test_fixed_formats_match_reference_patterns():
    rng, seen_kinds = Random(4), set()
    fragments = [
        *"@@...  -+(é_a17",
        "0255",
        "256",
        "1.2",
        "a.b",
        "4111111111111111",
        "+1 555 010 0199",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_fixed_formats(text) == plain.find_fixed_format_spans(text), text
        seen_kinds.update(kind for *_, kind in plain.find_fixed_format_spans(text))
    assert len(seen_kinds) == 4


def enumerate_segmentations(model, region, stop):
    """Yield (score, last label, entity spans) for every segmentation of the first `stop` tokens."""
    if not stop:
        yield 0.0, 0, []
        return
    for score, label, spans in enumerate_segmentations(model, region, stop - 1):
        yield score + model.transitions[label, 0], 0, spans
    for start in region.candidates(stop):
        for score, label, spans in enumerate_segmentations(model, region, start):
            for kind, segment_score in enumerate(
                model.scores(region, [start], stop)[0]
            ):
                span = Span(
                    region.tokens[start][0],
                    region.tokens[stop - 1][1],
                    model.kinds[kind],
                )
                yield score + model.transitions[
                    label, kind + 1
                ] + segment_score, kind + 1, [*spans, span]


@pytest.mark.parametrize("seed", range(3))
def test_decoding_and_gradients_match_brute_force(seed):
    rng, (region,) = np.random.default_rng(seed), find_regions("at 12 Elm 3-4")
    gold_spans = [Span(3, 9, "b")]
    example = _build_example(region, gold_spans, ["a", "b"])
    features = dict.fromkeys(
        feature for segment in example.features for feature in segment
    )
    feature_index = {feature: i for i, feature in enumerate(features, 1)}
    model = SegmentModel(
        ["a", "b"],
        feature_index,
        rng.normal(0, 0.3, (len(feature_index) + 1, 2)),
        rng.normal(size=(3, 3)),
    )

    def score_segmentations():
        segmentations = enumerate_segmentations(model, region, len(region.tokens))
        return {
            tuple(spans): score + model.transitions[label, 0]
            for score, label, spans in segmentations
        }

    def compute_loss():
        scores = score_segmentations()
        return np.logaddexp.reduce(list(scores.values())) - scores[tuple(gold_spans)]

    assert tuple(sorted(model.decode(region))) == max(
        score_segmentations(), key=score_segmentations().get
    )
    gradients = model._gradients([example], model._rows_of(example.features))
    for params, gradient in zip(
        (model.weights, model.transitions), gradients, strict=True
    ):
        initial_loss = compute_loss()
        step = rng.normal(0, 1e-7, params.shape)
        params += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_precision_and_recall_on_held_out_sentences():
    examples = list(generate_examples(600, seed=99))
    gold_spans = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted_spans = {
        (i, span)
        for i, (text, _) in enumerate(examples)
        for span in default_model().find(text)
    }
    assert len(predicted_spans & gold_spans) >= 0.93 * max(
        len(predicted_spans), len(gold_spans)
    )


@pytest.mark.parametrize(
    ("before", "value", "after", "kind"),
    [
        ("", "John Smith", " wrote the letter.", "person"),
        ("Gestern kam Herr ", "Meier", " zu uns.", "person"),
        ("Log in with password: ", "correcthorse", "", "secret"),
        ('token = "', "0a1b2c3d" * 16, '"', "secret"),
        ("token = ", "9f86d081884c7d65" * 8, "", "secret"),
    ],
    ids=[
        "no title",
        "German title",
        "letters only",
        "long key",
        "long key without quotes",
    ],
)
def test_detects_alphabetic_and_long_entities(before, value, after, kind):
    assert default_model().find(before + value + after) == [
        (len(before), len(before + value), kind)
    ]


def test_fit_learns_lowercase_entities_in_long_lines():
    rng = Random(6)
    texts = [
        f"{' '.join(rng.choices(['a', 'be', 'sea'], k=num_words))} alias zorro"
        for num_words in [1_000, *[3] * 200]
    ]
    model = SegmentModel.fit(
        (text, [Span(len(text) - 5, len(text), "alias")]) for text in texts
    )
    assert model.find("be a alias zorro") == [(11, 16, "alias")]
    with pytest.raises(ValueError, match="tokens of a line"):
        SegmentModel.fit([("alias zorro", [Span(7, 11, "alias")])])


@pytest.mark.parametrize("noise", [0, 0.3, 1])
def test_screening_preserves_segmentation(monkeypatch, noise):
    monkeypatch.setattr(screening, "_BLOCK_TOKENS", 50)
    base_model = default_model()
    rng = np.random.default_rng(7)
    weights, transitions = (
        params + rng.normal(0, noise, params.shape)
        for params in (base_model.weights, base_model.transitions)
    )
    weights[0] = 0
    model = SegmentModel(base_model.kinds, base_model.rows, weights, transitions)
    fragments = [
        *"  \n.,:@_+(-½Ⓐ²é😀7",
        "Dr. ",
        "Ann",
        " wrote",
        "dead:beef::cafe",
        "(555)",
        "password: ",
    ]
    texts = [text for text, _ in generate_examples(200, seed=8)] + ["", "\n", "..."]
    texts += ["".join(rng.choice(fragments, 25)) for _ in range(150)]
    expected = [
        sorted(span for region in find_regions(text) for span in model.decode(region))
        for text in texts
    ]
    assert model.find_all(texts) == [model.find(text) for text in texts] == expected


def test_masks_only_personal_data(spark):
    non_pii_text = "Version 2.0 came out in 1998, has 350 pages and costs 12.50. Licensed under CC BY-NC 4.0."
    cases = {
        "😀 Write to ann.lee@example.org or call (555) 010-0199.": "😀 Write to <EMAIL> or call <PHONE>.",
        "Ask Dr. Jane Doe about it.": "Ask Dr. <PERSON> about it.",
        "Next line:\nThe SSN is 000-12-3456, too": "Next line:\nThe SSN is <NATIONAL_ID>, too",
        f'token = "{"0a1b2c3d" * 5}" from 192.0.2.1': 'token = "<SECRET>" from <IP>',
        "pay 4111111111111111@example.org now": "pay <EMAIL> now",
        non_pii_text: non_pii_text,
    } | {text: text for text in EDGE_CASE_TEXTS}
    masked_df = mask_personal_data(table(spark, with_ids(list(cases))))
    assert [row.text for row in sorted(masked_df.collect())] == list(cases.values())


def test_handles_long_and_edge_case_rows(spark):
    long_text = "é " + generate_text(Random(5), 100_000) + " " + "7" * 9_000 + " end "
    rows = [
        *with_ids(EDGE_CASE_TEXTS),
        (None, long_text + "a@example.org"),
        (None, long_text + "a@example.org"),
    ]
    actual = find_personal_data(
        create_df_with_conflicting_columns(spark, rows)
    ).collect()
    email_span = (len(long_text), len(long_text) + 13, "email", True)
    assert (
        sorted(row.personal_data for row in actual)
        == [[]] * len(EDGE_CASE_TEXTS) + [[email_span]] * 2
    )
    assert all(
        [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in actual
    )
    assert find_personal_data(table(spark, [])).collect() == []
