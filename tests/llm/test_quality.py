from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.quality.classifier import fit_quality_model
from tollmark.llm.quality.features import SparseRows, featurize
from tollmark.llm.quality.machine import FactorizationMachine

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.4, (9, 3)))
    entries = [(1, 0.5), (4, -1.0), (5, 2.0), (8, 0.1)]
    logit = 0.3 + sum(model.weights[i] * x for i, x in entries)
    logit += sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    features = SparseRows(*map(np.array, zip(*entries, strict=True)), np.array([0, 4]))
    assert model.probabilities(features) == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factorization_machine_learns_xor():
    pairs = np.random.default_rng(0).integers(2, size=(400, 2))
    features = SparseRows((pairs + [0, 2]).ravel(), np.ones(800), np.arange(0, 801, 2))
    targets = pairs.sum(axis=1) % 2
    model = FactorizationMachine.fit(
        features, targets, width=4, rank=4, epochs=1, seed=0
    )
    assert np.array_equal(model.probabilities(features) > 0.5, targets)


def test_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "a b a b\na", generate_text(Random(0), 50)]
    ]
    batch_features = featurize(texts, [[5]] * len(texts))
    for i, text in enumerate(texts):
        assert all(
            map(
                np.array_equal,
                batch_features.take(np.array([i])),
                featurize([text], [[5]]),
            )
        )


def test_scores_held_out_documents_and_edge_case_rows(spark):
    rng = Random(6)
    # Generate synthetic low-quality text: all caps, symbol noise, or a single repeated word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 80,
    ]
    texts = [generate_text(rng, rng.randrange(30, 200)) for _ in range(500)]
    texts = [
        text if i % 4 else rng.choice(corruptions)(text) for i, text in enumerate(texts)
    ]
    rows = [
        (*row, None if row[0] % 7 else 3)
        for row in [*with_ids(texts + EDGE_CASE_TEXTS), (1, texts[1])]
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, [*rows, (None, None, None)], "doc_id long, text string, pages int"
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9_999, 0),
    ]
    model = fit_quality_model(
        documents_df,
        table(spark, labels, LABELS_SCHEMA),
        metadata=["pages"],
        max_examples=300,
    )

    scored = model.score(documents_df.withColumn("score", lit("old"))).collect()
    assert len(scored) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    held_out = [row for row in scored if row.doc_id in range(400, 500)]
    assert sum((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in held_out) >= 98
    filtered_df = model.keep_good(documents_df, 0.3)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == sum(
        row.score >= 0.3 for row in scored
    )


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.score(table(spark, [(1, "any text")])).first().score == 0.5
    assert model.score(table(spark, [])).collect() == []
