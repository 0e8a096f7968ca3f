from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    spaced_words,
    table,
    create_df_with_conflicting_columns,
)
from tests.support.compare import get_physical_plan
from tollmark.llm import mixing
from tollmark.llm.mixing import mix_sources, plan_mix

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(source_sizes, weights, budget):
    targets, pending_sources = {}, set(source_sizes)
    while pending_sources:
        remaining_budget = budget * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in pending_sources)
            for name in pending_sources
        }
        capped_targets = {
            name: 2 * source_sizes[name]
            for name in pending_sources
            if shares[name] > 2 * source_sizes[name]
        }
        targets |= capped_targets or shares
        pending_sources -= targets.keys()
    return targets


def test_thresholds_match_sort_based_reference_and_smaller_budget_yields_subset(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 6)
    rng = Random(7)
    sources = ["", "Z", "hot", "wordless", "￮", "😀", None]
    sampled_sources = rng.choices(sources, [1, 8, 40, 0, 5, 5, 10], k=1_200)
    rows = [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(sampled_sources)
    ]
    rows += [
        *[(None, text, "Z") for text in EDGE_CASE_TEXTS],
        (-1, None, "wordless"),
        rows[0],
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA
    )
    plan = plan_mix(documents_df, (3, 1, 2), [0.4, 1.5])

    source_sizes = {
        name: sum(len(spaced_words(text)) for _, text, source in rows if source == name)
        for name in sources
    }
    size_rows = plan.sizes.collect()
    doc_counts_per_budget = []
    for budget in plan.budgets:
        allocations = plan.account(budget).collect()
        assert len(allocations) == len(rows) and all(
            0 <= row.taken <= 2 * row.size for row in allocations
        )
        for name, target in compute_expected_targets(
            source_sizes, dict(zip(sources, (3, 1, 2) * 3, strict=False)), budget
        ).items():
            source_rows = [row for row in allocations if row.source == name]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                source_sizes[name],
                pytest.approx(target),
            )
            size_by_sampling_key = Counter()
            for row in size_rows:
                size_by_sampling_key[row.lot] += row.size * (row.origin.source == name)
            cumulative_sizes = [0]
            for sampling_key in 2 * sorted(size_by_sampling_key):
                cumulative_sizes.append(
                    cumulative_sizes[-1] + size_by_sampling_key[sampling_key]
                )
            assert abs(sum(row.taken for row in source_rows) - round(target)) == min(
                abs(n - round(target)) for n in cumulative_sizes
            )
        mixed_df = plan.apply(documents_df, budget)
        assert (
            mixed_df.columns == documents_df.columns
            and "partitioning" not in get_physical_plan(mixed_df)
        )
        doc_counts_per_budget.append(Counter(row.doc_id for row in mixed_df.collect()))
        assert doc_counts_per_budget[-1] == Counter(
            row.doc_id for row in allocations for _ in range(row.copies)
        )
    assert doc_counts_per_budget[0] < doc_counts_per_budget[1]


def test_named_weights_drop_unlisted_sources_and_upsampling_is_capped_at_two_copies(
    spark,
):
    documents_df = table(
        spark,
        [(1, "a b", "web"), (2, "c", None), (3, "d", "unnamed")],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    assert sorted(
        row.doc_id
        for row in mix_sources(documents_df, {"web": 1, None: 5}, 9.0).collect()
    ) == [1, 1, 2, 2]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(table(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA), (1, 2)).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA), (1, -2))
