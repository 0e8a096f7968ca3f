import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import create_df
from tollmark.operators.cooccurrence import count_cooccurrences
from tollmark.operators.frequent import frequent_items


@pytest.mark.parametrize("blocking", [{}, {"items_per_band": 4, "rows_per_block": 150}])
def test_cooccurrence_counts_are_exact_regardless_of_block_size(spark, blocking):
    rng = random.Random(5)
    items = [-(2**62), *range(24), 2**62 + 1]
    baskets = [items] + [
        sorted(rng.sample(items[:20], rng.randint(1, 4))) for _ in range(2500)
    ]
    memberships = [
        (member, item) for member, basket in enumerate(baskets) for item in basket
    ]

    counts_df = count_cooccurrences(
        create_df(spark, memberships, "member long, item long"),
        "member",
        "item",
        **blocking,
    )
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert to_sorted_tuples(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_frequent_items_stay_within_error_bounds_after_pruning(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(9)
    rows = [(rng.choice("aab"), int(rng.paretovariate(0.5))) for _ in range(20_000)]
    df = create_df(spark, [*rows, (None, 1), ("a", None)], "month string, id long")
    actual = to_sorted_tuples(
        frequent_items(df, "month", "id", share=0.02, error=0.01, rows_per_summary=300)
    )

    exact_counts = Counter(rows)
    group_sizes = Counter(month for month, _ in rows)
    heavy_hitters = {
        (month, item)
        for (month, item), count in exact_counts.items()
        if count >= 0.02 * group_sizes[month]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    assert any(
        estimate < exact_counts[month, item] for month, item, estimate, _ in actual
    )
    for month, item, estimate, group_size in actual:
        assert group_size == group_sizes[month]
        assert (
            0.01 * group_size
            <= exact_counts[month, item]
            < estimate + 0.01 * group_size
        )
        assert estimate <= exact_counts[month, item]
