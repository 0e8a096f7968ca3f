"""Test that approximate aggregations stay within their error bounds of the exact results."""

import math

import pytest

from tests.support.compare import run_sql, to_sorted_tuples
from tollmark.catalog import ESTIMATES
from tollmark.plans.estimates.audiences import (
    approx_group_overlap,
    approx_monthly_subscribers,
    approx_rolling_reach,
)
from tollmark.plans.estimates.charges import (
    approx_heavy_subscriptions,
    approx_ticket_quantiles,
)
from tollmark.sinks.tables import read_stored_table

PARKING_TRANSACTIONS_SQL = """(
    SELECT DISTINCT group_id, date_trunc('month', posted_at)::DATE AS month, transaction_id, subscription_id, amount
    FROM tag_transactions JOIN parking_stays USING (transaction_id) JOIN merchants USING (merchant_id)
    WHERE group_id IS NOT NULL
)"""


@pytest.fixture(params=["large", "awkward"])
def source(request, data_root, awkward):
    return str(data_root / "sf0.1") if request.param == "large" else awkward


def pair_estimates_with_exact(estimates_df, exact_result, num_keys):
    pairs = list(
        zip(to_sorted_tuples(estimates_df), to_sorted_tuples(exact_result), strict=True)
    )
    assert pairs and all(
        estimate[:num_keys] == exact[:num_keys] for estimate, exact in pairs
    )
    return [(estimate[num_keys:], exact[num_keys:]) for estimate, exact in pairs]


def is_near(estimate, truth, scale):
    return abs(estimate - truth) <= max(2, 0.05 * scale)


def test_monthly_and_all_time_subscriber_counts_are_within_tolerance(spark, source):
    exact_sql = f"""
        SELECT group_id, month, count(DISTINCT subscription_id) FROM {PARKING_TRANSACTIONS_SQL}
        WHERE month IS NOT NULL AND subscription_id IS NOT NULL GROUP BY group_id, ROLLUP (month)"""
    for (estimate,), (exact,) in pair_estimates_with_exact(
        approx_monthly_subscribers(spark, source), run_sql(source, exact_sql), 2
    ):
        assert estimate >= 1 and is_near(estimate, exact, exact)


def test_rolling_reach_is_within_tolerance_and_stores_one_small_sketch_per_day(
    spark, source, tmp_path
):
    exact_sql = """
        WITH used AS (
            SELECT DISTINCT posted_at::DATE AS day, subscription_id AS id FROM tag_transactions WHERE id NOT NULL)
        SELECT d.day, count(DISTINCT id) FILTER (u.day = d.day), count(DISTINCT id) FILTER (u.day > d.day - 7),
               count(DISTINCT id)
        FROM (SELECT DISTINCT day FROM used) d JOIN used u ON u.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""
    daily_pairs = pair_estimates_with_exact(
        approx_rolling_reach(spark, source, folder=tmp_path),
        run_sql(source, exact_sql),
        1,
    )
    for estimates, exact_counts in daily_pairs:
        assert all(map(is_near, estimates, exact_counts, exact_counts))
    sketches = read_stored_table(spark, tmp_path).collect()
    assert len(sketches) == len(daily_pairs)
    assert max(len(row.sketch) for row in sketches) < 20_000


def test_pairwise_group_overlap_is_within_tolerance(spark, source):
    exact_sql = f"""
        WITH audiences AS (
            SELECT group_id, list(DISTINCT subscription_id) AS ids FROM {PARKING_TRANSACTIONS_SQL} WHERE subscription_id NOT NULL
            GROUP BY ALL)
        SELECT a.group_id, b.group_id, list_unique(a.ids || b.ids), len(list_intersect(a.ids, b.ids))
        FROM audiences a JOIN audiences b ON a.group_id < b.group_id"""
    pairs = pair_estimates_with_exact(
        approx_group_overlap(spark, source), run_sql(source, exact_sql), 2
    )
    for (approx_union, approx_intersection), (union, intersection) in pairs:
        assert is_near(approx_union, union, union) and is_near(
            approx_intersection, intersection, union
        )
        assert 0 <= approx_intersection <= approx_union


def test_quantiles_are_observed_amounts_within_rank_error(spark, source):
    exact_sql = f"""
        SELECT group_id, month, list(amount ORDER BY amount) FROM {PARKING_TRANSACTIONS_SQL}
        WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    pairs = pair_estimates_with_exact(
        approx_ticket_quantiles(spark, source), run_sql(source, exact_sql), 2
    )
    for (count, *estimates), (amounts,) in pairs:
        assert count == len(amounts)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_detects_all_heavy_hitter_subscriptions(spark, source):
    exact_sql = """
        SELECT date_trunc('month', posted_at)::DATE AS month, subscription_id, count(*),
               (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM tag_transactions WHERE posted_at IS NOT NULL AND subscription_id IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(approx_heavy_subscriptions(spark, source))
    }
    assert heavy_hitters
    for month, subscription, exact_count, month_total in to_sorted_tuples(
        run_sql(source, exact_sql)
    ):
        if reported_counts := heavy_hitters.pop((month, subscription), None):
            assert exact_count >= 0.004 * month_total
            assert (
                reported_counts[1] == month_total
                and abs(reported_counts[0] - exact_count) <= 0.001 * month_total
            )
        else:
            assert exact_count < 0.005 * month_total
    assert not heavy_hitters


@pytest.mark.parametrize("name", ESTIMATES)
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert ESTIMATES[name](spark, empty).collect() == []
