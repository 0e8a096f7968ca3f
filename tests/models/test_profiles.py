"""Tests for usage segmentation, merchant recommendations and tag misuse scoring."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.support.tables import parse_timestamp
from tollmark.models.misuse import tag_misuse_scores
from tollmark.models.recommendations import merchant_recommendations
from tollmark.models.segments import usage_segments
from tollmark.sinks.tables import read_stored_table

SHARE_COLUMNS = ["parking_share", "weekend_share", "evening_share"]


@pytest.mark.parametrize("with_stays", [True, False])
def test_segments_converge_with_lower_inertia_than_fixed_split(
    spark, sample, tmp_path, with_stays
):
    source = {
        name: spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("tag_transactions", "parking_stays")
    }
    if not with_stays:
        source["parking_stays"] = source["parking_stays"].limit(0)
    segments_df = usage_segments(spark, source, folder=tmp_path)
    if with_stays:
        assert_matches_definition(segments_df.drop("segment"), "usage_profiles", sample)

    segments_pdf = segments_df.toPandas()
    features = segments_pdf[SHARE_COLUMNS]
    centroids = segments_pdf.groupby("segment")[SHARE_COLUMNS].mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    split_means = features.groupby(
        [features.parking_share >= 0.5, features.weekend_share >= 0.5]
    ).transform("mean")
    assigned_distances = squared_distances[segments_pdf.index, segments_pdf.segment]

    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(assigned_distances <= squared_distances.min(axis=1) + 1e-12) >= 0.99
    assert assigned_distances.sum() < ((features - split_means) ** 2).to_numpy().sum()
    stored_centroids = (
        read_stored_table(spark, f"{tmp_path}/centres")
        .toPandas()
        .set_index("segment")
        .sort_index()
    )
    assert np.allclose(stored_centroids[SHARE_COLUMNS], centroids) and stored_centroids[
        "size"
    ].sum() == len(segments_pdf)


def test_two_usage_patterns_produce_two_segments(spark, tables):
    charges = [
        dict(
            transaction_id=i,
            subscription_id=i,
            posted_at=parse_timestamp(f"2024-01-01 {hour}:00"),
        )
        for i, hour in enumerate([10, 20] * 5)
    ]
    segments_df = usage_segments(spark, tables(tag_transactions=charges))
    assert segments_df.select("evening_share", "segment").distinct().count() == 2
    assert segments_df.select("segment").distinct().count() == 2


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recommendations_return_full_top_k_of_unvisited_merchants(
    spark, request, tmp_path, data
):
    source = request.getfixturevalue(data)
    visits_sql = """
        SELECT subscription_id, merchant_id, min(posted_at) < DATE '2024-06-01'
        FROM tag_transactions JOIN parking_stays USING (transaction_id) JOIN merchants USING (merchant_id)
        WHERE subscription_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for subscription, merchant, is_train in to_sorted_tuples(
        run_sql(source, visits_sql)
    ):
        (train if is_train else holdout)[subscription].add(merchant)
    for subscription, position, merchant, score in to_sorted_tuples(
        merchant_recommendations(spark, source, folder=tmp_path)
    ):
        recommended[subscription].append((-score, merchant))
        assert position == len(recommended[subscription])

    visitor_counts = Counter(
        merchant for merchants in train.values() for merchant in merchants
    )
    popularity_ranking = sorted(
        visitor_counts, key=lambda merchant: (-visitor_counts[merchant], merchant)
    )
    hits = Counter()
    assert recommended.keys() <= train.keys()
    for subscription, visited in train.items():
        candidates = [
            merchant for merchant in popularity_ranking if merchant not in visited
        ]
        top_k = {merchant for _, merchant in recommended[subscription]}
        assert recommended[subscription] == sorted(recommended[subscription])
        assert top_k <= set(candidates) and len(top_k) == len(
            recommended[subscription]
        ) == len(candidates[:5])
        hits["model"] += bool(holdout[subscription] & top_k)
        hits["baseline"] += bool(holdout[subscription] & set(candidates[:5]))

    assert (
        dict(
            read_stored_table(spark, f"{tmp_path}/evaluation")
            .select("scorer", "value")
            .collect()
        )
        == hits
    )
    if data == "sample":
        assert hits["model"] > 1.5 * hits["baseline"]


def test_merchant_banding_does_not_change_recommendations(spark, sample):
    banded_df = merchant_recommendations(spark, sample, shares_per_task=40_000)
    assert_same_rows(banded_df, merchant_recommendations(spark, sample), tolerance=0)


def test_recommendations_rank_by_cooccurrence_with_popularity_fallback(spark, tables):
    visits = [(1, 10), (2, 10), (2, 20), (3, 30), (4, 30), (5, 30), (6, 40)]
    source = tables(
        merchants=[dict(merchant_id=merchant) for merchant in (10, 20, 30, 40, 50)],
        parking_stays=[
            dict(transaction_id=i, merchant_id=merchant)
            for i, (_, merchant) in enumerate(visits)
        ],
        tag_transactions=[
            dict(
                transaction_id=i,
                subscription_id=subscription,
                posted_at=parse_timestamp("2024-01-01"),
            )
            for i, (subscription, _) in enumerate(visits)
        ],
    )
    recommendations_df = (
        merchant_recommendations(spark, source)
        .where("subscription_id IN (1, 6)")
        .drop("score")
    )
    assert [merchant for _, _, merchant in to_sorted_tuples(recommendations_df)] == [
        20,
        30,
        40,
        30,
        10,
        20,
    ]


def test_misuse_scores_rank_anomalies_above_stable_and_fleet_usage(spark, tables):
    # Synthetic data: 60 commuters, of whom the first five each show one misuse signal in the last month.
    location_anomaly, time_anomaly, amount_anomaly, cloned, cancelled, fleet = range(6)
    rng = random.Random(1)
    rows_by_table = defaultdict(list)
    for subscription in range(60):
        cancelled_at = (
            parse_timestamp("2024-07-01") if subscription == cancelled else None
        )
        activation = dict(
            subscription_id=subscription,
            activated_at=parse_timestamp("2023-01-01"),
            cancelled_at=cancelled_at,
        )
        rows_by_table["activations"].append(activation)
        for days_ago in list(range(1, 200, 3)) * (20 if subscription == fleet else 1):
            scenario = subscription if days_ago <= 30 else None
            merchant = (
                rng.randrange(30)
                if scenario == location_anomaly or subscription == fleet
                else subscription % 10
            )
            hour = (
                rng.randrange(24)
                if subscription == fleet
                else 2 if scenario == time_anomaly else rng.choice([7, 17])
            )
            event_time = parse_timestamp("2024-08-21") + timedelta(
                days=-days_ago, hours=hour
            )
            amount = Decimal(400 if scenario == amount_anomaly else rng.choice([6, 12]))
            transaction_id = len(rows_by_table["tag_transactions"])
            rows_by_table["tag_transactions"].append(
                dict(
                    transaction_id=transaction_id,
                    subscription_id=subscription,
                    posted_at=event_time,
                    amount=amount,
                )
            )
            rows_by_table["parking_stays"].append(
                dict(
                    transaction_id=transaction_id,
                    merchant_id=merchant,
                    entered_at=event_time,
                )
            )
            for merchant_offset in range(3 if scenario == cloned else 1):
                auth_request = dict(
                    subscription_id=subscription,
                    merchant_id=merchant + merchant_offset,
                    entered_at=event_time,
                )
                rows_by_table["auth_requests"].append(auth_request)

    scores_pdf = (
        tag_misuse_scores(spark, tables(**rows_by_table))
        .toPandas()
        .sort_values("position")
        .set_index("subscription_id")
    )
    assert (
        list(scores_pdf.position) == list(range(1, 61))
        and scores_pdf.score.is_monotonic_decreasing
    )
    assert set(scores_pdf.index[:5]) == {
        location_anomaly,
        time_anomaly,
        amount_anomaly,
        cloned,
        cancelled,
    }
    signals = [
        "place_surprise",
        "time_surprise",
        "amount_surprise",
        "rush_increase",
        "used_while_inactive",
    ]
    assert [scores_pdf[signal].idxmax() for signal in signals] == [
        location_anomaly,
        time_anomaly,
        amount_anomaly,
        cloned,
        cancelled,
    ]


def test_misuse_baseline_includes_year_old_transactions(spark, tables):
    # Both subscriptions now pay 400. A year ago, the first also paid 400 and the second paid 5.
    charges = [
        (1, "2023-08-10", 400),
        (2, "2023-08-10", 5),
        (1, "2024-08-10", 400),
        (2, "2024-08-10", 400),
    ] * 10
    transactions = [
        dict(
            transaction_id=i,
            subscription_id=subscription,
            posted_at=parse_timestamp(day),
            amount=Decimal(amount),
        )
        for i, (subscription, day, amount) in enumerate(charges)
    ]
    scores_df = tag_misuse_scores(spark, tables(tag_transactions=transactions)).select(
        "subscription_id", "amount_surprise"
    )
    (_, stable_score), (_, anomalous_score) = to_sorted_tuples(scores_df)
    assert stable_score == 0 < anomalous_score
