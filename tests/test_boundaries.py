"""Boundary-value tests using rows exactly at a threshold and immediately next to it."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.catalog import QUERIES

RUN_TIMESTAMP = parse_timestamp("2024-08-21")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def result(spark, tables):
    return lambda query_name, columns, **rows_by_table: to_sorted_tuples(
        QUERIES[query_name](spark, tables(**rows_by_table)).select(*columns.split())
    )


def make_boundary_rows(boundary):
    return [(1, boundary - ONE_MICROSECOND), (2, boundary)]


def test_age_band_upper_bound_is_inclusive(result):
    shipments = [
        dict(
            integration_id=1,
            order_number=days,
            delivered_at=RUN_TIMESTAMP - timedelta(days=days),
            nfc_codes=["a"],
        )
        for days in (0, 7, 8, 30, 31, 90, 91)
    ]
    bands = dict(
        result(
            "unactivated_tag_backlog",
            "days_waiting age_band",
            order_shipments=shipments,
        )
    )
    assert bands == {
        7: "week",
        8: "month",
        30: "month",
        31: "quarter",
        90: "quarter",
        91: "older",
    }


def test_dormancy_starts_at_90_days_and_ignores_run_date_usage(result):
    last_used_at = {
        1: RUN_TIMESTAMP - timedelta(days=89),
        2: RUN_TIMESTAMP - timedelta(days=89) - ONE_MICROSECOND,
        3: RUN_TIMESTAMP,
    }
    billable_row = dict(
        year=2024, month=8, is_billable=1, activation_date=parse_date("2024-01-01")
    )
    dormant_tags = result(
        "dormant_billable_tags",
        "tag_id idle_days",
        billing_history=[
            billable_row | dict(tag_id=tag_id, subscription_id=tag_id)
            for tag_id in [*last_used_at, None]
        ],
        tag_transactions=[
            dict(
                transaction_id=tag_id,
                subscription_id=tag_id,
                posted_at=last_used_at[tag_id],
            )
            for tag_id in last_used_at
        ],
    )
    assert dormant_tags == [(2, 90), (3, 233)]


def test_retention_excludes_snapshots_from_day_before_run_date(result):
    snapshots = [
        dict(
            root_subscription_id=day,
            is_billable=1,
            reference_date=parse_date(f"2024-08-{day}"),
        )
        for day in (19, 20)
    ]
    assert result(
        "billing_retention_cohorts", "age_months cohort_size", billing_history=snapshots
    ) == [(0, 1)]


def test_replacement_curve_ends_at_last_closed_month(result):
    curve = result(
        "cohort_replacement_curve",
        "age_months cohort_size newly_replaced",
        activations=[
            dict(
                subscription_id=key,
                is_individual=1,
                activated_at=parse_timestamp("2024-07-31"),
            )
            for key in (1, 2, 3)
        ],
        replacement_history=[
            dict(order_number=key, root_subscription_id=key, order_date=parse_date(day))
            for key, day in enumerate(["2024-06-30", "2024-07-01", "2024-08-01"], 1)
        ],
    )
    assert curve == [(0, 3, 1)]


def test_survival_curve_excludes_run_date_events(result):
    activations = [
        dict(
            subscription_id=key,
            activated_at=RUN_TIMESTAMP - ONE_MICROSECOND,
            cancelled_at=cancelled_at,
        )
        for key, cancelled_at in make_boundary_rows(RUN_TIMESTAMP)
    ]
    activations.append(dict(subscription_id=3, activated_at=RUN_TIMESTAMP))
    assert result(
        "subscription_survival_curve",
        "duration_days at_risk ended",
        activations=activations,
    ) == [(0, 2, 1)]


def test_adjacent_activations_do_not_overlap(result):
    cancelled_at = parse_timestamp("2024-02-01")
    activations = []
    for key, activated_at in make_boundary_rows(cancelled_at):
        previous_activation = dict(
            subscription_id=1,
            nfc_code=f"a{key}",
            activated_at=parse_timestamp("2024-01-01"),
            cancelled_at=cancelled_at,
        )
        activations += [
            previous_activation,
            dict(subscription_id=2, nfc_code=f"A{key}", activated_at=activated_at),
        ]
    overlaps = result(
        "overlapping_tag_activations",
        "nfc_code overlap_start overlap_end",
        activations=activations,
    )
    assert overlaps == [("A1", cancelled_at - ONE_MICROSECOND, cancelled_at)]


def test_anomaly_requires_deviation_of_at_least_two_stays(result):
    stays = [
        dict(
            transaction_id=transaction_id,
            merchant_id=merchant_id,
            entered_at=parse_timestamp("2024-07-23") + timedelta(days=day_offset),
        )
        for merchant_id, initial_counts in [(1, [2, 0]), (2, [2, 1])]
        for day_offset, count in enumerate([*initial_counts, *[1] * 26, 3])
        for transaction_id in range(count)
    ]
    assert result(
        "merchant_volume_anomalies", "merchant_id baseline_mean", parking_stays=stays
    ) == [(1, 1.0)]


def test_request_timestamp_tie_prefers_non_null_amount(result):
    requests = [
        dict(transaction_id=1, entered_at=RUN_TIMESTAMP, amount=amount)
        for amount in (None, Decimal(-5))
    ]
    requests.append(dict(transaction_id=1, amount=Decimal(9)))
    assert result(
        "authorization_reconciliation",
        "request_count requested_amount",
        auth_requests=requests,
    ) == [(3, -5)]


def test_settlement_is_on_time_from_0_to_72_hours_inclusive(result):
    delays = [
        -ONE_MICROSECOND,
        timedelta(0),
        timedelta(hours=72),
        timedelta(hours=72) + ONE_MICROSECOND,
    ]
    requested_at = parse_timestamp("2024-03-09")
    statuses = result(
        "stream_settlement_match",
        "transaction_id status",
        auth_requests=[
            dict(transaction_id=key, entered_at=requested_at) for key in range(4)
        ],
        tag_transactions=[
            dict(transaction_id=key, posted_at=requested_at + delay)
            for key, delay in enumerate(delays)
        ],
    )
    assert statuses == list(enumerate(["posted_early", "on_time", "on_time", "late"]))


def test_evening_starts_at_6pm(result):
    boundary_rows = make_boundary_rows(parse_timestamp("2024-08-01 18:00"))
    charges = [
        dict(transaction_id=key, subscription_id=key, posted_at=posted_at)
        for key, posted_at in boundary_rows
    ]
    assert result(
        "usage_segments", "subscription_id evening_share", tag_transactions=charges
    ) == [(1, 0.0), (2, 1.0)]


def test_activation_label_excludes_activation_at_exactly_30_days(result):
    ordered_at = parse_timestamp("2024-05-01")
    boundary_rows = make_boundary_rows(ordered_at + timedelta(days=30))
    labels = result(
        "activation_propensity",
        "order_number activated",
        tag_orders=[
            dict(order_number=key, status=6, ordered_at=ordered_at)
            for key, _ in boundary_rows
        ],
        order_shipments=[
            dict(integration_id=key, order_number=key, nfc_codes=[f"A{key}"])
            for key, _ in boundary_rows
        ],
        activations=[
            dict(subscription_id=key, nfc_code=f"a{key}", activated_at=activated_at)
            for key, activated_at in boundary_rows
        ],
    )
    assert labels == [(1, True), (2, False)]


def test_churn_label_excludes_cancellation_at_horizon_end(result):
    boundary_rows = make_boundary_rows(
        parse_timestamp("2024-05-01") + timedelta(days=90)
    )
    activations = [
        dict(
            subscription_id=key,
            root_subscription_id=key,
            activated_at=parse_timestamp("2024-04-01"),
            cancelled_at=cancelled_at,
        )
        for key, cancelled_at in boundary_rows
    ]
    labels = result(
        "contract_churn_risk", "root_subscription_id churned", activations=activations
    )
    assert labels == [(1, True), (2, False)]


def test_replacement_label_includes_cutoff_and_excludes_horizon_end(result):
    cutoff = parse_timestamp("2024-02-01")
    activations = []
    for key, replaced_at in enumerate(
        [cutoff - ONE_MICROSECOND, cutoff, cutoff + timedelta(days=180)]
    ):
        root_activation = dict(
            subscription_id=key,
            root_subscription_id=key,
            activated_at=parse_timestamp("2024-01-01"),
        )
        activations += [
            root_activation,
            root_activation
            | dict(
                subscription_id=10 + key,
                parent_subscription_id=key,
                activated_at=replaced_at,
            ),
        ]
    labels = result(
        "replacement_risk",
        "root_subscription_id prior_replacements replaced",
        activations=activations,
    )
    assert labels == [(0, 1, False), (1, 0, True), (2, 0, False)]
