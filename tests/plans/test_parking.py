from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.plans.ledger.disputes import charges_outside_subscription, double_charges
from tollmark.plans.parking.completeness import (
    merchant_volume_anomalies,
    month_coverage,
)
from tollmark.plans.parking.feed import parking_feed
from tollmark.plans.parking.partners import partner_base
from tollmark.plans.parking.revenue import parking_revenue

MERCHANTS = [
    dict(merchant_id=1, group_id=30, group_name="Quorvale"),
    dict(merchant_id=2, group_id=7, group_name="x"),
]
INSURER_SUBSCRIPTION = dict(subscription_id=1, segment="Insurer", detail="Standard")


def make_charge(transaction_id, amount=10, when="2024-03-05", subscription=1):
    return dict(
        transaction_id=transaction_id,
        subscription_id=subscription,
        posted_at=parse_timestamp(when),
        amount=Decimal(amount),
    )


def make_stay(transaction_id, discount=0, when="2024-03-05", merchant=1):
    return dict(
        transaction_id=transaction_id,
        merchant_id=merchant,
        reference_date=parse_timestamp(when).date(),
        entered_at=parse_timestamp(when),
        discount=None if discount is None else Decimal(discount),
    )


@pytest.fixture
def four_prices(tables):
    prices = list(enumerate([(10, 0), (8, 2), (5, 0), (5, None)]))
    return tables(
        merchants=MERCHANTS,
        subscriptions=[INSURER_SUBSCRIPTION],
        activations=[dict(subscription_id=1)],
        tag_transactions=[
            make_charge(transaction_id, amount)
            for transaction_id, (amount, _) in prices
        ],
        parking_stays=[
            make_stay(transaction_id, discount)
            for transaction_id, (_, discount) in prices
        ],
    )


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({}, [(1, 5), (1, None), (2, 20)]),
        ({"split_by_price": False}, [(4, 25)]),
        ({"since": parse_date("2024-03-06")}, []),
        ({"group_name": "x"}, []),
        ({"segment": "bank"}, []),
        ({"excluded_product": "STAND%"}, []),
    ],
)
def test_revenue_groups_by_price_and_applies_filters(
    spark, four_prices, parameters, expected
):
    revenue_df = parking_revenue(spark, four_prices, **parameters)
    assert (
        to_sorted_tuples(revenue_df.select("transaction_count", "gross_amount"))
        == expected
    )


def test_duplicate_rows_multiply_gross_amount_without_join_explosion(spark, tables):
    source = tables(
        merchants=MERCHANTS,
        subscriptions=[INSURER_SUBSCRIPTION],
        activations=[dict(subscription_id=1)] * 10_000,
        tag_transactions=[make_charge(1)] * 10_000,
        parking_stays=[make_stay(1)] * 10_000,
    )
    assert to_sorted_tuples(
        parking_revenue(spark, source).select("transaction_count", "gross_amount")
    ) == [(1, 10**13)]


def test_feed_requires_matching_subscription_only_for_settled_stays(spark, tables):
    auth_request = dict(merchant_id=2, entered_at=parse_timestamp("2023-06-01"))
    source = tables(
        merchants=MERCHANTS,
        subscriptions=[INSURER_SUBSCRIPTION],
        tag_transactions=[make_charge(1), make_charge(2, subscription=99)],
        parking_stays=[
            make_stay(transaction_id, when="2023-06-01", merchant=2)
            for transaction_id in (1, 1, 2)
        ],
        auth_requests=[
            auth_request | dict(transaction_id=1),
            auth_request | dict(transaction_id=2, subscription_id=99),
        ],
    )
    feed_df = parking_feed(
        spark, source, group_id=7, since=parse_date("2023-06-01")
    ).select("transaction_id", "source")
    assert to_sorted_tuples(feed_df) == [
        (1, "authorization"),
        (1, "transaction"),
        (2, "authorization"),
    ]


def test_month_coverage_starts_after_cutoff_and_is_sorted(spark, tables):
    days = ["2024-06-30", "2024-02-29 23:59", "2024-03-01", "2024-05-02"]
    source = tables(
        merchants=MERCHANTS,
        tag_transactions=[
            make_charge(transaction_id, when=day)
            for transaction_id, day in enumerate(days)
        ],
        parking_stays=[
            make_stay(transaction_id, merchant=2) for transaction_id in range(4)
        ],
    )
    months = month_coverage(
        spark, source, group_id=7, after=parse_date("2024-02-01")
    ).collect()
    assert [row.month for row in months] == [
        parse_date("2024-03-01"),
        parse_date("2024-05-01"),
        parse_date("2024-06-01"),
    ]


def test_partner_base_deduplicates_documents_without_normalizing(spark, tables):
    contracts = [
        dict(partner_id=2, document=document) for document in ("007", "007", "7", None)
    ]
    source = tables(
        subscriptions=[
            dict(
                subscription_id=1,
                partner_contracts=[*contracts, None, dict(partner_id=1)],
            )
        ]
    )
    assert to_sorted_tuples(partner_base(spark, source, partner_id=2)) == [
        ("007", 1),
        ("7", 1),
        (None, 1),
    ]


def test_double_charge_window_is_measured_from_previous_charge(spark, tables):
    times = ["10:00:00", "10:00:00", "10:05:00", "10:10:00", "10:15:00.000001"]
    source = tables(
        tag_transactions=[make_charge(transaction_id) for transaction_id in range(5)]
        * 2,
        parking_stays=[
            make_stay(transaction_id, when=f"2024-03-05 {time}")
            for transaction_id, time in enumerate(times)
        ],
    )
    double_charges_df = double_charges(spark, source).select(
        "transaction_id", "previous_transaction_id"
    )
    assert to_sorted_tuples(double_charges_df) == [(1, 0), (2, 1), (3, 2)]


def test_charge_between_active_periods_is_outside_subscription(spark, tables):
    days = ["2023-12-31", "2024-01-01", "2024-02-01", "2024-03-01"]
    source = tables(
        tag_transactions=[
            *[
                make_charge(transaction_id, when=day)
                for transaction_id, day in enumerate(days)
            ],
            make_charge(9, subscription=2),
        ],
        activations=[
            dict(
                subscription_id=1,
                activated_at=parse_timestamp("2024-01-01"),
                cancelled_at=parse_timestamp("2024-02-01"),
            ),
            dict(subscription_id=1, activated_at=parse_timestamp("2024-03-01")),
            dict(subscription_id=2),
        ],
    )
    flagged_df = charges_outside_subscription(spark, source).select(
        "transaction_id", "reason"
    )
    assert to_sorted_tuples(flagged_df) == [
        (0, "before_activation"),
        (2, "after_cancellation"),
        (9, "never_activated"),
    ]


def test_volume_at_exactly_three_standard_deviations_is_not_anomalous(spark, tables):
    stays = [
        dict(
            transaction_id=transaction_id,
            merchant_id=last_count,
            entered_at=parse_timestamp("2024-07-23") + timedelta(days=day),
        )
        for last_count in (7, 8, 14, 15)
        for day, count in enumerate([10, 12] * 14 + [last_count])
        for transaction_id in range(count)
    ]
    assert to_sorted_tuples(
        merchant_volume_anomalies(spark, tables(parking_stays=stays))
    ) == [
        (7, parse_date("2024-08-20"), 7, 11.0, 1.0, "low"),
        (15, parse_date("2024-08-20"), 15, 11.0, 1.0, "high"),
    ]
