"""Report tests on small inputs with hand-calculated results. Document numbers and card BINs are synthetic."""

from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.catalog import QUERIES

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    parse_date(f"2024-0{month}-01") for month in range(1, 6)
)


@pytest.fixture
def report(spark, tables):
    return lambda name, **rows: to_sorted_tuples(QUERIES[name](spark, tables(**rows)))


def make_charge(transaction_id, when, amount, subscription=1):
    amount = None if amount is None else Decimal(amount)
    return dict(
        transaction_id=transaction_id,
        subscription_id=subscription,
        posted_at=when and parse_timestamp(when),
        amount=amount,
    )


def activation(subscription_id, when, cancelled_at=None, **fields):
    return dict(
        subscription_id=subscription_id,
        activated_at=parse_timestamp(when),
        cancelled_at=cancelled_at and parse_timestamp(cancelled_at),
        **fields,
    )


def test_top_merchants_by_group(report):
    transactions = [
        (4, "2024-01-31", 5),
        (1, "2024-02-01", 10),
        (2, "2024-02-02", 10),
        (3, "2024-02-03", 10),
    ]
    transactions += [(4, "2024-02-04", 25), (4, "2024-02-05", -5)]
    assert report(
        "top_merchants_by_group",
        merchants=[
            dict(merchant_id=merchant_id, group_id=9) for merchant_id in range(1, 5)
        ],
        parking_stays=2
        * [
            dict(transaction_id=txn_id, merchant_id=row[0])
            for txn_id, row in enumerate(transactions)
        ],
        tag_transactions=[
            make_charge(txn_id, *row[1:]) for txn_id, row in enumerate(transactions)
        ],
    ) == [
        (JANUARY, 9, 1, 4, 5, 1.0, None),
        (FEBRUARY, 9, 1, 4, 20, 0.4, 5),
        (FEBRUARY, 9, 2, 1, 10, 0.2, None),
        (FEBRUARY, 9, 3, 2, 10, 0.2, None),
    ]


def test_partner_parking_spend(report):
    contracts = [
        dict(partner_id=1, document="001.2-3"),
        dict(partner_id=1, document="123"),
        dict(partner_id=2),
    ]
    assert report(
        "partner_parking_spend",
        subscriptions=[
            dict(subscription_id=1, partner_contracts=[*contracts, dict(document="9")])
        ],
        parking_stays=[dict(transaction_id=txn_id) for txn_id in (1, 1, 2)],
        tag_transactions=[
            make_charge(1, "2024-01-01", 7),
            make_charge(2, "2023-12-31", 1),
            make_charge(3, "2024-01-02", 50),
        ],
    ) == [(1, "123", JANUARY, 1, 1, 7), (2, None, JANUARY, 1, 1, 7)]


def test_subscription_rolling_spend(report):
    transactions = [
        make_charge(1, "2024-01-01", 10),
        make_charge(2, "2024-01-30", None),
        make_charge(3, "2024-01-31", -4),
    ]
    assert report("subscription_rolling_spend", tag_transactions=2 * transactions) == [
        (1, JANUARY, 10, 10, 1, None),
        (1, parse_date("2024-01-30"), 0, 10, 2, 29),
        (1, parse_date("2024-01-31"), -4, -4, 2, 1),
    ]


def test_billing_activation_audit(report):
    assert report(
        "billing_activation_audit",
        billing_history=[
            dict(tag_id=n, subscription_id=n, reference_date=MARCH, is_billable=1)
            for n in range(1, 7)
        ],
        activations=[
            activation(2, "2024-01-01", tag_id=99),
            activation(3, "2024-04-01", tag_id=3),
            activation(4, "2024-01-01", "2024-02-29 23:59", tag_id=4),
            activation(5, "2024-01-01", "2024-03-01", tag_id=5),
            activation(6, "2024-03-31 23:59", tag_id=6),
        ],
    ) == [
        (MARCH, 1, 1, "no_activation"),
        (MARCH, 2, 2, "other_tag"),
        (MARCH, 3, 3, "not_yet_active"),
        (MARCH, 4, 4, "already_cancelled"),
    ]


def test_billable_tag_movement(report):
    snapshots = [
        (1, JANUARY),
        (2, JANUARY),
        (1, FEBRUARY),
        (1, FEBRUARY),
        (2, APRIL),
        (3, APRIL),
    ]
    history = [
        dict(tag_id=tag_id, reference_date=month, is_billable=1)
        for tag_id, month in snapshots
    ]
    assert report("billable_tag_movement", billing_history=history) == [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 1, 0, 1, 0, 1),
        (MARCH, 0, 0, 0, 0, 1),
        (APRIL, 2, 1, 0, 1, 0),
    ]


def test_tag_status_periods(report):
    snapshots = [
        (JANUARY, "Active"),
        (FEBRUARY, "active"),
        (APRIL, "active"),
        (MAY, "blocked"),
    ]
    history = [
        dict(tag_id=1, reference_date=month, tag_status=status)
        for month, status in snapshots
    ]
    history.append(
        dict(tag_id=1, reference_date=MAY, tag_status="active", order_date=MAY)
    )
    assert report("tag_status_periods", billing_history=history) == [
        (1, JANUARY, FEBRUARY, 2, "active", None, False),
        (1, APRIL, APRIL, 1, "active", None, False),
        (1, MAY, MAY, 1, "blocked", None, True),
    ]


def test_tag_status_projection(report):
    snapshots = [
        (1, 7, "active"),
        (1, 8, "active"),
        (2, 7, "ACTIVE"),
        (2, 8, "blocked"),
    ]
    history = [
        dict(
            tag_id=tag_id,
            reference_date=parse_date(f"2024-0{month}-01"),
            tag_status=status,
        )
        for tag_id, month, status in snapshots
    ]
    assert report("tag_status_projection", billing_history=history) == [
        row
        for horizon in range(13)
        for row in (
            (horizon, "active", 0.5**horizon),
            (horizon, "blocked", 2 - 0.5**horizon),
        )
    ]


def test_funnel_conversion(report):
    statuses = {1: 6, 2: 3, 3: 6, 4: 6, 5: 9}
    assert report(
        "funnel_conversion",
        tag_orders=[
            dict(
                order_number=n, status=status, ordered_at=parse_timestamp("2024-03-10")
            )
            for n, status in statuses.items()
        ],
        order_shipments=[
            dict(
                integration_id=1,
                order_number=1,
                shipment_id=1,
                delivered_at=parse_timestamp("2024-03-12"),
                nfc_codes=["a", "A"],
            ),
            dict(
                integration_id=2,
                order_number=2,
                shipment_id=2,
                delivered_at=parse_timestamp("2024-08-21"),
                nfc_codes=["B"],
            ),
        ],
        activations=[
            activation(1, "2024-03-10", nfc_code="A"),
            activation(2, "2024-03-09", nfc_code="B"),
        ],
    ) == [(MARCH, None, 4, 2, 1, 1, 0.25)]


def test_daily_live_subscriptions(report):
    subscription_periods = [
        (1, "2020-01-01"),
        (2, "2021-10-02", "2021-10-04 09:00"),
        (3, "2021-10-03", "2021-01-01"),
    ]
    daily_rows = report(
        "daily_live_subscriptions",
        activations=[activation(*period) for period in subscription_periods],
    )
    assert [row[2:] for row in daily_rows[:5]] == [
        (0, 0, 1),
        (1, 0, 2),
        (1, 1, 2),
        (0, 1, 1),
        (0, 0, 1),
    ]
    assert (len(daily_rows), daily_rows[0][1], daily_rows[-1]) == (
        1055,
        parse_date("2021-10-01"),
        (None, parse_date("2024-08-20"), 0, 0, 1),
    )


def test_contract_lifetime_summary(report):
    base_row = dict(root_subscription_id=1, tag_id=1, year=2024, is_billable=1)
    assert report(
        "contract_lifetime_summary",
        activations=[
            activation(1, "2023-01-01"),
            activation(2, "2023-06-01", root_subscription_id=1),
        ],
        tag_transactions=2
        * [
            make_charge(1, "2024-01-01", 3),
            make_charge(2, "2024-02-01", 4, subscription=2),
        ],
        billing_history=[
            dict(base_row, month=m, remuneration=Decimal(fee))
            for m, fee in ((1, 2), (1, 5), (2, 1))
        ],
        replacement_history=2 * [dict(order_number=7, root_subscription_id=1)],
    ) == [
        (1, 2, parse_timestamp("2023-01-01"), 2, 7, parse_timestamp("2024-02-01"), 6, 1)
    ]


def test_replacement_tag_pairs(report):
    activations = [
        activation(1, "2024-01-01 23:00", tag_id=10),
        activation(1, "2024-01-20", tag_id=11),
        activation(2, "2024-02-01", tag_id=20, parent_subscription_id=1),
        activation(3, "2024-03-01", tag_id=30, parent_subscription_id=99),
    ]
    assert report("replacement_tag_pairs", activations=activations) == [
        (2, 20, FEBRUARY, 1, 10, JANUARY, 31),
        (3, 30, MARCH, 99, None, None, None),
    ]


def test_plan_changes_at_replacement(report):
    plans = [
        (1, None, "Basic", 10),
        (2, 1, "Plus", 15),
        (3, 1, "Plus", 12),
        (4, 1, "Plus", None),
    ]
    plans += [(5, 1, "Basic", None), (6, 6, "Own parent", 1)]
    activations = [
        activation(
            subscription_id,
            "2024-01-01",
            parent_subscription_id=parent_id,
            plan=plan,
            monthly_fee=fee and Decimal(fee),
        )
        for subscription_id, parent_id, plan, fee in plans
    ]
    assert report("plan_changes_at_replacement", activations=activations) == [
        ("Basic", "Basic", 1, 0.25, None),
        ("Basic", "Plus", 3, 0.75, 7),
    ]


def test_source_key_profile(report):
    key_pairs = [(1, 5), (1, 5), (1, 5), (2, 5), (2, None), (3, 5), (None, 5)]
    rows = report(
        "source_key_profile",
        auth_requests=[
            dict(transaction_id=txn_id, merchant_id=merchant_id)
            for txn_id, merchant_id in key_pairs
        ],
    )
    assert len(rows) == 7 and [row for row in rows if any(row[1:])] == [
        ("auth_requests", 7, 1, 3, 2, 1, 3)
    ]


def test_orphan_reference_audit(report):
    activations = [
        dict(subscription_id=1, parent_subscription_id=parent_id)
        for parent_id in (None, 1, 8, 8, 9)
    ]
    rows = report("orphan_reference_audit", activations=activations)
    assert len(rows) == 8
    assert [row for row in rows if any(row[1:])] == [
        ("activations.parent_subscription_id", 5, 1, 3, 2)
    ]


def test_billable_tags_outside_offer(report):
    base_row = dict(year=2024, month=8, is_billable=1, remuneration=Decimal(2))
    assert report(
        "billable_tags_outside_offer",
        billing_history=[
            dict(base_row, tag_id=tag_id, card_bin=card_bin)
            for tag_id, card_bin in enumerate(["1", "2", "2", None])
        ],
        offer_criteria=[
            dict(offer_id=315, kind="Bin", value="1"),
            dict(offer_id=1, kind="Bin", value="2"),
        ],
    ) == [("2", 2, 4), (None, 1, 2)]


def test_unbilled_sponsored_use(report):
    base_row = dict(root_subscription_id=7, year=2024)
    snapshots = [(2, 1, 3), (2, 1, 4), (2, 0, 9), (3, 0, 9), (5, 1, 6)]
    assert report(
        "unbilled_sponsored_use",
        activations=[
            activation(1, "2023-01-01", root_subscription_id=root_id)
            for root_id in (7, 8, None)
        ],
        billing_history=[
            dict(base_row, month=m, is_billable=is_billable, remuneration=Decimal(fee))
            for m, is_billable, fee in snapshots
        ],
        tag_transactions=2 * [make_charge(m, f"2024-0{m}-10", m) for m in range(1, 6)]
        + [make_charge(6, "2024-06-10", -1)],
    ) == [(7, 2024, 3, "not_billable", 1, 3, 4), (7, 2024, 4, "missing", 1, 4, 4)]


def test_refund_matching(report):
    transactions = [
        make_charge(1, "2024-01-01", 10),
        make_charge(2, "2024-01-02", 10),
        make_charge(3, "2024-01-01", 10, subscription=2),
    ]
    refunds = {
        11: (6, 1),
        12: (4, 1),
        13: (1, 1),
        14: (10, None),
        15: (7, None),
        16: (1, 3),
        17: (1, 11),
    }
    transactions += [
        make_charge(refund_id, "2024-02-01", -amount)
        for refund_id, (amount, _) in refunds.items()
    ]
    notes = [
        dict(
            transaction_id=refund_id,
            charge_id=charge_id,
            noted_at=parse_timestamp("2024-03-01"),
        )
        for refund_id, (_, charge_id) in refunds.items()
    ]
    rows = report(
        "refund_matching",
        tag_transactions=2 * [*transactions, make_charge(18, "2023-12-31", -9)],
        refund_notes=[
            *notes,
            dict(transaction_id=11, charge_id=2),
            dict(transaction_id=18, charge_id=1),
        ],
    )
    assert [row[4:] for row in rows] == [
        (1, "declared", 10, "matched"),
        (1, "declared", 10, "matched"),
        (1, "declared", 10, "exceeds_charge"),
        (2, "inferred", 10, "matched"),
        (None, None, None, "no_charge"),
        (3, "declared", 10, "other_subscription"),
        (11, "declared", None, "no_charge"),
        (1, "declared", 10, "not_earlier"),
    ]


def test_activation_base_is_registered_as_view(spark, report):
    activations = [
        activation(n, "2024-01-01", "2024-08-21", is_individual=n) for n in (0, 1)
    ]
    report("activation_base", activations=activations)
    assert to_sorted_tuples(
        spark.sql("SELECT subscription_id, cancelled_at FROM activation_base")
    ) == [(1, None)]
