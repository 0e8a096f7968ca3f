"""Replacement billing tests with hand-calculated results. Document numbers and card BINs are synthetic."""

from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date, write_tables
from tollmark.jobs.incremental import replacement_history_refresh
from tollmark.plans.replacements.audits import (
    replaced_subscription_mismatches,
    replacement_booking_changes,
    sponsor_fee_replay,
)
from tollmark.plans.replacements.billing import replacement_billing
from tollmark.plans.replacements.cohorts import replacement_cohorts
from tollmark.plans.replacements.orders import replacement_orders
from tollmark.plans.subscriptions.cards import card_offer_coverage
from tollmark.settings import BANK_OFFER
from tollmark.sources import SCHEMAS, read_table
from tollmark.workspace import materialize

JUNE_RUN_DATE = parse_date("2024-07-01")
GOOD_BIN, OTHER_BIN = "099010", "990002"


class SourceDataBuilder:
    """Builds source rows. Customer n has document "n" and contract n, whose first tag has the id 1000 + n."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.rows["offer_criteria"] = [
            dict(offer_id=315, kind="Bin", value=GOOD_BIN),
            dict(offer_id=1, kind="Bin", value=OTHER_BIN),
        ]

    def customer(self, customer_id, card_bin=GOOD_BIN):
        self.activation(
            customer_id,
            "2022-01-01",
            root_subscription_id=customer_id,
            customer_id=customer_id,
            document=str(customer_id),
        )
        self.rows["payment_cards"].append(
            dict(
                card_id=1000 + customer_id,
                card_source="stored",
                customer_id=customer_id,
                card_bin=card_bin,
                registered_at=parse_timestamp("2022-01-01"),
            )
        )

    def activation(self, subscription_id, activated_at, **fields):
        row = dict(
            subscription_id=subscription_id,
            activated_at=parse_timestamp(activated_at),
            is_individual=1,
            tag_id=1000 + subscription_id,
        )
        self.rows["activations"].append(row | fields)

    def token(self, card_id, document, card_bin, registered_at):
        row = dict(
            card_id=card_id,
            card_source="token",
            gateway_status="Approved",
            registered_at=parse_timestamp(registered_at),
        )
        self.rows["payment_cards"].append(
            row | dict(customer_ref=f"000{document}", card_bin=card_bin)
        )

    def order(
        self,
        order_number,
        customer_id,
        ordered_at="2024-06-10 15:00",
        tag_price=0,
        **fields,
    ):
        row = dict(
            order_number=order_number,
            ordered_at=parse_timestamp(ordered_at),
            status=6,
            campaign_code="BankOfferLifetime",
            document=f"00{customer_id}",
            channel="App",
            replaced_subscription_id=customer_id,
            sale=dict(is_replacement=True, tag_price=Decimal(tag_price)),
        )
        self.rows["tag_orders"].append(row | fields)
        self.rows["order_shipments"].append(
            dict(integration_id=order_number, order_number=order_number, origin_id=18)
        )

    def booked(self, order_number, contract_id, order_date, outcome="OK"):
        row = dict(
            order_number=order_number,
            order_date=parse_date(order_date),
            root_subscription_id=contract_id,
            outcome=outcome,
        )
        self.rows["replacement_history"].append(
            row
            | dict(year=parse_date(order_date).year, month=parse_date(order_date).month)
        )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    builder = SourceDataBuilder()
    for customer_id in range(1, 14):
        builder.customer(
            customer_id, card_bin=OTHER_BIN if customer_id in (1, 9, 12) else GOOD_BIN
        )

    builder.order(
        10, 1, channel="Support, chat", tag_price=30, replaced_subscription_id=None
    )
    builder.order(
        11, 1, channel="support desk", tag_price=30, replaced_subscription_id=None
    )
    builder.order(12, 1, replaced_subscription_id=None)
    builder.order(13, 1)

    builder.booked(20, 2, "2023-06-10")
    builder.order(21, 2)
    builder.booked(30, 3, "2023-06-09")
    builder.order(31, 3)

    builder.order(41, 4, "2024-06-10")
    builder.order(40, 4, "2024-06-15")

    builder.booked(50, 5, "2023-06-05")
    builder.order(51, 5, "2024-06-01")
    builder.order(52, 5, "2024-06-20")
    builder.booked(60, 6, "2024-05-01", outcome="repeat")
    builder.booked(61, 6, "2024-06-01")
    builder.order(62, 6)

    builder.order(70, 7, replaced_subscription_id=999)
    builder.order(71, 7, replaced_subscription_id=999)

    builder.token(1, 8, None, "2024-01-01")
    builder.order(80, 8)
    builder.token(5, 9, GOOD_BIN, "2024-06-01")
    builder.token(4, 9, OTHER_BIN, "2024-06-09")
    builder.token(6, 9, OTHER_BIN, "2024-06-10 08:00")
    builder.order(90, 9)
    builder.activation(112, "2023-01-01", customer_id=12, document="777")
    builder.token(7, 777, GOOD_BIN, "2024-06-10 00:00")
    builder.order(120, 12)

    builder.order(100, 10, web_tags=["a"])
    for subscription_id, activated_at in [
        (103, "2024-06-09"),
        (109, "2024-06-11"),
        (107, "2024-06-20"),
    ]:
        builder.activation(
            subscription_id, activated_at, nfc_code="A", parent_subscription_id=10
        )
    builder.order(110, 11, web_tags=["used", "spare"])
    builder.activation(111, "2024-06-12", nfc_code="used", parent_subscription_id=11)

    builder.order(130, 13, "2024-05-31 23:59")
    builder.order(131, 13, "2024-07-01")
    builder.order(132, 13, channel="RESELLER north")
    builder.order(133, 13, campaign_code="BANKOFFERLIFETIME")
    return write_tables(tmp_path_factory.mktemp("business"), **builder.rows)


@pytest.fixture(scope="module")
def statement(spark, source):
    rows = replacement_billing(spark, source, run_date=JUNE_RUN_DATE).collect()
    assert len(rows) == len({row.order_number for row in rows})
    return {row.order_number: row for row in rows}


def get_outcomes_and_fees(statement, *order_numbers):
    return [
        (statement[order_number].outcome, statement[order_number].sponsor_fee)
        for order_number in order_numbers
    ]


def test_first_of_month_run_bills_previous_month_direct_offer_orders(statement):
    assert {(row.year, row.month, row.processed_at) for row in statement.values()} == {
        (2024, 6, parse_timestamp("2024-07-01 06:00"))
    }
    assert not statement.keys() & {130, 131, 132, 133}


def test_outcome_is_first_matching_exclusion_reason(statement):
    reasons = ["support", "customer_paid", "no_replaced_subscription", "invalid_card"]
    assert get_outcomes_and_fees(statement, 10, 11, 12, 13) == [
        (reason, None) for reason in reasons
    ]


def test_lookback_window_start_is_inclusive(statement):
    assert get_outcomes_and_fees(statement, 21, 31) == [("repeat", 0), ("OK", 8)]


def test_bills_lower_order_number_even_if_dated_later(statement):
    assert get_outcomes_and_fees(statement, 40, 41) == [("OK", 8), ("repeat", 0)]


def test_repeat_blocks_only_same_month_orders_and_stale_bookings_are_ignored(statement):
    assert get_outcomes_and_fees(statement, 51, 52, 62) == [
        ("repeat", 0),
        ("repeat", 0),
        ("OK", 8),
    ]


def test_orders_with_unknown_contract_are_not_repeats(statement):
    assert get_outcomes_and_fees(statement, 70, 71) == [("OK", 8), ("OK", 8)]


def test_token_with_null_bin_takes_precedence_over_stored_card(statement):
    assert (statement[80].card_bin, statement[80].outcome) == (None, "invalid_card")


def test_current_card_falls_back_to_stored_card_only_without_token(spark, source):
    cards_df = card_offer_coverage(spark, source, run_date=JUNE_RUN_DATE).filter(
        "customer_id IN (7, 8, 9)"
    )
    assert to_sorted_tuples(cards_df) == [
        (7, 1007, "stored", GOOD_BIN, True),
        (8, 1, "token", None, False),
        (9, 6, "token", OTHER_BIN, False),
    ]


def test_uses_highest_token_id_as_of_start_of_order_date(statement):
    assert statement[90].card_bin == GOOD_BIN


def test_matches_token_by_any_customer_document(statement):
    assert statement[120].card_bin == GOOD_BIN


def test_new_tag_comes_from_lowest_subscription_id_activated_after_order(statement):
    row = statement[100]
    assert (row.old_tag_id, row.new_tag_id, row.activation_date) == (
        1010,
        1107,
        parse_date("2024-06-20"),
    )


@pytest.mark.parametrize(
    ("prefer_activated", "code"), [(False, "spare"), (True, "used")]
)
def test_prefer_activated_controls_tag_selection(spark, source, prefer_activated, code):
    orders_df = replacement_orders(
        spark, source, run_date=JUNE_RUN_DATE, prefer_activated=prefer_activated
    )
    assert to_sorted_tuples(
        orders_df.filter("order_number = 110").select("nfc_code")
    ) == [(code,)]


@pytest.mark.parametrize(
    ("terms", "number", "fee"),
    [
        ({"replacement_fee": 20, "lookback_months": 11}, 21, 20),
        ({"offer_id": 1}, 13, 8),
    ],
)
def test_custom_offer_terms_change_sponsor_fee(spark, source, terms, number, fee):
    billing_df = replacement_billing(
        spark, source, run_date=JUNE_RUN_DATE, offer=replace(BANK_OFFER, **terms)
    )
    assert to_sorted_tuples(
        billing_df.filter(billing_df.order_number == number).select("sponsor_fee")
    ) == [(fee,)]


def test_billing_is_idempotent_and_ignores_duplicate_input(spark, sample):
    billing_df = materialize(replacement_billing(spark, sample))
    tables = {name: read_table(spark, sample, name) for name in SCHEMAS}
    duplicated_tables = {name: df.union(df) for name, df in tables.items()}
    history_df = duplicated_tables["replacement_history"]
    duplicated_tables["replacement_history"] = history_df.union(
        billing_df.select(*history_df.columns)
    )
    assert_same_rows(replacement_billing(spark, duplicated_tables), billing_df)


def test_history_refresh_uses_previous_month_bookings(spark, tables, tmp_path):
    builder = SourceDataBuilder()
    for customer_id in (1, 2):
        builder.customer(customer_id)
        builder.order(10 + customer_id, customer_id, "2024-06-01")
        builder.order(20 + customer_id, customer_id, "2024-07-01")
    builder.booked(1, 1, "2023-06-05")
    source = tables(**builder.rows)

    for run_date in (JUNE_RUN_DATE, parse_date("2024-08-01")):
        history_df = replacement_history_refresh(
            spark, source, run_date=run_date, folder=tmp_path
        )
    outcomes = dict(to_sorted_tuples(history_df.select("order_number", "outcome")))
    assert outcomes == {1: "OK", 11: "repeat", 21: "OK", 12: "OK", 22: "repeat"}


def test_fee_replay_blocked_order_does_not_block_later_orders(spark, tables):
    builder = SourceDataBuilder()
    for order_number, order_date in [
        (4, "2022-02-28"),
        (3, "2023-02-28"),
        (1, "2023-03-01"),
        (2, "2023-03-01"),
    ]:
        builder.booked(order_number, 1, order_date)
    replay_df = sponsor_fee_replay(spark, tables(**builder.rows)).select(
        "order_number", "blocked_by", "adjustment"
    )
    assert to_sorted_tuples(replay_df) == [
        (1, None, 0),
        (2, 1, -8),
        (3, 4, -8),
        (4, None, 0),
    ]


def test_cohorts_count_replacements_in_later_closed_months(spark, tables):
    builder = SourceDataBuilder()
    for contract_id in (1, 2):
        builder.activation(contract_id, "2024-01-15")
        builder.rows["billing_history"].append(
            dict(
                root_subscription_id=contract_id,
                reference_date=parse_date("2024-01-01"),
                is_billable=1,
            )
        )
        builder.booked(contract_id, contract_id, "2024-01-31")
    for order_date in ("2024-02-01", "2024-04-09", "2024-05-01"):
        builder.booked(9, 1, order_date, outcome="support")
    source = tables(**builder.rows)

    cohorts = (
        replacement_cohorts(spark, source, run_date=parse_date("2024-05-20"))
        .drop("cohort_month")
        .collect()
    )
    assert cohorts == [("M01", 1, 1), ("M03", 1, 1), ("no_replacement", 1, 0)]
    assert replacement_cohorts(
        spark, source, first_cohort=parse_date("2024-02-01")
    ).isEmpty()


def test_audits_detect_subscription_mismatches_and_booked_fee_changes(spark, tables):
    builder = SourceDataBuilder()
    for customer_id, parent_id in ((1, 1), (2, 1), (3, None)):
        builder.customer(customer_id)
        builder.order(customer_id, customer_id, web_tags=[f"N{customer_id}"])
        builder.activation(
            10 + customer_id,
            "2024-06-20",
            nfc_code=f"N{customer_id}",
            parent_subscription_id=parent_id,
        )
    builder.booked(1, 1, "2024-06-10")
    builder.booked(2, 2, "2024-06-10", "invalid_card")
    builder.booked(9, 9, "2024-06-10")
    source = tables(**builder.rows)
    mismatches_df = replaced_subscription_mismatches(
        spark, source, run_date=JUNE_RUN_DATE
    )
    assert to_sorted_tuples(mismatches_df) == [
        (2, 12, 2, 1, "other_parent"),
        (3, 13, 3, None, "new_contract"),
    ]
    changes_df = replacement_booking_changes(spark, source, run_date=JUNE_RUN_DATE)
    assert to_sorted_tuples(changes_df) == [(2, 0, 8, 8), (3, 0, 8, 8), (9, 8, 0, -8)]
