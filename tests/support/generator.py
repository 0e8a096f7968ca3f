"""Generate small random source tables that exercise edge cases.

All values, including document numbers and card BINs, are synthetic. IDs are drawn from narrow ranges to force
key collisions, timestamps cluster around report boundaries, and every nullable column is sometimes null.
The data satisfies only the constraints documented in ``tollmark.sources.schemas``.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

DAYS = [
    datetime(2021, 9, 30),
    datetime(2021, 10, 1),
    datetime(2023, 2, 28),
    datetime(2023, 3, 1),
    datetime(2023, 8, 1),
    datetime(2023, 8, 10),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2),
    datetime(2024, 5, 1),
    datetime(2024, 5, 23),
    datetime(2024, 7, 1),
    datetime(2024, 8, 1),
    datetime(2024, 8, 10),
    datetime(2024, 8, 20),
    datetime(2024, 8, 21),
    datetime(2024, 9, 1),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -1e-6, 1e-6, 300, 301, 900, 3600, 7200, 72 * 3600)
]
EDGE_CASE_TEXTS = [
    "",
    " App ",
    "a;b",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "Balcão",
    "#1",
    "null",
]
CAMPAIGNS = [
    *["BankOfferLifetime"] * 6,
    'BankOfferLifetime;src="x",\n2',
    "BANKOFFERLIFETIME",
    "BankOfferLi-financing",
    "bankofferlifetime financing",
    "BankOfferLite",
    "BankOfferAnnual",
    "Retail",
    "",
]
CHANNELS = [
    *["App", "Web"] * 8,
    "Support",
    "support desk",
    "RESELLER north",
    *EDGE_CASE_TEXTS,
]
PLANS = [
    "Basic",
    "Basic",
    "Basic",
    "basic",
    "Ágil",
    'Flex "Plus"',
    "Road\\City, annual",
    "",
]
CARD_BINS = ["099010", "990001", "990002", "990003", " 990001"]
AMOUNTS = [
    Decimal(text)
    for text in ("5.00", "5.00", "5.00", "7.50", "0.00", "-5.00", "9999999999999999.99")
]


class _ValueGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def id(self, rows_per_id: int) -> int:
        """Return a skewed ID: a hot key 20% of the time, otherwise one shared by about ``rows_per_id`` rows."""
        return 1 if self.random() < 0.2 else self.spread_id(rows_per_id)

    def spread_id(self, rows_per_id: int) -> int:
        return self.randint(1, max(2, self.size // rows_per_id))

    def moment(self) -> datetime:
        if self.random() < 0.2:
            return datetime(2023, 1, 1) + timedelta(
                minutes=self.randrange(620 * 24 * 60)
            )
        return self.choice(DAYS) + self.choice(OFFSETS)

    def recent_moment(self) -> datetime:
        return (
            self.choice(DAYS[-5:-1]) + self.choice(OFFSETS)
            if self.random() < 0.6
            else self.moment()
        )

    def code(self) -> str:
        return (
            "0"
            if self.random() < 0.05
            else self.choice(["TAG", "TAG", "tag", " tag"]) + str(self.id(6))
        )

    def document(self) -> str:
        number = self.spread_id(10) - 1
        padded = f"{number:011d}"
        return self.choice(
            [
                padded,
                padded,
                str(number),
                str(number),
                f"{padded[:3]}.{padded[3:9]}-{padded[9:]}",
                "",
            ]
        )

    def entries(self, make_element) -> list:
        return [
            make_element() if self.random() < 0.9 else None
            for _ in range(self.choice([0, 1, 1, 1, 2, 3]))
        ]

    def with_nulls(self, row: dict, *non_null_cols: str) -> dict:
        return {
            name: None if name not in non_null_cols and self.random() < 0.06 else value
            for name, value in row.items()
        }

    def table(
        self,
        make_row,
        *non_null_cols: str,
        count: int | None = None,
        copies: bool = True,
    ) -> list[dict]:
        rows = [
            self.with_nulls(make_row(index + 1), *non_null_cols)
            for index in range(count or self.size)
        ]
        if copies:
            rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate about ``size`` rows for each source table, keyed by table name."""
    rng = _ValueGenerator(seed, size)
    tables = (
        _generate_usage_tables(rng)
        | _generate_customer_tables(rng)
        | _generate_order_tables(rng)
        | _generate_billing_tables(rng)
    )
    return tables | {"refund_notes": _generate_refund_notes(rng)}


def _generate_refund_notes(rng: _ValueGenerator) -> list[dict]:
    def make_note(_):
        return dict(
            transaction_id=rng.spread_id(1),
            charge_id=rng.id(10),
            noted_at=rng.choice(DAYS[:2]),
        )

    return rng.table(make_note, "transaction_id")


def _generate_usage_tables(rng: _ValueGenerator) -> dict[str, list[dict]]:
    def make_transaction(transaction_id):
        return dict(
            transaction_id=transaction_id,
            subscription_id=rng.id(12),
            posted_at=rng.moment(),
            amount=rng.choice(AMOUNTS),
        )

    def make_stay(_):
        return dict(
            transaction_id=rng.id(1) + rng.choice([0, 0, 0, 20]),
            merchant_id=rng.choice([1, 1, rng.randint(1, 14)]),
            reference_date=rng.moment().date(),
            entered_at=rng.moment(),
            discount=rng.choice([Decimal("0.00"), Decimal("2.50")]),
        )

    def make_auth_request(_):
        return dict(
            transaction_id=rng.id(1) + rng.choice([0, 0, 0, 20]),
            subscription_id=rng.id(60),
            merchant_id=rng.randint(2, 14),
            entered_at=rng.moment(),
            amount=rng.choice(AMOUNTS),
        )

    def make_merchant(merchant_id):
        return dict(
            merchant_id=merchant_id,
            group_id=[7, 30, 30, 9][merchant_id % 4],
            group_name=["Other", "Quorvale", "QUORVALE", "Quorvale "][merchant_id % 4],
            trade_name=rng.choice(["North", "South"]),
        )

    return {
        "tag_transactions": rng.table(make_transaction, "transaction_id"),
        "parking_stays": rng.table(make_stay, "transaction_id"),
        "auth_requests": rng.table(make_auth_request),
        "merchants": rng.table(make_merchant, "merchant_id", count=12, copies=False),
    }


def _generate_customer_tables(rng: _ValueGenerator) -> dict[str, list[dict]]:
    def make_contract():
        return rng.with_nulls(
            dict(
                contract_id=rng.id(4),
                partner_id=rng.randint(1, 2),
                document=rng.document(),
            )
        )

    def make_subscription(subscription_id):
        return dict(
            subscription_id=subscription_id,
            segment=rng.choice(["Insurer", "INSURER", "insurer", "Insurer ", "Bank"]),
            detail=rng.choice(
                ["Standard", "Standard", "Car Rental", "car\nrental", "Car Rental "]
            ),
            partner_contracts=rng.entries(make_contract),
        )

    def make_activation(_):
        subscription_id = rng.id(2)
        parent_id = rng.choice(
            [
                None,
                None,
                None,
                None,
                subscription_id - 1,
                subscription_id - 1,
                subscription_id,
                rng.spread_id(2),
            ]
        )
        return dict(
            subscription_id=subscription_id,
            parent_subscription_id=parent_id,
            root_subscription_id=(
                subscription_id
                if parent_id is None and rng.random() < 0.8
                else rng.id(12)
            ),
            activated_at=rng.moment(),
            cancelled_at=rng.choice([None, rng.moment(), rng.moment()]),
            plan=rng.choice(PLANS),
            monthly_fee=rng.choice(AMOUNTS),
            document=rng.document(),
            customer_id=rng.spread_id(1),
            is_individual=rng.choice([1, 1, 1, 1, 0]),
            nfc_code=rng.code(),
            tag_id=rng.choice([subscription_id % 10, rng.id(6)]),
            tag_campaigns=rng.entries(
                lambda: rng.choice(["FestivalLifetime", "festival", "Lifetime", ""])
            ),
        )

    def make_card(card_id):
        return dict(
            card_id=card_id,
            card_source=rng.choice(["token", "stored", "stored", "stored", "Token"]),
            customer_ref=rng.document(),
            customer_id=rng.spread_id(1),
            card_bin=rng.choice(CARD_BINS),
            payment_method="credit",
            registered_at=rng.recent_moment(),
            gateway_status=rng.choice(["Approved", "Approved", "approved", "Denied"]),
        )

    criteria = [
        (315, "Bin", "099010"),
        *[(315, "Bin", "990001")] * 2,
        (315, "Bin", None),
        (315, "bin", "990002"),
    ]
    return {
        "subscriptions": rng.table(
            make_subscription, "subscription_id", count=rng.size // 14, copies=False
        ),
        "activations": rng.table(make_activation, "subscription_id"),
        "payment_cards": rng.table(make_card, "card_id", "card_source", copies=False),
        "offer_criteria": [
            dict(offer_id=offer_id, kind=kind, value=value)
            for offer_id, kind, value in [*criteria, (1, "Bin", "990003")]
        ],
    }


def _generate_order_tables(rng: _ValueGenerator) -> dict[str, list[dict]]:
    def make_order(_):
        price = rng.choice([Decimal("0.00")] * 4 + [Decimal("29.90")])
        sale = dict(
            document=rng.document(),
            is_replacement=rng.random() < 0.8,
            total_amount=price,
            tag_price=price,
        )
        return dict(
            order_number=rng.spread_id(1),
            ordered_at=rng.recent_moment(),
            status=rng.choice([6, 6, 6, 6, 6, 3, 1]),
            campaign_code=rng.choice(CAMPAIGNS),
            document=rng.choice([rng.document()] * 9 + ["00000000001\n"]),
            channel=rng.choice(CHANNELS),
            customer_origin="new",
            payment_method_id=rng.choice([4, 7, 9]),
            auto_activation=rng.random() < 0.5,
            replaced_subscription_id=rng.choice([None] + [rng.spread_id(4)] * 6),
            amount_cents=rng.choice([0, 0, 2990, -1, 2**55]),
            replacement_fee=rng.choice(AMOUNTS),
            sale=rng.with_nulls(sale),
            web_tags=rng.entries(rng.code),
        )

    def make_shipment(_):
        return dict(
            integration_id=rng.randint(1, 3),
            order_number=rng.id(1),
            origin_id=rng.choice([5, 18, 18, 18, 17, 35, 99]),
            shipment_id=rng.id(1),
            delivered_at=rng.choice([None, rng.recent_moment(), rng.recent_moment()]),
            nfc_codes=rng.entries(rng.code),
        )

    return {
        "tag_orders": rng.table(make_order, "order_number"),
        "order_shipments": rng.table(
            make_shipment, "integration_id", count=rng.size * 2
        ),
    }


def _generate_billing_tables(rng: _ValueGenerator) -> dict[str, list[dict]]:
    def make_snapshot(_):
        reference_date = rng.moment().date()
        reference_date = rng.choice([reference_date, reference_date.replace(day=1)])
        subscription_id = rng.id(2)
        return dict(
            tag_id=rng.choice([subscription_id % 10, rng.id(6)]),
            reference_date=reference_date,
            year=rng.choice([reference_date.year] * 30 + [1999, 2**31 - 1]),
            month=rng.choice([reference_date.month] * 30 + [0, 8, 13]),
            subscription_id=subscription_id,
            root_subscription_id=rng.id(8),
            campaign_code=rng.choice(CAMPAIGNS),
            card_bin=rng.choice(CARD_BINS),
            order_date=(rng.choice(DAYS[:3]) + rng.choice(OFFSETS)).date(),
            activation_date=rng.moment().date(),
            last_transaction_date=rng.moment().date(),
            plan=rng.choice(PLANS),
            tag_status=rng.choice(
                ["active", "active", "ACTIVE", "blocked", "cancelled"]
            ),
            channel=rng.choice(CHANNELS),
            remuneration=rng.choice(AMOUNTS),
            document=rng.document(),
            is_billable=rng.choice([1, 1, 1, 1, 0]),
        )

    def make_booking(_):
        order_date = rng.moment().date()
        return dict(
            order_number=rng.spread_id(1),
            order_date=order_date,
            year=order_date.year,
            month=rng.choice([order_date.month] * 9 + [8]),
            root_subscription_id=rng.id(6),
            outcome=rng.choice(["OK", "OK", "OK", "OK", "repeat", "support", "ok"]),
        )

    return {
        "billing_history": rng.table(make_snapshot, count=rng.size * 2),
        "replacement_history": rng.table(make_booking, "order_number"),
    }
