"""Schemas of the thirteen source tables.

The sources offer few data quality guarantees. The first column is a unique key in ``merchants``, ``subscriptions``
and ``payment_cards``, and ``tag_transactions`` rows that share an id are exact duplicates. Otherwise, expect
duplicate rows and keys, missing values and orphaned foreign keys.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def struct_schema(**columns: DataType) -> StructType:
    """Build a ``StructType`` of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "tag_transactions": struct_schema(
        transaction_id=LONG, subscription_id=LONG, posted_at=TIMESTAMP, amount=MONEY
    ),
    "parking_stays": struct_schema(
        transaction_id=LONG,
        merchant_id=LONG,
        reference_date=DATE,
        entered_at=TIMESTAMP,
        discount=MONEY,
    ),
    "auth_requests": struct_schema(
        transaction_id=LONG,
        subscription_id=LONG,
        merchant_id=LONG,
        entered_at=TIMESTAMP,
        amount=MONEY,
    ),
    "merchants": struct_schema(
        merchant_id=LONG, group_id=LONG, group_name=TEXT, trade_name=TEXT
    ),
    "subscriptions": struct_schema(
        subscription_id=LONG,
        segment=TEXT,
        detail=TEXT,
        partner_contracts=ArrayType(
            struct_schema(contract_id=LONG, partner_id=LONG, document=TEXT)
        ),
    ),
    "activations": struct_schema(
        subscription_id=LONG,
        parent_subscription_id=LONG,
        root_subscription_id=LONG,
        activated_at=TIMESTAMP,
        cancelled_at=TIMESTAMP,
        plan=TEXT,
        monthly_fee=MONEY,
        document=TEXT,
        customer_id=LONG,
        is_individual=INT,
        nfc_code=TEXT,
        tag_id=LONG,
        tag_campaigns=ArrayType(TEXT),
    ),
    "tag_orders": struct_schema(
        order_number=LONG,
        ordered_at=TIMESTAMP,
        status=INT,
        campaign_code=TEXT,
        document=TEXT,
        channel=TEXT,
        customer_origin=TEXT,
        payment_method_id=INT,
        auto_activation=BOOLEAN,
        replaced_subscription_id=LONG,
        amount_cents=LONG,
        replacement_fee=MONEY,
        sale=struct_schema(
            document=TEXT, is_replacement=BOOLEAN, total_amount=MONEY, tag_price=MONEY
        ),
        web_tags=ArrayType(TEXT),
    ),
    "order_shipments": struct_schema(
        integration_id=LONG,
        order_number=LONG,
        origin_id=INT,
        shipment_id=LONG,
        delivered_at=TIMESTAMP,
        nfc_codes=ArrayType(TEXT),
    ),
    "payment_cards": struct_schema(
        card_id=LONG,
        card_source=TEXT,
        customer_ref=TEXT,
        customer_id=LONG,
        card_bin=TEXT,
        payment_method=TEXT,
        registered_at=TIMESTAMP,
        gateway_status=TEXT,
    ),
    "offer_criteria": struct_schema(offer_id=LONG, kind=TEXT, value=TEXT),
    "billing_history": struct_schema(
        tag_id=LONG,
        reference_date=DATE,
        year=INT,
        month=INT,
        subscription_id=LONG,
        root_subscription_id=LONG,
        campaign_code=TEXT,
        card_bin=TEXT,
        order_date=DATE,
        activation_date=DATE,
        last_transaction_date=DATE,
        plan=TEXT,
        tag_status=TEXT,
        channel=TEXT,
        remuneration=MONEY,
        document=TEXT,
        is_billable=INT,
    ),
    "replacement_history": struct_schema(
        order_number=LONG,
        order_date=DATE,
        year=INT,
        month=INT,
        root_subscription_id=LONG,
        outcome=TEXT,
    ),
    "refund_notes": struct_schema(
        transaction_id=LONG, charge_id=LONG, noted_at=TIMESTAMP
    ),
}
