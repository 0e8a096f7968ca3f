"""Columns derived from raw order fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tollmark.functions.money import from_cents
from tollmark.functions.rules import first_match, is_true
from tollmark.functions.text import normalize_document
from tollmark.settings import ACCEPTED_STATUSES, CREDIT_CARD, DEBIT_CARD
from tollmark.sources import Source, read_table


def is_accepted() -> Column:
    """Return whether an order has a timestamp and was invoiced or approved."""
    return col("status").isin(*ACCEPTED_STATUSES) & col("ordered_at").isNotNull()


def order_document() -> Column:
    """Return the buyer's taxpayer document, normalized to match activation and card records."""
    return normalize_document("document", "sale.document")


def payment_method() -> Column:
    """Map the payment method ID to ``credit``, ``debit`` or ``other``."""
    method_id = col("payment_method_id")
    return first_match(
        (method_id == CREDIT_CARD, "credit"),
        (method_id == DEBIT_CARD, "debit"),
        default="other",
    )


def is_replacement() -> Column:
    """Return whether the order references a replaced subscription or its sale is flagged as a replacement."""
    return col("replaced_subscription_id").isNotNull() | is_true("sale.is_replacement")


def is_exempt() -> Column:
    """Return whether a replacement was free of charge, or null for non-replacement orders."""
    is_free = (col("amount_cents") == 0) & (coalesce("sale.total_amount", lit(0)) == 0)
    return when(is_replacement(), is_true(is_free))


def order_exemption_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each order by payment method, replacement status and freight exemption."""
    return (
        read_table(spark, source, "tag_orders")
        .select(
            "order_number",
            payment_method().alias("payment_method"),
            from_cents("amount_cents").alias("order_amount"),
            is_replacement().alias("is_replacement"),
            is_exempt().alias("is_exempt"),
        )
        .distinct()
    )
