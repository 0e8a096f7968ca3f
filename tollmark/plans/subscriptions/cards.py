"""Payment cards. The sponsor's offer applies only to customers who pay with one of its cards.

Cards come from two systems: gateway tokens are keyed by document, and legacy stored cards by customer.
A token always takes precedence, and within a system the card with the highest id is the current one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tollmark.functions.text import strip_leading_zeros
from tollmark.operators.joins import flag_matching, skew_join, union_by_name
from tollmark.plans.subscriptions.activations import read_individual_activations
from tollmark.settings import BANK_OFFER, RUN_DATE, Offer
from tollmark.sources import Source, read_table


def is_approved() -> Column:
    """Return a predicate that is true when the gateway approved the card registration attempt."""
    return col("gateway_status") == "Approved"


def token_attempts(cards: DataFrame) -> DataFrame:
    """Filter to gateway token registration attempts and add the normalized ``document`` column."""
    return cards.filter(col("card_source") == "token").withColumn(
        "document", strip_leading_zeros("customer_ref")
    )


def approved_tokens(cards: DataFrame) -> DataFrame:
    """Return the approved token registrations with their ``document``."""
    return token_attempts(cards).filter(is_approved()).drop("customer_id")


def stored_cards(cards: DataFrame) -> DataFrame:
    """Filter to rows from the legacy card store."""
    return cards.filter(col("card_source") == "stored")


def card_sort_key() -> Column:
    """Build an ``(is_token, card_id, card_bin, card_source)`` struct whose maximum per holder is the current card."""
    return struct(
        (col("card_source") == "token").alias("is_token"),
        "card_id",
        "card_bin",
        "card_source",
    )


def read_offer_bins(spark: SparkSession, source: Source, offer: Offer) -> DataFrame:
    """Read the BINs (issuer prefixes) that qualify for an offer, as ``card_bin``."""
    return (
        read_table(spark, source, "offer_criteria")
        .filter((col("offer_id") == offer.offer_id) & (col("kind") == "Bin"))
        .select(col("value").alias("card_bin"))
    )


def card_offer_coverage(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return each individual customer's current card and whether it qualifies for the offer."""
    activations = read_individual_activations(spark, source, run_date).filter(
        col("customer_id").isNotNull()
    )
    customer_docs = activations.select("customer_id", "document").distinct()
    cards = (
        read_table(spark, source, "payment_cards")
        .filter(col("registered_at") < run_date)
        .withColumn("card", card_sort_key())
    )
    current_card = F.max("card").alias("card")
    tokens = skew_join(
        customer_docs,
        approved_tokens(cards).groupBy("document").agg(current_card),
        ["document"],
        "left",
    )
    customers = (
        union_by_name(tokens.withColumn("is_private", lit(True)), stored_cards(cards))
        .groupBy("customer_id")
        .agg(current_card, F.max("is_private").alias("is_private"))
        .filter("is_private")
        .select("customer_id", "card.card_id", "card.card_source", "card.card_bin")
    )
    return flag_matching(
        customers, read_offer_bins(spark, source, offer), ["card_bin"], "in_offer"
    )
