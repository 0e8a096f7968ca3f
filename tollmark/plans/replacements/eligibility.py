"""Eligibility rules for billing a replacement to the sponsor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, rank, when

from tollmark.functions.dates import ceil_to_day, month_of
from tollmark.functions.rules import first_match
from tollmark.operators.joins import flag_matching, semi_join, skew_join, union_by_name
from tollmark.plans.replacements.orders import BillingRun
from tollmark.plans.replacements.origin import with_contract_origin
from tollmark.plans.subscriptions.cards import (
    approved_tokens,
    read_offer_bins,
    card_sort_key,
    stored_cards,
)
from tollmark.settings import BANK_OFFER, RUN_DATE, SPONSORED, Offer
from tollmark.sources import Source, read_table

_ORDER_COLUMNS = [
    "order_number",
    "order_date",
    "channel",
    "is_free",
    "replaced_subscription_id",
    "new_subscription_id",
]


def card_at_order(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return the card BIN on file at the start of the order date for each of the month's replacement orders."""
    return _cards_on_file(BillingRun(spark, source, run_date, offer)).drop("month")


def replacement_eligibility(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return each of the month's replacements with its first ineligibility reason, or ``OK`` if it is eligible."""
    run = BillingRun(spark, source, run_date, offer)
    activation_dates = run.new_tags().drop("new_tag_id").distinct()
    return skew_join(
        assess_eligibility(run), activation_dates, ["new_subscription_id"], "left"
    ).select(
        *_ORDER_COLUMNS,
        "activation_date",
        "origin",
        "root_subscription_id",
        "card_bin",
        when(col("in_offer"), "added").otherwise("removed").alias("offer"),
        (col("reason") == SPONSORED).cast("int").alias("is_billable"),
        "reason",
    )


def assess_eligibility(run: BillingRun) -> DataFrame:
    """Enrich the run's orders with their contract, origin, card and eligibility ``reason``.

    The contract is resolved from the replaced subscription declared on the order.
    """
    orders = run.orders.select(
        *_ORDER_COLUMNS, month_of("order_date").alias("month")
    ).distinct()
    join_keys = ["replaced_subscription_id", "month"]
    subscriptions = run.subscriptions.withColumnRenamed(
        "subscription_id", "replaced_subscription_id"
    )
    replaced_subscriptions = (
        skew_join(
            subscriptions,
            orders.select(*join_keys).distinct(),
            ["replaced_subscription_id"],
        )
        .filter(month_of("activation_date") <= col("month"))
        .select(*join_keys, "root_subscription_id")
    )
    contract_activations = semi_join(
        run.activations, subscriptions, ["root_subscription_id"]
    )
    contracts = with_contract_origin(
        replaced_subscriptions.distinct(),
        contract_activations,
        run.campaign_orders,
        run.offer,
    )

    enriched = skew_join(orders, contracts, join_keys, "left")
    enriched = skew_join(
        enriched, _cards_on_file(run), ["order_number", "month"], "left"
    )
    enriched = flag_matching(
        enriched,
        read_offer_bins(run.spark, run.source, run.offer),
        ["card_bin"],
        "in_offer",
    )
    reason = first_match(
        (col("channel").contains(run.offer.support_channel), "support"),
        (col("is_free") == 0, "customer_paid"),
        (col("replaced_subscription_id").isNull(), "no_replaced_subscription"),
        (~col("in_offer"), "invalid_card"),
        default=SPONSORED,
    )
    return enriched.withColumn("reason", reason)


def _cards_on_file(run: BillingRun) -> DataFrame:
    """Return the distinct BINs per order from its buyers' latest token, falling back to their latest stored card.

    Each document is joined to all its customers, and each customer to the tokens of all their documents. Cards
    are reduced to the top-ranked one per key and day before each join, with dates before the month clamped to its
    first day. This limits fan-out to about 30 rows per customer-document link per month, however many customers
    share a document. A link is effective from the month of its first activation.
    """

    def get_customer_documents(filter_df: DataFrame, key: str) -> DataFrame:
        activations = semi_join(
            run.activations.dropna(subset=["customer_id", "document"]), filter_df, [key]
        )
        return activations.groupBy("customer_id", "document").agg(
            month_of(F.min("activated_at")).alias("linked_from")
        )

    buyers = get_customer_documents(run.orders, "document")
    buyer_documents = get_customer_documents(buyers, "customer_id")
    cards = (
        read_table(run.spark, run.source, "payment_cards")
        .filter(col("registered_at") < run.run_date)
        .withColumn(
            "on_file_from", greatest(ceil_to_day("registered_at"), lit(run.since))
        )
        .withColumn("card", card_sort_key())
    )
    tokens = semi_join(approved_tokens(cards), buyer_documents, ["document"])
    buyer_cards = semi_join(stored_cards(cards), buyers, ["customer_id"])

    def get_top_card_per_day(cards_df: DataFrame, key: str) -> DataFrame:
        return cards_df.groupBy(key, "on_file_from").agg(F.max("card").alias("card"))

    def join_cards(links_df: DataFrame, cards_df: DataFrame, key: str) -> DataFrame:
        joined = skew_join(links_df, get_top_card_per_day(cards_df, key), [key])
        return joined.withColumn(
            "on_file_from", greatest("on_file_from", "linked_from")
        )

    document_cards = join_cards(
        buyers,
        union_by_name(join_cards(buyer_documents, tokens, "document"), buyer_cards),
        "customer_id",
    )
    precedence_window = Window.partitionBy("order_number", "month").orderBy(
        desc("is_token")
    )
    return (
        skew_join(
            run.orders, get_top_card_per_day(document_cards, "document"), ["document"]
        )
        .filter(col("on_file_from") <= col("order_date"))
        .groupBy("order_number", month_of("order_date").alias("month"), "document")
        .agg(F.max("card").alias("card"))
        .select("order_number", "month", "card.card_bin", "card.is_token")
        .distinct()
        .withColumn("precedence", rank().over(precedence_window))
        .filter(col("precedence") == 1)
        .select("order_number", "month", "card_bin")
    )
