"""Derive the billing month's replacement orders from raw orders."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    explode_outer,
    upper,
    when,
)

from tollmark.functions.dates import day_before, day_of, month_of, month_start
from tollmark.functions.money import from_cents
from tollmark.functions.rules import is_true
from tollmark.functions.text import contains_ignore_case, tag_or_unknown
from tollmark.operators.joins import semi_join, skew_join
from tollmark.operators.ranking import keep_top_value
from tollmark.plans.orders.fields import order_document
from tollmark.plans.orders.logistics import with_tag_code
from tollmark.plans.orders.lookups import with_started_subscription
from tollmark.plans.subscriptions.activations import read_individual_activations
from tollmark.settings import APPROVED, BANK_OFFER, MIGRATED, RUN_DATE, Offer
from tollmark.sources import Source, check_tables, read_table
from tollmark.workspace import materialize


@dataclass(frozen=True)
class BillingRun:
    """Parameters and DataFrames shared by the stages of one replacement billing run.

    The month's replacements are a small subset of the source data. They are computed once, and each stage uses
    them to filter the large tables before joining. If ``first_month`` is set, the run covers all months from that
    one onwards and evaluates each order as of the end of its own month.
    """

    spark: SparkSession
    source: Source
    run_date: date
    offer: Offer
    first_month: date | None = None

    def __post_init__(self):
        tables = (
            "tag_orders",
            "order_shipments",
            "activations",
            "payment_cards",
            "offer_criteria",
        )
        check_tables(self.spark, self.source, *tables)

    @property
    def month(self) -> date:
        """The first day of the billing month. A run on the 1st closes the previous month."""
        return month_start(day_before(self.run_date))

    @property
    def since(self) -> date:
        """The earliest order date included in the run."""
        return self.first_month or self.month

    @cached_property
    def activations(self) -> DataFrame:
        """Individual customers' activations before the run date."""
        return read_individual_activations(self.spark, self.source, self.run_date)

    @cached_property
    def campaign_orders(self) -> DataFrame:
        """The offer's approved orders. Campaigns other than lifetime and financing are mapped to ``MIGRATED``."""
        campaign = col("campaign_code")
        is_current = campaign.contains(
            self.offer.lifetime_campaign
        ) | campaign.contains(self.offer.financing_campaign)
        return (
            read_table(self.spark, self.source, "tag_orders")
            .filter((col("status") == APPROVED) & (col("ordered_at") < self.run_date))
            .filter(contains_ignore_case(campaign, self.offer.intake_campaign))
            .withColumn("campaign_code", when(is_current, campaign).otherwise(MIGRATED))
        )

    @cached_property
    def parcels(self) -> DataFrame:
        """Shipments from the source systems used to order replacements."""
        shipments = read_table(self.spark, self.source, "order_shipments")
        return shipments.filter(col("origin_id").isin(*self.offer.replacement_origins))

    @cached_property
    def orders(self) -> DataFrame:
        """The month's replacement orders, as returned by ``replacement_orders``."""
        return materialize(_select_replacement_orders(self, prefer_activated=False))

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Contract, tag and activation date of the replaced and new subscriptions in the run's orders."""
        referenced_ids = explode(
            array("replaced_subscription_id", "new_subscription_id")
        ).alias("subscription_id")
        details = self.activations.select(
            "subscription_id",
            "root_subscription_id",
            "tag_id",
            day_of("activated_at").alias("activation_date"),
        )
        return materialize(
            semi_join(
                details, self.orders.select(referenced_ids), ["subscription_id"]
            ).distinct()
        )

    def old_tags(self) -> DataFrame:
        """Return the distinct tags per ``replaced_subscription_id``."""
        tags = self.subscriptions.select("subscription_id", "tag_id").distinct()
        return tags.toDF("replaced_subscription_id", "old_tag_id")

    def new_tags(self) -> DataFrame:
        """Return the distinct tags and activation dates per ``new_subscription_id``."""
        tags = self.subscriptions.select(
            "subscription_id", "tag_id", "activation_date"
        ).distinct()
        return tags.toDF("new_subscription_id", "new_tag_id", "activation_date")


def approved_orders(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER,
) -> DataFrame:
    """Return the offer's approved orders with cleaned fields, one row per tag and logistics integration record."""
    run = BillingRun(spark, source, run_date, offer)
    integrations = run.parcels.select(
        "order_number", "integration_id", "origin_id"
    ).distinct()
    return skew_join(
        _explode_order_tags(run.campaign_orders), integrations, ["order_number"], "left"
    ).drop("integration_id")


def replacement_orders(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER,
    prefer_activated: bool = False,
) -> DataFrame:
    """Return the billing month's replacement orders, each reduced to one tag and joined to its new subscription.

    Reseller orders are excluded. If an order has multiple tags, billing prefers one that has not yet replaced a
    subscription; ``prefer_activated`` reverses this preference.
    """
    return _select_replacement_orders(
        BillingRun(spark, source, run_date, offer), prefer_activated
    )


def _select_replacement_orders(run: BillingRun, prefer_activated: bool) -> DataFrame:
    orders = run.campaign_orders.filter(
        (col("ordered_at") >= run.since)
        & (col("campaign_code") != MIGRATED)
        & col("sale.is_replacement")
        & ~contains_ignore_case("channel", run.offer.reseller_channel)
    )
    origins = (
        semi_join(run.parcels, orders, ["order_number"])
        .select("order_number", "origin_id")
        .distinct()
    )
    tags = _explode_order_tags(orders).distinct()
    tags_with_subscription = with_started_subscription(
        with_tag_code(tags).withColumn("month", month_of("order_date")),
        run.activations.filter(col("activated_at") >= run.since).withColumn(
            "month", month_of("activated_at")
        ),
        within=["month"],
    )
    candidates = skew_join(tags_with_subscription, origins, ["order_number"]).select(
        *tags.columns,
        "month",
        "origin_id",
        col("started.parent_subscription_id").alias("actual_replaced_subscription_id"),
        col("started.subscription_id").alias("new_subscription_id"),
    )
    sort_desc = desc_nulls_last if prefer_activated else desc_nulls_first
    sort_order = [
        sort_desc("actual_replaced_subscription_id"),
        asc_nulls_last(upper("nfc_code")),
    ]
    top_ranked = keep_top_value(
        materialize(candidates),
        ["order_number", "month"],
        tag_or_unknown("nfc_code"),
        sort_order,
    )
    return top_ranked.drop("month")


def _explode_order_tags(orders: DataFrame) -> DataFrame:
    """Explode orders to one row per tag. A tag is free to the customer if its price is null or not positive."""
    return orders.select(
        "order_number",
        day_of("ordered_at").alias("order_date"),
        "campaign_code",
        order_document().alias("document"),
        from_cents("amount_cents").alias("order_amount"),
        "replaced_subscription_id",
        (~is_true(col("sale.tag_price") > 0)).cast("int").alias("is_free"),
        explode_outer("web_tags").alias("nfc_code"),
        "channel",
        "replacement_fee",
        when(col("sale").isNotNull(), is_true("sale.is_replacement").cast("int")).alias(
            "is_replacement"
        ),
    )
