"""Audits of billed tags that the sponsor could dispute."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    exists,
    greatest,
    lit,
    sort_array,
    struct,
)

from tollmark.functions.dates import day_of, in_period, month_of
from tollmark.functions.money import sum_amounts_or_zero
from tollmark.functions.rules import first_match, is_true
from tollmark.operators.joins import anti_join, flag_matching, skew_join
from tollmark.plans.billing.billable import billable_tags, read_billable_snapshots
from tollmark.plans.subscriptions.activations import activation_end_key
from tollmark.plans.subscriptions.cards import read_offer_bins
from tollmark.settings import BANK_OFFER, RUN_DATE, Offer
from tollmark.sources import Source, read_table


def billing_activation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed tag-months with no activation in effect for the tag and subscription, along with the reason.

    Both sides are aggregated by month before the join, so the number of months bounds the data per join key.
    """
    join_keys = ["subscription_id", "tag_id"]
    billed = (
        read_billable_snapshots(spark, source)
        .filter(col("reference_date").isNotNull())
        .select(month_of("reference_date").alias("month"), *join_keys)
        .distinct()
    )
    activations = read_table(spark, source, "activations").filter(
        col("activated_at").isNotNull()
    )
    activation_spans = (
        activations.groupBy(*join_keys, month_of("activated_at").alias("first_month"))
        .agg(F.max(activation_end_key())["cancelled_at"].alias("cancelled_at"))
        .groupBy(*join_keys)
        .agg(
            sort_array(collect_list(struct("first_month", "cancelled_at"))).alias(
                "spans"
            )
        )
    )
    month = col("month")
    is_active = exists(
        "spans",
        lambda span: (span["first_month"] <= month)
        & ~is_true(span["cancelled_at"] < month),
    )
    billed_inactive = billed.join(activation_spans, join_keys, "left").filter(
        ~is_true(is_active)
    )
    finding = first_match(
        (~col("has_activation"), "no_activation"),
        (col("spans").isNull(), "other_tag"),
        (col("spans")[0]["first_month"] > month, "not_yet_active"),
        default="already_cancelled",
    )
    return flag_matching(
        billed_inactive, activations, ["subscription_id"], "has_activation"
    ).select(month, "tag_id", "subscription_id", finding.alias("finding"))


def dormant_billable_tags(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    idle_days: int = 90
) -> DataFrame:
    """Return tags billed in the run month with no recent usage, based on the ledger rather than the snapshot."""
    last_usage = (
        read_table(spark, source, "tag_transactions")
        .filter(col("posted_at") < run_date)
        .groupBy("subscription_id")
        .agg(day_of(F.max("posted_at")).alias("last_used"))
    )
    max_aggs = [F.max(name).alias(name) for name in ("activation_date", "remuneration")]
    billed = (
        read_billable_snapshots(spark, source)
        .filter(in_period(run_date) & col("tag_id").isNotNull())
        .groupBy("tag_id", "subscription_id")
        .agg(*max_aggs)
    )
    days_since_activity = datediff(
        lit(run_date), greatest("last_used", "activation_date")
    )
    return (
        skew_join(billed, last_usage, ["subscription_id"], "left")
        .groupBy("tag_id")
        .agg(*max_aggs, F.max("last_used").alias("last_used"))
        .filter(days_since_activity >= idle_days)
        .select(
            "tag_id",
            "activation_date",
            "last_used",
            days_since_activity.alias("idle_days"),
            "remuneration",
        )
    )


def billable_tags_outside_offer(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return the run month's exported tag count and remuneration for each card BIN not eligible for the offer."""
    bin_totals = (
        billable_tags(spark, source, run_date=run_date, offer=offer)
        .groupBy("card_bin")
        .agg(
            count("*").alias("tags"),
            sum_amounts_or_zero("remuneration").alias("remuneration"),
        )
    )
    return anti_join(bin_totals, read_offer_bins(spark, source, offer), ["card_bin"])
