"""Disputable charges: double charges and charges posted outside an active subscription."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tollmark.functions.rules import first_match, is_true
from tollmark.operators.asof import asof_join
from tollmark.operators.joins import skew_join
from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.plans.parking.stays import read_first_entries
from tollmark.plans.subscriptions.activations import activation_end_key
from tollmark.sources import Source, read_table


def double_charges(
    spark: SparkSession, source: Source, *, within_seconds: int = 300
) -> DataFrame:
    """Find refund candidates: parking charges repeating a subscription, merchant and amount in ``within_seconds``."""
    charges = read_charges(
        spark, source, col("subscription_id").isNotNull(), col("amount") > 0
    )
    entries = charges.drop("posted_at").join(
        read_first_entries(spark, source), "transaction_id"
    )
    sort_columns = ["entered_at", "transaction_id"]
    with_previous = with_running_aggregates(
        entries,
        ["subscription_id", "merchant_id", "amount"],
        sort_columns,
        {"previous": RunningAggregate(F.max, struct(*sort_columns))},
        include_current=False,
    )
    time_since_previous = col("entered_at") - col("previous.entered_at")
    return with_previous.filter(
        time_since_previous <= timedelta(seconds=within_seconds)
    ).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        "subscription_id",
        "merchant_id",
        "entered_at",
        "amount",
    )


def charges_outside_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges posted while their subscription was inactive, with the reason.

    Nearly all charges fall within their subscription's first activation interval and are ruled out by a single
    join. Only the remainder need the as-of join against all activations.
    """
    intervals = (
        read_table(spark, source, "activations")
        .filter(col("activated_at").isNotNull())
        .select("subscription_id", "activated_at", activation_end_key().alias("ending"))
    )
    first_intervals = intervals.groupBy("subscription_id").agg(
        F.min(struct("activated_at", "ending")).alias("first")
    )
    posted_at = col("posted_at")
    has_started = col("first.activated_at") <= posted_at
    has_not_ended = col("ending.is_open") | (col("ending.cancelled_at") > posted_at)

    charges = read_charges(spark, source, is_attributable())
    candidates = (
        skew_join(charges, first_intervals, ["subscription_id"], "left")
        .withColumn("ending", col("first.ending"))
        .filter(~is_true(has_started & has_not_ended))
        .select(*charges.columns, has_started.alias("started"))
    )
    with_interval_end = asof_join(
        candidates,
        intervals,
        ["subscription_id"],
        left_time="posted_at",
        right_time="activated_at",
        direction="backward",
        pick=F.max,
        value="ending",
    )
    reason = first_match(
        (col("started"), "after_cancellation"),
        (~col("started"), "before_activation"),
        default="never_activated",
    )
    return with_interval_end.filter(~is_true(has_not_ended)).select(
        *charges.columns, reason.alias("reason")
    )
