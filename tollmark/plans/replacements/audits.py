"""Audit and reconciliation reports for replacement billing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    lit,
    nullif,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tollmark.functions.dates import in_period
from tollmark.functions.rules import first_match
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.operators.lookback import aggregate_lookback_priors
from tollmark.plans.replacements.billing import price_orders
from tollmark.plans.replacements.orders import BillingRun, replacement_orders
from tollmark.settings import BANK_OFFER, REPEAT, RUN_DATE, SPONSORED, Offer
from tollmark.sources import Source, read_table

_CONTRACT_KEY = "root_subscription_id"


def replacement_lookback(
    spark: SparkSession, source: Source, *, offer: Offer = BANK_OFFER
) -> DataFrame:
    """For each paid replacement, find lower-numbered paid orders on the same contract that should have blocked it."""
    paid_orders = read_table(spark, source, "replacement_history").filter(
        col("outcome") == SPONSORED
    )
    return aggregate_lookback_priors(
        paid_orders, _CONTRACT_KEY, "order_number", "order_date", offer.lookback_months
    ).select(
        "order_number",
        "order_date",
        _CONTRACT_KEY,
        col("prior_number").alias("prior_order_number"),
        col("prior_count").alias("prior_orders"),
    )


def sponsor_fee_replay(
    spark: SparkSession, source: Source, *, offer: Offer = BANK_OFFER
) -> DataFrame:
    """Replay the lookback rule over the full history and compare the resulting fees with the booked fees.

    Only paid orders block later ones, so each decision depends on the previous one and a contract's orders must
    be processed sequentially. Only the first order of a day can be paid, so the fold runs over days and its size
    is bounded by the date range.
    """
    orders = (
        read_table(spark, source, "replacement_history")
        .filter(col("order_date").isNotNull() & col("outcome").isin(SPONSORED, REPEAT))
        .groupBy("order_number")
        .agg(
            F.min(_CONTRACT_KEY).alias(_CONTRACT_KEY),
            F.min("order_date").alias("order_date"),
            when(bool_or(col("outcome") == SPONSORED), offer.replacement_fee)
            .otherwise(0)
            .alias("booked_fee"),
        )
    )

    def append_unless_blocked(paid_orders: Column, order: Column) -> Column:
        is_blocked = _last(paid_orders)["day"] >= add_months(
            order["day"], -offer.lookback_months
        )
        return when(is_blocked, paid_orders).otherwise(array_append(paid_orders, order))

    daily_first_orders = sort_array(collect_list(struct("day", "number")))
    empty_payments = array().cast("array<struct<day: date, number: bigint>>")
    payments = (
        orders.filter(col(_CONTRACT_KEY).isNotNull())
        .groupBy(_CONTRACT_KEY, col("order_date").alias("day"))
        .agg(F.min("order_number").alias("number"))
        .groupBy(_CONTRACT_KEY)
        .agg(
            aggregate(daily_first_orders, empty_payments, append_unless_blocked).alias(
                "paid"
            )
        )
    )

    last_paid_number = _last(
        F.filter("paid", lambda payment: payment["day"] <= col("order_date"))
    )["number"]
    replayed_fee = when(col("blocked_by").isNull(), offer.replacement_fee).otherwise(0)
    return (
        skew_join(orders, payments, [_CONTRACT_KEY], "left")
        .withColumn("blocked_by", nullif(last_paid_number, col("order_number")))
        .select(
            *orders.columns,
            replayed_fee.alias("replayed_fee"),
            "blocked_by",
            (replayed_fee - col("booked_fee")).alias("adjustment"),
        )
    )


def replaced_subscription_mismatches(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Find the month's activated replacements whose declared and actual replaced subscriptions differ.

    Billing uses the subscription declared on the order, so these may be charged to the wrong contract or not at all.
    """
    declared = col("replaced_subscription_id")
    actual = col("actual_replaced_subscription_id")
    finding = first_match(
        (declared.isNull(), "undeclared"),
        (actual.isNull(), "new_contract"),
        default="other_parent",
    )
    return (
        replacement_orders(
            spark, source, run_date=run_date, offer=offer, prefer_activated=True
        )
        .filter(col("new_subscription_id").isNotNull() & ~declared.eqNullSafe(actual))
        .select(
            "order_number",
            "new_subscription_id",
            declared,
            actual,
            finding.alias("finding"),
        )
        .distinct()
    )


def replacement_booking_changes(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return orders whose fee would change if the billing month were rebooked now. Review these before a refresh."""
    run = BillingRun(spark, source, run_date, offer)
    history = read_table(spark, source, "replacement_history")
    fee = when(col("outcome") == SPONSORED, offer.replacement_fee)
    fees = union_by_name(
        history.filter(in_period(run.month)).select(
            "order_number", fee.alias("booked_fee")
        ),
        price_orders(run, history).select("order_number", fee.alias("current_fee")),
    )
    return (
        fees.fillna(0)
        .groupBy("order_number")
        .agg(*[F.max(name).alias(name) for name in ("booked_fee", "current_fee")])
        .withColumn("adjustment", col("current_fee") - col("booked_fee"))
        .filter(col("adjustment") != 0)
    )


def _last(payments: Column) -> Column:
    return try_element_at(payments, lit(-1))
