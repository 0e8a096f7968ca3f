"""Lifetime and revenue metrics for subscriptions and contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    every,
    greatest,
    lit,
    posexplode,
    product,
    upper,
    when,
)

from tollmark.functions.dates import day_before, day_of, mask_future
from tollmark.functions.money import sum_amounts_or_zero
from tollmark.operators.joins import union_by_name
from tollmark.operators.ranking import earliest_per_key
from tollmark.operators.series import fill_gaps
from tollmark.plans.billing.billable import SNAPSHOT_KEY, read_billable_snapshots
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.subscriptions.activations import read_activations_before
from tollmark.settings import BANK_OFFER, RUN_DATE
from tollmark.sources import Source, read_table


def daily_live_subscriptions(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    since: date = BANK_OFFER.started_on
) -> DataFrame:
    """Count started, ended and active subscriptions per segment and day, from ``since`` to ``run_date`` (exclusive)."""
    start_date = day_of(F.min("activated_at"))
    has_ended = every(col("cancelled_at").isNotNull())
    lifetimes = (
        read_table(spark, source, "activations")
        .filter(col("activated_at").isNotNull())
        .groupBy("subscription_id")
        .agg(
            array(
                start_date,
                when(has_ended, greatest(day_of(F.max("cancelled_at")), start_date)),
            ).alias("days")
        )
        .join(read_table(spark, source, "subscriptions"), "subscription_id", "left")
    )
    # Roll up all events before the reporting period into the day before it starts, as the opening balance.
    daily_changes = (
        lifetimes.select(
            upper("segment").alias("segment"), posexplode("days").alias("is_end", "day")
        )
        .filter(col("day").isNotNull())
        .groupBy("segment", greatest("day", lit(day_before(since))).alias("day"))
        .agg(F.sum(1 - col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
    )
    active_count = F.sum(col("started") - col("ended")).over(
        Window.partitionBy("segment").orderBy("day")
    )
    daily_series = fill_gaps(
        daily_changes,
        ["segment"],
        "day",
        first=lit(since),
        last=lit(day_before(run_date)),
    )
    return daily_series.withColumn("live", active_count).filter(col("day") >= since)


def subscription_survival_curve(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per plan, treating active subscriptions as right-censored."""
    subscriptions = earliest_per_key(
        read_activations_before(spark, source, run_date),
        ["subscription_id"],
        "activated_at",
        ["plan", "cancelled_at"],
    )
    end_date = day_of(mask_future("cancelled_at", run_date))
    duration = datediff(coalesce(end_date, lit(run_date)), day_of("activated_at"))
    by_plan = Window.partitionBy("plan")
    return (
        subscriptions.filter(duration >= 0)
        .groupBy("plan", duration.alias("duration_days"))
        .agg(count("*").alias("subscriptions"), count(end_date).alias("ended"))
        .select(
            "plan",
            "duration_days",
            F.sum("subscriptions")
            .over(by_plan.orderBy(desc("duration_days")))
            .alias("at_risk"),
            "ended",
        )
        .filter(col("ended") > 0)
        .withColumn(
            "survival",
            product(1 - col("ended") / col("at_risk")).over(
                by_plan.orderBy("duration_days")
            ),
        )
    )


def contract_lifetime_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lifetime subscriptions, spend, sponsor remuneration and replacements to one row per contract."""
    contract_key = "root_subscription_id"
    usage = (
        read_charges(spark, source)
        .groupBy("subscription_id")
        .agg(
            count("*").alias("charges"),
            F.sum("amount").alias("amount"),
            F.max("posted_at").alias("posted_at"),
        )
    )
    subscriptions = (
        read_table(spark, source, "activations")
        .groupBy("subscription_id")
        .agg(
            coalesce(F.min(contract_key), "subscription_id").alias(contract_key),
            F.min("activated_at").alias("activated_at"),
        )
        .join(usage, "subscription_id", "left")
    )
    payments = (
        read_billable_snapshots(spark, source)
        .dropna(subset=[contract_key, *SNAPSHOT_KEY])
        .groupBy(contract_key, *SNAPSHOT_KEY)
        .agg(F.max("remuneration").alias("remuneration"))
    )
    replacements = (
        read_table(spark, source, "replacement_history")
        .select(contract_key, "order_number")
        .distinct()
    )
    return (
        union_by_name(subscriptions, payments, replacements)
        .groupBy(contract_key)
        .agg(
            count("subscription_id").alias("subscription_count"),
            F.min("activated_at").alias("first_activated_at"),
            coalesce(F.sum("charges"), lit(0)).alias("transaction_count"),
            sum_amounts_or_zero("amount").alias("spend"),
            F.max("posted_at").alias("last_posted_at"),
            sum_amounts_or_zero("remuneration").alias("remuneration"),
            count("order_number").alias("replacement_count"),
        )
        .filter(col("subscription_count") > 0)
    )
