"""Parking revenue reports for tag transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lag,
    row_number,
    upper,
    when,
)

from tollmark.functions.dates import month_of
from tollmark.functions.money import safe_divide, sum_amounts
from tollmark.functions.rules import first_match
from tollmark.operators.joins import skew_join
from tollmark.operators.ranking import earliest_per_key
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.parking.stays import read_registered_stays, with_stay_locations
from tollmark.settings import REPORTING_START
from tollmark.sources import Source, read_table


def parking_revenue(
    spark: SparkSession,
    source: Source,
    *,
    since: date = REPORTING_START,
    group_name: str = "QUORVALE",
    segment: str = "INSURER",
    excluded_product: str = "car%rental",
    split_by_price: bool = True,
) -> DataFrame:
    """Aggregate monthly transactions, gross amount and subscribers per merchant for one group and customer segment.

    The report has one row per price (amount plus discount) unless ``split_by_price`` is false. To match the
    published figures, the gross amount counts a charge once per combination of its ledger, stay and activation
    rows; ``parking_revenue_rollup`` counts each charge once. Row counts are applied as weights to avoid the join
    fan-out. ``excluded_product`` is a LIKE pattern, and all name matching is case-insensitive.
    """
    merchants = read_table(spark, source, "merchants").filter(
        upper("group_name") == group_name.upper()
    )
    recent_stays = read_table(spark, source, "parking_stays").filter(
        col("reference_date") >= since
    )
    stays = (
        skew_join(recent_stays, merchants, ["merchant_id"])
        .groupBy("transaction_id", "group_name", "trade_name", "discount")
        .agg(count("*").alias("stay_rows"))
    )
    ledger = read_table(spark, source, "tag_transactions").filter(
        col("posted_at") >= since
    )
    segment_subscriptions = read_table(spark, source, "subscriptions").filter(
        (upper("segment") == segment.upper()) & ~col("detail").ilike(excluded_product)
    )
    subscribers = (
        skew_join(
            read_table(spark, source, "activations"),
            segment_subscriptions,
            ["subscription_id"],
        )
        .groupBy("subscription_id", "segment", "detail")
        .agg(count("*").alias("activation_rows"))
    )

    dimension_cols = ["group_name", "trade_name", "segment", "detail"]
    group_cols = ["month", *dimension_cols, *(["price"] if split_by_price else [])]
    # Each transaction belongs to one subscription, so distinct counts can be summed across subscriptions.
    return (
        skew_join(
            ledger.join(stays, "transaction_id"), subscribers, ["subscription_id"]
        )
        .withColumns(
            {"month": month_of("posted_at"), "price": col("amount") + col("discount")}
        )
        .groupBy(*group_cols, "subscription_id")
        .agg(
            count_distinct("transaction_id").alias("transactions"),
            sum_amounts(col("price") * col("stay_rows") * col("activation_rows")).alias(
                "gross"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            sum_amounts("gross").alias("gross_amount"),
            count("*").alias("subscription_count"),
        )
        .select(
            "month",
            "transaction_count",
            "gross_amount",
            "subscription_count",
            *dimension_cols,
        )
    )


def parking_revenue_rollup(
    spark: SparkSession, source: Source, *, since: date = REPORTING_START
) -> DataFrame:
    """Roll up merchant revenue by group and month. Each charge counts once, so revenue reconciles across levels."""
    stays = earliest_per_key(
        read_registered_stays(spark, source),
        ["transaction_id"],
        "entered_at",
        ["merchant_id", "discount"],
    )
    subscriber_totals = (
        read_charges(spark, source, col("posted_at") >= since)
        .join(stays, "transaction_id")
        .groupBy(
            month_of("posted_at").alias("month"),
            "group_id",
            "merchant_id",
            "subscription_id",
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("amount").alias("net"),
            F.sum(col("amount") + col("discount")).alias("gross"),
        )
    )
    level = first_match(
        (grouping("month") == 1, "total"),
        (grouping("group_id") == 1, "month"),
        (grouping("merchant_id") == 1, "group"),
        default="merchant",
    )
    metrics = subscriber_totals.rollup("month", "group_id", "merchant_id").agg(
        F.sum("transactions").alias("transaction_count"),
        count_distinct("subscription_id").alias("subscription_count"),
        sum_amounts("net").alias("net_amount"),
        sum_amounts("gross").alias("gross_amount"),
        level.alias("level"),
    )
    return metrics.select("level", *metrics.columns[:-1])


def top_merchants_by_group(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Return the top merchants by revenue per group and month, with revenue share and previous-month revenue."""
    charges = read_charges(
        spark, source, col("posted_at").isNotNull(), col("amount").isNotNull()
    )
    monthly_revenue = (
        with_stay_locations(
            charges, read_registered_stays(spark, source), "merchant_id", "group_id"
        )
        .groupBy(month_of("posted_at").alias("month"), "group_id", "merchant_id")
        .agg(sum_amounts("amount").alias("revenue"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("month")
    group_window = Window.partitionBy("month", "group_id")
    is_consecutive_month = lag("month").over(merchant_window) == add_months("month", -1)
    return monthly_revenue.select(
        "month",
        "group_id",
        row_number()
        .over(group_window.orderBy(desc("revenue"), "merchant_id"))
        .alias("position"),
        "merchant_id",
        "revenue",
        safe_divide("revenue", F.sum("revenue").over(group_window)).alias("share"),
        when(is_consecutive_month, lag("revenue").over(merchant_window)).alias(
            "previous_revenue"
        ),
    ).filter(col("position") <= places)
