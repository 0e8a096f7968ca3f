"""Completeness checks on merchant data, run before revenue is reported."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    datediff,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    when,
)

from tollmark.functions.dates import (
    day_before,
    day_of,
    month_diff,
    month_of,
    month_start,
)
from tollmark.functions.money import TOTAL_TYPE
from tollmark.functions.rules import first_match
from tollmark.operators.joins import semi_join, skew_join, union_by_name
from tollmark.operators.series import exact_percentiles, fill_gaps
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.parking.stays import (
    read_group_merchants,
    read_registered_stays,
    with_stay_locations,
)
from tollmark.settings import MALL_GROUP_ID, RUN_DATE
from tollmark.sources import Source, read_table


def month_coverage(
    spark: SparkSession,
    source: Source,
    *,
    group_id: int = MALL_GROUP_ID,
    after: date = date(2024, 4, 1),
) -> DataFrame:
    """Return the sorted months that start after ``after`` and have parking transactions for the group."""
    merchants = read_group_merchants(spark, source, group_id)
    stays = skew_join(
        read_table(spark, source, "parking_stays"),
        merchants,
        ["merchant_id"],
        "left_semi",
    )
    ledger = read_table(spark, source, "tag_transactions").filter(
        col("posted_at") >= month_start(after, 1)
    )
    return (
        with_stay_locations(ledger, stays)
        .select(month_of("posted_at").alias("month"))
        .distinct()
        .orderBy("month")
    )


def merchant_month_gaps(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find ranges of closed months with no settled stays, following each merchant's first settled stay."""
    open_month = month_start(run_date)
    stays = read_registered_stays(spark, source).filter(col("entered_at") < open_month)
    active_months = (
        stays.select(
            "transaction_id",
            "merchant_id",
            "group_id",
            month_of("entered_at").alias("month"),
        )
        .distinct()
        .join(read_charges(spark, source), "transaction_id", "left_semi")
        .select("merchant_id", "group_id", "month")
        .distinct()
    )
    next_active_month = lead("month").over(
        Window.partitionBy("merchant_id").orderBy("month")
    )
    return (
        active_months.withColumn(
            "resumed", coalesce(next_active_month, lit(open_month))
        )
        .select(
            "merchant_id",
            add_months("month", 1).alias("first_month"),
            add_months("resumed", -1).alias("last_month"),
            (month_diff("month", "resumed") - 1).alias("months"),
            "group_id",
            (col("resumed") == open_month).alias("is_open"),
        )
        .filter(col("months") > 0)
    )


def late_posting_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize posting lag in days per group and entry month, to show when monthly revenue is final."""
    stays = (
        read_registered_stays(spark, source)
        .filter(col("entered_at").isNotNull())
        .groupBy("transaction_id", "group_id", day_of("entered_at").alias("entered_on"))
        .agg(count_distinct("merchant_id", "entered_at").alias("stays"))
    )
    later_month_stays = when(
        month_diff("entered_on", "posted_at") > 0, col("stays")
    ).otherwise(0)
    lag_histogram = (
        stays.join(
            read_charges(spark, source, col("posted_at").isNotNull()), "transaction_id"
        )
        .groupBy(
            "group_id",
            month_of("entered_on").alias("entry_month"),
            datediff(day_of("posted_at"), "entered_on").alias("days"),
        )
        .agg(F.sum("stays").alias("stays"), F.sum(later_month_stays).alias("later"))
    )
    return exact_percentiles(
        lag_histogram,
        ["group_id", "entry_month"],
        "days",
        "stays",
        {"median_days": 50, "p95_days": 95, "max_days": 100},
        also=[
            F.sum("stays").alias("stay_count"),
            F.sum("later").alias("later_month_count"),
        ],
    )


def authorization_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile authorization requests with settled charges, returning mismatched or unmatched transactions.

    Only some merchants send requests, so a missing request is flagged only for those merchants.
    """
    requests = read_table(spark, source, "auth_requests")
    stays_requiring_auth = semi_join(
        read_table(spark, source, "parking_stays"), requests, ["merchant_id"]
    )
    requests_and_stays = union_by_name(
        requests.filter(col("transaction_id").isNotNull())
        .distinct()
        .select("transaction_id", struct("entered_at", "amount").alias("request")),
        stays_requiring_auth.select("transaction_id"),
    )
    expected = requests_and_stays.groupBy("transaction_id").agg(
        F.count("request").alias("request_count"),
        F.max("request")["amount"].alias("requested_amount"),
    )
    settled = read_charges(spark, source).select(
        "transaction_id",
        col("amount").alias("settled_amount"),
        lit(True).alias("is_settled"),
    )
    difference = (col("settled_amount") - col("requested_amount")).cast(TOTAL_TYPE)
    is_requested = col("request_count") > 0
    status = first_match(
        (col("is_settled").isNull(), when(is_requested, "unsettled")),
        (~is_requested, "not_requested"),
        (difference.isNull(), "amount_unknown"),
        (difference != 0, "amount_differs"),
    )
    return (
        expected.join(settled, "transaction_id", "left")
        .withColumns({"difference": difference, "status": status})
        .filter(col("status").isNotNull())
        .drop("is_settled")
    )


def count_daily_stays(stays: DataFrame) -> DataFrame:
    """Count distinct transactions per merchant and entry date, omitting days with no stays."""
    entries = stays.select(
        "merchant_id", day_of("entered_at").alias("day"), "transaction_id"
    ).dropna()
    return entries.groupBy("merchant_id", "day").agg(
        count_distinct("transaction_id").alias("stay_count")
    )


def merchant_volume_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    baseline_days: int = 28,
    deviations: int = 3,
    least_change: int = 2,
) -> DataFrame:
    """Detect spikes and drops in each merchant's daily stays against a trailing baseline, often due to a broken feed.

    The comparison is scaled to integers so that floating-point error cannot affect results at the threshold.
    """
    daily_counts = count_daily_stays(
        read_table(spark, source, "parking_stays").filter(col("entered_at") < run_date)
    )
    filled_counts = fill_gaps(
        daily_counts, ["merchant_id"], "day", last=lit(day_before(run_date))
    )

    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    preceding_window = merchant_window.rowsBetween(Window.unboundedPreceding, -1)
    count = col("stay_count").cast("decimal(14,0)")
    expired_count = col("expired").cast("decimal(14,0)")
    # Compute sliding-window sums as running sums: add each day and subtract the day leaving the baseline.
    rolling_sums = filled_counts.withColumn(
        "expired", lag("stay_count", baseline_days, 0).over(merchant_window)
    ).withColumns(
        {
            "known_days": F.count("*").over(preceding_window),
            "sum": F.sum(count - expired_count)
            .over(preceding_window)
            .cast("decimal(16,0)"),
            "squares": F.sum(count * count - expired_count * expired_count).over(
                preceding_window
            ),
        }
    )
    scaled_change = count * baseline_days - col("sum")
    scaled_variance = col("squares") * baseline_days - col("sum") * col("sum")
    return rolling_sums.filter(
        (col("known_days") >= baseline_days)
        & (F.abs(scaled_change) >= least_change * baseline_days)
        & (scaled_variance > 0)
        & (scaled_change * scaled_change > scaled_variance * deviations**2)
    ).select(
        "merchant_id",
        "day",
        "stay_count",
        (col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        when(scaled_change > 0, "high").otherwise("low").alias("direction"),
    )
