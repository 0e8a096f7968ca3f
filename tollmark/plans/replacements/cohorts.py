"""Cohort analysis of the time from contract activation to tag replacement. Includes closed months only."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lpad,
    when,
)

from tollmark.functions.dates import (
    day_before,
    month_diff,
    month_of,
    month_start,
    in_date_range,
)
from tollmark.operators.series import fill_gaps
from tollmark.plans.billing.billable import read_billable_snapshots
from tollmark.settings import FIRST_COHORT, RUN_DATE
from tollmark.sources import Source, read_table

_CONTRACT_KEY = "root_subscription_id"


def replacement_cohorts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    first_cohort: date = FIRST_COHORT,
    digits: int = 2,
) -> DataFrame:
    """Count contracts billed in their first month, bucketed by cohort and months until each later replacement.

    A contract is counted in every bucket in which it had a replacement, so buckets do not sum to the cohort size.
    Buckets are labelled ``M01``, ``M02`` and so on; increase ``digits`` for ages of 100 months or more.
    """
    billed_months = (
        read_billable_snapshots(spark, source)
        .filter(in_date_range("reference_date", first_cohort, day_before(run_date)))
        .select(_CONTRACT_KEY, col("reference_date").alias("cohort_month"))
        .distinct()
    )
    contracts = (
        _read_first_activations(spark, source)
        .distinct()
        .join(billed_months, [_CONTRACT_KEY, "cohort_month"], "left_semi")
    )
    label = concat(lit("M"), lpad(col("age_months").cast("string"), digits, "0"))
    return (
        _with_replacement_ages(spark, source, contracts, run_date, least_age=1)
        .groupBy("cohort_month", label.alias("label"))
        .agg(count_distinct(_CONTRACT_KEY).alias("contracts"))
        .select(
            "cohort_month",
            coalesce("label", lit("no_replacement")).alias("bucket"),
            "contracts",
            when(col("label").isNotNull(), col("contracts"))
            .otherwise(0)
            .alias("replaced_contracts"),
        )
        .orderBy("cohort_month", "bucket")
    )


def cohort_replacement_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    first_cohort: date = FIRST_COHORT,
) -> DataFrame:
    """Compute the cumulative share of each activation cohort with at least one replacement, by age in months."""
    contracts = (
        _read_first_activations(spark, source)
        .groupBy(_CONTRACT_KEY)
        .agg(F.min("cohort_month").alias("cohort_month"))
        .filter(in_date_range("cohort_month", first_cohort, month_start(run_date)))
    )
    # Contracts without a replacement are assigned age 0 and only contribute to the cohort size.
    counts = (
        _with_replacement_ages(spark, source, contracts, run_date, least_age=0)
        .groupBy(_CONTRACT_KEY, "cohort_month")
        .agg(F.min("age_months").alias("first_age"))
        .groupBy("cohort_month", coalesce("first_age", lit(0)).alias("age_months"))
        .agg(count("*").alias("contracts"), count("first_age").alias("newly_replaced"))
    )
    max_age = month_diff("cohort_month", lit(run_date)) - 1
    cohort_window = Window.partitionBy("cohort_month")
    return (
        fill_gaps(counts, ["cohort_month"], "age_months", first=lit(0), last=max_age)
        .select(
            "cohort_month",
            "age_months",
            F.sum("contracts").over(cohort_window).alias("cohort_size"),
            "newly_replaced",
            F.sum("newly_replaced")
            .over(cohort_window.orderBy("age_months"))
            .alias("replaced_so_far"),
        )
        .withColumn("replaced_share", col("replaced_so_far") / col("cohort_size"))
    )


def _read_first_activations(spark: SparkSession, source: Source) -> DataFrame:
    """Read the activation months of individual customers' root subscriptions, whose ID is the contract key."""
    return (
        read_table(spark, source, "activations")
        .filter((col("is_individual") == 1) & col("parent_subscription_id").isNull())
        .select(
            col("subscription_id").alias(_CONTRACT_KEY),
            month_of("activated_at").alias("cohort_month"),
        )
    )


def _with_replacement_ages(
    spark: SparkSession,
    source: Source,
    contracts: DataFrame,
    run_date: date,
    least_age: int,
) -> DataFrame:
    """Return one row per contract and replacement age, regardless of outcome. Age is null if no replacement matches."""
    replacements = (
        read_table(spark, source, "replacement_history")
        .filter(col("order_date") < month_start(run_date))
        .select(
            col(_CONTRACT_KEY).alias("replaced"), month_of("order_date").alias("month")
        )
        .distinct()
    )
    age = month_diff("cohort_month", "month")
    join_condition = (col(_CONTRACT_KEY) == col("replaced")) & (age >= least_age)
    return contracts.join(replacements, join_condition, "left").select(
        _CONTRACT_KEY, "cohort_month", age.alias("age_months")
    )
