"""Growth, churn and retention of billable tags and contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lag,
    lit,
    sequence,
    when,
)

from tollmark.functions.dates import day_before, month_diff, month_of
from tollmark.operators.joins import union_by_name
from tollmark.operators.series import fill_gaps
from tollmark.plans.billing.billable import read_billable_snapshots
from tollmark.settings import (
    BANK_OFFER,
    FIRST_COHORT,
    LANDING_PAGE,
    MIGRATED,
    RUN_DATE,
    Offer,
)
from tollmark.sources import Source


def billable_tag_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the monthly change in billable tags into new, retained, returning and lost tags."""
    billed = (
        read_billable_snapshots(spark, source)
        .select("tag_id", month_of("reference_date").alias("month"))
        .dropna()
    )
    month = col("month")
    monthly = (
        billed.distinct()
        .withColumn(
            "previous", lag(month).over(Window.partitionBy("tag_id").orderBy(month))
        )
        .groupBy(month)
        .agg(
            count("*").alias("billable_tags"),
            count_if(col("previous").isNull()).alias("new_tags"),
            count_if(col("previous") == add_months(month, -1)).alias("retained_tags"),
        )
    )
    carryover = monthly.select(
        add_months(month, 1).alias("month"), col("billable_tags").alias("carried_tags")
    )
    calendar = billed.agg(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH")).alias("months")
    )
    count_cols = ["billable_tags", "new_tags", "retained_tags"]
    return (
        union_by_name(
            monthly,
            carryover,
            calendar.select(explode("months").alias("month"), lit(1).alias("reported")),
        )
        .fillna(0)
        .groupBy(month)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*count_cols, "carried_tags", "reported")
            ]
        )
        .filter(col("reported") == 1)
        .select(
            month,
            *count_cols,
            (col("billable_tags") - col("new_tags") - col("retained_tags")).alias(
                "returning_tags"
            ),
            (col("carried_tags") - col("retained_tags")).alias("lost_tags"),
        )
    )


def billing_retention_cohorts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    first_cohort: date = FIRST_COHORT,
    offer: Offer = BANK_OFFER,
) -> DataFrame:
    """Compute monthly retention of billable contracts, with cohorts defined by first billed month and origin."""
    cutoff_date = day_before(run_date)
    contract_window = Window.partitionBy("root_subscription_id").orderBy("month")
    cohort_keys = ["cohort_month", "origin"]
    counts = (
        read_billable_snapshots(spark, source)
        .filter(
            col("root_subscription_id").isNotNull()
            & (col("reference_date") < cutoff_date)
        )
        .groupBy("root_subscription_id", month_of("reference_date").alias("month"))
        .agg(
            bool_or(col("campaign_code").contains(offer.campaign)).alias("in_campaign")
        )
        .select(
            "month",
            first("month").over(contract_window).alias("cohort_month"),
            when(first("in_campaign").over(contract_window), LANDING_PAGE)
            .otherwise(MIGRATED)
            .alias("origin"),
        )
        .filter(col("cohort_month") >= first_cohort)
        .groupBy(*cohort_keys, month_diff("cohort_month", "month").alias("age_months"))
        .agg(count("*").alias("billable_contracts"))
    )
    cohort_size = first("billable_contracts").over(
        Window.partitionBy(*cohort_keys).orderBy("age_months")
    )
    return fill_gaps(
        counts,
        cohort_keys,
        "age_months",
        last=month_diff("cohort_month", lit(cutoff_date)),
    ).select(
        *cohort_keys,
        "age_months",
        cohort_size.alias("cohort_size"),
        "billable_contracts",
        (col("billable_contracts") / cohort_size).alias("retention"),
    )
