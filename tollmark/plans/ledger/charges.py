"""Deduplicated ledger charges and their running and rolling totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, unix_date

from tollmark.functions.dates import day_of
from tollmark.functions.money import TOTAL_TYPE, sum_amounts_or_zero
from tollmark.operators.partitions import spread
from tollmark.operators.ranking import asc_nulls_last
from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.sources import Source, bucket_columns, read_table


def read_charges(spark: SparkSession, source: Source, *conditions: Column) -> DataFrame:
    """Read and deduplicate the transactions matching ``conditions``; the ledger contains redelivered rows.

    The result is partitioned by ``transaction_id``, so joining on that key does not shuffle this side again.
    Deduplication keeps one entry per transaction in each task, so the partition count scales with the number of
    transactions unless the table is already bucketed by ``transaction_id``.
    """
    transactions = read_table(spark, source, "tag_transactions")
    for condition in conditions:
        transactions = transactions.filter(condition)
    if bucket_columns(spark, source, "tag_transactions") != ["transaction_id"]:
        transactions = spread(transactions, ["transaction_id"])
    return transactions.dropDuplicates(["transaction_id"])


def is_attributable() -> Column:
    """Return whether a charge has both a subscription ID and a posting timestamp."""
    return col("subscription_id").isNotNull() & col("posted_at").isNotNull()


def transaction_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number all transactions 1..N in posting order and add a running control total."""
    aggregates = {
        "seq": RunningAggregate(F.sum, lit(1)),
        "running_amount": RunningAggregate(F.sum, coalesce("amount", lit(0))),
    }
    numbered_charges = with_running_aggregates(
        read_charges(spark, source),
        [],
        asc_nulls_last("posted_at", "transaction_id"),
        aggregates,
    )
    return numbered_charges.select(
        "seq",
        "transaction_id",
        "posted_at",
        "amount",
        col("running_amount").cast(TOTAL_TYPE),
    )


def subscription_rolling_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and trailing 30-day spend per subscription and active day, for setting credit limits.

    Aggregating by day first keeps high-volume fleet subscriptions from skewing the windows. There can be as many
    daily totals as charges, so the aggregation and sort partitions are sized from the ledger row count.
    """
    ledger_row_count = read_table(spark, source, "tag_transactions").count()
    charges = read_charges(spark, source, is_attributable()).withColumn(
        "day", day_of("posted_at")
    )
    daily_totals = (
        spread(charges, ["subscription_id", "day"], ledger_row_count)
        .groupBy("subscription_id", "day")
        .agg(
            sum_amounts_or_zero("amount").alias("day_amount"),
            count("*").alias("transactions"),
        )
        .withColumn("day_number", unix_date("day"))
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy("day_number")
    trailing_window = subscription_window.rangeBetween(-29, Window.currentRow)
    return spread(daily_totals, ["subscription_id"], ledger_row_count).select(
        "subscription_id",
        "day",
        "day_amount",
        F.sum("day_amount").over(trailing_window).alias("amount_30d"),
        F.sum("transactions").over(trailing_window).alias("transactions_30d"),
        (col("day_number") - lag("day_number").over(subscription_window)).alias(
            "days_since_previous"
        ),
    )
