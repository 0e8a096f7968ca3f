"""Approximate quantiles and heavy hitters, computed without sorting the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tollmark.functions.dates import month_of
from tollmark.functions.money import from_cents
from tollmark.operators.frequent import frequent_items
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.plans.parking.stays import read_registered_stays, with_stay_locations
from tollmark.sources import Source, read_table
from tollmark.sources.schemas import MONEY

# A KLL sketch of this size has a normalized rank error of about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of parking charges per merchant group and month.

    The sketch stores integer cents, so each estimate is an amount that occurs in the data.
    """
    charges = read_charges(
        spark, source, col("posted_at").isNotNull(), col("amount").isNotNull()
    )
    cents = (col("amount") * 100).cast("long")
    quantiles = [
        from_cents(kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)))
        .cast(MONEY)
        .alias(f"p{percentile}")
        for percentile in (50, 90, 99)
    ]
    return (
        with_stay_locations(charges, read_registered_stays(spark, source), "group_id")
        .groupBy("group_id", month_of("posted_at").alias("month"))
        .agg(
            count("*").alias("transaction_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("group_id", "month", "transaction_count", *quantiles)
    )


def approx_heavy_subscriptions(
    spark: SparkSession, source: Source, *, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find subscriptions with at least ``share`` of a month's ledger rows, to within ``error`` of the monthly total."""
    transactions = (
        read_table(spark, source, "tag_transactions")
        .filter(is_attributable())
        .select(month_of("posted_at").alias("month"), "subscription_id")
    )
    heavy_hitters = frequent_items(
        transactions, "month", "subscription_id", share=share, error=error
    )
    return heavy_hitters.withColumnsRenamed(
        {"item_rows": "estimated_rows", "group_rows": "month_rows"}
    )
