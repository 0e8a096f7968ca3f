"""Helpers for joining charges to car parks. A charge can have multiple stays; each report chooses which to use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollmark.operators.joins import skew_join
from tollmark.operators.ranking import earliest_per_key
from tollmark.sources import Source, read_table


def read_group_merchants(
    spark: SparkSession, source: Source, group_id: int
) -> DataFrame:
    """Read the merchant IDs for one operator group."""
    return (
        read_table(spark, source, "merchants")
        .filter(col("group_id") == group_id)
        .select("merchant_id")
    )


def read_registered_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Read stays at registered merchants and add the merchant's ``group_id``."""
    merchant_groups = read_table(spark, source, "merchants").select(
        "merchant_id", "group_id"
    )
    return skew_join(
        read_table(spark, source, "parking_stays"), merchant_groups, ["merchant_id"]
    )


def read_first_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the merchant and timestamp of each transaction's earliest car park entry."""
    entries = read_table(spark, source, "parking_stays").select(
        "transaction_id", "entered_at", "merchant_id"
    )
    return earliest_per_key(
        entries.dropna(), ["transaction_id"], "entered_at", ["merchant_id"]
    )


def with_stay_locations(
    charges: DataFrame, stays: DataFrame, *columns: str
) -> DataFrame:
    """Join each charge to the distinct combinations of ``columns`` in its stays, excluding any that contain nulls."""
    return charges.join(
        stays.select("transaction_id", *columns).dropna().distinct(), "transaction_id"
    )
