"""Partner-acquired customers and their parking spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from tollmark.functions.dates import month_of
from tollmark.functions.money import sum_amounts
from tollmark.functions.text import clean_document
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.parking.stays import with_stay_locations
from tollmark.settings import REPORTING_START
from tollmark.sources import Source, read_table


def partner_base(
    spark: SparkSession, source: Source, *, partner_id: int = 1
) -> DataFrame:
    """Return the distinct raw taxpayer documents and subscription IDs covered by a partner's contracts."""
    contracts = _read_partner_contracts(spark, source).filter(
        col("partner_id") == partner_id
    )
    return contracts.select("document", "subscription_id").distinct()


def partner_parking_spend(
    spark: SparkSession, source: Source, *, since: date = REPORTING_START
) -> DataFrame:
    """Compute monthly parking spend per partner and customer. A customer of two partners counts for both."""
    partner_subscriptions = (
        _read_partner_contracts(spark, source)
        .filter(col("partner_id").isNotNull())
        .select(
            "partner_id",
            clean_document("document").alias("document"),
            "subscription_id",
        )
        .distinct()
    )
    charges = read_charges(spark, source, col("posted_at") >= since)
    monthly_spend = (
        with_stay_locations(charges, read_table(spark, source, "parking_stays"))
        .groupBy("subscription_id", month_of("posted_at").alias("month"))
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    return (
        monthly_spend.join(partner_subscriptions, "subscription_id")
        .groupBy("partner_id", "document", "month")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            count("*").alias("subscription_count"),
            sum_amounts("amount").alias("amount"),
        )
    )


def _read_partner_contracts(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "subscriptions").select(
        "subscription_id", inline("partner_contracts")
    )
