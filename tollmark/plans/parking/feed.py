"""Parking operator feed of settled stays and gate authorization requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tollmark.functions.dates import day_of
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.plans.parking.stays import read_group_merchants, with_stay_locations
from tollmark.settings import MALL_GROUP_ID, REPORTING_START
from tollmark.sources import Source, read_table
from tollmark.sources.schemas import DATE, LONG, MONEY, TEXT, struct_schema

FEED_SCHEMA = struct_schema(
    day=DATE, transaction_id=LONG, amount=MONEY, subscription_id=LONG, source=TEXT
)


def parking_feed(
    spark: SparkSession,
    source: Source,
    *,
    group_id: int = MALL_GROUP_ID,
    since: date = REPORTING_START
) -> DataFrame:
    """Return a group's settled stays and authorization requests, deduplicated and labelled by source."""
    merchants = read_group_merchants(spark, source, group_id)
    stays = filter_merchant_entries(
        read_table(spark, source, "parking_stays"), merchants, since
    )
    # Deduplicate after the join, since one group's charges are a small fraction of the ledger.
    settled = (
        with_stay_locations(read_table(spark, source, "tag_transactions"), stays, "day")
        .drop("posted_at")
        .distinct()
    )
    return build_feed_rows(
        settled=settled,
        requested=filter_merchant_entries(
            read_table(spark, source, "auth_requests"), merchants, since
        ),
        subscriptions=read_table(spark, source, "subscriptions"),
    )


def filter_merchant_entries(
    entries: DataFrame, merchants: DataFrame, since: date
) -> DataFrame:
    """Filter stays or requests to entries at the given merchants on or after ``since``, and add ``day``."""
    recent_entries = entries.filter(col("entered_at") >= since).withColumn(
        "day", day_of("entered_at")
    )
    return skew_join(recent_entries, merchants, ["merchant_id"], "left_semi")


def build_feed_rows(
    *, settled: DataFrame, requested: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Union already deduplicated settled stays with distinct requests, using the feed schema.

    Settled stays must match a known subscription. Requests need not, since authorization may have been declined.
    """
    matched_stays = skew_join(settled, subscriptions, ["subscription_id"], "left_semi")
    return union_by_name(
        matched_stays.withColumn("source", lit("transaction")).select(
            *FEED_SCHEMA.names
        ),
        requested.withColumn("source", lit("authorization"))
        .select(*FEED_SCHEMA.names)
        .distinct(),
    )
