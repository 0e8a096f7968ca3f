"""Reports on tag shipments, deliveries and pending activations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    datediff,
    desc_nulls_last,
    explode_outer,
    lit,
    upper,
)

from tollmark.functions.dates import day_of, month_of
from tollmark.functions.rules import first_match
from tollmark.functions.text import tag_or_unknown
from tollmark.operators.joins import anti_join, skew_join
from tollmark.operators.ranking import keep_top_value
from tollmark.operators.series import exact_percentiles
from tollmark.plans.subscriptions.activations import read_activations_before
from tollmark.settings import RUN_DATE, UNKNOWN_TAG
from tollmark.sources import Source, read_table

_AGE_BANDS = {"week": 7, "month": 30, "quarter": 90}


def explode_parcel_tags(shipments: DataFrame) -> DataFrame:
    """Explode parcels to one row per tag with an uppercase ``code``. Empty parcels get a null code."""
    return with_tag_code(
        shipments.withColumn("nfc_code", explode_outer("nfc_codes")).drop("nfc_codes")
    )


def with_tag_code(df: DataFrame) -> DataFrame:
    """Add the uppercase join key ``code``, since ``nfc_code`` casing differs across source systems."""
    return df.withColumn("code", upper("nfc_code"))


def delivery_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact percentiles of days from order to first delivery, per origin system and month."""
    orders = (
        read_table(spark, source, "tag_orders")
        .groupBy("order_number")
        .agg(F.min("ordered_at").alias("ordered_at"))
    )
    first_deliveries = (
        read_table(spark, source, "order_shipments")
        .filter(col("delivered_at").isNotNull())
        .groupBy("order_number", "origin_id")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )
    lead_days = datediff(day_of("delivered_at"), day_of("ordered_at"))
    histogram = (
        first_deliveries.join(orders, "order_number")
        .filter(lead_days >= 0)
        .groupBy(
            "origin_id",
            month_of("ordered_at").alias("order_month"),
            lead_days.alias("days"),
        )
        .count()
    )
    mean_days = F.sum(col("days") * col("count")) / F.sum("count")
    return exact_percentiles(
        histogram,
        ["origin_id", "order_month"],
        "days",
        "count",
        {"median_days": 50, "p90_days": 90, "max_days": 100},
        also=[F.sum("count").alias("deliveries"), mean_days.alias("mean_days")],
    )


def unactivated_tag_backlog(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return delivered but unactivated tags with the days since delivery, for follow-up calls."""
    parcels = read_table(spark, source, "order_shipments").filter(
        col("order_number").isNotNull() & (col("delivered_at") < run_date)
    )
    delivered_tags = (
        explode_parcel_tags(parcels)
        .filter(col("code") != UNKNOWN_TAG)
        .groupBy("order_number", "code")
        .agg(day_of(F.min("delivered_at")).alias("delivery_date"))
    )
    days_waiting = datediff(lit(run_date), "delivery_date")
    age_band = first_match(
        *[(days_waiting <= max_days, band) for band, max_days in _AGE_BANDS.items()],
        default="older"
    )
    return anti_join(
        delivered_tags,
        with_tag_code(read_activations_before(spark, source, run_date)),
        ["code"],
    ).select(
        "order_number",
        col("code").alias("nfc_code"),
        "delivery_date",
        days_waiting.alias("days_waiting"),
        age_band.alias("age_band"),
    )


def order_tag_choice(spark: SparkSession, source: Source) -> DataFrame:
    """Select one tag per order, preferring the newest subscription, and return all parcels containing it."""
    subscriptions = (
        with_tag_code(read_table(spark, source, "activations"))
        .groupBy("code")
        .agg(F.max("subscription_id").alias("subscription_id"))
    )
    parcels = read_table(spark, source, "order_shipments").filter(
        col("order_number").isNotNull()
    )
    tags = explode_parcel_tags(parcels).select(
        "order_number",
        "shipment_id",
        "nfc_code",
        tag_or_unknown("nfc_code").alias("code"),
    )
    selected_tags = keep_top_value(
        skew_join(tags.distinct(), subscriptions, ["code"], "left"),
        ["order_number"],
        col("code"),
        [desc_nulls_last("subscription_id"), asc("code")],
    )
    return selected_tags.select(
        "order_number", "shipment_id", "nfc_code", "subscription_id"
    )
