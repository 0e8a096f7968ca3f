"""Streaming views of authorization requests from car park gates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, size, window

from tollmark.functions.dates import hour_of
from tollmark.functions.money import sum_amounts
from tollmark.functions.rules import first_match
from tollmark.operators.joins import union_by_name
from tollmark.plans.parking.feed import (
    FEED_SCHEMA,
    filter_merchant_entries,
    build_feed_rows,
)
from tollmark.plans.parking.stays import read_group_merchants
from tollmark.settings import MALL_GROUP_ID, REPORTING_START
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import Source, read_table
from tollmark.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)
from tollmark.workspace import materialize


def stream_parking_feed(
    spark: SparkSession,
    source: Source,
    *,
    group_id: int = MALL_GROUP_ID,
    since: date = REPORTING_START,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally build a merchant group's feed of settled stays and authorization requests.

    A stay and its charge are aggregated into one state row per transaction, regardless of arrival order. This needs
    less state than joining two deduplicated streams, and combines redelivered rows before the shuffle. The table is
    partitioned by day, and each micro-batch reads and writes only the affected partitions.
    """
    job = StreamJob(spark, source, "parking_feed", folder, pace)
    feed = PartitionedTable(spark, job.table_path, FEED_SCHEMA, ["day"])
    merchants = read_group_merchants(spark, source, group_id)
    stays = filter_merchant_entries(job.read("parking_stays"), merchants, since).select(
        "transaction_id", "day"
    )
    settled = (
        union_by_name(stays, job.read("tag_transactions").drop("posted_at"))
        .groupBy("transaction_id")
        .agg(
            collect_set("day").alias("days"),
            *[F.min(name).alias(name) for name in ("amount", "subscription_id")],
        )
        .select(
            explode("days").alias("day"), "transaction_id", "amount", "subscription_id"
        )
    )
    requests = filter_merchant_entries(
        job.read("auth_requests"), merchants, since
    ).select(*settled.columns)

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        batch_entries = materialize(batch_df)
        new_rows = build_feed_rows(
            settled=batch_entries.filter("is_settled"),
            requested=batch_entries.filter("NOT is_settled"),
            subscriptions=read_table(spark, source, "subscriptions"),
        )
        existing_rows = feed.read(batch_entries.select("day").distinct().collect())
        feed.replace(
            union_by_name(new_rows, existing_rows).distinct(), batch=batch, remember=[]
        )

    entries = union_by_name(
        settled.withColumn("is_settled", lit(True)),
        requests.withColumn("is_settled", lit(False)),
    )
    return job.maintain(feed, entries, merge_batch)


def stream_merchant_hourly(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate request count and amount per merchant and hour. Late requests update their event-time hour."""
    job = StreamJob(spark, source, "merchant_hourly", folder, pace)
    requests = job.read("auth_requests").dropna(subset=["merchant_id", "entered_at"])
    hourly_totals = (
        deduplicate_stream(requests, requests.columns)
        .groupBy("merchant_id", hour_of("entered_at").alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            sum_amounts("amount").alias("requested_amount"),
        )
        .join(read_table(spark, source, "merchants"), "merchant_id", "left")
        .select(
            "merchant_id", "hour_start", "group_id", "request_count", "requested_amount"
        )
    )
    return job.upsert(hourly_totals, ["merchant_id", "hour_start"])


def stream_settlement_match(
    spark: SparkSession,
    source: Source,
    *,
    within_hours: int = 72,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Match each requested transaction to its charge, if any, and classify it by settlement delay.

    Both streams are unioned into one aggregation with one state row per transaction. Unlike a stream-stream outer
    join, this can update an open request however late its charge arrives.
    """
    job = StreamJob(spark, source, "settlement_match", folder, pace)
    requests = job.read("auth_requests").select("transaction_id", "entered_at").dropna()
    charges = job.read("tag_transactions").filter(col("posted_at").isNotNull())
    delay = col("posted_at") - col("requested_at")
    status = first_match(
        (delay.isNull(), "open"),
        (delay < timedelta(0), "posted_early"),
        (delay <= timedelta(hours=within_hours), "on_time"),
        default="late",
    )
    matches = (
        union_by_name(requests, charges)
        .groupBy("transaction_id")
        .agg(
            F.min("entered_at").alias("requested_at"),
            F.min("posted_at").alias("posted_at"),
            F.min("amount").alias("settled_amount"),
        )
        .filter(col("requested_at").isNotNull())
        .withColumn("status", status)
    )
    return job.upsert(matches, ["transaction_id"])


def stream_velocity_alerts(
    spark: SparkSession,
    source: Source,
    *,
    least_merchants: int = 3,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Flag possible tag cloning when a subscription enters at least ``least_merchants`` car parks in an hour.

    Uses 60-minute windows that slide every 15 minutes. Each window's state holds distinct merchants rather than
    requests, so its size is bounded by the number of car parks, even for the busiest fleet.
    """
    job = StreamJob(spark, source, "velocity_alerts", folder, pace)
    alerts = (
        job.read("auth_requests")
        .dropna(subset=["subscription_id", "merchant_id", "entered_at"])
        .groupBy(
            "subscription_id",
            window("entered_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
        )
        .agg(
            size(collect_set("merchant_id")).cast("long").alias("merchant_count"),
            F.min("entered_at").alias("first_entered_at"),
            F.max("entered_at").alias("last_entered_at"),
        )
        .filter(col("merchant_count") >= least_merchants)
    )
    return job.upsert(alerts, ["subscription_id", "window_start"])
