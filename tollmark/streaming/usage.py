"""Streaming aggregations of the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode
from pyspark.sql.types import StructType

from tollmark.functions.dates import hour_of, month_of
from tollmark.functions.money import TOTAL_TYPE, sum_amounts_or_zero
from tollmark.functions.rules import is_true
from tollmark.operators.joins import anti_join, semi_join, union_by_name
from tollmark.plans.ledger.charges import is_attributable
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import Source
from tollmark.sources.schemas import DATE, LONG, TIMESTAMP, struct_schema
from tollmark.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)
from tollmark.workspace import materialize

TRIP_SCHEMA = struct_schema(
    subscription_id=LONG,
    trip_start=TIMESTAMP,
    trip_end=TIMESTAMP,
    charge_count=LONG,
    amount=TOTAL_TYPE,
)
_MONTH_PARTITION_COLUMNS = {"start_month": "trip_start", "end_month": "trip_end"}
_MAX_TRIP_GAP = timedelta(hours=1)


def stream_subscription_totals(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain running usage totals per subscription. A transaction counts once, however late it is redelivered."""
    job = StreamJob(spark, source, "subscription_totals", folder, pace)
    totals = (
        deduplicate_stream(job.read("tag_transactions"), ["transaction_id"])
        .groupBy("subscription_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("amount") < 0).alias("refund_count"),
            sum_amounts_or_zero("amount").alias("total_amount"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    return job.upsert(totals, ["subscription_id"])


def stream_trip_sessions(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Sessionize each subscription's charges into trips, splitting on gaps of more than an hour.

    Spark's session windows emit a trip only once a watermark has closed it. Here an arbitrarily late charge may
    extend a trip or bridge two, so new charges are merged into the stored trips instead. The table is partitioned
    by trip start and end month. A micro-batch rewrites only the partitions that its charges can affect.
    """
    job = StreamJob(spark, source, "trip_sessions", folder, pace)
    table_schema = StructType(
        [*TRIP_SCHEMA, *struct_schema(**dict.fromkeys(_MONTH_PARTITION_COLUMNS, DATE))]
    )
    trips = PartitionedTable(
        spark, job.table_path, table_schema, list(_MONTH_PARTITION_COLUMNS)
    )
    charges = deduplicate_stream(
        job.read("tag_transactions").filter(is_attributable()), ["transaction_id"]
    )
    return job.maintain(
        trips,
        charges,
        lambda batch_df, batch_key: _upsert_trips(trips, batch_df, batch_key),
    ).drop(*_MONTH_PARTITION_COLUMNS)


def _upsert_trips(trips: PartitionedTable, charges: DataFrame, batch_key: str) -> None:
    """Upsert the trips that new charges create or change, and remove the stored trips merged into them.

    Charges in the same clock hour always share a trip and are pre-aggregated. Stored trips are also more than
    an hour apart, so the window processes at most two rows per hour, even for the busiest fleet.
    """
    hourly_charges = materialize(
        charges.groupBy("subscription_id", hour_of("posted_at"))
        .agg(
            F.min("posted_at").alias("trip_start"),
            F.max("posted_at").alias("trip_end"),
            count("*").alias("charge_count"),
            sum_amounts_or_zero("amount").alias("amount"),
        )
        .select(*TRIP_SCHEMA.names)
    )
    month_bounds = array(
        month_of(col("trip_start") - _MAX_TRIP_GAP),
        month_of(col("trip_end") + _MAX_TRIP_GAP),
    )
    months = [
        month
        for (month,) in hourly_charges.select(
            explode(month_bounds.cast("array<string>"))
        )
        .distinct()
        .collect()
    ]
    affected_partitions = [
        (start, end)
        for start, end in trips.partitions()
        if any(start <= month <= end for month in months)
    ]
    existing_trips = trips.read(affected_partitions)

    window = Window.partitionBy("subscription_id").orderBy("trip_start", "trip_end")
    previous_max_end = F.max("trip_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_trips = (
        union_by_name(
            hourly_charges,
            semi_join(existing_trips, hourly_charges, ["subscription_id"]),
        )
        .withColumn(
            "starts_trip",
            ~is_true(col("trip_start") - previous_max_end <= _MAX_TRIP_GAP),
        )
        .withColumn("trip", count_if("starts_trip").over(window))
        .groupBy("subscription_id", "trip")
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("charge_count").alias("charge_count"),
            F.sum("amount").alias("amount"),
        )
        .withColumns(
            {
                partition_col: month_of(timestamp_col)
                for partition_col, timestamp_col in _MONTH_PARTITION_COLUMNS.items()
            }
        )
    )
    unchanged_trips = anti_join(existing_trips, hourly_charges, ["subscription_id"])
    trips.replace(
        union_by_name(merged_trips, unchanged_trips),
        also=affected_partitions,
        batch=batch_key,
        remember=[],
    )
