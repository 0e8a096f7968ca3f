"""Point-in-time views of activations as of a run date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, struct, upper

from tollmark.functions.dates import mask_future, moment
from tollmark.operators.intervals import merge_spans, overlapping_spans
from tollmark.operators.joins import skew_join
from tollmark.operators.ranking import latest_per_key
from tollmark.settings import RUN_DATE
from tollmark.sources import Source, read_table


def read_activations_before(
    spark: SparkSession, source: Source, run_date: date
) -> DataFrame:
    """Read all activations that occurred before the start of the run date."""
    return read_table(spark, source, "activations").filter(
        col("activated_at") < run_date
    )


def read_individual_activations(
    spark: SparkSession, source: Source, run_date: date
) -> DataFrame:
    """Read individual customers' activations as of the run date, setting future ``cancelled_at`` values to null."""
    return (
        read_activations_before(spark, source, run_date)
        .filter(col("is_individual") == 1)
        .withColumn("cancelled_at", mask_future("cancelled_at", run_date))
    )


def activation_end_key() -> Column:
    """Build the end-time sort key ``(is_open, cancelled_at)``. Activations that were never cancelled sort last."""
    return struct(col("cancelled_at").isNull().alias("is_open"), "cancelled_at")


def activation_base(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    view: str = "activation_base"
) -> DataFrame:
    """Return the activations used by replacement billing and register them as a temporary view for SQL users."""
    activations = read_individual_activations(spark, source, run_date).drop(
        "is_individual", "tag_campaigns"
    )
    activations.createOrReplaceTempView(view)
    return activations


def latest_activation_per_tag(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest activation and the distinct subscription count for each physical tag."""
    # Rows with a null tag ID count as one tag. Wrapping the key in a struct makes the join null-safe.
    activations = read_activations_before(spark, source, run_date).withColumn(
        "tag", struct("tag_id")
    )
    latest_activations = latest_per_key(
        activations, ["tag"], "activated_at", ["subscription_id", "nfc_code"]
    )
    subscription_counts = activations.groupBy("tag").agg(
        count_distinct("subscription_id").alias("subscription_count")
    )
    return latest_activations.join(subscription_counts, "tag").select(
        "tag_id", "subscription_id", "activated_at", "nfc_code", "subscription_count"
    )


def overlapping_tag_activations(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find pairs of subscriptions active on the same tag code at the same time, with the overlap start and end."""
    intervals = (
        read_activations_before(spark, source, run_date)
        .select(
            upper("nfc_code").alias("nfc_code"),
            "subscription_id",
            col("activated_at").alias("start"),
            least("cancelled_at", moment(run_date)).alias("end"),
        )
        .filter(col("start") < col("end"))
    )
    is_shared = F.min("subscription_id") < F.max("subscription_id")
    shared_codes = (
        intervals.groupBy("nfc_code")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    # Merge each subscription's intervals first so that it cannot overlap with itself.
    merged = merge_spans(
        skew_join(intervals, shared_codes, ["nfc_code"], "left_semi"),
        ["nfc_code", "subscription_id"],
    )
    return (
        overlapping_spans(merged, ["nfc_code"], "subscription_id")
        .groupBy(
            "nfc_code",
            least("owner", "other_owner").alias("subscription_a"),
            greatest("owner", "other_owner").alias("subscription_b"),
        )
        .agg(F.min("start").alias("overlap_start"), F.max("end").alias("overlap_end"))
    )
