"""Approximate distinct subscriber counts. Unlike exact counts, sketches merge across days, months and groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tollmark.functions.dates import day_of, month_of
from tollmark.operators.running import with_row_number
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.plans.parking.stays import read_registered_stays, with_stay_locations
from tollmark.sinks.tables import replace_table
from tollmark.sources import Source, read_table
from tollmark.workspace import output_folder

# Sketches have 2 ** 14 buckets, giving a relative standard error of about 0.8%.
_SKETCH_LG_K = 14
_REACH_WINDOW_DAYS = (1, 7, 30)


def approx_monthly_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct parking subscribers per merchant group and month; a null month marks the all-time total."""
    parking_charges = with_stay_locations(
        read_charges(spark, source, is_attributable()),
        read_registered_stays(spark, source),
        "group_id",
    )
    return (
        parking_charges.groupBy("group_id", month_of("posted_at").alias("month"))
        .agg(hll_sketch_agg("subscription_id", _SKETCH_LG_K).alias("sketch"))
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("group_id", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("subscribers"))
    )


def approx_rolling_reach(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active subscriptions for each day with activity.

    One HLL sketch per day is written to ``folder``, and all rolling windows are computed from those sketches.
    """
    sketches = (
        read_table(spark, source, "tag_transactions")
        .filter(is_attributable())
        .groupBy(day_of("posted_at").alias("day"))
        .agg(hll_sketch_agg("subscription_id", _SKETCH_LG_K).alias("sketch"))
    )
    return rolling_reach(
        replace_table(output_folder(spark, folder, "daily_reach"), sketches)
    )


def rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active subscriptions over the trailing windows ending on each day that has a sketch."""
    age = col("age")
    reach_aggregates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"active_{days}d"
        )
        for days in _REACH_WINDOW_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(_REACH_WINDOW_DAYS) - 1)))
        )
        .groupBy((col("day") + age).alias("day"))
        .agg(*reach_aggregates, F.min(age).alias("age"))
        .filter(age == 0)
        .drop("age")
    )


def approx_group_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the subscriber union and intersection sizes for each pair of merchant groups.

    Each group is aggregated to one theta sketch before pairing, which avoids a subscriber-level self-join. The
    sketch count is bounded by the number of groups in the merchant registry.
    """
    charges = read_charges(spark, source, col("subscription_id").isNotNull())
    sketches = (
        with_stay_locations(charges, read_registered_stays(spark, source), "group_id")
        .groupBy("group_id")
        .agg(theta_sketch_agg("subscription_id", _SKETCH_LG_K).alias("sketch"))
    )
    numbered_sketches = with_row_number(sketches, ["group_id"], "position")
    right_sketches = (
        numbered_sketches.filter(col("position") > 1)
        .withColumn("position", explode(sequence(lit(1), col("position") - 1)))
        .toDF("group_b", "sketch_b", "position")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_LG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        numbered_sketches.toDF("group_a", "sketch_a", "position")
        .join(right_sketches, "position")
        .select(
            "group_a",
            "group_b",
            union_size.alias("combined"),
            least(intersection_size, union_size).alias("shared"),
        )
    )
