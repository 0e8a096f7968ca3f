"""Anomaly detection for cloned or stolen tags."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    hour,
    lit,
    log2,
    posexplode,
    signum,
    sqrt,
    struct,
    weekday,
    when,
)

from tollmark.functions.dates import day_of, hour_of
from tollmark.functions.rules import is_true
from tollmark.operators.joins import skew_join
from tollmark.operators.running import with_row_number
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.plans.parking.stays import read_first_entries
from tollmark.plans.subscriptions.activations import (
    read_activations_before,
    activation_end_key,
)
from tollmark.settings import RUN_DATE
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize

_FACETS = ["place", "time", "amount"]
# Pseudo-count of typical charges added to every subscription, so a short history is only weak evidence.
_PRIOR_CHARGES = 5
# Burst threshold: one car is unlikely to visit this many distinct merchants within a clock hour.
_BURST_MIN_MERCHANTS = 3
# Maximum score contribution, in bits, of each direct signal (request bursts and use while inactive).
_SIGNAL_WEIGHT = 2.0


def tag_misuse_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    recent_days: int = 30,
) -> DataFrame:
    """Rank subscriptions with recent charges by how far their usage deviates from their own history.

    ``place_surprise``, ``time_surprise`` and ``amount_surprise`` are the excess mean surprisal, in bits, of recent
    charges over the subscription's historical ones. ``rush_increase`` is the increase in the share of its active
    hours with requests from three or more car parks. A fleet that has always used many locations therefore does not
    look anomalous. ``used_while_inactive`` is true if the latest charge came after the cancellation date or there
    is no activation. ``score`` combines these signals, and ``position`` 1 is the highest priority for review.
    """
    recent_start = run_date - timedelta(days=recent_days)
    charges = read_charges(
        spark, source, is_attributable(), col("posted_at") < run_date
    )
    profiles = materialize(
        _build_usage_profiles(
            charges.join(read_first_entries(spark, source), "transaction_id", "left"),
            recent_start,
        )
    )
    requests = read_table(spark, source, "auth_requests").filter(
        col("entered_at") < run_date
    )
    activations = read_activations_before(spark, source, run_date)
    is_inactive = col("ending").isNull() | is_true(
        day_of("ending.cancelled_at") < col("last_charged")
    )

    direct_signals = sqrt("rush_increase") + col("used_while_inactive").cast("int")
    surprisal_columns = [f"{facet}_surprise" for facet in _FACETS]
    scored = (
        _score_anomalies(profiles)
        .join(_score_request_bursts(requests, recent_start), "subscription_id", "left")
        .join(
            activations.groupBy("subscription_id").agg(
                F.max(activation_end_key()).alias("ending")
            ),
            "subscription_id",
            "left",
        )
        .fillna(0, "rush_increase")
        .withColumn("used_while_inactive", is_inactive)
        .withColumn(
            "score",
            bround(
                sum(map(col, surprisal_columns)) + _SIGNAL_WEIGHT * direct_signals, 6
            ),
        )
        .select(
            "subscription_id",
            "score",
            "recent_charges",
            *surprisal_columns,
            "rush_increase",
            "used_while_inactive",
        )
    )
    return with_row_number(
        scored, [desc("score"), "subscription_id"], "position"
    ).select("position", *scored.columns)


def _build_usage_profiles(charges: DataFrame, recent_start: date) -> DataFrame:
    """Count historical and recent charges per subscription, facet and value.

    The facet values are the merchant (null for a toll), the three-hour bucket on a weekday or weekend, and the
    signed log2 bucket of the amount.
    """
    used_at = coalesce("entered_at", "posted_at")
    facet_values = array(
        col("merchant_id"),
        floor(hour(used_at) / 3) + when(weekday(used_at) >= 5, 8).otherwise(0),
        (signum("amount") * ceil(log2(F.abs("amount") + 1))).cast("long"),
    )
    is_recent = col("day") >= recent_start
    return (
        charges.select(
            "subscription_id",
            day_of("posted_at").alias("day"),
            facet_values.alias("values"),
        )
        # Co-locate each subscription's charges so partial aggregation is effective. Rebalance on a column that is
        # not a grouping key, because Spark could not otherwise split the skewed partition of a large fleet.
        .withColumn("_route", F.hash("subscription_id"))
        .hint("rebalance", "_route")
        .select("subscription_id", "day", posexplode("values").alias("facet", "value"))
        .groupBy("subscription_id", "facet", "value")
        .agg(
            count_if(~is_recent).alias("earlier"),
            count_if(is_recent).alias("recent"),
            F.max("day").alias("last_charged"),
        )
        # Wrap the value in a struct to make it a null-safe join key.
        .withColumn("value", struct("value"))
    )


def _score_anomalies(profiles: DataFrame) -> DataFrame:
    """Score excess surprisal per facet using each subscription's history, smoothed with a network-wide prior."""
    facet_window = Window.partitionBy("facet")
    share = col("share")
    network_prior = (
        profiles.groupBy("facet", "value")
        .agg(F.sum(col("earlier") + col("recent")).alias("charges"))
        .withColumn("share", col("charges") / F.sum("charges").over(facet_window))
        .withColumn("entropy", F.sum(-share * log2(share)).over(facet_window))
    )
    historical_count = col("earlier")
    recent_count = col("recent")

    def mean_surprisal(
        charge_count: Column, held_out_count: int, prior_bits: Column
    ) -> Column:
        """Return the mean of -log2(probability) over the charges, including pseudo-counts at ``prior_bits`` each."""
        smoothed_count = historical_count - held_out_count + _PRIOR_CHARGES * share
        smoothed_total = F.sum(historical_count) - held_out_count + _PRIOR_CHARGES
        total_bits = F.sum(charge_count) * log2(smoothed_total) - F.sum(
            when(charge_count > 0, charge_count * log2(smoothed_count)).otherwise(0)
        )
        return (total_bits + _PRIOR_CHARGES * prior_bits) / (
            F.sum(charge_count) + _PRIOR_CHARGES
        )

    # Use leave-one-out estimates so each historical charge is scored as if it were unseen.
    baseline_bits = mean_surprisal(historical_count, 1, F.max("entropy"))
    excess_bits = greatest(
        mean_surprisal(recent_count, 0, baseline_bits) - baseline_bits, lit(0.0)
    )
    surprisal_aggs = [
        F.max(when(col("facet") == index, bround("excess", 6))).alias(
            f"{name}_surprise"
        )
        for index, name in enumerate(_FACETS)
    ]
    return (
        skew_join(profiles, network_prior, ["facet", "value"])
        .groupBy("subscription_id", "facet")
        .agg(
            excess_bits.alias("excess"),
            F.sum(recent_count).alias("recent"),
            F.max("last_charged").alias("last_charged"),
        )
        .filter(recent_count > 0)
        .groupBy("subscription_id")
        .agg(
            F.max(recent_count).alias("recent_charges"),
            F.max("last_charged").alias("last_charged"),
            *surprisal_aggs,
        )
    )


def _score_request_bursts(requests: DataFrame, recent_start: date) -> DataFrame:
    """Compute each subscription's recent increase in the share of active hours with requests from many merchants."""

    def burst_rate(in_period: Column) -> Column:
        return count_if(in_period & (col("merchants") >= _BURST_MIN_MERCHANTS)) / (
            count_if(in_period) + 1
        )

    increase = burst_rate(col("hour") >= recent_start) - burst_rate(
        col("hour") < recent_start
    )
    return (
        requests.groupBy("subscription_id", hour_of("entered_at").alias("hour"))
        .agg(count_distinct("merchant_id").alias("merchants"))
        .groupBy("subscription_id")
        .agg(greatest(increase, lit(0.0)).alias("rush_increase"))
    )
