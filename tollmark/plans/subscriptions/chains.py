"""Replacement chains. A replacement tag starts a new subscription whose parent is the one it replaced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from tollmark.functions.dates import day_of
from tollmark.functions.money import sum_amounts
from tollmark.functions.rules import first_match
from tollmark.operators.graph import ENDED, follow_links
from tollmark.operators.joins import skew_join
from tollmark.operators.ranking import earliest_per_key, latest_per_key
from tollmark.plans.subscriptions.activations import read_activations_before
from tollmark.settings import RUN_DATE
from tollmark.sources import Source, read_table

_PARENT_KEY = "parent_subscription_id"


def replacement_tag_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the old and new tag for each replacement, with the old tag's days in service."""
    subscriptions = earliest_per_key(
        read_table(spark, source, "activations"),
        ["subscription_id"],
        "activated_at",
        [_PARENT_KEY, "tag_id"],
    ).withColumn("day", day_of("activated_at"))
    return _with_parent(subscriptions, ["tag_id", "day"], "left").select(
        col("subscription_id").alias("new_subscription_id"),
        col("tag_id").alias("new_tag_id"),
        col("day").alias("new_activation_date"),
        col(_PARENT_KEY).alias("old_subscription_id"),
        col("parent.tag_id").alias("old_tag_id"),
        col("parent.day").alias("old_activation_date"),
        datediff("day", "parent.day").alias("days_in_service"),
    )


def plan_changes_at_replacement(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the count, share and total fee change of each plan transition at tag replacement."""
    subscriptions = latest_per_key(
        read_activations_before(spark, source, run_date),
        ["subscription_id"],
        "activated_at",
        ["plan", "monthly_fee", _PARENT_KEY],
    )
    transitions = (
        _with_parent(subscriptions, ["plan", "monthly_fee"], "inner")
        .filter(col(_PARENT_KEY) != col("subscription_id"))
        .groupBy(col("parent.plan").alias("old_plan"), col("plan").alias("new_plan"))
        .agg(
            count("*").alias("moves"),
            sum_amounts(col("monthly_fee") - col("parent.monthly_fee")).alias(
                "fee_change"
            ),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("old_plan"))
    return transitions.select(
        "old_plan", "new_plan", "moves", share.alias("share"), "fee_change"
    )


def chain_root_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriptions whose parent links do not resolve to the recorded root, which billing relies on."""
    subscriptions = _read_recorded_links(spark, source)
    traversals = follow_links(subscriptions, "subscription_id", _PARENT_KEY)
    finding = first_match(
        (col("walk") != ENDED, col("walk")),
        (col("recorded_root").isNull(), "missing_root"),
        (col("recorded_root") != col("last_node"), "wrong_root"),
    )
    return (
        subscriptions.join(traversals, "subscription_id")
        .filter(finding.isNotNull())
        .select(
            "subscription_id",
            "recorded_root",
            col("last_node").alias("true_root"),
            col("steps").cast("int").alias("depth"),
            finding.alias("finding"),
        )
    )


def chain_current_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Map each subscription to the last one in its replacement chain, so old ids resolve to the current tag.

    If a subscription has multiple successors, the highest id is followed. Cycles produce nulls.
    """
    subscriptions = _read_recorded_links(spark, source)
    successors = (
        subscriptions.groupBy(_PARENT_KEY)
        .agg(F.max("subscription_id"))
        .toDF("subscription_id", "successor")
    )
    traversals = follow_links(
        subscriptions.join(successors, "subscription_id", "left"),
        "subscription_id",
        "successor",
    )
    tags = subscriptions.select(col("subscription_id").alias("last_node"), "tag_id")
    return skew_join(traversals, tags, ["last_node"], "left").select(
        "subscription_id",
        col("last_node").alias("current_subscription_id"),
        col("steps").cast("int").alias("replacements"),
        col("tag_id").alias("current_tag_id"),
    )


def _with_parent(subscriptions: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Self-join replacements to their parents, adding a ``parent`` struct. Expects one row per subscription."""
    parents = subscriptions.select(
        col("subscription_id").alias(_PARENT_KEY), struct(*columns).alias("parent")
    )
    return skew_join(
        subscriptions.filter(col(_PARENT_KEY).isNotNull()), parents, [_PARENT_KEY], how
    )


def _read_recorded_links(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "activations")
        .groupBy("subscription_id")
        .agg(
            F.min(_PARENT_KEY).alias(_PARENT_KEY),
            F.min("root_subscription_id").alias("recorded_root"),
            F.max("tag_id").alias("tag_id"),
        )
    )
