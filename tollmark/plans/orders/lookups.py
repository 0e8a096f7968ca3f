"""Point-in-time lookups over the full order history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from tollmark.functions.dates import day_of
from tollmark.operators.asof import asof_join
from tollmark.operators.joins import skew_join
from tollmark.plans.orders.fields import order_document
from tollmark.plans.orders.logistics import with_tag_code
from tollmark.plans.subscriptions.cards import approved_tokens
from tollmark.sources import Source, read_table


def with_started_subscription(
    tags: DataFrame,
    activations: DataFrame,
    *tiebreakers: str,
    within: Sequence[str] = ()
) -> DataFrame:
    """Add ``started``: the first subscription activated with the row's ``code`` on or after its ``order_date``.

    Candidates are ordered by subscription ID, then ``tiebreakers``, then parent ID with nulls last.
    ``within`` lists additional join keys.
    """
    parent_id = col("parent_subscription_id")
    subscription_struct = struct(
        "subscription_id", *tiebreakers, parent_id.isNull().alias("is_root"), parent_id
    )
    return asof_join(
        tags,
        with_tag_code(activations).withColumn("started", subscription_struct),
        ["code", *within],
        left_time="order_date",
        right_time="activated_at",
        direction="forward",
        pick=F.min,
        value="started",
    )


def with_first_activation(
    orders: DataFrame, tags: DataFrame, activations: DataFrame
) -> DataFrame:
    """Add ``activated_at``: the earliest activation of any of the order's tags at or after ``ordered_at``.

    ``orders`` must have one row per order number, and ``tags`` and ``activations`` must have a ``code`` column.
    """
    order_tags = tags.select("order_number", "code").dropna().distinct()
    tag_activations = asof_join(
        skew_join(
            order_tags, orders.select("order_number", "ordered_at"), ["order_number"]
        ),
        activations,
        ["code"],
        left_time="ordered_at",
        right_time="activated_at",
        direction="forward",
        pick=F.min,
        value="activated_at",
    )
    first_activations = tag_activations.groupBy("order_number").agg(
        F.min("activated_at").alias("activated_at")
    )
    return orders.join(first_activations, "order_number", "left")


def order_activation_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the subscription started by each ordered tag, ignoring activations before the order date."""
    order_tags = (
        read_table(spark, source, "tag_orders")
        .filter(col("ordered_at").isNotNull())
        .select(
            "order_number",
            day_of("ordered_at").alias("order_date"),
            explode("web_tags").alias("nfc_code"),
        )
    )
    tags = (
        with_tag_code(order_tags)
        .drop("nfc_code")
        .filter(col("code").isNotNull())
        .distinct()
    )
    return with_started_subscription(
        tags, read_table(spark, source, "activations"), "activated_at"
    ).select(
        "order_number",
        "order_date",
        col("code").alias("nfc_code"),
        "started.subscription_id",
        "started.parent_subscription_id",
        "started.activated_at",
    )


def order_token_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the buyer's approved card token for each order, as of the start of the order date."""
    orders = (
        read_table(spark, source, "tag_orders")
        .select(
            "order_number",
            day_of("ordered_at").alias("order_date"),
            order_document().alias("document"),
        )
        .distinct()
    )
    tokens = approved_tokens(read_table(spark, source, "payment_cards"))
    return asof_join(
        orders,
        tokens.withColumn("card", struct("card_id", "card_bin", "registered_at")),
        ["document"],
        left_time="order_date",
        right_time="registered_at",
        direction="backward",
        pick=F.max,
        value="card",
    ).select(*orders.columns, "card.*")
