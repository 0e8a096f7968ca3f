"""The funnel from order through delivery to activation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tollmark.functions.dates import (
    day_before,
    day_of,
    month_of,
    month_start,
    in_date_range,
)
from tollmark.functions.text import contains_ignore_case
from tollmark.operators.joins import semi_join, skew_join
from tollmark.operators.ranking import (
    asc_nulls_last,
    earliest_per_key,
    first_per_key,
    latest_per_key,
)
from tollmark.operators.running import with_row_number
from tollmark.plans.orders.fields import (
    is_accepted,
    is_exempt,
    is_replacement,
    payment_method,
)
from tollmark.plans.orders.logistics import explode_parcel_tags, with_tag_code
from tollmark.plans.subscriptions.activations import read_activations_before
from tollmark.settings import BANK_OFFER, RUN_DATE, Offer
from tollmark.sources import Source, read_table
from tollmark.sources.schemas import BOOLEAN, DATE, LONG, TEXT, struct_schema

FUNNEL_SCHEMA = struct_schema(
    seq=LONG,
    order_number=LONG,
    campaign_code=TEXT,
    order_date=DATE,
    delivery_date=DATE,
    activation_date=DATE,
    channel=TEXT,
    document=TEXT,
    payment_method=TEXT,
    auto_activation=BOOLEAN,
    is_replacement=BOOLEAN,
    freight_exempt=BOOLEAN,
)


def order_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    months: int = 6,
    offer: Offer = BANK_OFFER,
    use_computed_exemption: bool = False,
) -> DataFrame:
    """Return the offer's recent orders, numbered, with the delivery and activation dates of their first activated tag.

    The date range covers the month of the day before ``run_date`` and the preceding ``months`` months. Downstream
    consumers expect ``freight_exempt`` to be true for every replacement; set ``use_computed_exemption`` to derive it
    from the amount charged instead.
    """
    accepted_orders = read_table(spark, source, "tag_orders").filter(
        is_accepted()
        & contains_ignore_case("campaign_code", offer.lifetime_campaign)
        & in_date_range(
            "ordered_at", month_start(day_before(run_date), -months), run_date
        )
    )
    order_records = accepted_orders.select(
        "order_number",
        "campaign_code",
        day_of("ordered_at").alias("order_date"),
        "channel",
        "document",
        payment_method().alias("payment_method"),
        "auto_activation",
        is_replacement().alias("is_replacement"),
        (is_exempt() if use_computed_exemption else is_replacement()).alias(
            "freight_exempt"
        ),
    )
    # An order's imported record and its tag are selected independently, so both sides are
    # deduplicated to one row per order before the join.
    orders = first_per_key(
        order_records, ["order_number"], asc_nulls_last(*order_records.columns[1:])
    )
    funnel = orders.join(
        _first_activated_tags(spark, source, accepted_orders, run_date, offer),
        "order_number",
    )
    return with_row_number(funnel, ["order_number"], "seq").select(*FUNNEL_SCHEMA.names)


def funnel_conversion(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the accepted orders that were shipped, delivered and activated, per month and channel."""
    accepted_orders = read_table(spark, source, "tag_orders").filter(
        is_accepted() & (col("ordered_at") < run_date)
    )
    orders = earliest_per_key(
        accepted_orders, ["order_number"], "ordered_at", ["channel"]
    )

    last_activation = F.max("activated_at").alias("activated_at")
    activations = (
        with_tag_code(read_activations_before(spark, source, run_date))
        .groupBy("code")
        .agg(last_activation)
    )
    parcels = read_table(spark, source, "order_shipments")
    tags = explode_parcel_tags(parcels).select(
        "order_number", "shipment_id", "delivered_at", "code"
    )
    order_progress = (
        skew_join(tags.distinct(), activations, ["code"], "left")
        .groupBy("order_number")
        .agg(
            F.max("shipment_id").alias("shipment_id"),
            F.min("delivered_at").alias("delivered_at"),
            last_activation,
        )
    )
    return (
        orders.join(order_progress, "order_number", "left")
        .groupBy(month_of("ordered_at").alias("order_month"), "channel")
        .agg(
            count("*").alias("order_count"),
            count("shipment_id").alias("shipped"),
            count_if(col("delivered_at") < run_date).alias("delivered"),
            count_if(col("activated_at") >= col("ordered_at")).alias("activated"),
        )
        .withColumn("activation_rate", col("activated") / col("order_count"))
    )


def _first_activated_tags(
    spark: SparkSession, source: Source, orders: DataFrame, run_date: date, offer: Offer
) -> DataFrame:
    """Return the dates of each order's first activated tag, using the latest activation for reused tags."""
    activations = with_tag_code(read_activations_before(spark, source, run_date))
    latest_activations = latest_per_key(
        activations, ["tag_id"], "activated_at", ["code"]
    )
    activation_dates = latest_activations.groupBy("code").agg(
        day_of(F.min("activated_at")).alias("activation_date")
    )
    parcels = read_table(spark, source, "order_shipments").filter(
        col("origin_id").isin(*offer.funnel_origins)
    )
    parcels = semi_join(parcels, orders, ["order_number"])
    tags = explode_parcel_tags(parcels).select(
        "order_number", "code", day_of("delivered_at").alias("delivery_date")
    )
    tag_dates = skew_join(tags.distinct(), activation_dates, ["code"], "left")
    return earliest_per_key(
        tag_dates, ["order_number"], "activation_date", ["delivery_date"]
    ).drop("code")
