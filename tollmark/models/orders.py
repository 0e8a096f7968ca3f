"""Activation and delivery time models, using features known when an order is placed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    weekday,
)

from tollmark.functions.dates import day_of, in_date_range
from tollmark.functions.rules import is_true
from tollmark.models.evaluation import (
    area_under_roc,
    regression_errors,
    publish_predictions,
)
from tollmark.models.linear import (
    Predictors,
    predict_probability,
    predict_value,
    with_group_mean,
)
from tollmark.operators.ranking import earliest_per_key
from tollmark.plans.orders.fields import is_accepted, is_replacement
from tollmark.plans.orders.logistics import explode_parcel_tags, with_tag_code
from tollmark.plans.orders.lookups import with_first_activation
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize, output_folder, working_data


def activation_propensity(
    spark: SparkSession,
    source: Source,
    *,
    train_before: date = date(2024, 4, 1),
    score_from: date = date(2024, 5, 1),
    score_before: date = date(2024, 7, 1),
    horizon_days: int = 30,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each accepted order has a tag activated within the horizon.

    The baseline is the activation rate of the order's channel.
    """
    predictors = Predictors(
        ["channel", "auto_activation", "payment_method_id", "is_replacement"]
    )
    accepted_orders = (
        read_table(spark, source, "tag_orders")
        .filter(is_accepted() & (col("ordered_at") < score_before))
        .withColumn("is_replacement", is_replacement())
        .select("order_number", "ordered_at", *predictors.categories)
    )
    is_within_horizon = col("activated_at") < col("ordered_at") + timedelta(
        days=horizon_days
    )
    with working_data():
        orders = with_first_activation(
            earliest_per_key(
                accepted_orders, ["order_number"], "ordered_at", predictors.categories
            ),
            explode_parcel_tags(read_table(spark, source, "order_shipments")),
            with_tag_code(read_table(spark, source, "activations")),
        )
        examples = materialize(
            orders.withColumn("activated", is_true(is_within_horizon))
        )
        training_df = examples.filter(col("ordered_at") < train_before)
        scoring_df = examples.filter(col("ordered_at") >= score_from)
        scored = predict_probability(training_df, scoring_df, "activated", predictors)
        with_baseline = with_group_mean(scored, training_df, "channel", "activated")
        return publish_predictions(
            output_folder(spark, folder, "activation_propensity"),
            with_baseline.select(
                "order_number", "activated", "probability", "baseline"
            ),
            lambda predictions: area_under_roc(predictions, "activated", "probability"),
        )


def delivery_time_estimate(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2024, 5, 1),
    score_before: date = date(2024, 7, 1),
    folder: str | None = None,
) -> DataFrame:
    """Predict days to delivery for orders placed on or after the cutoff, training on earlier deliveries.

    The label is log-transformed so the model estimates a typical delivery time rather than a mean inflated by a few
    lost parcels. The baseline is the mean delivery time of the origin system.
    """
    predictors = Predictors(["origin_id", "weekday", "part_of_day", "is_replacement"])
    orders = read_table(spark, source, "tag_orders").withColumn(
        "is_replacement", is_replacement()
    )
    shipments = (
        read_table(spark, source, "order_shipments")
        .groupBy("order_number")
        .agg(
            F.min("origin_id").alias("origin_id"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    delivery_days = datediff(day_of("delivered_at"), day_of("ordered_at"))
    deliveries = (
        earliest_per_key(orders, ["order_number"], "ordered_at", ["is_replacement"])
        .join(shipments, "order_number")
        .filter(delivery_days >= 0)
        .select(
            *shipments.columns,
            "ordered_at",
            "is_replacement",
            weekday("ordered_at").alias("weekday"),
            floor(hour("ordered_at") / 6).alias("part_of_day"),
            delivery_days.alias("actual_days"),
            log1p(delivery_days).alias("log_days"),
        )
    )
    with working_data():
        examples = materialize(deliveries)
        training_df = examples.filter(col("delivered_at") < cutoff)
        scoring_df = examples.filter(in_date_range("ordered_at", cutoff, score_before))
        scored = predict_value(training_df, scoring_df, "log_days", predictors)
        predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
        with_baseline = with_group_mean(scored, training_df, "origin_id", "actual_days")
        return publish_predictions(
            output_folder(spark, folder, "delivery_time"),
            with_baseline.select(
                "order_number", "origin_id", "actual_days", predicted_days, "baseline"
            ),
            lambda predictions: regression_errors(
                predictions, "actual_days", "predicted_days"
            ),
        )
