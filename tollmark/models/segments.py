"""Subscription segmentation by usage profile, such as toll commuters and weekend shoppers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    struct,
    weekday,
    when,
)

from tollmark.functions.money import safe_divide
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.sinks.tables import replace_table
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize, output_folder, working_data

_SHARE_COLUMNS = ["parking_share", "weekend_share", "evening_share"]
_NUM_SEGMENTS = 4
# Squared distances up to this value are treated as rounding error from the centroids' twelve decimal places.
_DISTANCE_EPSILON = 1e-18


def usage_segments(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: float = 0.005,
    folder: str | None = None,
) -> DataFrame:
    """Cluster subscriptions into four segments by their shares of parking, weekend and evening charges.

    Writes the ``segments`` and ``centres`` tables to ``folder``. ``tolerance`` is the maximum fraction of
    subscriptions that may end up closer to another segment's centroid than to their own.
    """
    folder = output_folder(spark, folder, "usage_segments")
    parking_transactions = (
        read_table(spark, source, "parking_stays")
        .select("transaction_id")
        .distinct()
        .withColumn("stay", lit(1))
    )
    conditions = [
        col("stay").isNotNull(),
        weekday("posted_at") >= 5,
        hour("posted_at") >= 18,
    ]
    profiles = (
        read_charges(spark, source, is_attributable())
        .join(parking_transactions, "transaction_id", "left")
        .groupBy("subscription_id")
        .agg(
            count("*").alias("transaction_count"),
            *[
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(_SHARE_COLUMNS, conditions, strict=True)
            ],
        )
    )
    with working_data():
        profiles = materialize(profiles)
        points = materialize(profiles.groupBy(*_SHARE_COLUMNS).count())
        segments = replace_table(
            f"{folder}/segments",
            profiles.withColumn("segment", _fit_kmeans(points, tolerance)),
        )
    means = [avg(name).alias(name) for name in _SHARE_COLUMNS]
    replace_table(
        f"{folder}/centres",
        segments.groupBy("segment").agg(count("*").alias("size"), *means),
    )
    return segments


def _fit_kmeans(points: DataFrame, tolerance: float) -> Column:
    """Run k-means on distinct points weighted by ``count`` and return the segment assignment expression.

    MLlib's k-means uses random initialization, so segment ids would not be stable across runs. This version
    initializes by splitting the parking and weekend shares at 0.5, and averages in decimals, which makes the
    result independent of partitioning. Each iteration runs one aggregation.
    """
    segment = (col("parking_share") >= 0.5).cast("int") * 2 + (
        col("weekend_share") >= 0.5
    ).cast("int")
    weight = col("count")
    centroid = array(
        [
            safe_divide(F.sum(col(name).cast("decimal(13,12)") * weight), F.sum(weight))
            for name in _SHARE_COLUMNS
        ]
    )
    previous_segment = lit(-1)
    previous_cluster_count = 0
    while True:
        clusters = (
            points.groupBy(segment.alias("segment"))
            .agg(
                centroid.alias("centre"),
                F.sum(weight).alias("size"),
                F.sum(when(segment != previous_segment, weight).otherwise(0)).alias(
                    "moved"
                ),
            )
            .collect()
        )
        # Reassigned points are those that were closer to another centroid under the previous assignment.
        max_reassigned = (
            tolerance * sum(cluster.size for cluster in clusters)
            if previous_cluster_count == _NUM_SEGMENTS
            else 0
        )
        if sum(cluster.moved for cluster in clusters) <= max_reassigned:
            return previous_segment
        centroids = _reseed_empty_cluster(
            {cluster.segment: cluster.centre for cluster in clusters}, points
        )
        previous_segment = segment
        previous_cluster_count = len(clusters)
        segment = _nearest_centroid(centroids)["segment"]


def _reseed_empty_cluster(
    centroids: dict[int, list[float]], points: DataFrame
) -> dict[int, list[float]]:
    """Return the centroids with one empty cluster, if any, reseeded at the point farthest from its nearest centroid."""
    if empty_clusters := set(range(_NUM_SEGMENTS)) - centroids.keys():
        distance, *farthest_point = points.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], *_SHARE_COLUMNS))
        ).first()[0]
        if distance > _DISTANCE_EPSILON:
            return centroids | {min(empty_clusters): farthest_point}
    return centroids


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    candidates = [
        struct(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(_SHARE_COLUMNS, centroid, strict=True)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in centroids.items()
    ]
    return array_min(array(candidates))
