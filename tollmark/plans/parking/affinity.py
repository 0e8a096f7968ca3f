"""Customer overlap between parking merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tollmark.operators.cooccurrence import count_cooccurrences
from tollmark.operators.joins import skew_join
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.parking.stays import with_stay_locations
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize


def merchant_pair_affinity(
    spark: SparkSession, source: Source, *, least_shared: int = 3
) -> DataFrame:
    """Compute Jaccard similarity and lift for merchant pairs with shared subscribers, to support joint offers."""
    charges = read_charges(spark, source, col("subscription_id").isNotNull())
    parking_charges = with_stay_locations(
        charges, read_table(spark, source, "parking_stays"), "merchant_id"
    )
    visits = materialize(
        parking_charges.select("subscription_id", "merchant_id").distinct()
    )

    pairs = count_cooccurrences(visits, "subscription_id", "merchant_id").filter(
        col("shared") >= least_shared
    )
    audience_sizes = visits.groupBy("merchant_id").count()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            audience_sizes.toDF(f"item_{side}", f"audience_{side}"),
            [f"item_{side}"],
        )

    total_subscribers = visits.agg(count_distinct("subscription_id")).scalar()
    shared_count = col("shared")
    audience_a = col("audience_a")
    audience_b = col("audience_b")
    return pairs.select(
        col("item_a").alias("merchant_a"),
        col("item_b").alias("merchant_b"),
        shared_count.alias("shared_subscriptions"),
        (shared_count / (audience_a + audience_b - shared_count)).alias("jaccard"),
        (
            shared_count.cast("double")
            * total_subscribers
            / (audience_a.cast("double") * audience_b)
        ).alias("lift"),
    )
