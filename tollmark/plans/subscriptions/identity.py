"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif

from tollmark.functions.text import clean_document
from tollmark.operators.graph import connected_components
from tollmark.operators.joins import skew_join
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared taxpayer document.

    Each account is linked only to the lowest customer id with the same document. This yields the same connected
    components as linking every pair, with just one edge per account and document.
    """
    customer_docs = (
        read_table(spark, source, "activations")
        .filter(col("customer_id").isNotNull())
        .select(
            "customer_id", nullif(clean_document("document"), lit("")).alias("document")
        )
        .distinct()
    )
    min_customer_ids = customer_docs.groupBy("document").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = materialize(
        skew_join(customer_docs, min_customer_ids, ["document"], "left").drop(
            "document"
        )
    )
    components = connected_components(edges.dropna(), "customer_id", "first_holder")

    customers = (
        edges.groupBy("customer_id")
        .agg(count_if(col("first_holder") == col("customer_id")).alias("first_held"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("cluster_id", coalesce("component", "customer_id"))
    )
    cluster_sizes = customers.groupBy("cluster_id").agg(
        count("*").alias("cluster_customers"),
        F.sum("first_held").alias("cluster_documents"),
    )
    return skew_join(customers, cluster_sizes, ["cluster_id"]).select(
        "customer_id", "cluster_id", "cluster_customers", "cluster_documents"
    )
