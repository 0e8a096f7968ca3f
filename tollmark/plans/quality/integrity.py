"""Key uniqueness and referential integrity checks for the source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tollmark.operators.joins import union_by_name
from tollmark.sources import Source, read_table

CANDIDATE_KEYS = {
    "tag_transactions": ["transaction_id"],
    "parking_stays": ["transaction_id"],
    "auth_requests": ["transaction_id"],
    "activations": ["subscription_id"],
    "tag_orders": ["order_number"],
    "billing_history": ["year", "month", "tag_id"],
    "replacement_history": ["year", "month", "order_number"],
}

# Maps each parent key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "tag_transactions.transaction_id": [
        "parking_stays.transaction_id",
        "auth_requests.transaction_id",
    ],
    "merchants.merchant_id": ["parking_stays.merchant_id"],
    "subscriptions.subscription_id": ["tag_transactions.subscription_id"],
    "tag_orders.order_number": ["order_shipments.order_number"],
    "activations.subscription_id": [
        "activations.parent_subscription_id",
        "tag_orders.replaced_subscription_id",
        "billing_history.root_subscription_id",
    ],
}


def source_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, duplicate and conflicting keys per table. Duplicate keys inflate sums after a join."""
    profiles = [
        profile_keys(read_table(spark, source, table), keys).select(
            lit(table).alias("table_name"), "*"
        )
        for table, keys in CANDIDATE_KEYS.items()
    ]
    return union_by_name(*profiles)


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows per foreign key. An inner join silently drops these rows."""

    def read_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return read_table(spark, source, table).select(col(column).alias("value"))

    audits = [
        _count_orphans(read_column(key), {fk: read_column(fk) for fk in fks})
        for key, fks in FOREIGN_KEYS.items()
    ]
    return union_by_name(*audits).fillna(0)


def profile_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row of exact null and uniqueness counts for ``keys``. Rows are compared in full, not by hash."""
    key_counts = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("_rows"), count("*").alias("_variants"))
    )
    row_count = col("_rows")
    has_null_key = greatest(lit(False), *[col(key).isNull() for key in keys])
    return key_counts.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(has_null_key, row_count)).alias("null_key_rows"),
        count_if(~has_null_key).alias("distinct_keys"),
        count_if(~has_null_key & (row_count > 1)).alias("repeated_keys"),
        count_if(~has_null_key & (col("_variants") > 1)).alias("conflicting_keys"),
        F.max(when(~has_null_key, row_count)).alias("max_rows_per_key"),
    ).fillna(0)


def _count_orphans(
    parent_keys: DataFrame, foreign_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return one row of orphan counts per foreign key. Parent and foreign key values are counted in one shuffle."""
    references = [
        df.withColumn("link", lit(index))
        for index, df in enumerate(foreign_keys.values())
    ]
    value_counts = (
        union_by_name(parent_keys, *references)
        .groupBy("value")
        .agg(
            bool_or(col("link").isNull()).alias("exists"),
            array(
                [count_if(col("link") == index) for index in range(len(foreign_keys))]
            ).alias("uses"),
        )
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("exists")

    def build_metrics(fk: str, row_count: Column) -> Column:
        return struct(
            lit(fk).alias("link"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan & (row_count > 0)).alias("orphan_values"),
        )

    audits = array(
        [build_metrics(fk, col("uses")[index]) for index, fk in enumerate(foreign_keys)]
    )
    return value_counts.agg(audits.alias("audits")).select(inline("audits"))
