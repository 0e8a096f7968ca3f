"""Unbilled usage of sponsored tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, struct, when, year

from tollmark.functions.money import sum_amounts
from tollmark.operators.joins import semi_join, skew_join, union_by_name
from tollmark.plans.billing.billable import PERIOD_COLUMNS
from tollmark.plans.ledger.charges import is_attributable
from tollmark.sources import Source, read_table

_CONTRACT_KEY = "root_subscription_id"


def unbilled_sponsored_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which a previously billed contract had usage charges but was not billed.

    ``finding`` is ``not_billable`` if the contract is in that month's billing snapshot and ``missing`` otherwise.
    ``remuneration`` is the maximum from the last billed month. Rows are aggregated by month before windowing.
    """
    snapshots = read_table(spark, source, "billing_history").dropna(
        subset=[_CONTRACT_KEY, *PERIOD_COLUMNS]
    )
    is_billable = col("is_billable") == 1
    subscription_roots = (
        read_table(spark, source, "activations")
        .groupBy("subscription_id")
        .agg(F.min(_CONTRACT_KEY).alias(_CONTRACT_KEY))
    )
    sponsored_subscriptions = semi_join(
        subscription_roots, snapshots.filter(is_billable), [_CONTRACT_KEY]
    )
    ledger = read_table(spark, source, "tag_transactions").filter(
        is_attributable() & (col("amount") > 0)
    )
    charges = skew_join(
        ledger, sponsored_subscriptions, ["subscription_id"]
    ).dropDuplicates(["transaction_id"])

    usage = charges.withColumns(
        {"year": year("posted_at"), "month": month("posted_at")}
    )
    bill = when(is_billable, struct(*PERIOD_COLUMNS, "remuneration"))
    billing_records = snapshots.select(
        _CONTRACT_KEY,
        *PERIOD_COLUMNS,
        bill.alias("bill"),
        lit("not_billable").alias("finding")
    )
    return (
        union_by_name(usage, billing_records)
        .groupBy(_CONTRACT_KEY, *PERIOD_COLUMNS)
        .agg(
            coalesce(F.max("finding"), lit("missing")).alias("finding"),
            count("amount").alias("charge_count"),
            sum_amounts("amount").alias("spend"),
            F.max("bill").alias("bill"),
        )
        .withColumn(
            "last_bill",
            F.max("bill").over(
                Window.partitionBy(_CONTRACT_KEY).orderBy(*PERIOD_COLUMNS)
            ),
        )
        .filter("charge_count > 0 AND bill IS NULL AND last_bill IS NOT NULL")
        .select(
            _CONTRACT_KEY,
            *PERIOD_COLUMNS,
            "finding",
            "charge_count",
            "spend",
            "last_bill.remuneration"
        )
    )
