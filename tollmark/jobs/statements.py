"""Monthly customer billing statements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from tollmark.functions.dates import month_of, month_range, month_start, in_date_range
from tollmark.functions.money import sum_amounts_or_zero
from tollmark.functions.rules import first_match, is_true
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.operators.ranking import latest_per_key
from tollmark.plans.ledger.charges import read_charges
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import Source, check_tables, read_table
from tollmark.workspace import materialize, output_folder, working_data


def customer_monthly_statements(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2023, 9, 1),
    last_month: date = date(2024, 8, 1),
    folder: str | None = None,
) -> DataFrame:
    """Aggregate plan fees, parking, tolls and refunds by customer and month into ``<folder>/statements``.

    A subscription belongs to the customer on its latest activation, and is charged the full fee for each month that
    starts while it is active. Transactions without an owner or a posting time go to ``<folder>/quarantine`` with the
    reason. A run overwrites only the requested months in both tables, and returns the statements for those months.
    """
    months = month_range(first_month, last_month)
    if not months:
        raise ValueError("The last month lies before the first")
    check_tables(spark, source, "activations", "tag_transactions", "parking_stays")
    folder = output_folder(spark, folder, "customer_statements")
    activations = read_table(spark, source, "activations").dropna(
        subset=["activated_at", "customer_id"]
    )
    attribute_cols = ["customer_id", "monthly_fee", "cancelled_at"]
    latest_activations = latest_per_key(
        activations, ["subscription_id"], "activated_at", attribute_cols
    )
    is_in_scope = (
        in_date_range("posted_at", months[0], month_start(last_month, 1))
        | col("posted_at").isNull()
    )
    parking_flags = read_table(spark, source, "parking_stays").select(
        "transaction_id", lit(True).alias("is_parking")
    )
    charges = read_charges(spark, source, is_in_scope).join(
        parking_flags.distinct(), "transaction_id", "left"
    )
    reason = first_match(
        (col("posted_at").isNull(), "no_posting_time"),
        (col("customer_id").isNull(), "no_owner"),
    )

    with working_data():
        owners = materialize(
            latest_activations.select(
                "subscription_id", "activated_at", *attribute_cols
            )
        )
        charges = skew_join(
            charges,
            owners.select("subscription_id", "customer_id"),
            ["subscription_id"],
            "left",
        )
        charges = materialize(
            charges.withColumns({"month": month_of("posted_at"), "reason": reason})
        )
        totals = _aggregate_line_items(
            union_by_name(
                _compute_plan_fees(owners, months),
                charges.filter(col("reason").isNull()),
            )
        )
        rejected = charges.filter(col("reason").isNotNull()).drop("is_parking")
        target_partitions = [(month,) for month in months]
        quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", rejected.schema, ["month"]
        )
        quarantine.replace(rejected, also=[*target_partitions, (None,)])
        statements = PartitionedTable(
            spark, f"{folder}/statements", totals.schema, ["month"]
        )
        statements.replace(totals, also=target_partitions)
    return statements.read(target_partitions)


def _compute_plan_fees(owners: DataFrame, months: list[date]) -> DataFrame:
    month = col("month")
    return (
        owners.withColumn("month", explode(lit(months)))
        .filter((col("activated_at") < month) & ~is_true(col("cancelled_at") < month))
        .select("customer_id", "month", col("monthly_fee").alias("amount"))
    )


def _aggregate_line_items(line_items: DataFrame) -> DataFrame:
    def sum_if(condition: Column) -> Column:
        return sum_amounts_or_zero(when(condition, col("amount")))

    is_fee = col("transaction_id").isNull()
    is_charge = ~is_fee & (col("amount") > 0)
    return line_items.groupBy("customer_id", "month").agg(
        count_if(is_fee).alias("fee_subscriptions"),
        sum_if(is_fee).alias("plan_fees"),
        count_if(~is_fee).alias("transaction_count"),
        sum_if(is_charge & is_true("is_parking")).alias("parking_amount"),
        sum_if(is_charge & ~is_true("is_parking")).alias("toll_amount"),
        sum_if(~is_fee & (col("amount") < 0)).alias("refund_amount"),
        sum_amounts_or_zero("amount").alias("total_due"),
    )
