"""Matching of refunds to their original charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc_nulls_last, lit, struct, when

from tollmark.functions.rules import first_match, is_true
from tollmark.operators.asof import asof_join
from tollmark.operators.joins import semi_join, skew_join, union_by_name
from tollmark.operators.ranking import asc_nulls_last, first_per_key
from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.plans.ledger.charges import read_charges
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize


def refund_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each refund to its original charge, setting ``status`` to ``matched`` or the failure reason.

    A ``declared`` match uses the charge ID in the refund's latest note. Without a note, the match is ``inferred`` as
    the latest earlier charge with the same subscription and amount. Partial refunds accumulate per charge in
    posting order. The ledger is filtered to candidate charges before sorting.
    """
    charges = read_table(spark, source, "tag_transactions").filter(col("amount") > 0)
    notes = read_table(spark, source, "refund_notes").filter(
        col("charge_id").isNotNull()
    )
    notes = first_per_key(
        notes, ["transaction_id"], [desc_nulls_last("noted_at"), asc("charge_id")]
    )
    refunds = read_charges(spark, source, col("amount") < 0).join(
        notes.drop("noted_at"), "transaction_id", "left"
    )
    refunds = materialize(refunds)
    is_declared = col("charge_id").isNotNull()
    refunds_with_charges = union_by_name(
        _match_declared_refunds(refunds.filter(is_declared), charges),
        _match_inferred_refunds(refunds.filter(~is_declared), charges),
    )

    failure_reason = first_match(
        (col("charge").isNull(), "no_charge"),
        (
            ~is_true(col("charge.subscription_id") == col("subscription_id")),
            "other_subscription",
        ),
        (~is_true(col("charge.posted_at") <= col("posted_at")), "not_earlier"),
    )
    aggregates = {
        "repaid": RunningAggregate(F.sum, when(failure_reason.isNull(), -col("amount")))
    }
    amount_status = when(
        col("repaid") > col("charge.amount"), "exceeds_charge"
    ).otherwise("matched")
    return with_running_aggregates(
        refunds_with_charges,
        ["charge_id"],
        asc_nulls_last("posted_at", "transaction_id"),
        aggregates,
    ).select(
        *charges.columns,
        "charge_id",
        "basis",
        col("charge.amount").alias("charge_amount"),
        coalesce(failure_reason, amount_status).alias("status"),
    )


def _match_declared_refunds(refunds: DataFrame, charges: DataFrame) -> DataFrame:
    charges_by_id = charges.select(
        col("transaction_id").alias("charge_id"), _charge_struct()
    )
    referenced_charges = semi_join(charges_by_id, refunds, ["charge_id"]).distinct()
    return skew_join(refunds, referenced_charges, ["charge_id"], "left").withColumn(
        "basis", lit("declared")
    )


def _match_inferred_refunds(refunds: DataFrame, charges: DataFrame) -> DataFrame:
    join_keys = ["subscription_id", "amount"]
    negated_charges = charges.select(
        "subscription_id",
        (-col("amount")).alias("amount"),
        "posted_at",
        _charge_struct(),
    )
    refunds_with_charges = asof_join(
        refunds,
        semi_join(negated_charges, refunds, join_keys),
        join_keys,
        left_time="posted_at",
        right_time="posted_at",
        direction="backward",
        pick=F.max,
        value="charge",
    )
    basis = when(col("charge").isNotNull(), "inferred")
    return refunds_with_charges.withColumns(
        {"charge_id": col("charge.transaction_id"), "basis": basis}
    )


def _charge_struct() -> Column:
    """Build a charge struct that sorts in posting order."""
    return struct("posted_at", "transaction_id", "subscription_id", "amount").alias(
        "charge"
    )
