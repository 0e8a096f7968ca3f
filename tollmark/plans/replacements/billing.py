"""Monthly replacement billing. The sponsor pays for one replacement per contract within the lookback period."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from tollmark.functions.dates import in_period, moment
from tollmark.functions.rules import first_match
from tollmark.operators.asof import asof_join
from tollmark.operators.joins import semi_join, skew_join
from tollmark.plans.replacements.eligibility import assess_eligibility
from tollmark.plans.replacements.orders import BillingRun
from tollmark.settings import BANK_OFFER, REPEAT, RUN_DATE, RUN_TIME, SPONSORED, Offer
from tollmark.sources import Source, read_checked_table
from tollmark.workspace import materialize


def replacement_fees(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER,
) -> DataFrame:
    """Return the month's replacements with outcome and fee: the offer's fee, 0 for a repeat, null if ineligible.

    Existing bookings for the billing month are ignored, so reruns are idempotent. An order that was also booked
    in another period includes that outcome as well.
    """
    return price_orders(
        BillingRun(spark, source, run_date, offer),
        read_checked_table(spark, source, "replacement_history"),
    )


def replacement_billing(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    run_time: time = RUN_TIME,
    offer: Offer = BANK_OFFER,
) -> DataFrame:
    """Build the sponsor's monthly tag replacement statement, with old and new tag, outcome and fee.

    ``offer`` provides the offer ID, fee and lookback months. The stored history is not modified.
    """
    run = BillingRun(spark, source, run_date, offer)
    line_items = price_orders(
        run, read_checked_table(spark, source, "replacement_history")
    )
    line_items = skew_join(
        line_items, run.old_tags(), ["replaced_subscription_id"], "left"
    )
    line_items = skew_join(line_items, run.new_tags(), ["new_subscription_id"], "left")
    return line_items.select(
        lit(run.month.year).alias("year"),
        lit(run.month.month).alias("month"),
        "card_bin",
        "old_tag_id",
        "order_date",
        "new_tag_id",
        "activation_date",
        "origin",
        "root_subscription_id",
        "order_number",
        "sponsor_fee",
        "is_free",
        "outcome",
        moment(datetime.combine(run_date, run_time)).alias("processed_at"),
    ).distinct()


def price_orders(run: BillingRun, history: DataFrame) -> DataFrame:
    """Price the run's orders, checking for repeats within the run and against other periods in ``history``."""
    current_orders = materialize_assessed_orders(run)
    booked_orders = history.filter(
        ~in_period(run.month) & col("outcome").isNotNull()
    ).select(
        "order_number",
        "order_date",
        "root_subscription_id",
        col("outcome").alias("reason"),
    )
    all_orders = booked_orders.unionByName(
        current_orders.select(*booked_orders.columns)
    )
    outcomes = classify_orders(
        semi_join(all_orders, current_orders, ["order_number"]), all_orders, run.offer
    )
    return skew_join(current_orders, outcomes, ["order_number"])


def materialize_assessed_orders(run: BillingRun) -> DataFrame:
    """Assess the run's orders and materialize the columns needed for pricing as an intermediate table."""
    return materialize(
        assess_eligibility(run)
        .select(
            "order_number",
            "order_date",
            "is_free",
            "replaced_subscription_id",
            "new_subscription_id",
            "origin",
            "root_subscription_id",
            "card_bin",
            "reason",
        )
        .distinct()
    )


def classify_orders(
    orders: DataFrame,
    all_orders: DataFrame,
    offer: Offer,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Assign an outcome and sponsor fee to each order.

    An eligible order is a repeat unless it has its contract's lowest order number since the start of the lookback
    period. It is compared with the eligible rows of ``all_orders`` that also match on ``extra_keys``.
    """
    is_eligible = col("reason") == SPONSORED
    joined = asof_join(
        orders.withColumn(
            "since", when(is_eligible, add_months("order_date", -offer.lookback_months))
        ),
        all_orders.filter(is_eligible).withColumnRenamed(
            "order_number", "lowest_number"
        ),
        ["root_subscription_id", *extra_keys],
        left_time="since",
        right_time="order_date",
        direction="forward",
        pick=F.min,
        value="lowest_number",
    )
    is_repeat = col("lowest_number") < col("order_number")
    return joined.select(
        "order_number",
        *extra_keys,
        first_match((is_repeat, 0), (is_eligible, offer.replacement_fee)).alias(
            "sponsor_fee"
        ),
        when(is_repeat, REPEAT).otherwise(col("reason")).alias("outcome"),
    ).distinct()
