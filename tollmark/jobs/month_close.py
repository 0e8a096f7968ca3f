"""Month-end close for replacement billing."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tollmark.functions.dates import month_of, month_range, month_start
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.plans.billing.billable import PERIOD_COLUMNS
from tollmark.plans.replacements.billing import (
    materialize_assessed_orders,
    classify_orders,
)
from tollmark.plans.replacements.orders import BillingRun
from tollmark.settings import BANK_OFFER, RUN_DATE, RUN_TIME, Offer
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import Source
from tollmark.sources.schemas import DATE, INT, LONG, TEXT, struct_schema
from tollmark.workspace import materialize, output_folder, working_data

BOOKING_SCHEMA = struct_schema(
    year=INT,
    month=INT,
    order_number=LONG,
    order_date=DATE,
    root_subscription_id=LONG,
    sponsor_fee=INT,
    outcome=TEXT,
)


def close_replacement_months(
    spark: SparkSession,
    source: Source,
    *,
    folder: str,
    run_at: datetime | None = None,
    offer: Offer = BANK_OFFER,
) -> DataFrame:
    """Bill and close every completed month of the offer that is still open, and return all bookings in ``folder``.

    Each month is billed as of the first day of the next, using earlier months' bookings as history. The sources are
    read once for all open months. The bookings are committed together with the list of closed months, including
    empty ones. ``run_at`` defaults to the current time.
    """
    run_month = month_start((run_at or datetime.now()).date())
    bookings = PartitionedTable(spark, folder, BOOKING_SCHEMA, PERIOD_COLUMNS)
    closed = bookings.batches()
    months = [
        month
        for month in month_range(offer.started_on, month_start(run_month, -1))
        if str(month) not in closed
    ]
    if not months:
        return bookings.read()
    with working_data():
        orders = materialize_assessed_orders(
            BillingRun(spark, source, run_month, offer, first_month=months[0])
        )
        orders = orders.withColumn("billed_in", month_of("order_date"))
        history = bookings.read()
        # Iterate to a fixed point, pricing all open months against the previous result. Outcomes depend only on
        # earlier months, so each iteration finalises at least one more month, and usually half a lookback period.
        priced = history.limit(0)
        for _ in months:
            previous, priced = priced, materialize(
                _price_orders(orders, union_by_name(history, priced), offer)
            )
            if (
                union_by_name(previous, priced)
                .groupBy(*BOOKING_SCHEMA.names)
                .count()
                .filter("count = 1")
                .isEmpty()
            ):
                break
        bookings.replace(priced, remember=[*closed, *map(str, months)])
    return bookings.read()


def replacement_month_close(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    run_time: time = RUN_TIME,
    offer: Offer = BANK_OFFER,
    folder: str | None = None,
) -> DataFrame:
    """Close all months before the run month, and return the bookings. Writes to a new history table by default."""
    folder = output_folder(spark, folder, "replacement_bookings")
    run_at = datetime.combine(run_date, run_time)
    return close_replacement_months(
        spark, source, folder=folder, run_at=run_at, offer=offer
    )


def _price_orders(orders: DataFrame, bookings: DataFrame, offer: Offer) -> DataFrame:
    """Return bookings for several months of orders, pricing each month against the earlier months in ``bookings``."""
    history = bookings.select(
        "order_number",
        "order_date",
        "root_subscription_id",
        col("outcome").alias("reason"),
    )

    def with_earlier_bookings(keys_df: DataFrame, join_key: str) -> DataFrame:
        related = skew_join(
            history, keys_df.select(join_key, "billed_in").distinct(), [join_key]
        )
        return union_by_name(
            orders.select(*related.columns),
            related.filter(col("order_date") < col("billed_in")),
        )

    targets = with_earlier_bookings(orders, "order_number")
    outcomes = classify_orders(
        targets,
        with_earlier_bookings(targets, "root_subscription_id"),
        offer,
        ["billed_in"],
    )
    return (
        skew_join(orders, outcomes, ["order_number", "billed_in"])
        .withColumns({"year": year("billed_in"), "month": F.month("billed_in")})
        .select(*BOOKING_SCHEMA.names)
        .distinct()
    )
