"""Billable tags and the amounts due from the sponsor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tollmark.functions.dates import in_period
from tollmark.functions.money import TOTAL_TYPE, sum_amounts_or_zero
from tollmark.functions.rules import clamp_floor
from tollmark.functions.text import contains_ignore_case
from tollmark.operators.joins import union_by_name
from tollmark.operators.ranking import latest_per_key
from tollmark.settings import BANK_OFFER, MIGRATED, RUN_DATE, SPONSORED, Offer
from tollmark.sources import Source, read_table
from tollmark.sources.schemas import DATE, INT, LONG, MONEY, TEXT, struct_schema

PERIOD_COLUMNS = ["year", "month"]
SNAPSHOT_KEY = [*PERIOD_COLUMNS, "tag_id"]

TAG_LINE_SCHEMA = struct_schema(
    year=INT,
    month=INT,
    campaign_code=TEXT,
    card_bin=TEXT,
    tag_id=LONG,
    order_date=DATE,
    activation_date=DATE,
    plan=TEXT,
    tag_status=TEXT,
    last_transaction_date=DATE,
    channel=TEXT,
    remuneration=MONEY,
    document=TEXT,
    rn=INT,
)


def read_billable_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read the snapshot rows flagged as billable."""
    return read_table(spark, source, "billing_history").filter(col("is_billable") == 1)


def billable_tags(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Return one line item per tag that is billable in the run month."""
    return build_tag_lines(
        read_billable_snapshots(spark, source).filter(in_period(run_date)), offer
    )


def build_tag_lines(snapshots: DataFrame, offer: Offer) -> DataFrame:
    """Build one finance export line per tag and period from the tag's latest order.

    Customers who predate the offer are labelled as migrated, and their order dates are clamped to its start date.
    The last transaction date is clamped to be no earlier than the activation date. The constant ``rn`` column is
    required by the agreed file layout.
    """
    campaign = col("campaign_code")
    lines = snapshots.select(
        *PERIOD_COLUMNS,
        when(contains_ignore_case(campaign, offer.campaign), campaign)
        .otherwise(MIGRATED)
        .alias("campaign_code"),
        "card_bin",
        "tag_id",
        clamp_floor("order_date", offer.started_on).alias("order_date"),
        "activation_date",
        "plan",
        "tag_status",
        clamp_floor("last_transaction_date", col("activation_date")).alias(
            "last_transaction_date"
        ),
        "channel",
        "remuneration",
        "document",
        col("order_date").alias("recorded_order_date"),
    )
    export_cols = lines.columns[:-1]
    tiebreakers = [name for name in export_cols if name not in SNAPSHOT_KEY]
    return latest_per_key(
        lines, SNAPSHOT_KEY, "recorded_order_date", tiebreakers
    ).select(*export_cols, lit(1).alias("rn"))


def sponsor_monthly_statement(
    spark: SparkSession, source: Source, *, offer: Offer = BANK_OFFER
) -> DataFrame:
    """Compute the sponsor's monthly and year-to-date amounts due for billable tags and sponsored replacements."""
    snapshots = read_billable_snapshots(spark, source).dropna(subset=PERIOD_COLUMNS)
    tags = latest_per_key(snapshots, SNAPSHOT_KEY, "order_date", ["remuneration"])
    sponsored = read_table(spark, source, "replacement_history").filter(
        col("outcome") == SPONSORED
    )
    replacements = sponsored.select(*PERIOD_COLUMNS, "order_number").dropna().distinct()
    monthly = (
        union_by_name(tags.select(*PERIOD_COLUMNS, "remuneration"), replacements)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count_if(col("order_number").isNull()).alias("billable_tags"),
            sum_amounts_or_zero("remuneration").alias("tag_remuneration"),
            count("order_number").alias("paid_replacements"),
        )
    )
    return (
        monthly.withColumn(
            "replacement_amount",
            (col("paid_replacements") * offer.replacement_fee).cast(TOTAL_TYPE),
        )
        .withColumn(
            "total_due",
            (col("tag_remuneration") + col("replacement_amount")).cast(TOTAL_TYPE),
        )
        .withColumn(
            "year_to_date",
            F.sum("total_due").over(Window.partitionBy("year").orderBy("month")),
        )
    )
