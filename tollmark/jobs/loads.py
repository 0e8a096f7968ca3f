"""Jobs that load valid rows and quarantine the rest with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tollmark.functions.money import sum_amounts
from tollmark.functions.rules import first_match, is_true
from tollmark.functions.text import strip_punctuation
from tollmark.operators.joins import flag_matching, skew_join, union_by_name
from tollmark.operators.ranking import flag_first_per_key
from tollmark.plans.billing.billable import PERIOD_COLUMNS, SNAPSHOT_KEY
from tollmark.sinks.tables import PartitionedTable, replace_table
from tollmark.sources import SCHEMAS, Source, read_checked_table, read_table
from tollmark.sources.delimited import CsvFormat, parse_csv
from tollmark.workspace import materialize, output_folder, working_data

LOADED = "loaded"
VALID = "valid"

# Format of the billing files received from finance.
BILLING_FILE_FORMAT = CsvFormat(";", date_pattern="yyyyMMdd")
BILLING_FILE_COLUMNS = [
    "tag_id",
    "reference_date",
    "campaign_code",
    "card_bin",
    "order_date",
    "plan",
    "channel",
    "remuneration",
    "document",
    "is_billable",
]
BILLING_FILE_SCHEMA = StructType(
    [SCHEMAS["billing_history"][name] for name in BILLING_FILE_COLUMNS]
)


def billing_snapshot_load(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Load one snapshot row per tag and period, quarantine the rest, and return totals by period and verdict.

    Writes the ``snapshots`` and ``quarantine`` tables in ``folder``. In both, only the partitions for periods
    present in the source are overwritten.
    """
    folder = output_folder(spark, folder, "snapshot_load")
    history = read_checked_table(spark, source, "billing_history")
    year = col("year")
    month = col("month")
    reference_date = col("reference_date")
    validation_error = first_match(
        (year.isNull() | month.isNull() | reference_date.isNull(), "no_period"),
        (
            (F.year(reference_date) != year) | (F.month(reference_date) != month),
            "wrong_period",
        ),
        (col("tag_id").isNull(), "no_tag"),
    )
    ranked = flag_first_per_key(
        history.withColumn("defect", validation_error),
        [*SNAPSHOT_KEY, "defect"],
        [desc_nulls_first("order_date"), desc_nulls_last("remuneration")],
        "is_first",
    )
    verdict = coalesce("defect", when(col("is_first"), LOADED).otherwise("duplicate"))

    with working_data():
        validated = materialize(
            ranked.select(*history.columns, verdict.alias("verdict"))
        )
        periods = validated.select(*PERIOD_COLUMNS).distinct().collect()
        snapshots = PartitionedTable(
            spark, f"{folder}/snapshots", history.schema, PERIOD_COLUMNS
        )
        quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", validated.schema, PERIOD_COLUMNS
        )
        quarantine.replace(validated.filter(col("verdict") != LOADED), also=periods)
        snapshots.replace(validated.filter(col("verdict") == LOADED), also=periods)
    return (
        union_by_name(
            snapshots.read().withColumn("verdict", lit(LOADED)), quarantine.read()
        )
        .groupBy(*PERIOD_COLUMNS, "verdict")
        .agg(
            count("*").alias("row_count"),
            sum_amounts("remuneration").alias("remuneration"),
        )
    )


def order_validation(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Validate the imported orders, and return each order's verdict and row count.

    Each run overwrites three tables in ``folder``: ``clean`` (deduplicated valid orders), ``quarantine`` (all rows
    of invalid orders) and ``verdicts`` (the returned result).
    """
    folder = output_folder(spark, folder, "order_validation")
    orders = read_checked_table(spark, source, "tag_orders")
    row = struct(*orders.columns)
    deduplicated = (
        orders.groupBy("order_number")
        .agg(
            count("*").alias("row_count"),
            F.min(row).alias("row"),
            (F.min(row) != F.max(row)).alias("differs"),
        )
        .select("row.*", "row_count", "differs")
    )
    subscriptions = read_table(spark, source, "subscriptions").withColumnRenamed(
        "subscription_id", "replaced_subscription_id"
    )
    document = strip_punctuation(coalesce("document", "sale.document"))
    verdict = first_match(
        (col("differs"), "conflicting_rows"),
        (col("ordered_at").isNull(), "no_order_time"),
        (~is_true(document.rlike(r"\A(?!0{11})[0-9]{11}\z")), "bad_document"),
        (col("amount_cents") < 0, "negative_amount"),
        (
            col("replaced_subscription_id").isNotNull() & ~col("is_known"),
            "unknown_subscription",
        ),
        default=VALID,
    )

    with working_data():
        validated = materialize(
            flag_matching(
                deduplicated, subscriptions, ["replaced_subscription_id"], "is_known"
            ).withColumn("verdict", verdict)
        )
        rejected = validated.filter(col("verdict") != VALID).select(
            "order_number", "verdict"
        )
        replace_table(
            f"{folder}/quarantine", skew_join(orders, rejected, ["order_number"])
        )
        replace_table(
            f"{folder}/clean",
            validated.filter(col("verdict") == VALID).select(*orders.columns),
        )
        return replace_table(
            f"{folder}/verdicts",
            validated.select("order_number", "row_count", "verdict"),
        )


def ingest_billing_files(
    spark: SparkSession, files: str, *, folder: str | None = None
) -> DataFrame:
    """Load the billing files from the ``files`` folder, and return the well-formed records.

    Each run overwrites two tables in ``folder``: ``records``, and ``quarantine`` with the raw values and the first
    failing column of each malformed record. An invalid file header fails the run before either table is written.
    """
    folder = output_folder(spark, folder, "billing_ingest")
    is_malformed = col("failing_column").isNotNull()
    with working_data():
        parsed = materialize(
            parse_csv(spark, [files], BILLING_FILE_SCHEMA, BILLING_FILE_FORMAT)
        )
        malformed = parsed.filter(is_malformed).select(
            "file_name", "failing_column", "raw.*", "raw_record"
        )
        replace_table(f"{folder}/quarantine", malformed)
        return replace_table(
            f"{folder}/records",
            parsed.filter(~is_malformed).select(*BILLING_FILE_COLUMNS),
        )
