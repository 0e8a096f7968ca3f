"""Settlement exports that car park operators use to reconcile their payouts."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct

from tollmark.files import normalize_path
from tollmark.functions.dates import day_before
from tollmark.functions.money import sum_amounts_or_zero
from tollmark.operators.joins import skew_join
from tollmark.operators.ranking import asc_nulls_last, earliest_per_key
from tollmark.settings import RUN_DATE, RUN_TIME
from tollmark.sinks.export_log import ExportLog, default_log_path
from tollmark.sinks.exports import (
    MAX_FILE_BYTES,
    IncompleteExport,
    export_csv_groups,
    exported_files,
    file_sizes,
)
from tollmark.sources import Source, read_checked_table
from tollmark.sources.delimited import SEMICOLON_SEPARATED, read_csv
from tollmark.sources.schemas import LONG, MONEY, TEXT, TIMESTAMP, struct_schema
from tollmark.workspace import materialize, output_folder

SETTLEMENT_SCHEMA = struct_schema(
    transaction_id=LONG,
    posted_at=TIMESTAMP,
    entered_at=TIMESTAMP,
    merchant_id=LONG,
    trade_name=TEXT,
    amount=MONEY,
)


def export_operator_settlements(
    spark: SparkSession,
    source: Source,
    *,
    folder: str,
    log: str,
    run_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Export each operator's settled transactions in posting order, and return control totals read from the files.

    The files are named ``group_<id>_<day before the run>_<serial>.csv``. A transaction is attributed to the operator
    of its earliest stay. Each operator's export is logged only after it has been read back in full. ``run_at``
    defaults to the current time.
    """
    run_at = run_at or datetime.now()
    merchants = read_checked_table(spark, source, "merchants").filter(
        col("group_id").isNotNull()
    )
    stays = skew_join(
        read_checked_table(spark, source, "parking_stays"), merchants, ["merchant_id"]
    )
    charges = read_checked_table(spark, source, "tag_transactions").filter(
        col("posted_at") < run_at.date()
    )
    first_stays = earliest_per_key(
        stays, ["transaction_id"], "entered_at", ["merchant_id"]
    )
    settled = charges.dropDuplicates(["transaction_id"]).join(
        first_stays, "transaction_id"
    )

    prefixes = {
        group_id: normalize_path(
            f"{folder}/group_{group_id}_{day_before(run_at.date()):%Y%m%d}_"
        )
        for (group_id,) in merchants.select("group_id").distinct().collect()
    }
    written_counts = export_csv_groups(
        settled.select("group_id", *SETTLEMENT_SCHEMA.names),
        "group_id",
        prefixes,
        SEMICOLON_SEPARATED,
        order=asc_nulls_last("posted_at", "transaction_id"),
        max_file_bytes=max_file_bytes,
    )
    files = [
        path for prefix in prefixes.values() for path in exported_files(spark, prefix)
    ]
    totals = materialize(_compute_control_totals(spark, files))
    if dict(totals.select("group_id", "record_count").collect()) != written_counts:
        raise IncompleteExport(
            f"The settlement files in {folder} do not hold the records that were written"
        )
    if prefixes:
        ExportLog(spark, log).append(
            list(prefixes.values()), "operator_settlement", run_at
        )
    return totals


def operator_settlement_export(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    run_time: time = RUN_TIME,
    folder: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Run the operator settlement export with a log in the same folder, and return its control totals."""
    folder = output_folder(spark, folder, "settlements")
    run_at = datetime.combine(run_date, run_time)
    return export_operator_settlements(
        spark,
        source,
        folder=folder,
        log=default_log_path(folder),
        run_at=run_at,
        max_file_bytes=max_file_bytes,
    )


def _compute_control_totals(spark: SparkSession, files: list[str]) -> DataFrame:
    group_id = (
        regexp_extract("file_name", r"^group_(-?\d+)_", 1)
        .cast("long")
        .alias("group_id")
    )
    sort_key = struct("posted_at", "transaction_id")
    records = read_csv(spark, files, SETTLEMENT_SCHEMA, SEMICOLON_SEPARATED).groupBy(
        group_id
    )
    sizes = file_sizes(spark, files).groupBy(group_id)
    record_stats = records.agg(
        count("*").alias("record_count"),
        sum_amounts_or_zero("amount").alias("amount"),
        F.min(sort_key)["transaction_id"].alias("first_transaction_id"),
        F.max(sort_key)["transaction_id"].alias("last_transaction_id"),
    )
    file_stats = sizes.agg(
        count("*").cast("int").alias("file_count"),
        F.sum("byte_count").alias("byte_count"),
        F.max("byte_count").alias("largest_file_bytes"),
    )
    return record_stats.join(file_stats, "group_id")
