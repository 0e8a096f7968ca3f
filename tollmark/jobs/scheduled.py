"""The sponsor's two daily exports and the job that orchestrates them.

An export is logged only after it has been read back and its row count verified, so a restarted run can use the log
to skip completed exports.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, substr

from tollmark.files import normalize_path
from tollmark.operators.joins import union_by_name
from tollmark.plans.billing.billable import TAG_LINE_SCHEMA, billable_tags
from tollmark.plans.orders.funnel import FUNNEL_SCHEMA, order_funnel
from tollmark.settings import BANK_OFFER, RUN_DATE, RUN_TIME, Offer
from tollmark.sinks.export_log import ExportLog, default_log_path
from tollmark.sinks.exports import (
    MAX_FILE_BYTES,
    IncompleteExport,
    dated_prefix,
    export_csv,
    read_export,
)
from tollmark.sources import Source, check_tables
from tollmark.sources.delimited import COMMA_SEPARATED
from tollmark.workspace import output_folder, working_data

BILLABLE_TAGS = "billable_tags"
ORDER_FUNNEL = "order_funnel"
_SUBFOLDERS = {BILLABLE_TAGS: "staff", ORDER_FUNNEL: "orders"}


def billable_tags_prefix(folder: str, run_date: date) -> str:
    """Return the billable tags prefix. On the 1st, files are dated the previous month but contain the run month."""
    return dated_prefix(folder, run_date, "active_inactive")


def order_funnel_prefixes(folder: str, run_date: date) -> list[str]:
    """Return the order funnel prefixes: the archive copy first, then the delivery copy."""
    return [
        dated_prefix(folder, run_date, "order_funnel"),
        dated_prefix(f"{folder}/tmp", run_date, "order_tags-"),
    ]


def export_billable_tags(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date,
    run_time: time,
    folder: str,
    log: str,
    offer: Offer = BANK_OFFER,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Export the run month's billable tags, log the export and return a status message."""
    check_tables(spark, source, "billing_history")
    prefix = billable_tags_prefix(folder, run_date)
    count = _write_exports(
        billable_tags(spark, source, run_date=run_date, offer=offer),
        [prefix],
        [],
        max_file_bytes,
    )
    ExportLog(spark, log).append(
        [prefix], BILLABLE_TAGS, datetime.combine(run_date, run_time)
    )
    return f"Exported {count} billable tags to {prefix}"


def export_order_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date,
    run_time: time,
    folder: str,
    log: str,
    offer: Offer = BANK_OFFER,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Export both copies of the order funnel, newest order first, log the archive copy and return a status message."""
    check_tables(spark, source, "tag_orders", "order_shipments", "activations")
    prefixes = order_funnel_prefixes(folder, run_date)
    with working_data():
        funnel = order_funnel(spark, source, run_date=run_date, offer=offer)
        count = _write_exports(funnel, prefixes, [desc("seq")], max_file_bytes)
    ExportLog(spark, log).append(
        prefixes[:1], ORDER_FUNNEL, datetime.combine(run_date, run_time)
    )
    return f"Exported {count} orders to {' and '.join(prefixes)}"


def run_daily_exports(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date,
    run_time: time,
    folder: str,
    log: str,
    offer: Offer = BANK_OFFER,
    stop_after: str | None = None,
) -> str:
    """Run the daily exports, skipping any that are already logged, and return a status line for each.

    ``stop_after`` ends the run early, after the export with that label.
    """
    run_kwargs = {
        "run_date": run_date,
        "run_time": run_time,
        "log": log,
        "offer": offer,
    }
    tags_prefix, funnel_prefix, _ = _get_daily_prefixes(folder, run_date)
    pending = ExportLog(spark, log).pending([tags_prefix, funnel_prefix])
    messages = []
    for label, prefix, export_fn in [
        (BILLABLE_TAGS, tags_prefix, export_billable_tags),
        (ORDER_FUNNEL, funnel_prefix, export_order_funnel),
    ]:
        if prefix in pending:
            messages.append(
                export_fn(
                    spark, source, folder=f"{folder}/{_SUBFOLDERS[label]}", **run_kwargs
                )
            )
        else:
            messages.append(f"Skipped {label}: {prefix} is already in the log")
        if label == stop_after:
            break
    return "\n".join(messages)


def reconcile_daily_exports(
    spark: SparkSession, *, run_date: date, folder: str, log: str
) -> DataFrame:
    """Return the exported row count and a log summary for each of the day's prefixes, relative to ``folder``."""
    log_entries = ExportLog(spark, log).read()
    schemas = [TAG_LINE_SCHEMA, FUNNEL_SCHEMA, FUNNEL_SCHEMA]
    counts = [
        read_export(spark, prefix, schema, COMMA_SEPARATED).agg(
            lit(prefix).alias("prefix"), F.count("*").alias("exported_rows")
        )
        for prefix, schema in zip(
            _get_daily_prefixes(folder, run_date), schemas, strict=True
        )
    ]
    return (
        union_by_name(*counts)
        .join(log_entries, "prefix", "left")
        .groupBy(
            substr("prefix", lit(len(normalize_path(folder)) + 2)).alias("prefix"),
            "exported_rows",
        )
        .agg(
            F.count("label").alias("log_rows"),
            *[F.max(name).alias(name) for name in ("label", "exported_at")],
        )
    )


def job_billable_tags(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = date(2024, 7, 1),
    run_time: time = RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Run the billable tags export with a log in the same folder, and return the exported records.

    The default run date is 1 July, so the files are dated 30 June and contain July's data.
    """
    folder = output_folder(spark, folder, BILLABLE_TAGS)
    export_billable_tags(
        spark,
        source,
        run_date=run_date,
        run_time=run_time,
        folder=folder,
        log=default_log_path(folder),
    )
    return read_export(
        spark, billable_tags_prefix(folder, run_date), TAG_LINE_SCHEMA, COMMA_SEPARATED
    )


def job_order_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    run_time: time = RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Run the order funnel export with a log in the same folder, and return the exported records."""
    folder = output_folder(spark, folder, ORDER_FUNNEL)
    export_order_funnel(
        spark,
        source,
        run_date=run_date,
        run_time=run_time,
        folder=folder,
        log=default_log_path(folder),
    )
    return read_export(
        spark,
        order_funnel_prefixes(folder, run_date)[0],
        FUNNEL_SCHEMA,
        COMMA_SEPARATED,
    )


def daily_export_run(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    run_time: time = RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Run the daily exports with a simulated outage and restart between them, then reconcile the files and log."""
    folder = output_folder(spark, folder, "daily_exports")
    run_kwargs = {
        "run_date": run_date,
        "folder": folder,
        "log": default_log_path(folder),
    }
    run_daily_exports(
        spark, source, run_time=run_time, stop_after=BILLABLE_TAGS, **run_kwargs
    )
    run_daily_exports(spark, source, run_time=run_time, **run_kwargs)
    return reconcile_daily_exports(spark, **run_kwargs)


def _get_daily_prefixes(folder: str, run_date: date) -> list[str]:
    return [
        billable_tags_prefix(f"{folder}/{_SUBFOLDERS[BILLABLE_TAGS]}", run_date),
        *order_funnel_prefixes(f"{folder}/{_SUBFOLDERS[ORDER_FUNNEL]}", run_date),
    ]


def _write_exports(
    df: DataFrame,
    prefixes: Sequence[str],
    order_by: Sequence[Column],
    max_file_bytes: int,
) -> int:
    expected_count = export_csv(
        df, prefixes, COMMA_SEPARATED, order=order_by, max_file_bytes=max_file_bytes
    )
    for prefix in prefixes:
        actual_count = read_export(
            df.sparkSession, prefix, df.schema, COMMA_SEPARATED
        ).count()
        if actual_count != expected_count:
            raise IncompleteExport(
                f"{prefix} holds {actual_count} records instead of {expected_count}"
            )
    return expected_count
