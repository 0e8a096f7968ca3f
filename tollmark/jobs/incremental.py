"""Tables that are updated incrementally in monthly batches.

Each batch is identified by its month and a checksum of its rows, and that name is committed with the data. A run
therefore processes only the months that are new or have changed since they were last applied.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tollmark.functions.dates import day_of, month_of, month_start
from tollmark.functions.money import TOTAL_TYPE, sum_amounts
from tollmark.operators.joins import semi_join, union_by_name
from tollmark.plans.billing.billable import PERIOD_COLUMNS
from tollmark.plans.ledger.charges import read_charges
from tollmark.plans.parking.stays import read_first_entries
from tollmark.plans.replacements.billing import price_orders
from tollmark.plans.replacements.orders import BillingRun
from tollmark.settings import BANK_OFFER, RUN_DATE, Offer
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import SCHEMAS, Source, read_table
from tollmark.sources.schemas import DATE, INT, LONG, TEXT, struct_schema
from tollmark.workspace import materialize, output_folder, working_data

# ``order_date`` is stored as the tie-breaker for rows with the same reference date.
TAG_STATE_SCHEMA = struct_schema(
    tag_id=LONG,
    first_seen=DATE,
    last_seen=DATE,
    subscription_id=LONG,
    plan=TEXT,
    tag_status=TEXT,
    is_billable=INT,
    order_date=DATE,
)
DAILY_REVENUE_SCHEMA = struct_schema(
    day=DATE,
    merchant_id=LONG,
    transaction_count=LONG,
    amount=TOTAL_TYPE,
    late_count=LONG,
    entry_month=DATE,
)
_CONTRIBUTION_SCHEMA = StructType([*DAILY_REVENUE_SCHEMA]).add("posting_month", DATE)
_TAG_ATTRIBUTES = ["subscription_id", "plan", "tag_status", "is_billable"]


def replacement_history_refresh(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER,
    folder: str | None = None,
) -> DataFrame:
    """Write the billing month's replacements to the history table in ``folder``, and return the full table.

    The first run seeds the table from the source history, which is never modified. From then on billing uses this
    table for its lookback. Only the billing month's partition is overwritten, even if the new result is empty.
    """
    name = "replacement_history"
    history = PartitionedTable(
        spark, output_folder(spark, folder, name), SCHEMAS[name], PERIOD_COLUMNS
    )
    if history.is_new():
        history.replace(read_table(spark, source, name))
    run = BillingRun(spark, source, run_date, offer)
    period = {"year": run.month.year, "month": run.month.month}
    with working_data():
        bookings = price_orders(run, history.read()).withColumns(
            {key: lit(value) for key, value in period.items()}
        )
        history.replace(
            bookings.select(*SCHEMAS[name].names).distinct(),
            also=[tuple(period.values())],
        )
    return history.read()


def tag_state_upsert(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Upsert monthly snapshots that are new or have gained rows into the tag state table, and return the table.

    A snapshot contains nearly every tag, so the table is fully rewritten, once for all pending months.
    """
    table = PartitionedTable(
        spark, output_folder(spark, folder, "tag_state"), TAG_STATE_SCHEMA
    )
    history = read_table(spark, source, "billing_history")
    snapshots = history.select(
        "tag_id", "reference_date", "order_date", *_TAG_ATTRIBUTES
    )
    batches = _compute_batch_names("snapshot", snapshots, "reference_date")
    if pending_months := _get_batch_months(
        "snapshot", batches.difference(table.batches())
    ):
        merge_snapshots(
            table,
            snapshots.filter(_in_months("reference_date", pending_months)),
            batches,
        )
    return table.read().drop("order_date")


def merge_snapshots(
    table: PartitionedTable, snapshot: DataFrame, batches: Iterable[str]
) -> None:
    """Insert new tags, update existing ones unless the table has newer state, and record ``batches`` as merged."""
    updates = (
        snapshot.dropna(subset=["tag_id", "reference_date"])
        .withColumns(
            {"first_seen": col("reference_date"), "last_seen": col("reference_date")}
        )
        .select(*TAG_STATE_SCHEMA.names)
    )
    tie_breakers = [
        key for name in _TAG_ATTRIBUTES for key in (col(name).isNull(), col(name))
    ]
    precedence = struct(
        -unix_date("last_seen"), -unix_date("order_date"), *tie_breakers, "order_date"
    )
    merged = (
        table.read()
        .unionByName(updates)
        .groupBy("tag_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(precedence).alias("state"),
        )
    )
    table.replace(merged.select("*", "state.*"), remember=sorted(batches))


def parking_revenue_incremental(
    spark: SparkSession,
    source: Source,
    *,
    open_month: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update the daily revenue table from changed charges and stays, and return it.

    Revenue is attributed to the entry date, so a late posting restates a previously reported day. Partial aggregates
    per posting month are stored in ``<folder>/contributions``. Only changed months are rejoined, and only the
    affected entry months are rewritten. Postings from ``open_month`` onwards are excluded.
    """
    path = output_folder(spark, folder, "daily_revenue")
    table = PartitionedTable(spark, path, DAILY_REVENUE_SCHEMA, ["entry_month"])
    contributions = PartitionedTable(
        spark, f"{path}/contributions", _CONTRIBUTION_SCHEMA, ["posting_month"]
    )
    is_closed = col("posted_at") < month_start(open_month) if open_month else lit(True)
    ledger = (
        read_table(spark, source, "tag_transactions")
        .filter(is_closed)
        .drop("subscription_id")
    )
    stays = read_table(spark, source, "parking_stays").select(
        "transaction_id", "merchant_id", "entered_at"
    )

    batches = _compute_batch_names(
        "charges", ledger, "posted_at"
    ) | _compute_batch_names("stays", stays, "entered_at")
    if changed_batches := batches.symmetric_difference(contributions.batches()):
        existing = contributions.read()
        months = _get_batch_months("charges", changed_batches)
        if (
            entry_months := _get_batch_months("stays", changed_batches)
        ) and not contributions.is_new():
            stay_charges = semi_join(
                ledger,
                stays.filter(_in_months("entered_at", entry_months)),
                ["transaction_id"],
            )
            months |= _get_distinct_months(stay_charges, "posted_at")
            months |= _get_distinct_months(
                existing.filter(_in_months("day", entry_months)), "posting_month"
            )
        with working_data():
            recomputed = materialize(
                _compute_revenue_contributions(spark, source, months)
            )
            is_stale = _in_months("posting_month", months)
            affected_months = _get_distinct_months(
                union_by_name(recomputed, existing.filter(is_stale)), "day"
            )
            _rebuild_daily_revenue(
                table,
                union_by_name(recomputed, existing.filter(~is_stale)),
                affected_months,
            )
            # Commit the contributions last, so that an interrupted run is retried from the same state.
            contributions.replace(
                recomputed, also=zip(months), remember=sorted(batches)
            )
    return table.read().drop("entry_month")


def _compute_revenue_contributions(
    spark: SparkSession, source: Source, posting_months: set[str]
) -> DataFrame:
    return (
        read_charges(spark, source, _in_months("posted_at", posting_months))
        .join(read_first_entries(spark, source), "transaction_id")
        .groupBy(
            month_of("posted_at").alias("posting_month"),
            day_of("entered_at").alias("day"),
            "merchant_id",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts("amount").alias("amount"),
            count_if(month_of("posted_at") > month_of("entered_at")).alias(
                "late_count"
            ),
        )
        .withColumn("entry_month", month_of("day"))
    )


def _rebuild_daily_revenue(
    table: PartitionedTable, contributions: DataFrame, entry_months: set[str]
) -> None:
    grouped = contributions.filter(_in_months("day", entry_months)).groupBy(
        "entry_month", "day", "merchant_id"
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("transaction_count", "amount", "late_count")
    ]
    table.replace(grouped.agg(*sums), also=zip(entry_months))


def _compute_batch_names(kind: str, df: DataFrame, time_col: str) -> set[str]:
    """Return a batch name per month that changes when any of its rows do. Needs a scan, but shuffles only totals."""
    checksum = F.sum(
        xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    )
    monthly_stats = (
        df.filter(col(time_col).isNotNull())
        .groupBy(_format_month(time_col))
        .agg(F.count("*"), checksum)
    )
    return {
        f"{kind} {month} {count} {digest}"
        for month, count, digest in monthly_stats.collect()
    }


def _get_batch_months(kind: str, batches: set[str]) -> set[str]:
    return {name.split()[1] for name in batches if name.startswith(kind)}


def _get_distinct_months(df: DataFrame, time_col: str) -> set[str]:
    return {
        month
        for (month,) in df.select(_format_month(time_col)).distinct().collect()
        if month
    }


def _in_months(col_name: str, months: set[str]) -> Column:
    """Build a filter for the given months. The lower bound is redundant, but enables predicate pushdown."""
    return _format_month(col_name).isin(sorted(months)) & (
        col(col_name) >= lit(min(months, default=None)).cast("date")
    )


def _format_month(time_col: str) -> Column:
    return month_of(time_col).cast("string")
