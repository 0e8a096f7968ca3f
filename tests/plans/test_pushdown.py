"""Test that scans of large tables use predicate pushdown, column pruning and bucketing."""

import re

import pytest

from tests.support.compare import assert_matches_definition, get_physical_plan
from tollmark.catalog import REPORTS
from tollmark.operators import partitions
from tollmark.plans.ledger.charges import read_charges
from tollmark.sources import SCHEMAS, read_table


@pytest.mark.parametrize(
    ("report", "table", "pushed_filter", "unread_column"),
    [
        (
            "parking_revenue",
            "parking_stays",
            "GreaterThanOrEqual(reference_date,2024-01-01)",
            "entered_at",
        ),
        (
            "month_coverage",
            "tag_transactions",
            "GreaterThanOrEqual(posted_at,2024-05-01T00:00)",
            "amount",
        ),
        (
            "parking_feed",
            "parking_stays",
            "GreaterThanOrEqual(entered_at,2024-01-01T00:00)",
            "discount",
        ),
        (
            "billable_tags",
            "billing_history",
            "EqualNullSafe(month,8)",
            "root_subscription_id",
        ),
        (
            "replacement_cohorts",
            "billing_history",
            "GreaterThanOrEqual(reference_date,2023-03-01)",
            "channel",
        ),
        ("approved_orders", "tag_orders", "EqualTo(status,6)", "customer_origin"),
        (
            "dormant_billable_tags",
            "tag_transactions",
            "LessThan(posted_at,2024-08-21T00:00)",
            "amount",
        ),
        ("merchant_month_gaps", "tag_transactions", "", "subscription_id"),
    ],
)
def test_scan_pushes_down_filters_and_prunes_columns(
    spark, sample, configure, report, table, pushed_filter, unread_column
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = [
        line
        for line in get_physical_plan(REPORTS[report](spark, sample)).splitlines()
        if f"{table}.parquet" in line
    ]
    assert scans
    for scan in scans:
        filters, read_schema = re.search(
            r"PushedFilters: (.*), ReadSchema: (.*)", scan
        ).groups()
        assert pushed_filter in filters
        assert unread_column not in read_schema


@pytest.mark.parametrize(
    "report", ["parking_feed", "month_coverage", "parking_revenue"]
)
def test_broadcast_join_filters_ledger_before_shuffle(spark, sample, configure, report):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan_lines = get_physical_plan(REPORTS[report](spark, sample)).splitlines()
    (scan_index,) = [
        i for i, line in enumerate(plan_lines) if "tag_transactions.parquet" in line
    ]
    depths = [re.search(r"\w", line).start() for line in plan_lines[: scan_index + 1]]
    ancestors = []
    for i in reversed(range(scan_index)):
        if depths[i] < min(depths[i + 1 :]):
            ancestors.append(plan_lines[i])
    assert "BroadcastHashJoin" in next(
        line
        for line in ancestors
        if "Join" in line or "Exchange hashpartitioning" in line
    )


@pytest.fixture(scope="module")
def bucketed(spark, sample):
    source = {name: read_table(spark, sample, name) for name in SCHEMAS}
    for name in ("tag_transactions", "parking_stays"):
        source[name].write.bucketBy(8, "transaction_id").saveAsTable(f"bucketed_{name}")
        source[name] = f"spark_catalog.default.bucketed_{name}"
    return source


@pytest.mark.parametrize(
    "report",
    [
        "parking_revenue",
        "parking_revenue_rollup",
        "month_coverage",
        "parking_feed",
        "late_posting_profile",
    ],
)
def test_tables_bucketed_by_transaction_id_join_without_shuffle(
    spark, sample, bucketed, configure, report
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    result_df = REPORTS[report](spark, bucketed)
    plan = get_physical_plan(result_df)
    assert "SortMergeJoin [transaction_id" in plan
    assert "Exchange hashpartitioning(transaction_id" not in plan
    assert_matches_definition(result_df, report, sample)


def test_bucketed_ledger_is_not_shuffled_regardless_of_size(
    spark, bucketed, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    assert "Exchange" not in get_physical_plan(read_charges(spark, bucketed))
