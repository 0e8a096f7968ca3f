"""Tests for customer statements, operator settlements and the monthly close."""

import csv
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    to_sorted_tuples,
)
from tests.support.faults import stops_at, expect_failure_at_commit
from tests.support.tables import add_file, parse_timestamp, parse_date
from tollmark.files import Folder
from tollmark.jobs.month_close import (
    BOOKING_SCHEMA,
    close_replacement_months,
    replacement_month_close,
)
from tollmark.jobs.settlements import operator_settlement_export
from tollmark.jobs.statements import customer_monthly_statements
from tollmark.plans.replacements.billing import replacement_billing
from tollmark.settings import BANK_OFFER
from tollmark.sinks.export_log import ExportLog, default_log_path
from tollmark.sinks.tables import open_table, read_stored_table
from tollmark.sources import SCHEMAS, SchemaMismatch, read_table


def test_statements_and_quarantine_are_overwritten_per_month(spark, tables, tmp_path):
    def make_charge(txn_id, subscription_id, posted_at, amount):
        return dict(
            transaction_id=txn_id,
            subscription_id=subscription_id,
            posted_at=posted_at,
            amount=Decimal(amount),
        )

    jan_15 = parse_timestamp("2024-01-15")
    subscription = dict(subscription_id=1, customer_id=7, monthly_fee=Decimal(20))
    source = tables(
        activations=[
            dict(
                subscription,
                activated_at=parse_timestamp("2024-01-01"),
                cancelled_at=parse_timestamp("2024-02-01"),
            )
        ],
        parking_stays=[dict(transaction_id=1)] * 2,
        tag_transactions=[
            *map(
                make_charge,
                range(1, 6),
                [1, 1, 1, 2, 1],
                [jan_15, jan_15, jan_15, jan_15, None],
                [5, 3, -1, 9, 9],
            )
        ],
    )
    expected = [
        (7, parse_date("2024-01-01"), 0, 0, 3, 5, 3, -1, 7),
        (7, parse_date("2024-02-01"), 1, 20, 0, 0, 0, 0, 20),
    ]
    assert (
        to_sorted_tuples(customer_monthly_statements(spark, source, folder=tmp_path))
        == expected
    )

    add_file(
        source,
        "tag_transactions",
        [
            make_charge(6, 1, jan_15, 100),
            make_charge(7, 1, parse_timestamp("2024-02-29"), 2),
        ],
    )
    february_range = dict(
        first_month=parse_date("2024-02-01"), last_month=parse_date("2024-02-01")
    )
    assert (
        customer_monthly_statements(spark, source, folder=tmp_path, **february_range)
        .first()
        .total_due
        == 22
    )
    assert to_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/statements").select("total_due")
    ) == [(7,), (22,)]
    quarantine_df = read_stored_table(spark, f"{tmp_path}/quarantine").select(
        "transaction_id", "reason"
    )
    assert to_sorted_tuples(quarantine_df) == [(4, "no_owner"), (5, "no_posting_time")]


def test_settlement_files_are_sorted_and_filled_to_size_limit_per_operator(
    spark, sample, tmp_path
):
    totals_df = operator_settlement_export(
        spark, sample, folder=tmp_path, max_file_bytes=50_000
    )
    assert_matches_definition(
        totals_df.select(totals_df.columns[:5]), "settlement_totals", sample
    )
    assert max(row.file_count for row in totals_df.collect()) > 2
    for row in totals_df.collect():
        files = sorted(tmp_path.glob(f"group_{row.group_id}_20240820_*.csv"))
        sizes = [path.stat().st_size for path in files]
        assert (len(sizes), sum(sizes), max(sizes)) == row[5:] and max(sizes) <= 50_000
        lines_per_file = [
            path.read_text().splitlines(keepends=True)[1:] for path in files
        ]
        max_line_bytes = max(
            len(line.encode()) for lines in lines_per_file for line in lines
        )
        assert all(size >= 50_000 - 2 * max_line_bytes for size in sizes[:-1])
        sort_keys = [
            (fields[1], int(fields[0]))
            for lines in lines_per_file
            for fields in csv.reader(lines, delimiter=";")
        ]
        assert sort_keys == sorted(sort_keys) and len(sort_keys) == row.record_count


def test_settlements_are_logged_only_when_complete(spark, awkward, empty, tmp_path):
    log = ExportLog(spark, default_log_path(tmp_path))
    assert operator_settlement_export(spark, empty, folder=tmp_path).isEmpty()
    with stops_at(Folder, "move_in", call=2):
        operator_settlement_export(spark, awkward, folder=tmp_path)
    assert log.read().isEmpty()
    totals_df = operator_settlement_export(spark, awkward, folder=tmp_path)
    assert_matches_definition(
        totals_df.select(totals_df.columns[:5]), "settlement_totals", awkward
    )
    assert (
        to_sorted_tuples(totals_df.select("file_count")) == [(1,)] * log.read().count()
    )


def test_month_close_matches_sequential_monthly_billing(spark, awkward, tmp_path):
    offer = replace(BANK_OFFER, started_on=parse_date("2024-07-01"))
    job_kwargs = dict(folder=str(tmp_path), offer=offer)
    with expect_failure_at_commit(after=True):
        close_replacement_months(
            spark, awkward, run_at=parse_timestamp("2024-08-05"), **job_kwargs
        )
    booked_df = replacement_month_close(
        spark, awkward, run_date=parse_date("2024-11-01"), **job_kwargs
    )
    assert open_table(spark, tmp_path).batches() == [
        "2024-07-01",
        "2024-08-01",
        "2024-09-01",
        "2024-10-01",
    ]

    source = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    for month in (7, 8, 9):
        source["replacement_history"] = booked_df.filter(f"month < {month}")
        billed_df = replacement_billing(
            spark, source, run_date=parse_date(f"2024-{month + 1:02}-01"), offer=offer
        )
        assert_same_rows(
            booked_df.filter(f"month = {month}"),
            billed_df.select(*BOOKING_SCHEMA.names).distinct(),
        )
    assert booked_df.select("month").distinct().count() > 1
    assert (
        close_replacement_months(
            spark, awkward, run_at=parse_timestamp("2024-11-30"), **job_kwargs
        ).inputFiles()
        == booked_df.inputFiles()
    )


@pytest.mark.parametrize("job", [replacement_billing, replacement_month_close])
def test_billing_rejects_source_with_missing_column(spark, awkward, job):
    source = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    with pytest.raises(SchemaMismatch, match="card_bin is missing"):
        job(spark, source | {"payment_cards": source["payment_cards"].drop("card_bin")})
