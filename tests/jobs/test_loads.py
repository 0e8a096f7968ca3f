"""Tests for load jobs and their quarantine tables. Documents, card prefixes and malformed records are synthetic."""

from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.jobs.loads import (
    BILLING_FILE_COLUMNS,
    billing_snapshot_load,
    ingest_billing_files,
    order_validation,
)
from tollmark.sinks.tables import read_stored_table
from tollmark.sources import SchemaMismatch, read_table

HEADER = ";".join(BILLING_FILE_COLUMNS)


def make_snapshot(month, tag=1, **overrides):
    return (
        dict(
            tag_id=tag,
            year=2024,
            month=month,
            reference_date=parse_date(f"2024-{month:02d}-01"),
        )
        | overrides
    )


def order(order_number, **overrides):
    return (
        dict(
            order_number=order_number,
            ordered_at=parse_timestamp("2024-01-01"),
            document="000.000.001-91",
        )
        | overrides
    )


def test_reload_overwrites_only_reloaded_period_in_snapshots_and_quarantine(
    spark, tables, tmp_path
):
    initial_source = tables(
        billing_history=[
            make_snapshot(1),
            make_snapshot(1),
            make_snapshot(2),
            make_snapshot(2, tag=None),
        ]
    )
    corrected_source = tables(
        billing_history=[make_snapshot(2, tag=7), make_snapshot(2, tag=8)]
    )
    billing_snapshot_load(spark, initial_source, folder=tmp_path)
    for _ in range(2):
        counts_df = billing_snapshot_load(
            spark, corrected_source, folder=tmp_path
        ).select("month", "verdict", "row_count")
        assert to_sorted_tuples(counts_df) == [
            (1, "duplicate", 1),
            (1, "loaded", 1),
            (2, "loaded", 2),
        ]
    loaded_df = read_stored_table(spark, f"{tmp_path}/snapshots")
    assert to_sorted_tuples(loaded_df.select("month", "tag_id")) == [
        (1, 1),
        (2, 7),
        (2, 8),
    ]


@pytest.mark.parametrize(
    ("load", "table"),
    [(billing_snapshot_load, "billing_history"), (order_validation, "tag_orders")],
)
def test_schema_drift_fails_load_before_writing(spark, sample, tmp_path, load, table):
    with pytest.raises(SchemaMismatch, match="channel is missing"):
        load(
            spark,
            {table: read_table(spark, sample, table).drop("channel")},
            folder=tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_deduplicates_valid_orders_and_quarantines_all_invalid_rows(
    spark, tables, tmp_path
):
    order_validation(
        spark, tables(tag_orders=[order(8), order(9, amount_cents=-1)]), folder=tmp_path
    )
    orders = [
        order(1),
        order(1),
        order(2, web_tags=[]),
        order(2),
        *[order(3, document="00000000191\n")] * 2,
    ]
    order_validation(spark, tables(tag_orders=orders), folder=tmp_path)

    assert to_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/clean").select("order_number")
    ) == [(1,)]
    quarantine_df = read_stored_table(spark, f"{tmp_path}/quarantine").select(
        "order_number", "verdict"
    )
    assert to_sorted_tuples(quarantine_df) == [
        *[(2, "conflicting_rows")] * 2,
        *[(3, "bad_document")] * 2,
    ]


def test_malformed_records_are_quarantined_with_their_raw_values(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = [
        '1;20240101;"a;""b""\nc";0990;;""; App ;4.10;007;1',
        "2;00000000;;;;;;n/a;;1",
        "3;20240101;;;20240230;;;4.10;;1",
        "4;20240101;;;;;;4.105;;1",
        "5;20240101;;;;;;4.10;;yes",
        "6;20240101",
        "7;20240101;;;;;;4.10;;1;surplus",
    ]
    (tmp_path / "inbox" / "a.csv").write_text("\n".join([HEADER, *lines]))
    (tmp_path / "inbox" / "windows.csv").write_bytes(
        f"{HEADER}\r\n8;20240101;;;;;;1;;0\r\n".encode()
    )
    loaded_df = ingest_billing_files(spark, f"{tmp_path}/inbox", folder=tmp_path)

    assert to_sorted_tuples(loaded_df) == [
        (
            1,
            parse_date("2024-01-01"),
            'a;"b"\nc',
            "0990",
            None,
            "",
            " App ",
            Decimal("4.10"),
            "007",
            1,
        ),
        (
            8,
            parse_date("2024-01-01"),
            None,
            None,
            None,
            None,
            None,
            Decimal("1.00"),
            None,
            0,
        ),
    ]
    quarantine_df = read_stored_table(spark, f"{tmp_path}/quarantine")
    assert to_sorted_tuples(
        quarantine_df.select("tag_id", "failing_column", "remuneration")
    ) == [
        ("2", "reference_date", "n/a"),
        ("3", "order_date", "4.10"),
        ("4", "remuneration", "4.105"),
        ("5", "is_billable", "4.10"),
        ("6", "(record)", None),
        ("7", "(record)", "4.10"),
    ]


def test_validates_header_of_every_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    swapped_header = HEADER.replace("plan;channel", "channel;plan")
    for name, header in [("good.csv", HEADER), ("swapped.csv", swapped_header)]:
        (tmp_path / "inbox" / name).write_text(f"{header}\n1;20240101;;;;;;4.10;;1\n")
    with pytest.raises(Exception, match="swapped.csv"):
        ingest_billing_files(spark, f"{tmp_path}/inbox", folder=tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]
