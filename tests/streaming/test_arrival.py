"""Test that streaming output is independent of arrival order and of where a failure occurs."""

import shutil
import threading
import time
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_definition, to_sorted_tuples
from tests.support.faults import expect_failure_at_commit
from tests.support.generator import generate_edge_case_tables
from tests.support.tables import add_file, parse_timestamp
from tollmark.catalog import STREAMS
from tollmark.sinks.tables import open_table, read_stored_table
from tollmark.streaming.orders import stream_order_progress
from tollmark.streaming.runner import CheckpointMismatch, TriggerConfig
from tollmark.streaming.usage import stream_subscription_totals, stream_trip_sessions

STATIC_TABLES = ("merchants", "subscriptions", "offer_criteria")


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_input_and_failures_before_and_after_commit(
    spark, tables, tmp_path, name
):
    rows_by_table = generate_edge_case_tables(seed=4)
    source = tables(**{table: rows_by_table.pop(table) for table in STATIC_TABLES})

    def append_batch(batch_index):
        for table, table_rows in rows_by_table.items():
            add_file(source, table, table_rows[batch_index::4])

    append_batch(0)
    STREAMS[name](spark, source, folder=tmp_path)
    append_batch(1)
    for fail_after_commit in (False, True):
        with expect_failure_at_commit(after=fail_after_commit):
            STREAMS[name](spark, source, folder=tmp_path)
    append_batch(2)
    append_batch(3)
    result_df = STREAMS[name](
        spark, source, folder=tmp_path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_matches_definition(result_df, name, source)
    assert_matches_definition(
        read_stored_table(spark, f"{tmp_path}/table").select(*result_df.columns),
        name,
        source,
    )


def test_rejects_existing_table_without_checkpoint(spark, tables, tmp_path):
    source = tables(tag_transactions=[dict(transaction_id=1)])
    stream_subscription_totals(spark, source, folder=tmp_path / "first")
    shutil.copytree(tmp_path / "first" / "table", tmp_path / "restored" / "table")
    with pytest.raises(CheckpointMismatch):
        stream_subscription_totals(spark, source, folder=tmp_path / "restored")


def test_order_progress_recovers_from_failure_between_table_commits(
    spark, tables, tmp_path
):
    rows_by_table = generate_edge_case_tables(seed=5)
    source = tables()
    for batch_index in range(3):
        for table in ("tag_orders", "order_shipments", "activations"):
            add_file(source, table, rows_by_table[table][batch_index::3])
        with expect_failure_at_commit(call=batch_index + 1):
            stream_order_progress(spark, source, folder=tmp_path)
        progress_df = stream_order_progress(spark, source, folder=tmp_path)
    assert_matches_definition(progress_df, "stream_order_progress", source)


def test_superseded_trips_stay_deleted_after_compaction(spark, tables, tmp_path):
    charges = generate_edge_case_tables(seed=6, size=1500)["tag_transactions"]
    source = tables()
    for batch_index in range(17):
        add_file(source, "tag_transactions", charges[batch_index::17])
    trips_df = stream_trip_sessions(
        spark, source, folder=tmp_path, pace=TriggerConfig(files_per_batch=1)
    )
    assert open_table(spark, f"{tmp_path}/table").obsolete_folders()
    assert_matches_definition(trips_df, "stream_trip_sessions", source)


def test_late_arriving_charge_merges_two_trip_sessions(spark, tables, tmp_path):
    def make_charge(transaction_id, posted_at):
        return dict(
            transaction_id=transaction_id,
            subscription_id=1,
            posted_at=parse_timestamp(posted_at),
            amount=Decimal(1),
        )

    charges = [
        make_charge(1, "2024-01-01 10:00"),
        make_charge(2, "2024-01-01 12:00"),
        make_charge(3, "2024-08-01"),
    ]
    source = tables(tag_transactions=charges)
    assert stream_trip_sessions(spark, source, folder=tmp_path).count() == 3
    add_file(
        source,
        "tag_transactions",
        [make_charge(4, "2024-01-01 11:00"), make_charge(1, "2024-01-01 10:00")],
    )
    assert to_sorted_tuples(stream_trip_sessions(spark, source, folder=tmp_path)) == [
        (
            1,
            parse_timestamp("2024-01-01 10:00"),
            parse_timestamp("2024-01-01 12:00"),
            3,
            3,
        ),
        (1, parse_timestamp("2024-08-01"), parse_timestamp("2024-08-01"), 1, 1),
    ]
    assert (
        spark.read.parquet(
            *read_stored_table(spark, f"{tmp_path}/table").inputFiles()
        ).count()
        == 2
    )


def test_order_progress_includes_events_received_before_order(spark, tables, tmp_path):
    source = tables(
        activations=[
            dict(
                subscription_id=1,
                nfc_code="ab",
                activated_at=parse_timestamp("2024-01-05"),
            )
        ]
    )
    events = [
        ("order_shipments", dict(integration_id=1, order_number=7), []),
        (
            "tag_orders",
            dict(order_number=7, status=6, ordered_at=parse_timestamp("2024-01-06")),
            [("handed_off",)],
        ),
        (
            "order_shipments",
            dict(integration_id=1, order_number=7, shipment_id=1, nfc_codes=["AB"]),
            [("shipped",)],
        ),
        (
            "tag_orders",
            dict(order_number=7, status=3, ordered_at=parse_timestamp("2024-01-05")),
            [("activated",)],
        ),
    ]
    for table, row, expected_stages in events:
        add_file(source, table, [row])
        assert (
            to_sorted_tuples(
                stream_order_progress(spark, source, folder=tmp_path).select("stage")
            )
            == expected_stages
        )


def test_stream_keeps_running_with_trigger_interval(spark, tables, tmp_path):
    source = tables(tag_transactions=[dict(transaction_id=1)])
    options = dict(folder=tmp_path, pace=TriggerConfig(interval="1 second"))
    stream_thread = threading.Thread(
        target=stream_subscription_totals, args=(spark, source), kwargs=options
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    stream_thread.start()
    try:
        wait_for_batch(0)
        add_file(
            source, "tag_transactions", [dict(transaction_id=1), dict(transaction_id=2)]
        )
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert to_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/table").select("transaction_count")
    ) == [(2,)]
