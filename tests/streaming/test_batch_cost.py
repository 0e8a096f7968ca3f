"""Test that micro-batch read and shuffle costs scale with the batch, not the stored history."""

import os
from datetime import timedelta

import pytest

from tests.support.compare import assert_matches_definition
from tests.support.tables import add_file, parse_timestamp
from tollmark.catalog import STREAMS
from tollmark.sources import read_stream
from tollmark.streaming.runner import deduplicate_stream


def append_source_files(source, record_ids):
    """Append a parking charge and a shipped, activated order for each ID, using a distinct date per ID."""
    timestamps = {
        n: parse_timestamp("2024-01-01 12:00") + timedelta(days=15 * n)
        for n in record_ids
    }
    rows_by_table = {
        "tag_transactions": [
            dict(transaction_id=n, subscription_id=1, posted_at=ts)
            for n, ts in timestamps.items()
        ],
        "parking_stays": [
            dict(transaction_id=n, merchant_id=1, entered_at=ts)
            for n, ts in timestamps.items()
        ],
        "tag_orders": [
            dict(order_number=n, status=6, ordered_at=ts)
            for n, ts in timestamps.items()
        ],
        "order_shipments": [
            dict(integration_id=n, order_number=n, nfc_codes=[f"T{n}"])
            for n in timestamps
        ],
        "activations": [
            dict(subscription_id=n, nfc_code=f"T{n}", activated_at=ts)
            for n, ts in timestamps.items()
        ],
    }
    for name, table_rows in rows_by_table.items():
        add_file(source, name, table_rows)


@pytest.mark.parametrize(
    "name", ["stream_order_progress", "stream_trip_sessions", "stream_parking_feed"]
)
def test_small_batch_reads_few_stored_files(spark, tables, configure, tmp_path, name):
    configure({"spark.sql.shuffle.partitions": "2"})
    source = tables(
        merchants=[dict(merchant_id=1, group_id=30)],
        subscriptions=[dict(subscription_id=1)],
    )
    append_source_files(
        source, [record_id for record_id in range(50) if record_id != 7]
    )
    STREAMS[name](spark, source, folder=tmp_path)
    stored_files = list(tmp_path.rglob("*.parquet"))
    for path in stored_files:
        os.utime(path, (0, path.stat().st_mtime))

    append_source_files(source, [7])
    result_df = STREAMS[name](spark, source, folder=tmp_path)
    num_files_read = sum(path.stat().st_atime > 0 for path in stored_files)
    assert_matches_definition(result_df, name, source)
    if not any(path.stat().st_atime for path in stored_files):
        pytest.skip("the file system does not record reads")
    assert len(stored_files) > 20 and num_files_read <= len(stored_files) / 10


def test_deduplicates_within_input_partitions_before_global_deduplication(
    spark, tables, configure, tmp_path
):
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.files.maxPartitionBytes": "1m"}
    )
    source = tables()
    for _ in range(4):
        add_file(source, "tag_transactions", [dict(transaction_id=1)] * 500)
    deduplicated_df = deduplicate_stream(
        read_stream(spark, source, "tag_transactions"), ["transaction_id"]
    )
    query = (
        deduplicated_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path))
    )
    query.awaitTermination()
    assert [
        operator.numRowsUpdated for operator in query.recentProgress[0].stateOperators
    ] == [1, 4]
