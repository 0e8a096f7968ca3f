from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.support.compare import assert_matches_definition, to_sorted_tuples
from tests.support.faults import expect_failure_at_commit
from tests.support.generator import generate_edge_case_tables
from tests.support.tables import add_file, parse_timestamp, parse_date
from tollmark.jobs.incremental import (
    TAG_STATE_SCHEMA,
    merge_snapshots,
    parking_revenue_incremental,
    replacement_history_refresh,
    tag_state_upsert,
)
from tollmark.sinks.tables import PartitionedTable
from tollmark.sources import read_table


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "job", [tag_state_upsert, parking_revenue_incremental, replacement_history_refresh]
)
def test_rerun_recovers_from_failure_before_or_after_commit(
    spark, awkward, tmp_path, job, after
):
    with expect_failure_at_commit(
        call=1 if job is tag_state_upsert else 2, after=after
    ):
        job(spark, awkward, folder=tmp_path)
    assert_matches_definition(
        job(spark, awkward, folder=tmp_path), job.__name__, awkward
    )


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (tag_state_upsert, ["billing_history"]),
        (parking_revenue_incremental, ["tag_transactions", "parking_stays"]),
    ],
)
def test_applies_late_arriving_rows_to_processed_month(
    spark, tables, tmp_path, job, names
):
    rows_by_table = generate_edge_case_tables(seed=7)
    source = tables(**{name: rows_by_table[name][40:] for name in names})
    job(spark, source, folder=tmp_path)
    for name in names:
        add_file(source, name, rows_by_table[name][:40])
        assert_matches_definition(
            job(spark, source, folder=tmp_path), job.__name__, source
        )
    job(spark, source, folder=tmp_path)
    assert len(list(tmp_path.glob("version=*"))) == 1 + len(names)


def test_backdated_parking_stay_moves_charge_to_earlier_month(spark, tables, tmp_path):
    stay = dict(
        transaction_id=1, merchant_id=1, entered_at=parse_timestamp("2024-03-01")
    )
    source = tables(
        parking_stays=[stay],
        tag_transactions=[
            dict(transaction_id=1, posted_at=parse_timestamp("2024-04-01"))
        ],
    )
    parking_revenue_incremental(spark, source, folder=tmp_path)
    add_file(
        source, "parking_stays", [dict(stay, entered_at=parse_timestamp("2024-02-29"))]
    )
    assert to_sorted_tuples(
        parking_revenue_incremental(spark, source, folder=tmp_path)
    ) == [(parse_date("2024-02-29"), 1, 1, None, 1)]


def test_snapshot_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    table = PartitionedTable(spark, tmp_path, TAG_STATE_SCHEMA)
    history_df = read_table(spark, awkward, "billing_history")
    for attempt, bucket in enumerate([2, 0, 3, 2, 1]):
        merge_snapshots(
            table,
            history_df.filter(pmod(F.hash(*history_df.columns), 4) == bucket),
            [f"attempt-{attempt}"],
        )
    assert_matches_definition(
        table.read().drop("order_date"), "tag_state_upsert", awkward
    )


def test_sentinel_dates_are_batched_like_regular_dates(spark, tables):
    sentinel_dates = [parse_date("0001-01-01"), parse_date("9999-12-31")]
    source = tables(
        billing_history=[dict(tag_id=1, reference_date=day) for day in sentinel_dates]
    )
    assert to_sorted_tuples(
        tag_state_upsert(spark, source).select("first_seen", "last_seen")
    ) == [tuple(sentinel_dates)]


def test_late_transaction_updates_daily_revenue_and_rewrites_only_affected_partition(
    spark, tables, tmp_path
):
    entry_dates = {1: "2024-01-31", 2: "2024-02-10", 3: "2024-01-31"}
    source = tables(
        parking_stays=[
            dict(transaction_id=txn_id, merchant_id=1, entered_at=parse_timestamp(day))
            for txn_id, day in entry_dates.items()
        ],
        tag_transactions=[
            dict(transaction_id=txn_id, posted_at=parse_timestamp(entry_dates[txn_id]))
            for txn_id in (1, 2)
        ],
    )
    parking_revenue_incremental(spark, source, folder=tmp_path)
    add_file(
        source,
        "tag_transactions",
        [
            dict(
                transaction_id=3,
                posted_at=parse_timestamp("2024-03-02"),
                amount=Decimal(7),
            )
        ],
    )

    revenue_df = parking_revenue_incremental(spark, source, folder=tmp_path)
    assert to_sorted_tuples(revenue_df) == [
        (parse_date("2024-01-31"), 1, 2, 7, 1),
        (parse_date("2024-02-10"), 1, 1, None, 0),
    ]
    assert [
        len(list(tmp_path.glob(f"*/entry_month=2024-0{month}-01"))) for month in (1, 2)
    ] == [2, 1]


def test_open_month_is_skipped_until_complete(spark, tables, tmp_path):
    source = tables(
        parking_stays=[
            dict(
                transaction_id=txn_id,
                merchant_id=1,
                entered_at=parse_timestamp("2024-03-01"),
            )
            for txn_id in (1, 2)
        ],
        tag_transactions=[
            dict(transaction_id=1, posted_at=parse_timestamp("2024-03-01"))
        ],
    )
    assert parking_revenue_incremental(
        spark, source, open_month=parse_date("2024-03-15"), folder=tmp_path
    ).isEmpty()
    add_file(
        source,
        "tag_transactions",
        [dict(transaction_id=2, posted_at=parse_timestamp("2024-03-31"))],
    )
    revenue_df = parking_revenue_incremental(
        spark, source, open_month=parse_date("2024-04-01"), folder=tmp_path
    )
    assert to_sorted_tuples(revenue_df.select("transaction_count")) == [(2,)]


def test_empty_report_clears_only_open_period(spark, tables):
    periods = [(2024, 8), (2024, 7), (2024, 7), (None, 8)]
    source = tables(
        replacement_history=[
            dict(order_number=1, year=year, month=month) for year, month in periods
        ]
    )
    assert (
        to_sorted_tuples(
            replacement_history_refresh(spark, source).select("year", "month")
        )
        == periods[1:]
    )
    assert read_table(spark, source, "replacement_history").count() == 4
