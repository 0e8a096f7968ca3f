"""Test that a larger ledger increases partition count rather than partition size, without changing results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support.compare import assert_same_rows, get_physical_plan
from tollmark.models import misuse
from tollmark.operators import partitions
from tollmark.plans.ledger.charges import read_charges, subscription_rolling_spend
from tollmark.settings import RUN_DATE

CHARGE_COUNT = 900_000


def make_ledger(spark, charge_count, subscription="id % 100"):
    """Build a ledger of 2.00 charges cycling through ten days, with the first 1,000 duplicated."""
    ids_df = spark.range(charge_count).union(spark.range(1_000))
    return {
        "tag_transactions": ids_df.selectExpr(
            "id AS transaction_id",
            f"{subscription} AS subscription_id",
            "TIMESTAMP_NTZ '2024-08-01' + make_dt_interval(CAST(id DIV 100 % 10 AS INT)) AS posted_at",
            "2 AS amount",
        )
    }


@pytest.fixture
def one_shuffle_partition(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


def test_transaction_partitions_stay_within_row_limit(spark, one_shuffle_partition):
    partition_counts_df = (
        read_charges(spark, make_ledger(spark, CHARGE_COUNT))
        .groupBy(spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == CHARGE_COUNT and max_partition_rows <= partitions.ROWS_PER_TASK


def test_usage_profiles_split_skewed_subscription_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    charges_df = read_charges(
        spark, make_ledger(spark, 20_000, subscription="id DIV 19000")
    )
    profiles_df = misuse._build_usage_profiles(
        charges_df.withColumns({"entered_at": col("posted_at"), "merchant_id": lit(1)}),
        RUN_DATE,
    )
    assert sum(row.earlier for row in profiles_df.collect()) == 3 * 20_000
    assert "AQEShuffleRead skewed" in get_physical_plan(profiles_df)


def test_misuse_scores_are_independent_of_partition_size(
    spark, awkward, one_shuffle_partition, monkeypatch
):
    expected = misuse.tag_misuse_scores(spark, awkward).toArrow()
    monkeypatch.setattr(
        partitions, "ROWS_PER_TASK", read_charges(spark, awkward).count() // 8
    )
    assert expected.num_rows
    assert_same_rows(misuse.tag_misuse_scores(spark, awkward), expected)


def test_rolling_spend_is_correct_when_ledger_spans_three_partitions(
    spark, one_shuffle_partition
):
    spend_df = subscription_rolling_spend(spark, make_ledger(spark, CHARGE_COUNT))
    assert sorted(
        (row.subscription_id, row.day.day, *row[2:]) for row in spend_df.collect()
    ) == [
        (subscription, day, 1_800, 1_800 * day, 900 * day, 1 if day > 1 else None)
        for subscription in range(100)
        for day in range(1, 11)
    ]
    assert set(
        re.findall(
            r"hashpartitioning\(transaction_id#\w+, (\d+)\)",
            get_physical_plan(spend_df),
        )
    ) == {"3"}


def test_daily_total_partitions_stay_within_row_limit(
    spark, one_shuffle_partition, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2_000)
    source = make_ledger(spark, 8_000, subscription="id DIV 1000 * 100 + id % 100")
    spend_df = subscription_rolling_spend(spark, source)
    rows = spend_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.subscription_id, row.day.day, *row[2:-1]) for row in rows) == [
        (subscription, day, 2, 2 * day, day, 1 if day > 1 else None)
        for subscription in range(800)
        for day in range(1, 11)
    ]
    assert max(Counter(row.task for row in rows).values()) <= partitions.ROWS_PER_TASK
    assert set(
        re.findall(r"hashpartitioning\([^)]+, (\d+)\)", get_physical_plan(spend_df))
    ) == {"5"}
