import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, upper

from tests.support.compare import get_physical_plan, to_sorted_tuples
from tests.support.tables import create_df
from tollmark.operators.ranking import (
    earliest_per_key,
    flag_first_per_key,
    keep_top_value,
    latest_per_key,
)


@pytest.fixture
def versions(spark):
    rows = [
        (1, 5, "b"),
        (1, 5, "a"),
        (1, 5, None),
        (1, None, "z"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    return create_df(spark, rows, "key int, time int, label string")


def test_latest_per_key_treats_null_time_as_latest(versions):
    assert to_sorted_tuples(latest_per_key(versions, ["key"], "time", ["label"])) == [
        (1, None, "z"),
        (None, 2, "y"),
    ]


def test_earliest_per_key_sorts_nulls_last_and_breaks_ties_ascending(versions):
    assert to_sorted_tuples(earliest_per_key(versions, ["key"], "time", ["label"])) == [
        (1, 5, "a"),
        (None, 1, "x"),
    ]


def test_latest_per_key_applies_window_group_limit_before_shuffle(versions):
    pre_shuffle_plan = get_physical_plan(
        latest_per_key(versions, ["key"], "time")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_flag_first_per_key_flags_one_duplicate_and_keeps_hot_key_distributed(
    spark, scattered
):
    duplicates_df = spark.range(0, 6000, 1, 30).select(
        lit(1).alias("key"), (col("id") % 2).alias("time")
    )
    flagged_df = flag_first_per_key(duplicates_df, ["key"], [desc("time")], "is_first")
    rows = flagged_df.withColumn("task", spark_partition_id()).collect()

    assert [row.time for row in rows if row.is_first] == [1]
    assert len(rows) == 6000
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(8))
        < 3000
    )


def test_keep_top_value_retains_all_rows_with_top_ranked_value(spark):
    df = create_df(
        spark,
        [(1, "a", 9), (1, "A", 1), (1, "b", 5), (2, "c", None)],
        "key int, code string, score int",
    )
    result_df = keep_top_value(df, ["key"], upper("code"), [desc("score")])
    assert to_sorted_tuples(result_df) == [(1, "A", 1), (1, "a", 9), (2, "c", None)]
