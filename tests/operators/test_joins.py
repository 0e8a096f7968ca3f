import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from tests.support.compare import get_physical_plan, to_sorted_tuples
from tests.support.tables import create_df
from tollmark.operators.joins import anti_join, flag_matching, semi_join, skew_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, configure, how):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("key"), xxhash64("id").alias("payload")
    )
    counts_df = spark.range(180_000).groupBy((col("id") % 90_000).alias("key")).count()
    joined_df = skew_join(skewed_df, counts_df, ["key"], how)
    per_key_df = joined_df.groupBy("key").agg(
        count("*").alias("n"), F.max(F.hash(*joined_df.columns)).alias("content")
    )
    summary_df = per_key_df.agg(F.sum("n"), F.max("content"))

    assert summary_df.collect()[0][0] == 90_000
    assert "skew=true" in get_physical_plan(summary_df)


def test_existence_joins_ignore_right_side_duplicates_and_nulls(spark):
    left_df = create_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    right_df = create_df(spark, [(1,), (1,), (None,)], "key int")
    assert to_sorted_tuples(semi_join(left_df, right_df, ["key"])) == [(1,), (1,)]
    assert to_sorted_tuples(anti_join(left_df, right_df, ["key"])) == [(2,), (None,)]
    assert to_sorted_tuples(flag_matching(left_df, right_df, ["key"], "found")) == [
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    ]


def test_skew_join_matches_int_and_long_keys(spark):
    assert to_sorted_tuples(
        skew_join(
            create_df(spark, [(7,)], "key int"),
            create_df(spark, [(7,)], "key long"),
            ["key"],
        )
    ) == [(7,)]
