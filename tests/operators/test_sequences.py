"""Test order-dependent operators against brute-force results, using skewed data where one key spans partitions."""

import random
from datetime import datetime, time, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import parse_timestamp, create_df, parse_date
from tollmark.operators.asof import asof_join
from tollmark.operators.intervals import merge_spans, overlapping_spans
from tollmark.operators.lookback import aggregate_lookback_priors
from tollmark.operators.running import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from tollmark.operators.series import exact_percentiles, fill_gaps

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def rng():
    return random.Random(7)


def generate_skewed_key(rng):
    return rng.choice([5, 5, 5, None, rng.randrange(10), rng.randrange(10)])


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_accumulate_across_partitions(spark, rng, include_current):
    rows = [
        (generate_skewed_key(rng), position, rng.choice([None, rng.randint(-9, 9)]))
        for position in range(500)
    ]
    aggregates = {
        "sum": RunningAggregate(F.sum, "value"),
        "min": RunningAggregate(F.min, "value"),
        "max": RunningAggregate(F.max, "value"),
    }
    result_df = with_running_aggregates(
        create_df(spark, rows, "key int, position int, value int"),
        ["key"],
        [desc("position")],
        aggregates,
        include_current=include_current,
    )

    expected = []
    for key, position, value in rows:
        window_values = [
            v
            for k, _, v in rows[position + (not include_current) :]
            if k == key and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                *[
                    agg_fn(window_values) if window_values else None
                    for agg_fn in (sum, min, max)
                ],
            )
        )
    assert_same_rows(
        result_df,
        create_df(
            spark,
            expected,
            "key int, position int, value int, sum long, min int, max int",
        ),
    )


def test_row_numbers_are_consecutive_and_partitions_are_balanced(spark):
    numbered_df = with_row_number(spark.range(0, 24_000, 3), [desc("id")], "seq")
    numbered_pdf = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert (numbered_pdf.seq == 8000 - numbered_pdf.id // 3).all()
    assert numbered_pdf.task.value_counts().max() < 8000 / 4


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
@pytest.mark.parametrize(
    ("direction", "pick", "choose"), [("backward", F.max, max), ("forward", F.min, min)]
)
def test_asof_join_selects_by_value_within_time_bound(
    spark, rng, kind, direction, pick, choose
):
    def generate_timestamp():
        return (
            parse_timestamp("2024-01-01") + timedelta(hours=12 * rng.randrange(60))
            if rng.random() < 0.95
            else None
        )

    left_rows = [(generate_skewed_key(rng), generate_timestamp()) for _ in range(300)]
    if kind == "date":
        left_rows = [
            (key, left_time and left_time.date()) for key, left_time in left_rows
        ]
    right_rows = [
        (generate_skewed_key(rng), generate_timestamp(), rng.randrange(1000))
        for _ in range(200)
    ]
    result_df = asof_join(
        create_df(spark, left_rows, f"key int, asked {kind}"),
        create_df(spark, right_rows, "key int, offered timestamp_ntz, id int"),
        ["key"],
        left_time="asked",
        right_time="offered",
        direction=direction,
        pick=pick,
        value="id",
    )

    def find_expected_id(key, left_time):
        if key is None or left_time is None:
            return None
        left_time = datetime.combine(left_time, time()) if kind == "date" else left_time
        is_in_range = left_time.__ge__ if direction == "backward" else left_time.__le__
        return choose(
            (
                id_
                for k, right_time, id_ in right_rows
                if k == key and right_time and is_in_range(right_time)
            ),
            default=None,
        )

    assert_same_rows(
        result_df,
        create_df(
            spark,
            [(*row, find_expected_id(*row)) for row in left_rows],
            f"key int, asked {kind}, id int",
        ),
    )


def test_lookback_bounds_by_date_and_orders_by_number(spark, rng):
    def generate_date():
        return (
            parse_date("2022-01-01") + timedelta(days=rng.randrange(900))
            if rng.random() < 0.95
            else None
        )

    rows = [
        (generate_skewed_key(rng), rng.randrange(400), generate_date())
        for _ in range(700)
    ]
    rows += [
        (20, 1, parse_date("2023-02-28")),
        (20, 2, parse_date("2024-02-29")),
        (20, 2, parse_date("2024-02-29")),
    ]
    result_df = aggregate_lookback_priors(
        create_df(spark, rows, "key int, number long, day date"),
        "key",
        "number",
        "day",
        12,
    )

    expected = []
    for key, number, row_date in set(rows):
        priors = set()
        if key is not None and row_date:
            window_start = (row_date - pd.DateOffset(months=12)).date()
            priors = {
                n
                for k, n, d in rows
                if k == key and n < number and d and d >= window_start
            }
        expected.append((key, number, row_date, max(priors, default=None), len(priors)))
    schema = "key int, number long, day date, prior_number long, prior_count long"
    assert_same_rows(result_df, create_df(spark, expected, schema))


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(1, 0, 5), (1, 0, 5), (1, 1, 2), (1, 5, 7), (1, 8, 9), (2, 6, 20)]
    assert to_sorted_tuples(
        merge_spans(create_df(spark, spans, "key int, start int, end int"), ["key"])
    ) == [
        (1, 0, 7),
        (1, 8, 9),
        (2, 6, 20),
    ]


def test_overlapping_spans_returns_each_pair_once(spark, rng):
    spans = []
    for span_id in range(600):
        start = rng.randrange(1000)
        spans.append(
            (
                rng.choice([1, 1, 1, 2]),
                span_id,
                start,
                start + rng.choice([1, 1, 2, 5, 5, 400]),
            )
        )
    actual = to_sorted_tuples(
        overlapping_spans(
            create_df(spark, spans, "key int, id int, start int, end int"),
            ["key"],
            "id",
        )
    )

    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    assert sorted(
        (key, min(a, b), max(a, b), start, end) for key, a, b, start, end in actual
    ) == sorted(expected)


def test_fill_gaps_inserts_zeros_within_bounds(spark):
    counts_df = create_df(
        spark,
        [("a", 1, 7), ("a", 3, 8), ("a", 9, 9), (None, 9, 1)],
        "key string, age int, n long",
    )
    assert to_sorted_tuples(fill_gaps(counts_df, ["key"], "age", last=lit(3))) == [
        ("a", 1, 7),
        ("a", 2, 0),
        ("a", 3, 8),
    ]
    assert to_sorted_tuples(
        fill_gaps(counts_df, ["key"], "age", first=lit(0), last=lit(1))
    ) == [
        ("a", 0, 0),
        ("a", 1, 7),
        (None, 0, 0),
        (None, 1, 0),
    ]


def test_exact_percentiles_do_not_interpolate(spark):
    histogram_df = create_df(
        spark, [(1, -2, 5), (1, 4, 4), (1, 30, 1)], "key int, days int, n long"
    )
    percentiles = {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    assert to_sorted_tuples(
        exact_percentiles(histogram_df, ["key"], "days", "n", percentiles)
    ) == [(1, -2, 4, 4, 30)]
