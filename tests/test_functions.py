from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.tables import parse_timestamp, create_df, parse_date
from tollmark.functions import dates, money, rules, text


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against cases of the form (*inputs, expected)."""

    def assert_results(expression, schema, cases):
        results = (
            create_df(spark, [case[:-1] for case in cases], schema)
            .select(expression)
            .collect()
        )
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_results


def test_clamp_floor_clamps_dates_and_preserves_nulls(check):
    floor = parse_date("2021-10-01")
    cases = [
        (parse_date("2021-09-30"), floor, floor),
        (parse_date("2021-10-02"), floor, parse_date("2021-10-02")),
        (None, floor, None),
        (parse_date("2021-09-30"), None, parse_date("2021-09-30")),
    ]
    check(rules.clamp_floor("day", col("floor")), "day date, floor date", cases)


def test_first_match_follows_rule_order_and_skips_null_conditions(check):
    label = rules.first_match(
        (col("n") > 5, "large"), (col("n") > 0, "positive"), default="other"
    )
    check(
        label, "n int", [(9, "large"), (1, "positive"), (0, "other"), (None, "other")]
    )


def test_normalize_document_strips_punctuation_from_fallback_only(check):
    cases = [
        ("00123", "9", "123"),
        (None, "001.234-56", "123456"),
        ("000", "9", ""),
        ("01.2", None, "1.2"),
        (" 01", None, " 01"),
        (None, None, None),
    ]
    check(text.normalize_document("own", "sale"), "own string, sale string", cases)


def test_contains_ignore_case_treats_wildcards_as_literals(check):
    cases = [("xA_B%y", True), ("aXbY", False), (None, None)]
    check(text.contains_ignore_case("campaign", "a_b%"), "campaign string", cases)


def test_month_diff_counts_month_boundaries(check):
    cases = [
        (parse_date("2024-01-31"), parse_date("2024-02-01"), 1),
        (parse_date("2024-01-01"), parse_date("2024-01-31"), 0),
        (parse_date("2024-01-01"), parse_date("2022-12-31"), -13),
        (None, parse_date("2024-01-01"), None),
    ]
    check(dates.month_diff("start", "end"), "start date, end date", cases)


def test_hour_of_preserves_hour_in_session_dst_gap(check):
    check(
        dates.hour_of("t"),
        "t timestamp_ntz",
        [
            (
                parse_timestamp("2024-03-10 02:59:59.999999"),
                parse_timestamp("2024-03-10 02:00"),
            )
        ],
    )


def test_ceil_to_day_rounds_up_except_at_midnight(check):
    cases = [
        (parse_timestamp("2024-01-10"), parse_date("2024-01-10")),
        (parse_timestamp("2024-01-10 00:00:00.000001"), parse_date("2024-01-11")),
        (None, None),
    ]
    check(dates.ceil_to_day("t"), "t timestamp_ntz", cases)


def test_mask_future_returns_null_on_run_date(check):
    cases = [
        (parse_timestamp("2024-08-20 23:59"), parse_timestamp("2024-08-20 23:59")),
        (parse_timestamp("2024-08-21"), None),
    ]
    check(dates.mask_future("t", parse_date("2024-08-21")), "t timestamp_ntz", cases)


def test_negated_in_period_keeps_null_periods(check):
    cases = [(2024, 6, False), (2024, 5, True), (None, 6, True), (2024, None, True)]
    check(~dates.in_period(parse_date("2024-06-15")), "year int, month int", cases)


def test_from_cents_converts_exactly(check):
    cases = [
        (2990, Decimal("29.90")),
        (-1, Decimal("-0.01")),
        (2**63 - 1, Decimal("92233720368547758.07")),
    ]
    check(money.from_cents("cents"), "cents long", cases)


def test_safe_divide_keeps_precision_and_handles_zero_denominator(check):
    cases = [(Decimal(1), Decimal(3), 1 / 3), (Decimal(1), Decimal(0), None)]
    check(
        money.safe_divide("part", "whole"),
        "part decimal(38,2), whole decimal(38,2)",
        cases,
    )


def test_date_arithmetic_crosses_month_and_year_boundaries():
    assert dates.month_start(date(2024, 3, 31), -6) == date(2023, 9, 1)
    assert dates.month_start(date(2024, 12, 5), 1) == date(2025, 1, 1)
    assert dates.day_before(date(2024, 3, 1)) == date(2024, 2, 29)
