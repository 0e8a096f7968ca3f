"""Status history and projections for sponsored tags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from tollmark.functions.dates import month_diff, month_of, month_start
from tollmark.functions.rules import is_true
from tollmark.operators.ranking import latest_per_key
from tollmark.operators.series import fill_gaps
from tollmark.settings import RUN_DATE
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize


def tag_status_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each tag's snapshots into periods of consecutive months with the same status and plan."""
    tag_months = latest_per_key(
        _read_monthly_tag_statuses(spark, source),
        ["tag_id", "month"],
        "order_date",
        ["status", "plan"],
    )
    window = Window.partitionBy("tag_id").orderBy("month")
    state = struct("status", "plan")
    continues_run = (lag("month").over(window) == add_months("month", -1)) & (
        lag(state).over(window) == state
    )
    return (
        tag_months.withColumn("starts_run", ~is_true(continues_run))
        .withColumns(
            {
                "first_month": F.max(when(col("starts_run"), col("month"))).over(
                    window
                ),
                "next_starts_run": lead("starts_run").over(window),
            }
        )
        .filter(coalesce("next_starts_run", lit(True)))
        .select(
            "tag_id",
            "first_month",
            col("month").alias("last_month"),
            (month_diff("first_month", "month") + 1).alias("months"),
            "status",
            "plan",
            col("next_starts_run").isNull().alias("is_latest"),
        )
    )


def tag_status_projection(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    months_ahead: int = 12
) -> DataFrame:
    """Project the status distribution of the run month's tags over future months using a Markov chain.

    Transition probabilities are estimated from the month-to-month transitions observed so far. A status with no
    observed transitions, even to itself, is treated as an absorbing state.
    """
    transitions = materialize(
        _transition_probabilities(
            _read_monthly_tag_statuses(spark, source), month_start(run_date)
        )
    )
    initial = transitions.select(
        lit(0).alias("months_ahead"),
        "status",
        col("current_tags").alias("expected_tags"),
    )
    projection = initial
    # Each iteration advances all rows by one month and re-adds month 0, so n iterations cover months 0 to n.
    for _ in range(months_ahead):
        joined = _sum_expected_tags(projection).join(transitions, "status")
        projection = initial.union(
            joined.select(
                col("months_ahead") + 1,
                "next_status",
                col("expected_tags") * col("chance"),
            )
        )
    filled = fill_gaps(
        _sum_expected_tags(projection),
        ["status"],
        "months_ahead",
        last=lit(months_ahead),
    )
    return filled.select("months_ahead", "status", "expected_tags")


def _read_monthly_tag_statuses(spark: SparkSession, source: Source) -> DataFrame:
    snapshots = read_table(spark, source, "billing_history").dropna(
        subset=["tag_id", "reference_date"]
    )
    return snapshots.withColumns(
        {"month": month_of("reference_date"), "status": lower("tag_status")}
    )


def _transition_probabilities(tag_months: DataFrame, current_month: date) -> DataFrame:
    """Estimate each transition's probability (``chance``). Sum ``current_tags`` by status for its current count."""
    window = Window.partitionBy("tag_id").orderBy("month")
    has_next_month = lead("month").over(window) == add_months("month", 1)
    transition_counts = (
        tag_months.filter(
            col("status").isNotNull()
            & (col("reference_date") < month_start(current_month, 1))
        )
        .groupBy("tag_id", "month")
        .agg(F.min("status").alias("status"))
        .withColumn("next_status", when(has_next_month, lead("status").over(window)))
        .groupBy("status", "next_status")
        .agg(
            count("next_status").alias("moves"),
            count_if(col("month") == current_month).alias("tags"),
        )
    )
    probability = try_divide("moves", F.sum("moves").over(Window.partitionBy("status")))
    return transition_counts.select(
        "status",
        coalesce("next_status", "status").alias("next_status"),
        coalesce(probability, lit(1.0)).alias("chance"),
        col("tags").cast("double").alias("current_tags"),
    )


def _sum_expected_tags(projection: DataFrame) -> DataFrame:
    return projection.groupBy("months_ahead", "status").agg(
        F.sum("expected_tags").alias("expected_tags")
    )
