"""Churn and tag replacement models for active contracts.

Each model is trained on a point-in-time snapshot of contracts at one cutoff and scores a snapshot at a later
one. Features use only data from before their cutoff to avoid leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    struct,
    when,
)

from tollmark.functions.dates import day_of, in_date_range
from tollmark.functions.rules import is_true
from tollmark.models.evaluation import area_under_roc, publish_predictions
from tollmark.models.linear import Predictors, predict_probability, with_group_mean
from tollmark.operators.joins import skew_join
from tollmark.plans.ledger.charges import read_charges
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize, output_folder, working_data

_CONTRACT_KEY = "root_subscription_id"
_USAGE_WINDOW_DAYS = (30, 120)


def contract_churn_risk(
    spark: SparkSession,
    source: Source,
    *,
    train_cutoff: date = date(2024, 2, 1),
    score_cutoff: date = date(2024, 5, 1),
    horizon_days: int = 90,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that a contract has no active tag at the end of the horizon.

    A tag replacement does not count as churn. The baseline is the churn rate of the contract's initial plan.
    """
    activations = _read_activations_at_cutoffs(
        spark, source, train_cutoff, score_cutoff
    )
    usage = _aggregate_recent_usage(
        spark, source, activations, train_cutoff, score_cutoff
    )
    count_columns = [f"charges_{days}d" for days in _USAGE_WINDOW_DAYS]
    contracts = (
        _build_active_contract_examples(activations, horizon_days)
        .join(usage, [_CONTRACT_KEY, "cutoff"], "left")
        .fillna(0, count_columns)
        .withColumn(
            "idleness", sum((col(name) == 0).cast("int") for name in count_columns)
        )
        .withColumns({name: log1p(name) for name in count_columns})
    )
    predictors = Predictors(["first_plan", "idleness"], ["log_age", *count_columns])
    with working_data():
        training_df, scoring_df = _split_by_cutoff(
            contracts, train_cutoff, score_cutoff
        )
        scored = predict_probability(training_df, scoring_df, "churned", predictors)
        with_baseline = with_group_mean(scored, training_df, "first_plan", "churned")
        return publish_predictions(
            output_folder(spark, folder, "churn_risk"),
            with_baseline.select(_CONTRACT_KEY, "churned", "probability", "baseline"),
            lambda predictions: area_under_roc(predictions, "churned", "probability"),
        )


def replacement_risk(
    spark: SparkSession,
    source: Source,
    *,
    train_cutoff: date = date(2023, 8, 1),
    score_cutoff: date = date(2024, 2, 1),
    horizon_days: int = 180,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that a contract activates a replacement tag within the horizon.

    Used for inventory and cost planning. The baseline ranks contracts by their number of prior replacements.
    """
    contracts = _build_active_contract_examples(
        _read_activations_at_cutoffs(spark, source, train_cutoff, score_cutoff),
        horizon_days,
    )
    predictors = Predictors(
        ["first_plan"], ["log_age", "log_tag_age", "log_replacements"]
    )
    with working_data():
        training_df, scoring_df = _split_by_cutoff(
            contracts, train_cutoff, score_cutoff
        )
        scored = predict_probability(training_df, scoring_df, "replaced", predictors)
        baseline = col("prior_replacements").alias("baseline")
        return publish_predictions(
            output_folder(spark, folder, "replacement_risk"),
            scored.select(
                _CONTRACT_KEY, "prior_replacements", "replaced", "probability", baseline
            ),
            lambda predictions: area_under_roc(predictions, "replaced", "probability"),
        )


def _explode_cutoffs(*cutoffs: date) -> Column:
    return explode(lit(sorted(set(cutoffs)))).alias("cutoff")


def _read_activations_at_cutoffs(
    spark: SparkSession, source: Source, *cutoffs: date
) -> DataFrame:
    activations = read_table(spark, source, "activations").dropna(
        subset=[_CONTRACT_KEY, "activated_at"]
    )
    return activations.select("*", _explode_cutoffs(*cutoffs))


def _build_active_contract_examples(
    activations: DataFrame, horizon_days: int
) -> DataFrame:
    """Build one row per cutoff and active contract, with features from its history and labels from the horizon."""
    cutoff = col("cutoff")
    activated_at = col("activated_at")
    is_before_cutoff = activated_at < cutoff
    is_replacement = col("parent_subscription_id").isNotNull()

    def is_active_at(day: Column) -> Column:
        return bool_or((activated_at < day) & ~is_true(col("cancelled_at") < day))

    def log_months_since(timestamp: Column) -> Column:
        return log1p(datediff(cutoff, day_of(timestamp)) / 30)

    return (
        activations.groupBy(_CONTRACT_KEY, "cutoff")
        .agg(
            is_active_at(cutoff).alias("is_live"),
            (~is_active_at(cutoff + horizon_days)).alias("churned"),
            bool_or(
                is_replacement
                & ~is_before_cutoff
                & (activated_at < cutoff + horizon_days)
            ).alias("replaced"),
            F.min(struct(activated_at, col("plan").isNull(), "plan"))["plan"].alias(
                "first_plan"
            ),
            log_months_since(F.min(activated_at)).alias("log_age"),
            log_months_since(F.max(when(is_before_cutoff, activated_at))).alias(
                "log_tag_age"
            ),
            count_distinct(
                when(is_before_cutoff & is_replacement, col("subscription_id"))
            ).alias("prior_replacements"),
        )
        .filter("is_live")
        .withColumn("log_replacements", log1p("prior_replacements"))
    )


def _aggregate_recent_usage(
    spark: SparkSession, source: Source, activations: DataFrame, *cutoffs: date
) -> DataFrame:
    """Count charges per contract, cutoff and lookback window, for subscriptions activated before the cutoff."""
    days_ago = datediff("cutoff", day_of("posted_at"))
    lookback_start = min(cutoffs) - timedelta(days=max(_USAGE_WINDOW_DAYS))
    usage = (
        read_charges(
            spark, source, in_date_range("posted_at", lookback_start, max(cutoffs))
        )
        .select("*", _explode_cutoffs(*cutoffs))
        .groupBy("subscription_id", "cutoff")
        .agg(
            *[
                count_if(days_ago.between(1, days)).alias(f"charges_{days}d")
                for days in _USAGE_WINDOW_DAYS
            ]
        )
    )
    subscriptions = activations.filter(col("activated_at") < col("cutoff")).select(
        _CONTRACT_KEY, "subscription_id", "cutoff"
    )
    return (
        skew_join(subscriptions.distinct(), usage, ["subscription_id", "cutoff"])
        .groupBy(_CONTRACT_KEY, "cutoff")
        .agg(*[F.sum(name).alias(name) for name in usage.columns[2:]])
    )


def _split_by_cutoff(contracts: DataFrame, *cutoffs: date) -> list[DataFrame]:
    examples = materialize(contracts)
    return [examples.filter(col("cutoff") == cutoff) for cutoff in cutoffs]
