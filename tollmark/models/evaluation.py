"""Holdout metrics for a model and its baseline, with one ``value`` per ``scorer`` and ``metric``."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, sqrt, try_divide

from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.sinks.tables import replace_table

logger = logging.getLogger(__name__)


def area_under_roc(
    predictions: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, counting ties as half."""
    histogram = (
        _unpivot_scores(predictions, label_column, score_column)
        .groupBy("scorer", "score")
        .agg(
            count_if(label_column).cast("double").alias("positives"),
            count_if(~col(label_column)).alias("negatives"),
        )
    )
    cumulative = with_running_aggregates(
        histogram,
        ["scorer"],
        ["score"],
        {"negatives_so_far": RunningAggregate(F.sum, "negatives")},
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    auc = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return (
        cumulative.withColumn("wins", col("positives") * negatives_below)
        .groupBy("scorer")
        .agg(lit("auc").alias("metric"), auc.alias("value"))
    )


def regression_errors(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Compute the mean absolute error (MAE) and root mean squared error (RMSE)."""
    error = col("score") - col(label_column)
    return (
        _unpivot_scores(predictions, label_column, prediction_column)
        .groupBy("scorer")
        .agg(avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse"))
        .unpivot("scorer", ["mae", "rmse"], "metric", "value")
    )


def publish_predictions(
    folder: str, predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the predictions and their metrics, log the metrics, and return the predictions without ``baseline``."""
    saved_predictions = replace_table(f"{folder}/predictions", predictions)
    evaluation = replace_table(f"{folder}/evaluation", evaluate(saved_predictions))
    for metric_row in sorted(evaluation.select("metric", "scorer", "value").collect()):
        logger.info("%s: %s of the %s is %s", folder, *metric_row)
    return saved_predictions.drop("baseline")


def _unpivot_scores(
    predictions: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    scores = predictions.select(
        label_column, col(score_column).alias("model"), col("baseline").cast("double")
    )
    return scores.unpivot(label_column, ["model", "baseline"], "scorer", "score")
