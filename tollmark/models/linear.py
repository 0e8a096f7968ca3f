"""Regularised linear models over categorical and numeric features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, struct

from tollmark.operators.joins import skew_join
from tollmark.workspace import materialize

_NUM_HASH_FEATURES = 2**14
# Strength, in rows, of the L2 prior that each coefficient is zero. Its effect decreases as the training set grows.
_PRIOR_ROWS = 3.0


class Predictors(NamedTuple):
    """Feature columns. Categories may be null or unseen in training; numeric features should be near unit scale."""

    categories: Sequence[str]
    numbers: Sequence[str] = ()


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_column: str,
    predictors: Predictors,
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add a ``probability`` column to ``scoring_df``."""
    estimator = LogisticRegression(
        probabilityCol="prediction", predictionCol="", rawPredictionCol=""
    )
    scored = _fit_and_score(
        estimator, training_df, scoring_df, label_column, predictors
    )
    return scored.withColumnRenamed("prediction", "probability")


def predict_value(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_column: str,
    predictors: Predictors,
) -> DataFrame:
    """Fit a ridge regression on a numeric label and add a ``prediction`` column to ``scoring_df``."""
    return _fit_and_score(
        LinearRegression(solver="l-bfgs"),
        training_df,
        scoring_df,
        label_column,
        predictors,
    )


def with_group_mean(
    scoring_df: DataFrame, training_df: DataFrame, group_column: str, label_column: str
) -> DataFrame:
    """Add ``baseline``: the mean training label of the row's group, or the global mean for an unseen group."""
    join_key = struct(group_column).alias("_group")
    label_mean = avg(col(label_column).cast("double"))
    group_means = training_df.groupBy(join_key).agg(label_mean.alias("baseline"))
    return skew_join(
        scoring_df.select("*", join_key), group_means, ["_group"], "left"
    ).select(
        *scoring_df.columns,
        coalesce("baseline", training_df.agg(label_mean).scalar()).alias("baseline"),
    )


def _fit_and_score(
    estimator: LogisticRegression | LinearRegression,
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_column: str,
    predictors: Predictors,
) -> DataFrame:
    """Fit and score, collapsing duplicate examples into weighted rows so each optimizer pass scans fewer rows."""
    example_columns = [
        *predictors.categories,
        *predictors.numbers,
        col(label_column).cast("double").alias("label"),
    ]
    weighted_examples = materialize(training_df.groupBy(*example_columns).count())
    row_count, min_label, max_label = weighted_examples.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", lit(min_label or 0.0))
    estimator.setParams(
        weightCol="count", regParam=_PRIOR_ROWS / row_count, standardization=False
    )
    scored = estimator.fit(
        _with_hashed_features(weighted_examples, predictors)
    ).transform(_with_hashed_features(scoring_df, predictors))
    is_classifier = isinstance(estimator, LogisticRegression)
    prediction = (
        vector_to_array(col("prediction"))[1] if is_classifier else col("prediction")
    )
    return scored.select(*scoring_df.columns, prediction.alias("prediction"))


def _with_hashed_features(df: DataFrame, predictors: Predictors) -> DataFrame:
    """Add hashed ``features``. No vocabulary is needed, so model size is fixed even for high-cardinality free text."""
    string_columns = {
        f"_{name}": array(name).cast("string") for name in predictors.categories
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*string_columns, *predictors.numbers],
        outputCol="features",
    )
    return hasher.transform(df.withColumns(string_columns))
