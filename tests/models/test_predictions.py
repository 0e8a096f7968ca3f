"""Test that supervised models return the correct rows and labels, beat their baselines, and do not leak future data."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit, second, when

from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.tables import parse_timestamp, create_df
from tollmark.catalog import MODELS
from tollmark.definitions import load_sql_definition
from tollmark.models.evaluation import area_under_roc
from tollmark.models.linear import Predictors, predict_probability
from tollmark.sinks.tables import read_stored_table
from tollmark.sources import SCHEMAS, read_table

# Model name -> (SQL definition of expected rows, labels and baseline; label column; max bias of the mean prediction).
CLASSIFIERS = {
    "activation_propensity": ("activation_outcomes", "activated", 0.05),
    "contract_churn_risk": ("churn_outcomes", "churned", 0.03),
    "replacement_risk": ("replacement_outcomes", "replaced", 0.03),
}
# Model name -> (SQL definition as above; label column; prediction column; evaluation metric).
REGRESSIONS = {
    "delivery_time_estimate": (
        "delivery_outcomes",
        "actual_days",
        "predicted_days",
        "mae",
    ),
    "merchant_demand_forecast": ("demand_outcomes", "actual_stays", "forecast", "rmse"),
}


def check_and_join_baseline(predictions_df, source, query_name):
    """Assert that all but the last column match the reference query, and return predictions joined to its baseline."""
    expected = run_sql(source, load_sql_definition(query_name))
    assert_same_rows(
        predictions_df.select(predictions_df.columns[:-1]),
        expected.drop_columns("baseline"),
    )
    return predictions_df.toPandas().merge(expected.to_pandas())


def get_reported_metric(spark, output_dir, metric):
    metrics_df = read_stored_table(spark, f"{output_dir}/evaluation").where(
        col("metric") == metric
    )
    return dict(metrics_df.select("scorer", "value").collect())


def auc(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_is_calibrated_and_beats_baseline(spark, data_root, tmp_path, name):
    query_name, label_col, max_bias = CLASSIFIERS[name]
    source = data_root / "sf0.1"
    results_pdf = check_and_join_baseline(
        MODELS[name](spark, source, folder=tmp_path), source, query_name
    )
    auc_scores = {
        "model": auc(results_pdf.probability, results_pdf[label_col]),
        "baseline": auc(results_pdf.baseline, results_pdf[label_col]),
    }

    assert (
        abs(results_pdf.probability.mean() - results_pdf[label_col].mean()) <= max_bias
    )
    assert auc_scores["model"] > auc_scores["baseline"]
    assert get_reported_metric(spark, tmp_path, "auc") == pytest.approx(
        auc_scores, abs=1e-3
    )


@pytest.mark.parametrize("name", REGRESSIONS)
def test_regressor_beats_baseline(spark, data_root, tmp_path, name):
    query_name, label_col, prediction_col, metric = REGRESSIONS[name]
    source = data_root / "sf0.1"
    results_pdf = check_and_join_baseline(
        MODELS[name](spark, source, folder=tmp_path), source, query_name
    )
    power = {"mae": 1, "rmse": 2}[metric]
    errors = {
        scorer: ((results_pdf[column] - results_pdf[label_col]).abs() ** power).mean()
        ** (1 / power)
        for scorer, column in [("model", prediction_col), ("baseline", "baseline")]
    }

    assert errors["model"] < errors["baseline"]
    assert get_reported_metric(spark, tmp_path, metric) == pytest.approx(errors)


@pytest.mark.parametrize("name", CLASSIFIERS | REGRESSIONS)
def test_edge_case_rows_get_valid_predictions(spark, awkward, name):
    predictions_df = MODELS[name](spark, awkward)
    values = check_and_join_baseline(
        predictions_df, awkward, (CLASSIFIERS | REGRESSIONS)[name][0]
    )[predictions_df.columns[-1]]
    assert len(values) and values.between(0, 1 if name in CLASSIFIERS else 1e6).all()


@pytest.mark.parametrize(
    ("name", "table", "column", "cutoff"),
    [
        ("activation_propensity", "activations", "activated_at", "2024-05-01"),
        ("delivery_time_estimate", "order_shipments", "delivered_at", "2024-05-01"),
        ("contract_churn_risk", "activations", "cancelled_at", "2024-05-01"),
        ("contract_churn_risk", "tag_transactions", "posted_at", "2024-05-01"),
        ("replacement_risk", "activations", "activated_at", "2024-02-01"),
        ("merchant_demand_forecast", "parking_stays", "entered_at", "2024-08-01"),
        ("merchant_recommendations", "tag_transactions", "posted_at", "2024-06-01"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample, name, table, column, cutoff
):
    def collect_predictions(source):
        df = MODELS[name](spark, source)
        key_cols = [
            key
            for key in df.columns
            if key.endswith("_id") or key in ("order_number", "day")
        ]
        return {
            row[:-1]: row[-1]
            for row in to_sorted_tuples(df.select(*key_cols, df.columns[-1]))
        }

    tables = {
        table_name: read_table(spark, sample, table_name) for table_name in SCHEMAS
    }
    shifted_ts = col(column) + expr("INTERVAL 400 DAYS")
    is_before_cutoff = col(column) < lit(cutoff).cast("date")
    perturbed_ts = when(is_before_cutoff, col(column)).when(
        second(column) % 2 == 0, shifted_ts
    )
    expected = collect_predictions(tables)
    actual = collect_predictions(
        tables | {table: tables[table].withColumn(column, perturbed_ts)}
    )
    assert expected and {key: actual[key] for key in expected} == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("name", MODELS)
def test_predictions_are_invariant_to_duplicates_and_partitioning(
    spark, awkward, configure, name
):
    expected = MODELS[name](spark, awkward).toArrow()
    tables = {
        table_name: read_table(spark, awkward, table_name) for table_name in SCHEMAS
    }
    duplicated_tables = {
        table_name: df if table_name == "merchants" else df.union(df)
        for table_name, df in tables.items()
    }
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(MODELS[name](spark, duplicated_tables), expected, tolerance=1e-5)


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_predictions(spark, empty, name):
    assert MODELS[name](spark, empty).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([True, True], 1.0), ([True, False], 0.5)]
)
def test_degenerate_training_data_predicts_base_rate(spark, labels, expected):
    training_df = create_df(
        spark, [("a", label) for label in labels], "kind string, outcome boolean"
    )
    scoring_df = create_df(spark, [(None,), ("unseen",)], "kind string")
    for row in predict_probability(
        training_df, scoring_df, "outcome", Predictors(["kind"])
    ).collect():
        assert math.isclose(row.probability, expected, abs_tol=1e-6)


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(True, 0.9, 1.0), (True, 0.5, 1.0), (False, 0.5, 1.0), (False, 0.1, 1.0)]
    auc_df = area_under_roc(
        create_df(spark, rows, "label boolean, p double, baseline double"), "label", "p"
    )
    assert to_sorted_tuples(auc_df) == [
        ("baseline", "auc", 0.5),
        ("model", "auc", 0.875),
    ]


def test_demand_forecast_uses_prior_year_stays(spark, tables):
    entries = [
        (1, "2024-07-30"),
        (2, "2024-07-30"),
        *[(1, "2023-08-03"), (2, "2023-08-04")] * 200,
    ]
    stays = [
        dict(transaction_id=i, merchant_id=merchant_id, entered_at=parse_timestamp(day))
        for i, (merchant_id, day) in enumerate(entries)
    ]
    thursday_df = MODELS["merchant_demand_forecast"](
        spark, tables(parking_stays=stays)
    ).where("day = '2024-08-01'")
    (_, thursday_merchant_forecast), (_, friday_merchant_forecast) = to_sorted_tuples(
        thursday_df.select("merchant_id", "forecast")
    )
    assert thursday_merchant_forecast > friday_merchant_forecast
