import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import to_sorted_tuples
from tests.support.tables import create_df
from tollmark.plans.billing.billable import billable_tags
from tollmark.sources import (
    SCHEMAS,
    SchemaMismatch,
    read_checked_table,
    read_stream,
    read_table,
)


def test_sample_tables_match_declared_schemas(spark, sample):
    for name, schema in SCHEMAS.items():
        assert read_checked_table(spark, sample, name).schema == schema


def test_catalog_table_columns_are_resolved_by_name(spark):
    source_df = create_df(
        spark,
        [("Bin", "x", 315, "1")],
        "KIND string, extra string, offer_id int, value string",
    )
    source_df.createOrReplaceTempView("criteria_view")
    for table in ("criteria_view", source_df):
        criteria_df = read_table(spark, {"offer_criteria": table}, "offer_criteria")
        assert criteria_df.dtypes == [
            ("offer_id", "bigint"),
            ("kind", "string"),
            ("value", "string"),
        ]
        assert to_sorted_tuples(criteria_df) == [(315, "Bin", "1")]


def test_schema_drift_error_lists_all_mismatches(spark, sample, tmp_path):
    merchants_df = read_table(spark, sample, "merchants")
    drifted_df = merchants_df.drop("trade_name").withColumn(
        "group_id", col("group_id").cast("string")
    )
    drifted_df.write.parquet(str(tmp_path / "merchants.parquet"))
    with pytest.raises(
        SchemaMismatch,
        match="group_id is string, expected bigint; trade_name is missing",
    ):
        read_checked_table(spark, tmp_path, "merchants")


def test_read_stream_accepts_streaming_dataframe(spark, sample):
    stream_df = read_stream(spark, sample, "auth_requests").withColumn("offset", lit(1))
    result_df = read_stream(spark, {"auth_requests": stream_df}, "auth_requests")
    assert result_df.isStreaming
    assert result_df.schema == SCHEMAS["auth_requests"]
