"""Helpers for comparing Spark and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tollmark.definitions import load_sql_definition
from tollmark.sources import SCHEMAS


def run_sql(source: str, statement: str, **extra_tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables and any extra Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, df in extra_tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-floating-point columns with nulls last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    sort_indices = [
        index
        for index, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ within the tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_matches_definition(result_df: DataFrame, name: str, source: str) -> None:
    """Assert that the result matches the output of the named reference SQL definition."""
    assert_same_rows(result_df, run_sql(source, load_sql_definition(name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. If the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
