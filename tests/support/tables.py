"""Helpers for building source tables and DataFrames from Python rows."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tollmark.sources import SCHEMAS


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS.keys() | rows_by_table.keys():
        add_file(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def add_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. A date-only string is parsed as midnight."""
    return datetime.fromisoformat(text)


def parse_date(text: str) -> date:
    """Parse an ISO date."""
    return date.fromisoformat(text)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
