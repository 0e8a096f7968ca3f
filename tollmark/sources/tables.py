"""Read and validate source tables by name."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollmark.sources.schemas import SCHEMAS

# Either a folder containing <table>.parquet (a single file or a folder of files), or a mapping from table name to
# a DataFrame or a catalog identifier such as "warehouse.billing.history".
Source = str | PathLike | Mapping[str, DataFrame | str]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table with exactly its declared columns and types."""
    schema = SCHEMAS[name]
    if isinstance(source, Mapping):
        columns = [
            col(field.name).cast(field.dataType).alias(field.name) for field in schema
        ]
        return _read_raw_table(spark, source, name).select(*columns)
    return (
        spark.read.schema(schema)
        .parquet(f"{source}/{name}.parquet")
        .select(*schema.names)
    )


def read_checked_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Validate a source table's schema with ``check_tables``, then read it with ``read_table``."""
    check_tables(spark, source, name)
    return read_table(spark, source, name)


def check_tables(spark: SparkSession, source: Source, *names: str) -> None:
    """Raise ``SchemaMismatch`` on schema drift, since missing columns would otherwise be read as nulls."""
    for name in names:
        actual_types = {
            column.lower(): data_type
            for column, data_type in _read_raw_table(spark, source, name).dtypes
        }
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
            for field in SCHEMAS[name]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: " + "; ".join(mismatches))


def bucket_columns(spark: SparkSession, source: Source, name: str) -> list[str]:
    """Return a table's bucketing columns, or an empty list if it is not referenced by a catalog identifier."""
    if not isinstance(source, Mapping) or not isinstance(source[name], str):
        return []
    return [
        column.name.lower()
        for column in spark.catalog.listColumns(source[name])
        if column.isBucket
    ]


def read_stream(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    schema = SCHEMAS[name]
    if isinstance(source, Mapping):
        table = source[name]
        return read_table(
            spark,
            {name: spark.readStream.table(table) if isinstance(table, str) else table},
            name,
        )
    # By default Spark ignores files over a week older than the newest, which could skip files restored from backup.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, whereas a glob may also match a single file.
    return reader.parquet(f"{source}/{{{name}.parquet}}").select(*schema.names)


def _read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if not isinstance(source, Mapping):
        return spark.read.parquet(f"{source}/{name}.parquet")
    table = source[name]
    return spark.table(table) if isinstance(table, str) else table
