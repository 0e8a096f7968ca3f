"""Readers for source tables and delimited files, always using an explicit schema."""

from tollmark.sources.schemas import SCHEMAS
from tollmark.sources.tables import (
    SchemaMismatch,
    Source,
    bucket_columns,
    check_tables,
    read_checked_table,
    read_stream,
    read_table,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "Source",
    "bucket_columns",
    "check_tables",
    "read_checked_table",
    "read_stream",
    "read_table",
]
