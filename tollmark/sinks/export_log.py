"""Append-only log of completed exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tollmark.files import Folder
from tollmark.functions.dates import moment
from tollmark.sources.schemas import TEXT, TIMESTAMP, struct_schema

LOG_SCHEMA = struct_schema(prefix=TEXT, label=TEXT, exported_at=TIMESTAMP)


def default_log_path(folder: str) -> str:
    """Return the default log path for an export folder."""
    return f"{folder}/export_log"


class ExportLog:
    """A Parquet table with one row per export. The row is written last, so it acts as a completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(
        self, prefixes: Sequence[str], label: str, exported_at: datetime
    ) -> None:
        """Record that the exports under ``prefixes`` are complete."""
        entries = self._spark.range(1, numPartitions=1).select(
            explode(lit(list(prefixes))).alias("prefix"),
            lit(label).alias("label"),
            moment(exported_at).alias("exported_at"),
        )
        entries.write.mode("append").parquet(self._folder.path)

    def read(self) -> DataFrame:
        """Read all log entries."""
        paths = [self._folder.path] if self._folder.exists() else []
        return self._spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def pending(self, prefixes: Sequence[str]) -> list[str]:
        """Return the given prefixes that have no log entry yet."""
        logged = (
            self.read()
            .filter(col("prefix").isin(list(prefixes)))
            .select("prefix")
            .distinct()
        )
        completed_prefixes = {entry.prefix for entry in logged.collect()}
        return [prefix for prefix in prefixes if prefix not in completed_prefixes]
