"""Shared utilities for streaming jobs: reading, deduplication, writing and checkpoint recovery."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from tollmark.files import Folder
from tollmark.sinks.tables import KeyedTable, PartitionedTable
from tollmark.sources import Source, read_stream
from tollmark.workspace import output_folder, working_data


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    ``files_per_batch`` limits the files read from each source per micro-batch. With an ``interval`` such as
    "1 minute" the job runs until it is stopped; without one it processes all available data and exits.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


class CheckpointMismatch(RuntimeError):
    """The output table was written from a different checkpoint, so batches would be lost or counted twice."""


class StreamJob:
    """A streaming query and the folder that holds its ``checkpoint`` and output ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str,
        folder: str | None,
        pace: TriggerConfig,
    ):
        self.folder = output_folder(spark, folder, name)
        self.table_path = f"{self.folder}/table"
        self._spark = spark
        self._source = source
        self._pace = pace

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a stream."""
        return read_stream(
            self._spark, self._source, table_name, self._pace.files_per_batch
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation into the job's table, and return the table."""
        table = KeyedTable(self._spark, self.table_path, updates.schema, keys)
        return self.maintain(
            table,
            updates,
            lambda batch_df, batch_key: table.upsert(batch_df, batch=batch_key),
        )

    def maintain(
        self,
        table: KeyedTable | PartitionedTable,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
    ) -> DataFrame:
        """Call ``write_batch(batch_df, batch_key)`` for each micro-batch not yet committed to ``table``.

        The batch key includes the checkpoint ID. Raises ``CheckpointMismatch`` if the table was written from
        a different checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_key = f"{self._checkpoint_id()} {batch_id}"
            if batch_key in table.batches():
                # Streaming state only advances when the batch is computed, so a replayed batch must still be consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with working_data():
                write_batch(batch_df, batch_key)

        if any(
            batch_key.split()[0] != self._checkpoint_id()
            for batch_key in table.batches()
        ):
            raise CheckpointMismatch(
                f"Restore the checkpoint that wrote {self.table_path}, or use a new folder"
            )
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )
        return table.read()

    def _checkpoint_id(self) -> str | None:
        checkpoint = Folder(self._spark, f"{self.folder}/checkpoint")
        return (
            json.loads(checkpoint.read_file("metadata"))["id"]
            if checkpoint.exists("metadata")
            else None
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row ever seen for each key.

    Unlike batch deduplication, streaming deduplication has no map-side step, so a row redelivered in bulk would
    skew one task. Rows are therefore deduplicated within each input partition first, at the cost of a second state row.
    """
    salted = stream_df.withColumn("_salt", spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )
