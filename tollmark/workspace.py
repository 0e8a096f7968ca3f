"""Intermediate data storage in the cluster's shared checkpoint folder, which survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tollmark.files import ScratchFolder

_exit_cleanup_folders: list[ScratchFolder] = []
_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("working_data")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollmark-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return a job's output path: ``folder`` if given, otherwise a unique path under the shared folder."""
    return (
        str(folder).rstrip("/")
        if folder
        else f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"
    )


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared folder, and return that table.

    Unlike caching, this truncates the lineage, survives executor loss, lets each reader prune columns and
    gives the planner accurate size statistics for choosing join strategies. The table is deleted when the
    enclosing ``working_data`` block exits or, outside of one, at process exit.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark), "work")
    _scoped_folders.get(_exit_cleanup_folders).append(folder)
    df.write.partitionBy(*partition_by).parquet(folder.path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    # Spark puts partition columns last on read, so restore the original column order.
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def create_process_scoped_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new scratch folder under the shared folder, registered for cleanup at process exit."""
    folder = ScratchFolder(spark, shared_folder(spark), prefix)
    _exit_cleanup_folders.append(folder)
    return folder


@contextmanager
def working_data() -> Iterator[None]:
    """Delete every table materialized inside the block when the block exits."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@atexit.register
def _cleanup_at_exit() -> None:
    # If the JVM has already shut down, the folders can no longer be deleted.
    with suppress(Py4JError, OSError):
        for folder in _exit_cleanup_folders:
            folder.remove()
