"""Helpers for running NumPy code on the executors in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tollmark
from tollmark.workspace import create_process_scoped_folder

# Maps each column name to a list or array of values.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

CHUNK_BYTES = 1 << 19
_RESULTS_PER_BATCH = 64
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices. Each slice's total size, excluding its last item, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def compute_text_columns(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema_ddl: str,
    text_column: Column,
    *extra_columns: Column,
) -> dict[str, Column]:
    """Compute the columns declared in ``schema_ddl`` for each row with a single Arrow UDF.

    ``func`` receives a chunk of the binary ``text_column`` as a list, plus one list for each of ``extra_columns``.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(spark, schema_ddl)

    @arrow_udf(spark_schema)
    def process_texts(*columns: pa.Array) -> pa.Array:
        # Workers are reused across tasks and would otherwise retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()
        results = [
            pa.record_batch(
                dict(func(*[column[chunk].to_pylist() for column in columns])),
                schema=arrow_schema,
            )
            for chunk in chunk_slices(pc.binary_length(columns[0]).to_numpy())
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in results], pa.struct(arrow_schema)
        ).combine_chunks()

    result_struct = process_texts(text_column, *extra_columns)
    return {name: result_struct[name].alias(name) for name in spark_schema.names}


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return all the rows it yields."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(result), schema=arrow_schema)
            for batch in batches
            for result in func(batch)
        )

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group. Keys must be integers, and the caller must limit the size of each group.

    Groups are sliced from the sorted stream of batches, which has far less per-group overhead than ``applyInArrow``.
    If ``min_bytes`` is set, small groups are passed to ``func`` together in batches of about that size.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema_ddl)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for group in _rebatch_by_group(batches, keys, min_bytes):
            results.append(pa.record_batch(dict(func(group)), schema=arrow_schema))
            if len(results) == _RESULTS_PER_BATCH or results[-1].nbytes > CHUNK_BYTES:
                yield pa.concat_batches(results)
                results = []
        yield from results

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, spark_schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_values = np.stack([combined[key].to_numpy() for key in keys])
        group_starts = np.append(
            0, np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1
        )
        for chunk in chunk_slices(
            np.diff(group_starts), max(1, min_bytes * len(combined) // combined.nbytes)
        ):
            yield combined[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [combined[group_starts[-1] :]]
    yield from pending


def _prepare_arrow_task(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    _distribute_library(spark)
    spark_schema = StructType.fromDDL(schema_ddl)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(tollmark.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = create_process_scoped_folder(spark, "library")
    zip_name = f"{Path(folder.path).name}.zip"
    folder.make_file(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)
