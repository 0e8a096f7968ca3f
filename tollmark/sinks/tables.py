"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Overwriting Parquet in place deletes before it writes, and cannot commit a batch id atomically with its data.
Instead, every write goes to a new version folder. It becomes visible once the next numbered manifest in
``_commits`` lists the table's active folders. A failure before the commit leaves the table unchanged, and a batch
replayed after the commit is skipped.

Read a table with ``read_stored_table``, since its folder also contains old versions. These are never deleted;
``obsolete_folders`` lists them for external retention cleanup. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tollmark.files import Folder
from tollmark.operators.joins import semi_join, union_by_name
from tollmark.operators.ranking import latest_per_key

_COMPACTION_FAN_IN = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Commit(NamedTuple):
    number: int
    folders: list[str]
    batches: list[str]
    layout: dict


class VersionedTable:
    """Base class that manages a table's version folders and commit log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        **layout: list[str] | int,
    ):
        self.schema = schema.toNullable()
        self._spark = spark
        self._root = Folder(spark, path)
        self._layout = {"schema": self.schema.jsonValue(), **layout}

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return _find_latest_commit(self._root).number == 0

    def batches(self) -> list[str]:
        """Return the ids of the committed batches that would be skipped on replay."""
        return _find_latest_commit(self._root).batches

    def obsolete_folders(self) -> list[str]:
        """List the folders from earlier versions and failed writes that the latest commit does not reference."""
        latest_commit = _find_latest_commit(self._root)
        active_versions = {name.partition("/")[0] for name in latest_commit.folders}
        candidates = [
            name
            for name in self._root.names("version=*")
            if name < _version_name(latest_commit.number + 1)
        ]
        return [
            f"{self._root.path}/{name}"
            for name in candidates
            if name not in active_versions
        ]

    def _commit(
        self, version: str, commit_number: int, folders: list[str], batches: list[str]
    ) -> None:
        commit = _Commit(
            commit_number, folders, [batch for batch in batches if batch], self._layout
        )
        self._root.make_file(
            f"{version}/_commit.json", json.dumps(commit._asdict()).encode()
        )
        self._root.make_folder("_commits")
        self._root.rename(f"{version}/_commit.json", _commit_name(commit_number))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self._root.path)
        return reader.parquet(
            *[f"{self._root.path}/{folder}" for folder in folders]
        ).select(*schema.names)


class PartitionedTable(VersionedTable):
    """A table updated by partition overwrite, or by full overwrite if it has no partition columns.

    Partition columns must be integers or dates. Committed batch ids are tracked so that replays are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._partition_by = list(partition_by)
        super().__init__(spark, path, schema, partition_by=self._partition_by)

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current snapshot of the table or the given partitions. Later writes do not affect the result."""
        folders = _find_latest_commit(self._root).folders
        if partitions is not None:
            partition_names = set(map(self._partition_name, partitions))
            folders = [
                name for name in folders if name.partition("/")[2] in partition_names
            ]
        return self._read(folders, self.schema)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of each partition as strings."""
        folders = _find_latest_commit(self._root).folders
        return [
            tuple(segment.partition("=")[2] for segment in name.split("/")[1:])
            for name in folders
        ]

    def replace(
        self,
        df: DataFrame,
        *,
        also: Iterable[Sequence] = (),
        batch: str = "",
        remember: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``.

        The commit records ``batch`` plus the batch ids in ``remember``, which defaults to all those already tracked.
        """
        latest_commit = _find_latest_commit(self._root)
        if batch in latest_commit.batches:
            return
        version = _new_version_name(latest_commit)
        df = self._conform(df)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self._root.path}/{version}"
        )

        new_folders = self._root.names(
            "/".join([version, *[f"{name}=*" for name in self._partition_by]])
        )
        replaced = {name.partition("/")[2] for name in new_folders} | {
            self._partition_name(values) for values in also
        }
        retained_folders = [
            name
            for name in latest_commit.folders
            if name.partition("/")[2] not in replaced
        ]
        retained_batches = latest_commit.batches if remember is None else remember
        self._commit(
            version,
            latest_commit.number + 1,
            retained_folders + new_folders,
            [*retained_batches, batch],
        )

    def _partition_name(self, values: Sequence) -> str:
        pairs = zip(self._partition_by, values, strict=True)
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in pairs
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where each write appends only the changed rows.

    Reads return the latest row per key. To limit read amplification, every 8th write compacts the previous 7,
    every 64th the previous 63, and so on. Only the last batch id is tracked, since a stream replays only that batch.
    Files are hash-partitioned into ``buckets`` on the first key column, so lookups can prune buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        self._keys = list(keys)
        # An existing table keeps the bucket count it was created with.
        buckets = _find_latest_commit(Folder(spark, path)).layout.get(
            "buckets", buckets
        )
        super().__init__(spark, path, schema, keys=self._keys, buckets=buckets)
        self._bucket = pmod(xxhash64(self._keys[0]), buckets).alias("_bucket")
        self._stored = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        self._is_bucketed = buckets > 1
        if self._is_bucketed:
            self._stored.add("_bucket", "long")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Filters on key columns are pushed down to the file scan."""
        return self._newest(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on the first key column, scanning and merging only their buckets."""
        predicate = lit(True)
        if self._is_bucketed:
            predicate = col("_bucket").isin(
                [
                    bucket
                    for (bucket,) in keys_df.select(self._bucket).distinct().collect()
                ]
            )
        return self._newest(
            lambda df: semi_join(df.filter(predicate), keys_df, self._keys[:1])
        )

    def upsert(
        self, df: DataFrame, *, remove: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``remove``. Keys must be unique across both inputs."""
        latest_commit = _find_latest_commit(self._root)
        if batch in latest_commit.batches:
            return
        commit_number = latest_commit.number + 1
        version = _new_version_name(latest_commit)
        changes = self._conform(df).withColumn("_removed", lit(False))
        if remove is not None:
            changes = union_by_name(
                changes, remove.select(*self._keys, lit(True).alias("_removed"))
            )
        changes = changes.withColumn("_version", lit(commit_number).cast("long"))

        num_retained = len(latest_commit.folders) - _count_folders_to_compact(
            commit_number
        )
        if to_compact := latest_commit.folders[num_retained:]:
            changes = latest_per_key(
                union_by_name(changes, self._read(to_compact, self._stored)),
                self._keys,
                "_version",
            )
        if not num_retained:
            changes = changes.filter(~col("_removed"))
        writer = changes.write
        if self._is_bucketed:
            bucketed = changes.withColumn("_bucket", self._bucket).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed.write.partitionBy("_bucket")
        writer.parquet(f"{self._root.path}/{version}")
        self._commit(
            version,
            commit_number,
            [*latest_commit.folders[:num_retained], version],
            [batch],
        )

    def _newest(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        folders = _find_latest_commit(self._root).folders
        df = filter_fn(self._read(folders, self._stored))
        if len(folders) > 1:
            df = latest_per_key(df, self._keys, "_version")
        return df.filter(~col("_removed")).select(*self.schema.names)


def replace_table(path: str, df: DataFrame) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``df`` and return the stored rows."""
    table = PartitionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def open_table(spark: SparkSession, path: str) -> PartitionedTable | KeyedTable:
    """Open the existing table at ``path`` using the layout in its latest commit."""
    layout = _find_latest_commit(Folder(spark, path)).layout
    if not layout:
        raise FileNotFoundError(f"No table has been committed in {path}")
    table_cls = KeyedTable if "keys" in layout else PartitionedTable
    return table_cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``."""
    return open_table(spark, path).read()


def _find_latest_commit(root: Folder) -> _Commit:
    """Find the latest commit by binary search, since a long-running stream has too many commits to list."""
    upper_bound = 1
    while root.exists(_commit_name(upper_bound)):
        upper_bound *= 2
    commit_number = bisect_left(
        range(1, upper_bound), True, key=lambda n: not root.exists(_commit_name(n))
    )
    return (
        _Commit(**json.loads(root.read_file(_commit_name(commit_number))))
        if commit_number
        else _Commit(0, [], [], {})
    )


def _count_folders_to_compact(number: int) -> int:
    return (
        0
        if number % _COMPACTION_FAN_IN
        else _COMPACTION_FAN_IN
        - 1
        + _count_folders_to_compact(number // _COMPACTION_FAN_IN)
    )


def _new_version_name(latest_commit: _Commit) -> str:
    return f"{_version_name(latest_commit.number + 1)}_{uuid4().hex[:12]}"


def _version_name(number: int) -> str:
    return f"version={number:010d}"


def _commit_name(number: int) -> str:
    return f"_commits/{number:010d}.json"
