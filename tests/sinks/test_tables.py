import random
from unittest.mock import patch

import pytest

from tests.support.compare import get_physical_plan, to_sorted_tuples
from tests.support.faults import expect_failure_at_commit
from tests.support.tables import create_df
from tollmark.sinks.tables import KeyedTable, PartitionedTable, read_stored_table
from tollmark.sources.schemas import INT, TEXT, struct_schema

SCHEMA = struct_schema(key=INT, value=TEXT)


def rows(spark, *pairs):
    return create_df(spark, pairs, "key int, value string")


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA, ["key"])
    assert table.is_new() and table.read().isEmpty()
    table.replace(rows(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    snapshot_df = table.read()
    table.replace(rows(spark, (2, "new")), also=[(2,), (3,)])

    assert to_sorted_tuples(table.read()) == [
        (1, "a"),
        (1, "a"),
        (2, "new"),
        (None, "d"),
    ]
    assert snapshot_df.count() == 5
    assert "PartitionFilters: [isnotnull(key" in get_physical_plan(
        table.read().filter("key = 2")
    )
    assert table.obsolete_folders() == []

    table.replace(rows(spark), also=[(1,), (None,)])
    assert to_sorted_tuples(table.read()) == [(2, "new")]
    (active_file,) = table.read().inputFiles()
    unreferenced_folders = [
        str(folder)
        for folder in sorted(tmp_path.glob("version=*"))
        if folder.name not in active_file
    ]
    assert (
        len(unreferenced_folders) == 2
        and table.obsolete_folders() == unreferenced_folders
    )


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA)
    table.replace(rows(spark, (1, "first")), batch="2024-01")
    with expect_failure_at_commit():
        table.replace(rows(spark, (1, "lost")), batch="2024-02")
    assert (to_sorted_tuples(table.read()), table.batches()) == (
        [(1, "first")],
        ["2024-01"],
    )

    table.replace(rows(spark, (1, "second")), batch="2024-02")
    table.replace(rows(spark, (1, "replayed")), batch="2024-01")
    assert to_sorted_tuples(table.read()) == [(1, "second")]


def test_concurrent_write_conflict_fails_without_overwriting_first_commit(
    spark, tmp_path
):
    slow_writer = PartitionedTable(spark, tmp_path, SCHEMA)
    fast_writer = PartitionedTable(spark, tmp_path, SCHEMA)
    original_commit = slow_writer._commit

    def commit_after_concurrent_write(*args):
        fast_writer.replace(rows(spark, (1, "fast")))
        original_commit(*args)

    with patch.object(
        slow_writer, "_commit", commit_after_concurrent_write
    ), pytest.raises(OSError):
        slow_writer.replace(rows(spark, (1, "slow")))
    assert to_sorted_tuples(read_stored_table(spark, tmp_path)) == [(1, "fast")]


def test_reading_folder_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, tmp_path)


@pytest.mark.parametrize("buckets", [1, 3])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, buckets
):
    rng = random.Random(2)
    table, expected = KeyedTable(spark, tmp_path, SCHEMA, ["key"], buckets), {}
    for step in range(18):
        keys = rng.sample([None, *range(12)], 5)
        upserts, deleted_keys = dict.fromkeys(keys[:3], f"v{step}"), keys[3:]
        table.upsert(
            rows(spark, *upserts.items()),
            remove=rows(spark, *[(key, None) for key in deleted_keys]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )

    assert len(table.obsolete_folders()) == 14
    lookup_keys_df = rows(spark, *[(key, None) for key in range(6)])
    assert dict(to_sorted_tuples(table.lookup(lookup_keys_df))) == {
        key: expected[key] for key in range(6) if key in expected
    }
