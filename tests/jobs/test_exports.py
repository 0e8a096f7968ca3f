import csv
from datetime import time
from pathlib import Path

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.files import Folder
from tollmark.jobs.scheduled import (
    export_billable_tags,
    export_order_funnel,
    run_daily_exports,
)
from tollmark.settings import RUN_DATE, RUN_TIME
from tollmark.sinks.export_log import ExportLog
from tollmark.sources import read_table
from tollmark.workspace import shared_folder


def get_csv_modification_times(folder: Path) -> dict[str, int]:
    """Map the relative path of each CSV file under the folder to its modification time in nanoseconds."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in sorted(folder.rglob("*.csv"))
    }


def target(folder: Path) -> dict[str, str]:
    return {"folder": str(folder), "log": f"{folder}/log"}


def test_first_of_month_export_has_previous_month_filename_and_current_month_data(
    spark, tables, tmp_path
):
    source = tables(
        billing_history=[
            dict(tag_id=month, year=2024, month=month, is_billable=1)
            for month in (8, 9)
        ]
    )
    for run_date in ("2024-08-31", "2024-09-01", "2024-09-01"):
        export_billable_tags(
            spark,
            source,
            run_date=parse_date(run_date),
            run_time=time(5),
            **target(tmp_path),
        )

    assert list(get_csv_modification_times(tmp_path)) == [
        "20240830_active_inactive000.csv",
        "20240831_active_inactive000.csv",
    ]
    lines = (tmp_path / "20240831_active_inactive000.csv").read_text().splitlines()
    assert lines[1:] == ["2024,9,migrated,,9,,,,,,,,,1"]
    assert to_sorted_tuples(ExportLog(spark, f"{tmp_path}/log").read()) == [
        (
            f"{tmp_path}/20240830_active_inactive",
            "billable_tags",
            parse_timestamp("2024-08-31 05:00"),
        ),
        *[
            (
                f"{tmp_path}/20240831_active_inactive",
                "billable_tags",
                parse_timestamp("2024-09-01 05:00"),
            )
        ]
        * 2,
    ]


def test_funnel_export_writes_two_copies_newest_first_and_cleans_up_temp_data(
    spark, sample, tmp_path
):
    shared_dir = Folder(spark, shared_folder(spark))
    work_dirs_before = shared_dir.names("work-*")
    export_order_funnel(
        spark,
        sample,
        run_date=RUN_DATE,
        run_time=RUN_TIME,
        max_file_bytes=30_000,
        **target(tmp_path),
    )
    assert shared_dir.names("work-*") == work_dirs_before

    copies = []
    for pattern in ("20240820_order_funnel*.csv", "tmp/20240820_order_tags-*.csv"):
        files = sorted(tmp_path.glob(pattern))
        assert len(files) > 1
        copies.append(
            [
                row
                for path in files
                for row in csv.DictReader(path.read_text().splitlines(keepends=True))
            ]
        )
    assert copies[0] == copies[1]
    assert [int(row["seq"]) for row in copies[0]] == list(range(len(copies[0]), 0, -1))
    assert {row["auto_activation"] for row in copies[0]} == {"t", "f", ""}
