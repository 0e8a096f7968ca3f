from datetime import date

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_date
from tollmark.catalog import ENTRY_POINTS, QUERIES
from tollmark.cli import main


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in QUERIES | ENTRY_POINTS)


def test_offer_terms_are_exposed_as_options(spark, tables, tmp_path):
    source = tables(
        replacement_history=[dict(order_number=1, year=2024, month=5, outcome="OK")]
    )
    main(
        [
            "sponsor_monthly_statement",
            source,
            "--replacement-fee",
            "20",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")).select("total_due")
    ) == [(20,)]


def test_scheduled_export_prints_status(spark, tables, tmp_path, capsys):
    source = tables(
        billing_history=[
            dict(
                tag_id=1,
                year=2024,
                month=9,
                is_billable=1,
                order_date=parse_date("2024-01-01"),
            )
        ]
    )
    run_args = [
        "--run-date",
        "2024-09-01",
        "--run-time",
        "05:30",
        "--folder",
        str(tmp_path),
        "--log",
        f"{tmp_path}/log",
    ]
    main(["export_billable_tags", source, *run_args])
    assert (
        capsys.readouterr().out
        == f"Exported 1 billable tags to {tmp_path}/20240831_active_inactive\n"
    )


def test_scheduled_export_requires_folder_and_log_options(capsys):
    with pytest.raises(SystemExit):
        main(["export_billable_tags", "tables"])
    assert "required: --folder, --log" in capsys.readouterr().err
