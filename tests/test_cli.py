"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.building import (
    write_inbox_files,
    make_raw_line,
    make_staged_row,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tillhouse.cli import main, discover_table_jobs
from tillhouse.plans.marts import CATEGORY_SALES
from tillhouse.sources.store import Store
from tillhouse.tables import LEDGER, STAGING


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    files = {
        "raw_sales_1.csv": [
            make_raw_line("a"),
            make_raw_line("b", city="Kiel", customer_id="c2"),
        ],
        "raw_sales_2.csv": b"",
    }
    inbox = write_inbox_files(tmp_path / "inbox", files)
    warehouse = str(tmp_path / "warehouse")
    assert main(["triage", inbox]) == 0
    assert "empty" in capsys.readouterr().out

    assert main(["load", inbox, warehouse, "--refresh", "2025-02-01"]) == 1
    assert "2 files taken, 1 failed" in capsys.readouterr().out
    assert main(["load", inbox, warehouse]) == main(["watch", inbox, warehouse]) == 0
    assert main(["unused-folders", warehouse]) == 0
    assert STAGING.name in capsys.readouterr().out
    assert collect_sorted_tuples(
        spark.table("revenue_by_city_latest"), "city", "load_date"
    ) == [
        ("Kiel", date(2025, 2, 1)),
        ("Lund", date(2025, 2, 1)),
    ]

    today = Store(spark, warehouse).read(LEDGER).first().processed_at.date()
    assert main(["health", warehouse, "--day", str(today)]) == 1
    assert f"{today}: 1 succeeded, 1 failed" in capsys.readouterr().out
    assert main(["health", warehouse, "--day", "2001-01-01"]) == 0

    assert (
        main(
            ["run", "late_sales_by_day", warehouse, "--output", str(tmp_path / "late")]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "late")), "sale_count"
    ) == [(2,)]


@pytest.mark.parametrize(("quantity", "exit_code"), [(1000, 0), (1001, 1)])
def test_exit_code_reflects_validation_result(spark, tmp_path, quantity, exit_code):
    assert (
        main(
            [
                "validate",
                write_tables(
                    tmp_path, {STAGING: [make_staged_row(1, quantity=quantity)]}
                ),
            ]
        )
        == exit_code
    )


def test_run_exposes_only_jobs_with_table_inputs(spark):
    jobs = discover_table_jobs()
    assert {"abc_analysis", "rfm_scores", "merge_customer_history"} <= jobs.keys()
    assert not {"merge_staged", "read_table"} & jobs.keys()
    assert all(job.__doc__ for job in jobs.values())
    with pytest.raises(SystemExit, match="no parameter target"):
        main(["run", "rfm_scores", "somewhere", "target=elsewhere"])


def test_run_passes_typed_parameters(spark, awkward, tmp_path):
    job_args = [f"target={tmp_path}", "load_dates=2024-03-01,2023-03-01"]
    assert main(["run", "backfill_category_snapshots", awkward, *job_args]) == 0
    assert sorted(Store(spark, str(tmp_path)).pieces(CATEGORY_SALES.table)) == [
        "2023-03-01",
        "2024-03-01",
    ]
