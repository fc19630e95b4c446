"""Tests for reading, staging and loading many small, inconsistently formatted files."""

import os
import random
from datetime import timezone
from pathlib import Path

import pytest

from tests import serial_model
from tests.building import to_csv_bytes, write_inbox_files, make_raw_line, read_rows
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_tuples
from tillhouse.operators.history import CUSTOMER, PRODUCT
from tillhouse.plans import inbox_load
from tillhouse.plans.file_load import LoadOptions
from tillhouse.plans.star_load import PreparedLoad
from tillhouse.sources import sales_files
from tillhouse.sources.store import Store
from tillhouse.tables import (
    DEAD_LETTERS,
    INBOX_FILES,
    INBOX_STAGING,
    LEDGER,
    QUARANTINE,
    SALES,
    SALES_COLUMNS,
    STAR_TABLES,
)


def create_inbox(source: str, folder: Path) -> str:
    for file in read_rows(source, INBOX_FILES):
        write_inbox_files(folder, {file["file_name"]: file["file_bytes"]})
        mtime = file["modified_at"].replace(tzinfo=timezone.utc).timestamp()
        os.utime(folder / file["file_name"], (mtime, mtime))
    return str(folder)


def assert_matches_serial_reader(spark, inbox: str) -> None:
    expected_outcomes, expected_records = [], []
    for path in Path(inbox).iterdir():
        outcome, lines = serial_model.read_file(path.name, path.read_bytes())
        row_count = len(lines) if outcome == "ok" else None
        expected_outcomes.append(
            {"file_name": path.name, "outcome": outcome, "data_rows": row_count}
        )
        for record_no, cells in enumerate(lines, start=1):
            normalized = {
                name: None if cell in serial_model.MISSING_MARKERS else cell
                for name, cell in cells.items()
            }
            expected_records.append(
                {"file_name": path.name, "record_no": record_no, **normalized}
            )
    assert_same_rows(inbox_load.validate_inbox_files(spark, inbox), expected_outcomes)
    assert_same_rows(inbox_load.read_sales_records(spark, inbox), expected_records)


@pytest.mark.parametrize(
    "piece_bytes",
    [sales_files.PIECE_BYTES, 150, 7],
    ids=["whole", "few_cuts", "many_cuts"],
)
def test_reader_matches_serial_model_on_edge_case_and_fuzzed_files(
    spark, tmp_path, awkward, monkeypatch, piece_bytes
):
    monkeypatch.setattr(sales_files, "PIECE_BYTES", piece_bytes)
    rng = random.Random(5)
    # Synthetic fuzz input: random sequences of the characters that affect CSV parsing.
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\ra",
        "\r",
        "a",
        "é",
        "\\",
        " ",
        "\n  \n",
        '"a" b',
    ]
    payloads = (
        "".join(rng.choices(tokens, k=rng.randrange(25))).encode() for _ in range(150)
    )
    write_inbox_files(
        tmp_path,
        {
            f"raw_sales_noise_{index}.csv": to_csv_bytes([]) + payload
            for index, payload in enumerate(payloads)
        },
    )
    late_header_csv = (
        b"\xef\xbb\xbf"
        + b"\r\n\n" * 100
        + to_csv_bytes([make_raw_line("a", city="two\nlines")]).rstrip()
        + b"\r"
    )
    wide_csv = to_csv_bytes([]) + b"," * 30_000
    write_inbox_files(
        tmp_path,
        {"raw_sales_late_header.csv": late_header_csv, "raw_sales_wide.csv": wide_csv},
    )
    assert_matches_serial_reader(spark, create_inbox(awkward, tmp_path))


def test_long_quoted_cells_are_not_truncated(spark, tmp_path):
    long_name = 'a "quoted", long\nname ' * 20_000
    inbox = write_inbox_files(
        tmp_path, {"raw_sales.csv": [make_raw_line("t", product_name=long_name)]}
    )
    assert collect_sorted_tuples(
        inbox_load.read_sales_records(spark, inbox), "product_name"
    ) == [(long_name,)]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_inbox_load_into_star_schema_matches_serial_model(
    spark, tmp_path, request, tables
):
    source = request.getfixturevalue(tables)
    inbox = create_inbox(source, tmp_path / "inbox")
    warehouse = (
        Store(spark, source).branch(STAR_TABLES, str(tmp_path / "warehouse")).location
    )
    staged_rows, expected_loads = serial_model.ingest(source)
    expected_groups = serial_model.load_groups(
        serial_model.StarSchema.read(source), staged_rows
    )

    assert_same_rows(
        collect_rows(
            inbox_load.ingest_inbox(spark, inbox, warehouse), *expected_loads[0]
        ),
        expected_loads,
    )
    assert_same_rows(
        collect_rows(
            inbox_load.load_staged_groups(spark, warehouse), *expected_groups[0]
        ),
        expected_groups,
    )
    store = Store(spark, warehouse)
    columns = ["file_name", "line_id", *SALES_COLUMNS]
    expected_rows = [{name: row[name] for name in columns} for row in staged_rows]
    assert (
        collect_rows(store.read(INBOX_STAGING).orderBy("raw_id"), *columns)
        == expected_rows
    )
    assert store.read(DEAD_LETTERS).select("raw_id").distinct().count() == sum(
        load["rows_rejected"] for load in expected_loads
    )
    assert store.read(QUARANTINE).count() == sum(
        group["rows_quarantined"] for group in expected_groups
    )
    assert collect_sorted_tuples(store.read(LEDGER), "id") == [
        (index + 1,) for index in range(len(expected_loads))
    ]
    assert not any(
        serial_model.is_sales_file(path.name) for path in Path(inbox).iterdir()
    )

    inbox_load.load_inbox_in_groups(
        spark, create_inbox(source, tmp_path / "inbox"), warehouse
    )
    assert Store(spark, warehouse).version == store.version


def test_monthly_batches_merge_sequentially_with_scd1_attributes(spark, tmp_path):
    files = {
        "raw_sales_0.csv": [make_raw_line("a")],
        "raw_sales_1.csv": [
            make_raw_line("b", "20250112", city="Kiel", first_name="Eda")
        ],
    }
    inbox = write_inbox_files(tmp_path / "inbox", files)
    warehouse = str(tmp_path / "warehouse")
    os.utime(tmp_path / "inbox" / "raw_sales_0.csv", (0, 0))
    options = LoadOptions(
        dimensions=[CUSTOMER.with_history_for("city", "email"), PRODUCT]
    )
    assert (
        inbox_load.load_inbox_in_groups(spark, inbox, warehouse, options).count() == 2
    )
    customers_df = Store(spark, warehouse).read(CUSTOMER.table)
    assert collect_sorted_tuples(customers_df, "city", "first_name") == [
        ("Kiel", "Eda"),
        ("Lund", "Eda"),
    ]


def test_crash_between_monthly_batches_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    warehouse = str(tmp_path / "warehouse")

    def write_sales_file(name: str, month_offset: int) -> None:
        write_inbox_files(inbox, {f"raw_sales_{name}.csv": [make_raw_line(name)]})
        os.utime(inbox / f"raw_sales_{name}.csv", (0, month_offset * 31 * 86_400))

    def publish_once(load, txn, batch_no):
        monkeypatch.setattr(PreparedLoad, "publish", None)
        original_publish(load, txn, batch_no)

    write_sales_file("a", 0)
    write_sales_file("b", 1)
    original_publish = PreparedLoad.publish
    monkeypatch.setattr(PreparedLoad, "publish", publish_once)
    with pytest.raises(TypeError):
        inbox_load.load_inbox_in_groups(spark, str(inbox), warehouse)
    monkeypatch.undo()

    write_sales_file("c", 0)
    groups_df = inbox_load.load_inbox_in_groups(spark, str(inbox), warehouse)
    monthly_counts_df = groups_df.selectExpr(
        "month(batch_month)", "rows_staged", "sales_added"
    )
    assert collect_sorted_tuples(monthly_counts_df) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert collect_sorted_tuples(
        Store(spark, warehouse).read(SALES), "transaction_id"
    ) == [("a",), ("b",), ("c",)]
