"""Tests for the main file load: parity with the serial model, crash recovery, reruns and malformed files."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests import serial_model
from tests.building import (
    to_csv_bytes,
    write_inbox_files,
    make_raw_line,
    make_staged_row,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.serial_model import StarSchema
from tillhouse.operators.history import CUSTOMER, PRODUCT
from tillhouse.operators.quality import GATE_RULES, WIDTH_RULES, Rule
from tillhouse.plans import lineage
from tillhouse.plans.file_load import LoadOptions, load_and_refresh, load_files
from tillhouse.plans.quarantine import release_quarantine
from tillhouse.plans.star_load import create_warehouse
from tillhouse.sources import sales_files
from tillhouse.sources import store as store_module
from tillhouse.sources.store import Store
from tillhouse.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    LEDGER,
    QUARANTINE,
    SALES,
    SALES_COLUMNS,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)


class SimulatedCrash(Exception):
    pass


def make_crash_options(file_name: str) -> LoadOptions:
    def crash_before_commit(current_file: str) -> None:
        if current_file == file_name:
            raise SimulatedCrash

    return LoadOptions(before_commit=crash_before_commit)


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.is_file())


def assert_load_matches(
    spark,
    warehouse: str,
    loads_df,
    expected_star: StarSchema,
    expected_loads: list[dict],
) -> None:
    assert_same_rows(collect_rows(loads_df, *expected_loads[0]), expected_loads)
    assert_same_rows(
        lineage.sales_by_file(spark, warehouse), expected_star.sales_by_file()
    )
    for dimension in (CUSTOMER, PRODUCT):
        expected_versions = expected_star.versions_with_sales(
            dimension.name, dimension.attributes
        )
        assert_same_rows(
            lineage.versions_with_sales(spark, warehouse, dimension), expected_versions
        )
    store = Store(spark, warehouse)
    for table in (*STAR_TABLES, DEAD_LETTERS, LEDGER):
        keys = collect_sorted_tuples(store.read(table), *table.key)
        assert len(set(keys)) == len(keys), table.name
    assert store.read(DEAD_LETTERS).count() == sum(
        load["rows_rejected"] for load in expected_loads
    )
    assert store.read(LEDGER).count() == len(expected_loads)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_load_matches_serial_model(spark, tmp_path, request, tables):
    source = request.getfixturevalue(tables)
    files = serial_model.read_raw_lines_by_file(source)
    warehouse = (
        Store(spark, source).branch(STAR_TABLES, str(tmp_path / "warehouse")).location
    )
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse
    )

    expected_star, expected_loads = serial_model.load_files(
        StarSchema.read(source), files
    )
    assert {load["failed_at"] for load in expected_loads} == {
        None,
        "gate",
        "constraint",
    }
    assert_load_matches(spark, warehouse, loads_df, expected_star, expected_loads)
    for folder, status in (("_processed", "success"), ("_failed", "failed")):
        expected_files = [
            load["file_name"] for load in expected_loads if load["status"] == status
        ]
        assert list_file_names(tmp_path / "inbox" / folder) == expected_files
    assert list_file_names(tmp_path / "inbox") == [
        name for name in files if not serial_model.is_sales_file(name)
    ]


def test_small_file_groups_in_quarantine_mode_match_serial_model(
    spark, tmp_path, awkward, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    files = serial_model.read_raw_lines_by_file(awkward)
    warehouse = str(tmp_path / "warehouse")
    options = LoadOptions("quarantine", files_per_group=4)
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse, options
    )

    assert_load_matches(
        spark,
        warehouse,
        loads_df,
        *serial_model.load_files(StarSchema(), files, strict=False),
    )
    assert set(
        collect_sorted_tuples(Store(spark, warehouse).read(QUARANTINE), "outcome")
    ) >= {("bad_amount",), ("no_version",)}

    versions_df = lineage.all_versions(spark, warehouse).drop("sale_count")
    expected_star = serial_model.load_files(StarSchema(), files, strict=False)[0]
    assert_same_rows(release_quarantine(spark, warehouse), expected_star.released())
    assert set(
        collect_sorted_tuples(release_quarantine(spark, warehouse), "reason", "outcome")
    ) == {("bad_amount", "kept")}
    sales = collect_rows(Store(spark, warehouse).read(SALES))
    expected_count = len(expected_star.sales) + sum(
        row["outcome"] == "released" for row in expected_star.released()
    )
    assert (
        len(sales)
        == len({sale["sale_id"] for sale in sales})
        == expected_count
        > len(expected_star.sales)
    )
    assert_same_rows(
        lineage.all_versions(spark, warehouse).drop("sale_count"),
        collect_rows(versions_df),
    )


def test_interrupted_load_exposes_no_partial_writes_and_resumes(spark, tmp_path):
    files = {
        "raw_sales_1.csv": [make_raw_line("a"), make_raw_line("bad", price="?")],
        "raw_sales_2.csv": [
            make_raw_line("b", "20250112", city="Kiel"),
            make_raw_line("a", "20250112"),
            make_raw_line("worse", quantity=""),
        ],
    }
    inbox = write_inbox_files(tmp_path / "inbox", files)
    warehouse = str(tmp_path / "warehouse")
    with pytest.raises(SimulatedCrash):
        load_files(spark, inbox, warehouse, make_crash_options("raw_sales_2.csv"))
    store_after_crash = Store(spark, warehouse)
    assert collect_sorted_tuples(
        store_after_crash.read(CUSTOMERS), "city", "end_date"
    ) == [("Lund", None)]
    assert collect_sorted_tuples(store_after_crash.read(SALES), "transaction_id") == [
        ("a",)
    ]
    assert collect_sorted_tuples(
        store_after_crash.read(DEAD_LETTERS), "transaction_id", "price"
    ) == [("bad", "?")]

    loads_df = load_files(spark, inbox, warehouse)
    assert_load_matches(
        spark, warehouse, loads_df, *serial_model.load_files(StarSchema(), files)
    )
    assert collect_sorted_tuples(
        Store(spark, warehouse).read(STAGING), "raw_id", "transaction_id"
    ) == [(1, "b"), (2, "a")]

    version_before_rerun = Store(spark, warehouse).version
    load_files(spark, write_inbox_files(tmp_path / "inbox", files), warehouse)
    assert Store(spark, warehouse).version == version_before_rerun
    assert len(list_file_names(tmp_path / "inbox" / "_processed")) == 4


def test_malformed_files_fail_in_isolation_and_format_variations_load(spark, tmp_path):
    header = to_csv_bytes([])
    # Synthetic files, deliberately malformed for this test.
    files = {
        "raw_sales_binary.csv": b"\x00\xff\xfe\xfd",
        "raw_sales_empty.csv": b"",
        "raw_sales_header_only.csv": header,
        "raw_sales_long.csv": to_csv_bytes([make_raw_line("a")]).rstrip() + b",\n",
        "raw_sales_open_quote.csv": header + b'b,"20250110\n',
        "raw_sales_other.csv": b"sku,stock\np1,4\n",
        "raw_sales_reordered.csv": to_csv_bytes(
            [make_raw_line("c")], SALES_COLUMNS[::-1]
        ).replace(b"first_name", b"First-Name"),
        "raw_sales_short.csv": b"\xef\xbb\xbf"
        + to_csv_bytes([make_raw_line("d")], lineterminator="\r\n")
        + b"\r\ne,20250110\r\n",
        "raw_sales_two_lines.csv": to_csv_bytes(
            [make_raw_line("f", load_timestamp="2025-02-01 08:00:00\nor so")]
        ),
    }
    warehouse = str(tmp_path / "warehouse")
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse
    )
    assert collect_sorted_tuples(
        loads_df, "file_name", "failed_at", "rows_read", "sales_added"
    ) == [
        ("raw_sales_binary.csv", "unreadable", 0, 0),
        ("raw_sales_empty.csv", "empty", 0, 0),
        ("raw_sales_header_only.csv", None, 0, 0),
        ("raw_sales_long.csv", "corrupted", 0, 0),
        ("raw_sales_open_quote.csv", "corrupted", 0, 0),
        ("raw_sales_other.csv", "wrong_columns", 0, 0),
        ("raw_sales_reordered.csv", None, 1, 1),
        ("raw_sales_short.csv", None, 2, 1),
        ("raw_sales_two_lines.csv", None, 1, 0),
    ]
    for attempt in collect_rows(Store(spark, warehouse).read(LEDGER)):
        assert bool(attempt["error_message"]) == (attempt["status"] == "failed")
        assert isinstance(attempt["processed_at"], datetime)


def test_file_with_too_many_fields_fails_in_isolation(spark, tmp_path):
    # Synthetic file, deliberately malformed: one line with 30,000 fields.
    files = {
        "raw_sales_1.csv": to_csv_bytes([]) + b"1," * 30_000,
        "raw_sales_2.csv": [make_raw_line("a")],
    }
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), str(tmp_path / "warehouse")
    )
    assert collect_sorted_tuples(loads_df, "id", "failed_at", "sales_added") == [
        (1, "corrupted", 0),
        (2, None, 1),
    ]


def test_options_support_custom_rules_and_retrying_same_file_name(spark, tmp_path):
    files = {
        "raw_sales.csv": [
            make_raw_line(
                "a" * 51, city="NA", first_name="Maximiliane", product_name="x" * 255
            )
        ]
    }
    warehouse = str(tmp_path / "warehouse")
    name_width_rule = Rule("name_width", "length", "first_name", max_value=10)
    width_options = LoadOptions(
        rules=[*GATE_RULES, name_width_rule, *WIDTH_RULES], missing_markers=[""]
    )
    load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse, width_options
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    retry_options = LoadOptions(retry_failed=True, missing_markers=[""])
    loads_df = load_and_refresh(
        spark,
        write_inbox_files(tmp_path / "inbox", files),
        warehouse,
        date(2025, 2, 1),
        retry_options,
    )

    assert collect_sorted_tuples(loads_df, "id", "failed_at", "error_message") == [
        (
            1,
            "gate",
            "refused by the quality gate, first at record 1 (name_width: 1, transaction_id_width: 1)",
        ),
        (2, None, ""),
    ]
    assert collect_sorted_tuples(spark.table("revenue_by_city_latest")) == [
        ("NA", "Kitchen", Decimal("20.00"), date(2025, 2, 1))
    ]
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints


def test_file_is_not_reloaded_after_failed_move(spark, tmp_path):
    inbox = write_inbox_files(
        tmp_path / "inbox", {"raw_sales.csv": b"", "_failed": b""}
    )
    warehouse = str(tmp_path / "store")
    for _ in range(2):
        loads_df = load_files(
            spark,
            inbox,
            warehouse,
            LoadOptions(retry_failed=True, reload_succeeded=True),
        )
    assert collect_sorted_tuples(loads_df, "failed_at") == [("empty",)]
    assert "raw_sales.csv" in list_file_names(tmp_path / "inbox")


def test_change_detection_and_history_tracking_are_configurable_per_dimension(
    spark, tmp_path
):
    files = {
        "raw_sales_1.csv": [make_raw_line("a", city="Malmö")],
        "raw_sales_2.csv": [
            make_raw_line(
                "b", "20250112", city="MALMO", product_name="KETTLE", first_name="Eda"
            )
        ],
        "raw_sales_3.csv": [
            make_raw_line(
                "c", "20250114", city="Kiel", product_name="KETTLE", first_name="Ida"
            )
        ],
    }
    customer_dimension = replace(
        CUSTOMER.with_history_for("city", "email"), ignore_spelling=True
    )
    warehouse = str(tmp_path / "warehouse")
    options = LoadOptions(dimensions=[customer_dimension, PRODUCT])
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse, options
    )

    versions_added = collect_sorted_tuples(
        loads_df, "id", "customer_versions_added", "product_versions_added"
    )
    assert versions_added == [(1, 1, 1), (2, 0, 1), (3, 1, 0)]
    versions_df = lineage.all_versions(spark, warehouse)
    assert collect_sorted_tuples(
        versions_df, "dimension", "version_no", "name", "city", "sale_count"
    ) == [
        ("customer", 1, "Ida", "Malmö", 2),
        ("customer", 2, "Ida", "Kiel", 1),
        ("product", 1, "Kettle", None, 1),
        ("product", 2, "KETTLE", None, 2),
    ]


def test_rejected_file_does_not_affect_validation_of_later_files(spark, tmp_path):
    overflow_values = {"price": "99999999", "quantity": "5"}
    files = {
        "raw_sales_1.csv": [make_raw_line("a", "20250110")],
        "raw_sales_2.csv": [
            make_raw_line("late", "20250101"),
            make_raw_line("b", "20250111", customer_id="c2"),
            make_raw_line("c", "20250111"),
        ],
        "raw_sales_3.csv": [
            make_raw_line("b", "20250112", customer_id="c2"),
            make_raw_line("a", "20250112", **overflow_values),
        ],
        "raw_sales_4.csv": [make_raw_line("c", "20250113", **overflow_values)],
        "raw_sales_5.csv": [make_raw_line("d", "20250114", **overflow_values)],
        "raw_sales_6.csv": [
            make_raw_line("typo", "02250115", customer_id="c3", product_id="p3")
        ],
    }
    warehouse = str(tmp_path / "warehouse")
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), warehouse
    )

    expected_star, expected_loads = serial_model.load_files(StarSchema(), files)
    assert [load["status"] == "success" for load in expected_loads] == [
        True,
        False,
        True,
        False,
        False,
        True,
    ]
    assert_load_matches(spark, warehouse, loads_df, expected_star, expected_loads)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_files, "PIECE_BYTES", 4000)
    lines = [
        make_raw_line(f"t{line_id % 150}", quantity=str(line_id))
        for line_id in range(1, 401)
    ]
    inbox = write_inbox_files(tmp_path / "inbox", {"raw_sales.csv": lines})
    warehouse = str(tmp_path / "warehouse")
    load_files(spark, inbox, warehouse, LoadOptions(processed=str(tmp_path / "done")))

    staging_df, dead_letters_df = Store(spark, warehouse).read_existing(
        STAGING, DEAD_LETTERS
    )
    assert collect_sorted_tuples(staging_df, "raw_id", "quantity") == [
        (line_id, line_id) for line_id in range(251, 401)
    ]
    assert collect_sorted_tuples(dead_letters_df, "line_id", "quantity") == [
        (line_id, str(line_id)) for line_id in range(1, 251)
    ]
    assert list_file_names(tmp_path / "done") == ["raw_sales.csv"]


def test_create_warehouse_preserves_existing_rows(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path))
    assert all(
        store.read_as_stored(table).dtypes == list(table.types.items())
        for table in WAREHOUSE_TABLES
    )
    with store.transaction() as txn:
        txn.append(LEDGER, LEDGER.of(spark, [{"id": 1}]))
    assert create_warehouse(spark, str(tmp_path)).read(LEDGER).count() == 1


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not found"):
        load_files(spark, str(tmp_path / "nowhere"), str(tmp_path / "warehouse"))
