"""Streaming tests: late and duplicate rows, varying micro-batch sizes, and crash recovery."""

import os
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import serial_model
from tests.building import (
    make_customer,
    write_inbox_files,
    make_raw_line,
    make_product,
    make_sale,
    make_staged_row,
    write_table,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_tuples
from tillhouse.plans import lineage
from tillhouse.plans.file_load import LoadOptions
from tillhouse.sources.store import Store
from tillhouse.streaming import files, sales
from tillhouse.streaming.commits import read_table_stream
from tillhouse.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    FILE_LOADS,
    INBOX_STAGING,
    LEDGER,
    PRODUCTS,
    SALES,
    STAGING,
    Table,
)


def crash(*_) -> None:
    raise RuntimeError("stopped by the test")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch, configure) -> Callable[..., Store]:
    """Stream the given micro-batches, crashing between the first store commit and its checkpoint, then restarting."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_with_restart(
        start_stream: Callable, table: Table, *batches: list[dict]
    ) -> Store:
        for batch_id, rows in enumerate(batches):
            write_table(tmp_path / "feed" / f"{batch_id}.parquet", table, rows)
            os.utime(
                tmp_path / "feed" / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1)
            )
        source_df = read_table_stream(
            spark, str(tmp_path / "feed"), table, files_per_step=1
        )
        target = str(tmp_path / "store")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Store, "tidy", crash)
            start_stream(source_df, target=target).awaitTermination()
        assert Store(spark, target).version == 1
        start_stream(source_df, target=target).awaitTermination()
        return Store(spark, target)

    return run_with_restart


def test_emits_first_complete_row_per_new_transaction(spark, feed):
    first_batch = [
        make_staged_row(1, city=None),
        make_staged_row(3, transaction_id="t2"),
        make_staged_row(2),
        make_staged_row(4, transaction_id="s1"),
    ]
    second_batch = [
        make_staged_row(5, transaction_id="t1"),
        make_staged_row(6, transaction_id="t2"),
        make_staged_row(7, transaction_date=date.min),
    ]
    store = feed(
        partial(sales.stream_new_transactions, sales=SALES.of(spark, [make_sale(1)])),
        STAGING,
        first_batch,
        second_batch,
    )
    emitted_rows = collect_sorted_tuples(
        store.read(sales.NEW_TRANSACTIONS), "raw_id", "transaction_id"
    )
    assert emitted_rows == [(2, "t2"), (5, "t1"), (7, "t7")]


def test_fact_table_is_read_only_on_first_start(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('the fact was read again')) AS transaction_id"
    )
    for batch_id, fact_df in enumerate(
        [SALES.of(spark, [make_sale(0), make_sale(1)]), unreadable_df]
    ):
        rows = [
            make_staged_row(batch_id),
            make_staged_row(10 + batch_id, transaction_id=f"s{batch_id}"),
        ]
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", STAGING, rows)
        source_df = read_table_stream(spark, str(tmp_path / "feed"), STAGING)
        sales.stream_new_transactions(
            source_df, fact_df, str(tmp_path / "store")
        ).awaitTermination()
    assert collect_sorted_tuples(
        Store(spark, str(tmp_path / "store")).read(sales.NEW_TRANSACTIONS), "raw_id"
    ) == [(0,), (1,)]


def test_category_revenue_counts_each_transaction_once_by_event_date(feed):
    first_batch = [
        make_staged_row(1, 20),
        make_staged_row(2, 3),
        make_staged_row(3, 3, quantity=1001),
    ]
    second_batch = [
        make_staged_row(4, 3, transaction_id="t3", quantity=1),
        make_staged_row(5, 21, transaction_id="t1"),
    ]
    store = feed(sales.stream_category_revenue, STAGING, first_batch, second_batch)
    assert collect_sorted_tuples(store.read(sales.CATEGORY_REVENUE)) == [
        (date(2025, 1, 3), "Kitchen", 30, 3, 2),
        (date(2025, 1, 20), "Kitchen", 20, 2, 1),
    ]


def test_enriches_each_row_once_with_latest_matching_versions(spark, feed):
    customers = CUSTOMERS.of(
        spark,
        [
            make_customer(1),
            make_customer(2, city="Kiel", start_date=datetime(2025, 1, 10, 9)),
        ],
    )
    products = PRODUCTS.of(spark, [make_product(1, end_date=datetime(2025, 1, 11))])
    start_stream = partial(
        sales.stream_enrich_sales, customers=customers, products=products
    )
    store = feed(
        start_stream,
        STAGING,
        [make_staged_row(1, 10)],
        [make_staged_row(2, 11), make_staged_row(3, transaction_date=None)],
    )
    assert collect_sorted_tuples(
        store.read(sales.ENRICHED_SALES).drop("transaction_id", "category")
    ) == [
        (1, 1, 1, "Lund", 1, 1, 10),
        (2, 2, 2, "Kiel", 0, None, None),
        (3, 0, None, None, 0, None, None),
    ]


def test_price_changes_start_from_list_price_and_keep_state_across_batches(spark, feed):
    product_prices = [
        ("p1", 10),
        ("p1", 12),
        ("p2", 5),
        ("p1", 12),
        ("p1", 0),
        ("p1", 10),
        ("p2", 5),
        (None, 3),
    ]
    rows = [
        make_staged_row(raw_id, product_id=product_id, price=Decimal(price))
        for raw_id, (product_id, price) in enumerate(product_prices)
    ]
    start_stream = partial(
        sales.stream_price_changes, products=PRODUCTS.of(spark, [make_product(1)])
    )
    events_df = feed(start_stream, STAGING, rows[:3], rows[3:]).read(
        sales.PRICE_CHANGES
    )
    assert collect_sorted_tuples(events_df) == [
        (1, "p1", 1, 10, 12),
        (2, "p2", 1, None, 5),
        (5, "p1", 2, 12, 10),
    ]


def test_late_row_does_not_overwrite_newer_customer_attributes(feed):
    first_batch = [make_staged_row(1, 20, city="Kiel")]
    second_batch = [make_staged_row(2, 5), make_staged_row(3, 25, email=None)]
    current_df = feed(
        sales.stream_current_customers, STAGING, first_batch, second_batch
    ).read(sales.CURRENT_CUSTOMERS)
    assert collect_sorted_tuples(
        current_df, "city", "raw_id", "first_date", "rows_seen"
    ) == [("Kiel", 1, date(2025, 1, 5), 2)]


def test_late_sale_moves_customer_to_earlier_cohort(spark, feed):
    customers = CUSTOMERS.of(
        spark,
        [
            make_customer(1, "a"),
            make_customer(2, "a"),
            make_customer(3, "b"),
            make_customer(4, "c"),
        ],
    )
    first_batch = [
        make_sale(1, date(2024, 6, 9)),
        make_sale(2, date(2024, 5, 9), customer_sk=3),
        make_sale(3, customer_sk=99),
    ]
    second_batch = [
        make_sale(4, date(2024, 5, 31), customer_sk=2),
        make_sale(5, date(2024, 5, 1), customer_sk=4),
    ]
    store = feed(
        partial(sales.stream_customer_retention, customers=customers),
        SALES,
        first_batch,
        second_batch,
    )
    assert collect_sorted_tuples(store.read(sales.RETENTION_BY_FIRST_MONTH)) == [
        (date(2024, 5, 1), 3, 1, 33)
    ]


def test_late_load_attempt_counts_in_its_event_time_hour(feed):
    def make_attempt(attempt_id: int, status: str, hour: int, minute: int) -> dict:
        processed_at = datetime(2024, 3, 1, hour, minute)
        return {
            "id": attempt_id,
            "file_name": f"f{attempt_id}",
            "status": status,
            "error_message": "x" * 400,
            "processed_at": processed_at,
        }

    first_batch = [
        make_attempt(1, "success", 8, 0),
        make_attempt(2, "failed", 8, 59),
        make_attempt(3, "success", 9, 0),
    ]
    second_batch = [
        make_attempt(4, "failed", 8, 30),
        make_attempt(5, "success", 8, 1),
        make_attempt(6, "FAILED", 9, 5),
    ]
    alerts_df = feed(sales.stream_load_alerts, LEDGER, first_batch, second_batch).read(
        sales.LOAD_ALERTS
    )
    assert collect_sorted_tuples(alerts_df) == [
        (datetime(2024, 3, 1, 8), 2, 2, 0.5, "f2", "x" * 300)
    ]


def test_read_table_stream_rejects_path_with_glob_pattern(spark):
    with pytest.raises(ValueError, match="glob pattern"):
        read_table_stream(spark, "feed[1]", STAGING)


FILES = {
    "raw_sales_1.csv": [make_raw_line("a"), make_raw_line("bad", price="?")],
    "raw_sales_2.csv": [
        make_raw_line("b", "20250112", price="11"),
        make_raw_line("a", "20250112"),
    ],
    "raw_sales_3 [copy].csv": [make_raw_line("c", "20250113", quantity="0")],
    "notes.csv": [make_raw_line("d")],
}


def test_sales_file_stream_resumes_after_mid_batch_crash(spark, tmp_path):
    first_two_files = dict(list(FILES.items())[:2])
    inbox = write_inbox_files(tmp_path / "inbox", first_two_files)
    warehouse = str(tmp_path / "warehouse")
    crash_options = LoadOptions(
        before_commit=lambda name: name == "raw_sales_2.csv" and crash()
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        files.stream_sales_files(
            spark, inbox, warehouse, crash_options
        ).awaitTermination()
    assert collect_sorted_tuples(
        Store(spark, warehouse).read(SALES), "transaction_id"
    ) == [("a",)]

    for input_files in (first_two_files, FILES):
        files.stream_sales_files(
            spark, write_inbox_files(tmp_path / "inbox", input_files), warehouse
        ).awaitTermination()
    expected_model, expected_loads = serial_model.load_files(
        serial_model.StarSchema(), FILES
    )
    assert_same_rows(
        collect_rows(Store(spark, warehouse).read(FILE_LOADS), *expected_loads[0]),
        expected_loads,
    )
    assert_same_rows(
        lineage.sales_by_file(spark, warehouse), expected_model.sales_by_file()
    )
    assert collect_sorted_tuples(
        Store(spark, warehouse).read(DEAD_LETTERS), "transaction_id"
    ) == [("bad",)]


@pytest.mark.parametrize(
    ("files_per_group", "times"), [(1, (3, 2, 1)), (2, (5, 5, 1)), (64, (7, 7, 7))]
)
def test_files_load_in_name_order_regardless_of_mtime_and_group_size(
    spark, tmp_path, files_per_group, times
):
    inbox = write_inbox_files(tmp_path / "inbox", FILES)
    warehouse = str(tmp_path / "warehouse")
    for name, mtime in zip(FILES, times):
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    files.stream_sales_files(
        spark, inbox, warehouse, LoadOptions(files_per_group=files_per_group)
    ).awaitTermination()

    expected_model, expected_loads = serial_model.load_files(
        serial_model.StarSchema(), FILES
    )
    assert_same_rows(
        collect_rows(Store(spark, warehouse).read(FILE_LOADS), *expected_loads[0]),
        expected_loads,
    )
    assert_same_rows(
        lineage.sales_by_file(spark, warehouse), expected_model.sales_by_file()
    )
    assert [path.name for path in (tmp_path / "inbox").glob("*.csv")] == ["notes.csv"]


def test_small_files_are_staged_once_across_restart_and_archived(
    spark, tmp_path, monkeypatch
):
    inbox = write_inbox_files(tmp_path / "inbox", FILES)
    warehouse = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Store, "tidy", crash)
        files.stream_inbox_files(spark, inbox, warehouse).awaitTermination()
    write_inbox_files(
        tmp_path / "inbox",
        {
            "raw_sales_0.csv": [make_raw_line("e")],
            "raw_sales_4.csv": b"",
            "raw_sales_5.csv": b"\n",
        },
    )
    archive_options = LoadOptions(
        processed=str(tmp_path / "archive"), failed=str(tmp_path / "archive")
    )
    files.stream_inbox_files(
        spark, inbox, warehouse, archive_options
    ).awaitTermination()

    staged_df, dead_letters_df, loads_df = Store(spark, warehouse).read_existing(
        INBOX_STAGING, DEAD_LETTERS, FILE_LOADS
    )
    assert [
        transaction_id
        for _, transaction_id in collect_sorted_tuples(
            staged_df, "raw_id", "transaction_id"
        )
    ] == ["a", "b", "a", "e"]
    assert collect_sorted_tuples(dead_letters_df, "transaction_id") == [("bad",)]
    assert [
        failed_at for _, failed_at in collect_sorted_tuples(loads_df, "id", "failed_at")
    ] == [None, None, "gate", None, "empty", "empty"]
    assert {path.name for path in (tmp_path / "archive").iterdir()} == {
        load["file_name"] for load in collect_rows(loads_df)
    }
