"""Test the memory and disk safeguards for large jobs using small synthetic datasets and lowered thresholds."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests import serial_model
from tests.building import (
    to_csv_bytes,
    make_customer,
    write_inbox_files,
    make_raw_line,
    make_product,
    make_sale,
    make_staged_row,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tillhouse.analytics.revenue import revenue_cube
from tillhouse.analytics.star import join_sales_dimensions
from tillhouse.models import recommendations
from tillhouse.operators import cleaning, joins, partitions
from tillhouse.operators.facts import candidate_sales
from tillhouse.plans import star_load
from tillhouse.plans.file_load import LoadOptions, load_files
from tillhouse.sources import file_access, sales_files
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.store import Store
from tillhouse.streaming.files import stream_sales_files
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES, SALES_COLUMNS, STAGING


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_candidate_scoring_scales_partitions_without_changing_recommendations(
    spark, monkeypatch, written
):
    sales_df = spark.range(600).selectExpr(
        "id AS sale_id",
        "string(id % 100) AS customer_id",
        "string(pmod(hash(id), 15)) AS product_id",
        "DATE '2025-01-10' AS sale_date",
    )
    expected = collect_sorted_tuples(recommendations.recommend(sales_df, 3))
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(recommendations, "LINKS_PER_PAGE", 2)
    assert (
        collect_sorted_tuples(recommendations.recommend(sales_df, 3)) == expected
        and len(expected) == 300
    )
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(written[-1]))[1])
        > 40
    )


def test_cube_counts_customers_in_bounded_partitions_without_shuffling_subtotals(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    date_expr = "date_add(DATE '2025-01-01', int(id % 70)) AS sale_date"
    sales_exprs = [
        "id % 30 AS customer_sk",
        "id % 7 AS product_sk",
        "cast(id AS decimal(10,2)) AS amount",
        "2 AS quantity",
    ]
    customer_exprs = [
        "string(nullif(id % 11, 0)) AS customer_id",
        "string(nullif(id % 4, 0)) AS city",
    ]
    star_dfs = (
        spark.range(500).selectExpr(date_expr, *sales_exprs),
        spark.range(30).selectExpr("id AS customer_sk", *customer_exprs),
        spark.range(6).selectExpr(
            "id AS product_sk", "string(id) AS product_id", "string(id % 2) AS category"
        ),
    )
    cube_df = revenue_cube(*star_dfs)
    after_explode, before_explode = get_query_plan(cube_df).split("Generate explode")
    assert "hashpartitioning(customer_id" not in after_explode
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", before_explode)[1]) > 40
    expected_sql = """
        SELECT grouping_id(), month, city, category, sum(amount), sum(quantity), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, trunc(sale_date, 'month') AS month FROM {sales}) GROUP BY CUBE (month, city, category)
    """
    assert collect_sorted_tuples(cube_df) == collect_sorted_tuples(
        spark.sql(expected_sql, sales=join_sales_dimensions(*star_dfs))
    )


def test_large_file_lines_are_numbered_without_shuffle(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    monkeypatch.setattr(sales_files, "PIECE_BYTES", 2 << 20)
    ids = [sha256(str(number).encode()).hexdigest() for number in range(60_000)]
    inbox = Inbox(
        spark,
        write_inbox_files(
            tmp_path, {"raw_sales.csv": [make_raw_line(key) for key in ids]}
        ),
    )
    lines_df = sales_files.read_files(inbox, inbox.files()).lines
    assert "SortMergeJoin" not in get_query_plan(lines_df)
    assert collect_sorted_tuples(lines_df, "line_id", "transaction_id") == list(
        enumerate(ids, start=1)
    )


def test_few_violations_are_selected_without_shuffling_batch(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged_df = STAGING.of(
        spark,
        [
            make_staged_row(key, quantity=10**8 if key in (1, 4, 5) else 1)
            for key in range(9)
        ],
    )
    staged_df = staged_df.selectExpr(
        "*",
        "raw_id div 3 + 1 AS batch_no",
        "'a.csv' AS file_name",
        "false AS superseded",
    )
    store = star_load.create_warehouse(spark)
    existing_ids_df = SALES.empty(spark).select("transaction_id")
    batches = star_load.StagedBatches(
        staged_df, dict.fromkeys([1, 2, 3], date(2025, 1, 10)), existing_ids_df
    )
    load = star_load.PreparedLoad(
        store, batches, "quarantine", star_load.STANDARD_DIMENSIONS
    )
    assert "SortMergeJoin" not in get_query_plan(load.violating_rows())
    for threshold in (0, 1, 3):
        monkeypatch.setattr(star_load, "MAX_BROADCAST_VIOLATIONS", threshold)
        assert collect_sorted_tuples(load.violating_rows(), "batch_no", "raw_id") == [
            (1, 1),
            (2, 4),
            (2, 5),
        ]


def test_arrow_parser_matches_serial_reader_on_regular_csv():
    rng, parsed_count = random.Random(3), 0
    # Synthetic fields containing CSV special characters, some deliberately malformed.
    valid_fields = [
        "",
        "a",
        "end",
        "NULL",
        " é ",
        "\ufeff",
        "\\",
        'a"b',
        '""',
        '"a,b"',
        '"a""b"',
        '"a\r\n\nb"',
        '"a" b"c',
    ]
    malformed_fields = ['"', '"a', "\r", "a\rb", "\0", ",", "\n", "\udcff"]
    for _ in range(2000):
        rows = (
            rng.choices(valid_fields * 15 + malformed_fields, k=12)
            for _ in range(rng.randrange(4))
        )
        text = "".join(
            ",".join(row) + rng.choice(["\n", "\r\n", "\n\r\n", ""]) for row in rows
        )
        content = text.encode(errors="surrogateescape")
        if (records := file_access.try_parse_regular_csv(content, 12)) is not None:
            lines = [dict(zip(SALES_COLUMNS, fields)) for fields in records.to_pylist()]
            assert serial_model.read_file(
                "raw_sales.csv", to_csv_bytes([]) + content
            ) == ("ok", lines)
            parsed_count += bool(lines)
    assert parsed_count > 300
    assert file_access.try_parse_regular_csv(b'a,"never closed\n', 2) is None


def test_reads_file_with_regular_and_irregular_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_files, "PIECE_BYTES", 2 * file_access.MIN_BYTES_TO_SPLIT)
    lines = [
        make_raw_line(f"t{number}", product_name='Pan, 12"') for number in range(3000)
    ]
    lines[1000]["city"], lines[2000]["city"] = "many\nlines" * 10_000, "nul\0byte"
    content = to_csv_bytes(lines) + b"short,record\n"
    inbox = Inbox(spark, write_inbox_files(tmp_path, {"raw_sales.csv": content}))
    actual = collect_sorted_tuples(
        sales_files.read_files(inbox, inbox.files()).lines, "line_id", *SALES_COLUMNS
    )
    assert [row[1:] for row in actual] == [
        *(tuple(row.values()) for row in lines),
        ("short", "record", *[None] * 10),
    ]


def test_stream_stages_with_concurrent_writers_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers_by_table = {}
    original_write_split = Store.write_split

    def record_write(store, table, rows, *args, **kwargs):
        max_writers_by_table[table.name] = int(rows.sparkSession.conf.get(config_key))
        return original_write_split(store, table, rows, *args, **kwargs)

    monkeypatch.setattr(Store, "write_split", record_write)
    inbox = write_inbox_files(
        tmp_path / "inbox", {"raw_sales.csv": [make_raw_line("a", price="free")]}
    )
    stream_sales_files(spark, inbox, str(tmp_path / "warehouse")).awaitTermination()
    assert max_writers_by_table[STAGING.name] > 1
    assert spark.conf.get(config_key, None) is None


def test_late_arriving_file_does_not_split_load_in_quarantine_mode(
    spark, tmp_path, written
):
    days = ["20250110", "20250105", "20250120"]
    inbox = write_inbox_files(
        tmp_path / "inbox",
        {
            f"raw_sales_{index}.csv": [make_raw_line(day, day)]
            for index, day in enumerate(days)
        },
    )
    loads_df = load_files(
        spark, inbox, str(tmp_path / "warehouse"), LoadOptions("quarantine")
    )
    assert collect_sorted_tuples(loads_df, "id", "sales_added", "rows_no_version") == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 1, 0),
    ]
    assert sum("sale_id" in df.columns for df in written) == 1


def test_files_are_read_in_full_task_waves_and_validated_without_scanning_lines(
    spark, tmp_path, monkeypatch, written
):
    cores = spark.sparkContext.defaultParallelism
    content = to_csv_bytes([make_raw_line(f"t{number}") for number in range(500)])
    monkeypatch.setattr(sales_files, "PIECE_BYTES", 500)
    monkeypatch.setattr(sales_files, "BYTES_PER_TASK", len(content) // (cores + 1))
    inbox = Inbox(spark, write_inbox_files(tmp_path, {"raw_sales.csv": content}))
    findings_df = sales_files.read_files(inbox, inbox.files()).findings
    assert any(
        f"RoundRobinPartitioning({2 * cores})" in get_query_plan(df) for df in written
    )
    assert "place#" not in get_query_plan(findings_df)
    assert collect_sorted_tuples(findings_df, "outcome", "data_rows") == [("ok", 500)]


@pytest.mark.parametrize("all_or_nothing", [True, False])
def test_existing_transaction_check_adds_no_extra_shuffle(
    spark, configure, all_or_nothing
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    resolved_df = spark.range(4).selectExpr(
        "id AS raw_id",
        "string(id div 2) AS transaction_id",
        "id % 2 = 0 AS superseded",
        "'a.csv' AS file_name",
        "DATE '2025-01-10' AS transaction_date",
        *(
            f"1 AS {name}"
            for name in ("batch_no", "price", "quantity", "customer_sk", "product_sk")
        ),
        *(f"1 AS {name}_matches" for name in ("customer", "product")),
    )
    sales_df = candidate_sales(
        resolved_df,
        spark.range(1, 5).selectExpr("string(id) AS transaction_id"),
        0,
        all_or_nothing,
    )
    assert get_query_plan(sales_df).count("Exchange") == 1
    outcomes = ["duplicate", "loaded", "duplicate", "already_loaded"]
    assert collect_sorted_tuples(sales_df, "raw_id", "outcome") == list(
        enumerate(outcomes)
    )


def test_transaction_ids_are_compressed_on_disk(spark, tmp_path):
    rows = [
        make_staged_row(key, transaction_id=sha256(str(key).encode()).hexdigest())
        for key in range(5000)
    ]
    Store(spark, str(tmp_path)).write(STAGING, STAGING.of(spark, rows))
    assert sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    ) < 0.7 * 64 * len(rows)


@pytest.mark.parametrize("hashed_rows", [0, 1000], ids=["sorted", "hashed"])
def test_large_batch_is_not_broadcast_regardless_of_compressed_size(
    spark, tmp_path, monkeypatch, written, hashed_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS_PER_TASK", hashed_rows)
    warehouse = write_tables(
        tmp_path / "star",
        {
            SALES: [make_sale(1)],
            CUSTOMERS: [make_customer(1)],
            PRODUCTS: [make_product(1)],
        },
    )
    lines = [
        make_raw_line(f"s{key}", customer_id=f"c{key}", product_id=f"p{key}")
        for key in range(10)
    ]
    loads_df = load_files(
        spark,
        write_inbox_files(tmp_path / "inbox", {"raw_sales.csv": lines}),
        warehouse,
    )
    assert collect_sorted_tuples(
        loads_df, "sales_added", "rows_skipped", "customer_versions_added"
    ) == [(9, 1, 9)]
    marker_columns = {"run", "sale_id"}
    join_plans = [
        get_query_plan(df)
        for df in written
        if df.columns == ["transaction_id"] or marker_columns & set(df.columns)
    ]
    assert len(join_plans) == 4 and not any("Broadcast" in plan for plan in join_plans)


def test_initial_load_stages_large_file_without_shuffle(
    spark, tmp_path, monkeypatch, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    monkeypatch.setattr(sales_files, "PIECE_BYTES", 2 << 20)
    lines = [
        make_raw_line(sha256(str(number).encode()).hexdigest()[:50])
        for number in range(30_000)
    ]
    loads_df = load_files(
        spark,
        write_inbox_files(tmp_path / "inbox", {"raw_sales.csv": lines}),
        str(tmp_path / "warehouse"),
    )
    assert collect_sorted_tuples(
        loads_df, "sales_added", "customer_versions_added"
    ) == [(len(lines), 1)]
    (staged_df,) = (df for df in written if "received" in df.columns)
    assert "SortMergeJoin" not in get_query_plan(staged_df)


def test_staging_avoids_shuffle_with_many_duplicate_ids(
    spark, tmp_path, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    lines = [
        make_raw_line(sha256(str(number).encode()).hexdigest()[:20])
        for number in range(21_000)
    ]
    inbox = write_inbox_files(
        tmp_path / "inbox",
        {"raw_sales.csv": lines + [line | {"quantity": "0"} for line in lines]},
    )
    loads_df = load_files(spark, inbox, str(tmp_path / "warehouse"))
    assert collect_sorted_tuples(
        loads_df, "rows_read", "rows_rejected", "failed_at"
    ) == [(42_000, 21_000, "gate")]
    (staged_df,) = (df for df in written if "received" in df.columns)
    assert "SortMergeJoin" not in get_query_plan(staged_df)


@pytest.mark.parametrize(
    "keys, bitmaps", [(10_000, 0), (0, 100), (0, 0)], ids=["keys", "bitmaps", "shuffle"]
)
def test_deduplication_strategies_mark_all_but_last_row_superseded(
    spark, monkeypatch, keys, bitmaps
):
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_KEYS", keys)
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_BITMAPS", bitmaps)
    exprs = [
        "nullif(id % 3, 0) AS file",
        "id div 3 - 5000 AS place",
        "nullif(hash(id) % 2000, 0) AS key",
    ]
    df = spark.range(30_000).selectExpr(*exprs)
    expected_df = df.selectExpr("*", "place < max(place) OVER (PARTITION BY key, file)")
    marked_df = cleaning.mark_superseded(
        df, ["key", "file"], "place", numbered_in="file"
    )
    assert collect_sorted_tuples(marked_df) == collect_sorted_tuples(expected_df)


def test_backlog_scales_partitions_and_writes_sales_without_rebalance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "TEXT_BYTES_PER_TASK", 100)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        if "sale_id" in writer._df.columns:
            plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    files = {
        f"raw_sales_{index}.csv": to_csv_bytes(
            [make_raw_line(f"{index}-{key}") for key in range(10)]
        )
        for index in range(2)
    }
    original_config = spark.conf.getAll
    loads_df = load_files(
        spark, write_inbox_files(tmp_path / "inbox", files), str(tmp_path / "warehouse")
    )
    assert collect_sorted_tuples(loads_df, "id", "sales_added") == [(1, 10), (2, 10)]
    (plan,) = plans
    assert "REBALANCE" not in plan
    num_partitions = int(re.search(r"hashpartitioning\(_lane#\w+, (\d+)\)", plan)[1])
    assert num_partitions == sum(map(len, files.values())) // 100 + 1
    assert spark.conf.getAll == original_config
