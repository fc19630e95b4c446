"""Builders for small test tables and files. All names, addresses and sales in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.tables import SALES_COLUMNS, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<string>": pa.list_(pa.string()),
}
_CURRENT_VERSION_DEFAULTS = {
    "start_date": datetime(2020, 1, 1),
    "end_date": None,
    "is_current": True,
}


def write_table(path: Path, table: Table, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    for table, rows in tables.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def make_raw_line(
    transaction_id: str | None, day: str | None = "20250110", **overrides: str | None
) -> dict:
    """Build a valid raw sales row of twelve string fields, with optional overrides."""
    return {
        "transaction_id": transaction_id,
        "transaction_date": day,
        "customer_id": "c1",
        "first_name": "Ada",
        "city": "Lund",
        "email": "ada@shop.example",
        "product_id": "p1",
        "product_name": "Kettle",
        "product_category": "Kitchen",
        "price": "10.00",
        "quantity": "2",
        "load_timestamp": "2025-02-01 08:00:00",
    } | overrides


def make_staged_row(raw_id: int, day: int = 10, **overrides) -> dict:
    """Build a typed staging row for the given day in January 2025, with optional overrides."""
    typed_fields = {
        "raw_id": raw_id,
        "transaction_date": date(2025, 1, day),
        "price": Decimal("10.00"),
        "quantity": 2,
        "load_timestamp": datetime(2025, 2, 1, 8),
    }
    return make_raw_line(f"t{raw_id}") | typed_fields | overrides


def make_customer(key: int, customer_id: str = "c1", **overrides) -> dict:
    """Build a customer dimension row, current since 2020 and matching `make_raw_line`, with optional overrides."""
    attributes = {"first_name": "Ada", "city": "Lund", "email": "ada@shop.example"}
    return (
        {"customer_sk": key, "customer_id": customer_id}
        | attributes
        | _CURRENT_VERSION_DEFAULTS
        | overrides
    )


def make_product(key: int, product_id: str = "p1", **overrides) -> dict:
    """Build a product dimension row, current since 2020 and matching `make_raw_line`, with optional overrides."""
    attributes = {"name": "Kettle", "price": Decimal("10.00"), "category": "Kitchen"}
    return (
        {"product_sk": key, "product_id": product_id}
        | attributes
        | _CURRENT_VERSION_DEFAULTS
        | overrides
    )


def make_sale(key: int, day: date = date(2024, 6, 1), **overrides) -> dict:
    """Build a sales fact row referencing `customer_sk` 1 and `product_sk` 1, with optional overrides."""
    return {
        "sale_id": key,
        "transaction_id": f"s{key}",
        "customer_sk": 1,
        "product_sk": 1,
        "sale_date": day,
        "amount": Decimal("10.00"),
        "quantity": 1,
        "loaded_at": datetime(day.year, day.month, day.day, 23),
    } | overrides


def to_csv_bytes(
    rows: Sequence[dict], columns: Sequence[str] = tuple(SALES_COLUMNS), **dialect
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows([columns, *([row[name] for name in columns] for row in rows)])
    return buffer.getvalue().encode()


def write_inbox_files(folder: Path, files: Mapping[str, bytes | Sequence[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else to_csv_bytes(content)
        )
    return str(folder)
