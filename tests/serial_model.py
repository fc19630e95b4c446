"""Sequential pure-Python reference implementation of the load logic, used to verify the Spark jobs."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime, time
from decimal import ROUND_HALF_UP, Decimal

from tests.building import read_rows
from tillhouse.tables import (
    CUSTOMERS,
    INBOX_FILES,
    PRODUCTS,
    RAW_SALES,
    SALES,
    SALES_COLUMNS,
)

MISSING_MARKERS = {None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
EMAIL_PATTERN = re.compile(r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+")
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
VIOLATIONS = ("bad_amount", "no_version", "many_versions")


def is_sales_file(name: str) -> bool:
    return name.startswith("raw_sales") and name.endswith(".csv")


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, character by character. Return None if a quoted field is unterminated."""
    records = []
    record = []
    cell = ""
    state = "start"
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            if char == '"' and pair != '""':
                state = "plain"
            else:
                cell = cell + char
                position = position + (pair == '""')
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            record, cell, state = [*record, cell], "", "start"
        elif char == "\n" or pair == "\r\n":
            if record or state != "start":
                records.append([*record, cell])
            record = []
            cell = ""
            state = "start"
            position = position + (char == "\r")
        else:
            cell, state = cell + char, "plain"
    if state == "quoted":
        return None
    return [*records, [*record, cell]] if record or state != "start" else records


def read_file(name: str, content: bytes) -> tuple[str, list[dict]]:
    """Return a file's parse status and records. The record list is empty unless the status is "ok"."""
    if not is_sales_file(name):
        return "skipped", []
    try:
        records = split_csv(content.decode().removeprefix("\ufeff"))
    except UnicodeDecodeError:
        return "unreadable", []
    if records == []:
        return "empty", []
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "corrupted", []
    header = [cell.lower().replace(" ", "_").replace("-", "_") for cell in records[0]]
    if sorted(header) != sorted(SALES_COLUMNS):
        return "wrong_columns", []
    return "ok", [
        dict.fromkeys(header) | dict(zip(header, record)) for record in records[1:]
    ]


def parse_cell(column: str, cell: str | None):
    if cell in MISSING_MARKERS:
        return None
    if column in ("price", "quantity"):
        if not NUMBER_PATTERN.fullmatch(cell) or Decimal(cell).copy_abs() > 10**10:
            return None
        if column == "quantity":
            return (
                int(Decimal(cell)) if -(2**31) <= int(Decimal(cell)) < 2**31 else None
            )
        price = Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return price if abs(price) < 10**8 else None
    try:
        if column == "transaction_date":
            return (
                datetime.fromisoformat(cell).date()
                if re.fullmatch(r"\d{8}", cell, re.ASCII)
                else None
            )
        if column == "load_timestamp":
            format_match = re.fullmatch(
                r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d", cell, re.ASCII
            )
            return datetime.fromisoformat(cell) if format_match else None
    except ValueError:
        return None
    return cell


def clean_lines(lines: list[dict]) -> list[dict]:
    """Parse a file's lines, keep the last per transaction and drop rows with nulls. `raw_id` is the record number."""
    last_by_transaction = {}
    for raw_id, raw_row in enumerate(lines, start=1):
        row = {column: parse_cell(column, raw_row[column]) for column in SALES_COLUMNS}
        last_by_transaction[row["transaction_id"]] = row | {"raw_id": raw_id}
    return sorted(
        (row for row in last_by_transaction.values() if None not in row.values()),
        key=lambda row: row["raw_id"],
    )


def passes_quality_checks(rows: list[dict]) -> bool:
    return all(
        EMAIL_PATTERN.fullmatch(row["email"])
        and row["price"] > 0
        and 1 <= row["quantity"] <= 1000
        for row in rows
    )


@dataclass
class StarSchema:
    """In-memory star schema with SCD Type 2 dimensions.

    Versions are listed per natural key in insertion order. Sales reference a version by its index in that list.
    """

    customers: dict[str, list[dict]] = field(default_factory=dict)
    products: dict[str, list[dict]] = field(default_factory=dict)
    sales: dict[str, dict] = field(default_factory=dict)
    quarantine: list[dict] = field(default_factory=list)
    ignore_spelling: bool = False

    @classmethod
    def read(cls, folder: str) -> StarSchema:
        star, version_refs = cls(), {}
        for name, table, histories in (
            ("customer", CUSTOMERS, star.customers),
            ("product", PRODUCTS, star.products),
        ):
            for row in sorted(
                read_rows(folder, table), key=lambda row: row[f"{name}_sk"]
            ):
                history = histories.setdefault(row[f"{name}_id"], [])
                version_refs[name, row[f"{name}_sk"]] = (
                    row[f"{name}_id"],
                    len(history),
                )
                history.append(row)
        for sale in read_rows(folder, SALES):
            dimension_refs = {
                name: version_refs.get((name, sale[f"{name}_sk"]))
                for name in ("customer", "product")
            }
            star.sales[sale["transaction_id"]] = sale | dimension_refs
        return star

    def version(self, sale: dict, name: str) -> dict | None:
        histories = self.customers if name == "customer" else self.products
        return sale[name] and histories[sale[name][0]][sale[name][1]]

    def sizes(self) -> Counter:
        n_customer_versions, n_product_versions = (
            sum(map(len, histories.values()))
            for histories in (self.customers, self.products)
        )
        return Counter(
            sales=len(self.sales),
            customer_versions=n_customer_versions,
            product_versions=n_product_versions,
        )

    def growth_to(self, updated: StarSchema) -> dict[str, int]:
        return {
            f"{name}_added": row_count - self.sizes()[name]
            for name, row_count in updated.sizes().items()
        }

    def load(self, batch: list[dict], **metadata) -> tuple[StarSchema, Counter]:
        """Load a batch ordered by `raw_id` and return the updated star schema and row counts per outcome."""
        normalize = fold if self.ignore_spelling else str
        customers = _merge(
            self.customers,
            batch,
            "customer_id",
            ["city", "email"],
            "first_name",
            normalize,
        )
        products = _merge(
            self.products, batch, "product_id", ["price", "name"], "category", normalize
        )
        updated = replace(self, customers=customers, products=products)
        updated.sales, updated.quarantine, outcome_counts = (
            dict(self.sales),
            list(self.quarantine),
            Counter(),
        )
        last_by_transaction = {row["transaction_id"]: row for row in batch}
        for row in batch:
            amount = row["price"] * row["quantity"]
            customer_refs = _find_valid_versions(customers, row["customer_id"], row)
            product_refs = _find_valid_versions(products, row["product_id"], row)
            rejection_reasons = {
                "duplicate": row is not last_by_transaction[row["transaction_id"]],
                "already_loaded": row["transaction_id"] in self.sales,
                "bad_amount": not 0 < amount < 10**8,
                "no_version": not customer_refs or not product_refs,
                "many_versions": len(customer_refs) > 1 or len(product_refs) > 1,
            }
            outcome = next(
                (reason for reason, applies in rejection_reasons.items() if applies),
                "loaded",
            )
            outcome_counts[outcome] += 1
            if outcome == "loaded":
                sale = {
                    "sale_date": row["transaction_date"],
                    "quantity": row["quantity"],
                    "amount": amount,
                }
                updated.sales[row["transaction_id"]] = {
                    **sale,
                    "customer": customer_refs[0],
                    "product": product_refs[0],
                    **metadata,
                }
            elif outcome in VIOLATIONS:
                updated.quarantine.append(row | metadata | {"reason": outcome})
        return updated, outcome_counts

    def released(self) -> list[dict]:
        """Return the result of reprocessing each quarantined row."""
        loaded_ids, rows = set(self.sales), []
        for row in sorted(self.quarantine, key=lambda row: row["file_name"]):
            report = {
                column: row[column]
                for column in ("file_name", "transaction_id", "reason")
            }
            report |= dict.fromkeys(
                ["amount", "city", "customer_start", "list_price", "product_start"]
            )
            if row["reason"] == "bad_amount" or row["transaction_id"] in loaded_ids:
                rows.append(
                    report
                    | {
                        "outcome": (
                            "kept"
                            if row["reason"] == "bad_amount"
                            else "already_loaded"
                        )
                    }
                )
                continue
            loaded_ids.add(row["transaction_id"])
            customer = _find_nearest_version(self.customers, row["customer_id"], row)
            product = _find_nearest_version(self.products, row["product_id"], row)
            report |= {"outcome": "released", "amount": row["price"] * row["quantity"]}
            report |= {
                "city": customer["city"],
                "customer_start": customer["start_date"],
            }
            rows.append(
                report
                | {
                    "list_price": product["price"],
                    "product_start": product["start_date"],
                }
            )
        return rows

    def versions_with_sales(self, name: str, attributes: list[str]) -> list[dict]:
        amounts = defaultdict(list)
        for sale in self.sales.values():
            amounts[sale[name]].append(sale["amount"])
        return [
            {f"{name}_id": natural_key, "version_no": index + 1}
            | {
                column: version[column]
                for column in (*attributes, "start_date", "end_date", "is_current")
            }
            | {
                "sale_count": len(amounts[natural_key, index]),
                "revenue": sum(amounts[natural_key, index]),
            }
            for natural_key, history in (
                self.customers if name == "customer" else self.products
            ).items()
            for index, version in enumerate(history)
        ]

    def sales_by_file(self) -> list[dict]:
        rows = []
        for transaction_id, sale in self.sales.items():
            if "file_name" in sale:
                customer = self.version(sale, "customer")
                product = self.version(sale, "product")
                rows.append(
                    {
                        column: sale[column]
                        for column in ("file_name", "sale_date", "quantity", "amount")
                    }
                    | {
                        "transaction_id": transaction_id,
                        "customer_id": sale["customer"][0],
                    }
                    | {
                        "city": customer["city"],
                        "customer_start": customer["start_date"],
                    }
                    | {"product_id": sale["product"][0], "list_price": product["price"]}
                    | {"product_start": product["start_date"]}
                )
        return rows


def fold(value: object) -> str:
    decomposed = unicodedata.normalize("NFD", str(value))
    return "".join(
        char.lower()
        for char in decomposed
        if not unicodedata.category(char).startswith("M")
    )


def _merge(
    histories: dict,
    batch: list[dict],
    key: str,
    tracked_columns: list[str],
    latest_only_column: str,
    normalize: Callable,
) -> dict:
    merged = dict(histories)
    rows_by_key = defaultdict(list)
    for row in batch:
        rows_by_key[row[key]].append(
            row | {"name": row["product_name"], "category": row["product_category"]}
        )
    effective_from = min(
        (datetime.combine(row["transaction_date"], time()) for row in batch),
        default=None,
    )
    for natural_key, rows in rows_by_key.items():
        latest = max(
            rows,
            key=lambda row: (
                row["transaction_date"],
                row["load_timestamp"],
                row["raw_id"],
            ),
        )
        history = merged[natural_key] = [
            dict(version) for version in histories.get(natural_key, [])
        ]
        for version in history:
            has_changes = any(
                normalize(row[column]) != normalize(version[column])
                for row in rows
                for column in tracked_columns
            )
            if version["is_current"] and (
                has_changes
                or normalize(latest[latest_only_column])
                != normalize(version[latest_only_column])
            ):
                version |= {"end_date": effective_from, "is_current": False}
        if not any(version["is_current"] for version in history):
            attributes = {
                column: latest[column]
                for column in (*tracked_columns, latest_only_column)
            }
            history.append(
                attributes
                | {"start_date": effective_from, "end_date": None, "is_current": True}
            )
    return merged


def _find_valid_versions(
    histories: dict, natural_key: str, row: dict
) -> list[tuple[str, int]]:
    as_of = datetime.combine(row["transaction_date"], time())
    return [
        (natural_key, index)
        for index, version in enumerate(histories[natural_key])
        if version["start_date"] <= as_of < (version["end_date"] or datetime.max)
    ]


def _find_nearest_version(histories: dict, natural_key: str, row: dict) -> dict:
    if valid_refs := _find_valid_versions(histories, natural_key, row):
        return histories[natural_key][valid_refs[-1][1]]
    return min(
        reversed(histories[natural_key]), key=lambda version: version["start_date"]
    )


def read_raw_lines_by_file(folder: str) -> dict[str, list[dict]]:
    """Read the raw_sales table in `folder` and group its lines by file name."""
    lines_by_file = defaultdict(list)
    for raw_row in sorted(
        read_rows(folder, RAW_SALES), key=lambda raw_row: raw_row["line_id"]
    ):
        lines_by_file[raw_row["file_name"]].append(raw_row)
    return lines_by_file


def load_files(
    star: StarSchema, lines_by_file: dict[str, list[dict]], strict: bool = True
) -> tuple[StarSchema, list[dict]]:
    """Run the main load and return the updated star schema and one load record per sales file."""
    load_records = []
    for name in sorted(filter(is_sales_file, lines_by_file)):
        rows = clean_lines(lines_by_file[name])
        updated, outcome_counts = star.load(rows, file_name=name)
        fails_constraints = strict and any(
            outcome_counts[outcome] for outcome in VIOLATIONS
        )
        failed_at = (
            "gate"
            if not passes_quality_checks(rows)
            else "constraint" if fails_constraints else None
        )
        updated = star if failed_at else updated
        load_records.append(
            _make_load_record(name, failed_at, lines_by_file[name], rows)
            | star.growth_to(updated)
        )
        committed_counts = Counter() if failed_at else outcome_counts
        load_records[-1] |= {
            f"rows_{outcome}": committed_counts[outcome] for outcome in VIOLATIONS
        }
        revenue = sum(
            sale["amount"]
            for key, sale in updated.sales.items()
            if key not in star.sales
        )
        load_records[-1] |= {
            "rows_skipped": committed_counts["already_loaded"],
            "revenue_added": revenue,
        }
        star = updated
    return star, load_records


def ingest(folder: str) -> tuple[list[dict], list[dict]]:
    """Ingest the inbox_files table in `folder`.

    Return the staged rows, ordered by file name and record number, and one load record per sales file.
    """
    staged_rows, load_records = [], []
    for file in sorted(
        read_rows(folder, INBOX_FILES), key=lambda file: file["file_name"]
    ):
        status, lines = read_file(file["file_name"], file["file_bytes"])
        if status != "skipped":
            rows = clean_lines(lines)
            failed_at = (
                status
                if status != "ok"
                else None if passes_quality_checks(rows) else "gate"
            )
            accepted_rows = [] if failed_at else rows
            metrics = {
                "rows_staged": len(accepted_rows),
                "staged_value": sum(
                    row["price"] * row["quantity"] for row in accepted_rows
                ),
            }
            load_records.append(
                _make_load_record(file["file_name"], failed_at, lines, rows) | metrics
            )
            file_metadata = {
                "file_name": file["file_name"],
                "month": file["modified_at"].date().replace(day=1),
            }
            staged_rows += [
                row | file_metadata | {"line_id": row["raw_id"]}
                for row in accepted_rows
            ]
    return [
        row | {"raw_id": raw_id} for raw_id, row in enumerate(staged_rows)
    ], load_records


def load_groups(star: StarSchema, staged_rows: list[dict]) -> list[dict]:
    batch_summaries = []
    for month in sorted({row["month"] for row in staged_rows}):
        batch = [row for row in staged_rows if row["month"] == month]
        updated, outcome_counts = star.load(batch, month=month)
        batch_summaries.append(
            {"batch_month": month, "rows_staged": len(batch), **star.growth_to(updated)}
            | {
                "rows_skipped": outcome_counts["duplicate"]
                + outcome_counts["already_loaded"]
            }
            | {
                "rows_quarantined": sum(
                    outcome_counts[outcome] for outcome in VIOLATIONS
                )
            }
            | {
                "revenue_added": sum(
                    sale["amount"]
                    for sale in updated.sales.values()
                    if sale.get("month") == month
                )
            }
        )
        star = updated
    return batch_summaries


def _make_load_record(
    name: str, failed_at: str | None, lines: list[dict], valid_rows: list[dict]
) -> dict:
    status = "failed" if failed_at else "success"
    counts = {"rows_read": len(lines), "rows_rejected": len(lines) - len(valid_rows)}
    return {"file_name": name, "status": status, "failed_at": failed_at, **counts}
