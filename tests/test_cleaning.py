"""Tests for cell parsing and splitting lines into valid and rejected rows. All malformed values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import serial_model
from tests.building import make_raw_line, write_tables
from tests.comparing import collect_rows, collect_sorted_tuples
from tillhouse.functions.money import divide_rounded
from tillhouse.functions.parsing import (
    parse_compact_date,
    parse_price,
    parse_quantity,
    parse_timestamp,
)
from tillhouse.operators.cleaning import classify_lines, rejected_lines, valid_lines
from tillhouse.plans import deliveries
from tillhouse.sources.store import Store
from tillhouse.tables import DEAD_LETTERS, RAW_SALES, STAGING, Table

CELLS = Table("cells", "cell string")
PARSERS = {
    "price": parse_price,
    "quantity": parse_quantity,
    "transaction_date": parse_compact_date,
    "load_timestamp": parse_timestamp,
}


def parse_cells(spark, parser, cells) -> dict:
    cells_df = CELLS.of(spark, [{"cell": cell} for cell in cells])
    return {
        row["cell"]: row["value"]
        for row in collect_rows(cells_df.withColumn("value", parser(F.col("cell"))))
    }


def add_line_ids(lines: list[dict], file_name: str = "raw_sales.csv") -> list[dict]:
    return [
        {"file_name": file_name, "line_id": line_id} | line
        for line_id, line in enumerate(lines, start=1)
    ]


def random_cell(rng: random.Random, column: str) -> str:
    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("0014599", k=rng.randint(0, max_length)))

    date_str = f"{rng.choice([0, 1, 1900, 2000, 2024, 2025]):04}-{rng.randrange(14):02}-{rng.randrange(26, 33)}"
    time_str = f"{rng.choice([0, 23, 24]):02}:{rng.choice([0, 59, 60]):02}:{rng.choice([0, 59, 60]):02}"
    number = (
        rng.choice(["", "", "-", "+"])
        + random_digits(11)
        + rng.choice(["", "." + random_digits(45)])
    )
    number += rng.choice(["", "", f"e{rng.randint(-12, 12)}", "E+2", "e"])
    date_cells = {
        "transaction_date": date_str.replace("-", ""),
        "load_timestamp": date_str + rng.choice(" T_") + time_str,
    }
    return (
        rng.choice(["", "", "", " "])
        + date_cells.get(column, number)
        + rng.choice(["", "", "", "", " ", "d", "\n"])
    )


@pytest.mark.parametrize("column", PARSERS)
def test_parsers_match_serial_model_on_random_cells(spark, column):
    rng = random.Random(column)
    cells = {random_cell(rng, column) for _ in range(3000)}
    expected = {cell: serial_model.parse_cell(column, cell) for cell in cells}
    assert None in expected.values() and any(expected.values())
    assert parse_cells(spark, PARSERS[column], cells) == expected


def test_numeric_parsers_handle_boundary_values(spark):
    prices = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1.0049999999999999999": Decimal("1.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e-999999999": Decimal("0.00"),
        "1e999999999": None,
        "Infinity": None,
    }
    quantities = {
        "2.99999999999999999999": 2,
        "-2.9": -2,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "True": None,
    }
    assert parse_cells(spark, parse_price, prices) == prices
    assert parse_cells(spark, parse_quantity, quantities) == quantities


def test_parse_timestamp_accepts_additional_formats(spark):
    timestamps = {
        "31.01.2025 18:30": datetime(2025, 1, 31, 18, 30),
        "2025-01-31T18:30:00": datetime(2025, 1, 31, 18, 30),
    }
    timestamps["31/01/2025"] = None
    assert (
        parse_cells(
            spark, lambda cell: parse_timestamp(cell, ["dd.MM.yyyy HH:mm"]), timestamps
        )
        == timestamps
    )


def test_divide_rounded_avoids_double_rounding(spark):
    operands_df = spark.sql(
        "VALUES (1, 8), (-1, 8), (4999999999, 1000000000000), (5, 0) AS pairs (top, bottom)"
    )
    rounded_df = operands_df.select("top", divide_rounded("top", "bottom", 2))
    assert collect_sorted_tuples(rounded_df) == [
        (-1, Decimal("-0.13")),
        (1, Decimal("0.13")),
        (5, None),
        (4999999999, 0),
    ]


def test_each_line_is_valid_or_rejected_with_first_failure_reason(spark):
    lines = [
        make_raw_line("a", price="Error", quantity=""),
        make_raw_line("007", quantity="13"),
        make_raw_line("7"),
        make_raw_line("b", price="?"),
        make_raw_line("b", price="4"),
        make_raw_line("c"),
        make_raw_line("c", "someday"),
        make_raw_line(None),
        make_raw_line("N/A"),
    ]
    classified_df = classify_lines(
        RAW_SALES.of(
            spark, add_line_ids(lines) + add_line_ids([make_raw_line("b")], "other.csv")
        )
    )
    assert collect_sorted_tuples(
        valid_lines(classified_df),
        "line_id",
        "transaction_id",
        "transaction_date",
        "price",
        "quantity",
    ) == [
        (1, "b", date(2025, 1, 10), 10, 2),
        (2, "007", date(2025, 1, 10), 10, 13),
        (3, "7", date(2025, 1, 10), 10, 2),
        (5, "b", date(2025, 1, 10), 4, 2),
    ]
    assert collect_sorted_tuples(
        rejected_lines(classified_df),
        "line_id",
        "transaction_date",
        "price",
        "rejection_reason",
    ) == [
        (1, "20250110", "Error", 'empty or wrong data in "price" column'),
        (4, "20250110", "?", "duplicated transaction_id"),
        (6, "20250110", "10.00", "duplicated transaction_id"),
        (7, "someday", "10.00", 'empty or wrong data in "transaction_date" column'),
        (8, "20250110", "10.00", "duplicated transaction_id"),
        (9, "20250110", "10.00", 'empty or wrong data in "transaction_id" column'),
    ]


def test_staging_is_overwritten_and_dead_letter_appends_are_idempotent(spark, tmp_path):
    first_batch = add_line_ids(
        [make_raw_line("a"), make_raw_line("b", city="")], "first.csv"
    )
    second_batch = add_line_ids(
        [make_raw_line("c"), make_raw_line("d", email="null")], "second.csv"
    )
    target = str(tmp_path / "warehouse")
    for run_no, lines in enumerate([first_batch, first_batch, second_batch]):
        source = write_tables(tmp_path / str(run_no), {RAW_SALES: lines})
        deliveries.clean_sales(spark, source, target)
        deliveries.quarantine_sales(spark, source, target)

    staging_df, dead_letters_df = Store(spark, target).read_existing(
        STAGING, DEAD_LETTERS
    )
    assert collect_sorted_tuples(staging_df, "transaction_id") == [("c",)]
    assert collect_sorted_tuples(dead_letters_df, "transaction_id") == [("b",), ("d",)]
    assert len(set(collect_sorted_tuples(dead_letters_df, "raw_id"))) == 2


def test_recovered_dead_letters_are_staged(spark, tmp_path, awkward):
    recovered_df = deliveries.replay_dead_letters(spark, awkward, str(tmp_path)).filter(
        "outcome = 'recovered'"
    )
    recovered_rows = collect_sorted_tuples(recovered_df, "raw_id", "price")
    assert (
        recovered_rows
        and collect_sorted_tuples(
            Store(spark, str(tmp_path)).read(STAGING), "raw_id", "price"
        )
        == recovered_rows
    )
