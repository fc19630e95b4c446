"""Validation rules for sales CSV files, and the mapping from header fields to sales columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import column_name
from tillhouse.sources.file_access import NOT_FOUND, NOT_PROCESSED
from tillhouse.tables import SALES_COLUMNS

OK, SKIPPED = "ok", "skipped"
UNREADABLE = "unreadable"
EMPTY = "empty"
CORRUPTED = "corrupted"
WRONG_COLUMNS = "wrong_columns"
PROBLEMS = {
    NOT_FOUND: "the file was not found",
    NOT_PROCESSED: "the file could not be read",
    UNREADABLE: "the file is not valid UTF-8",
    EMPTY: "the file is empty",
    CORRUPTED: "the file is corrupted: a quote never closes or a record is longer than the header",
    WRONG_COLUMNS: "the header does not name each of the twelve sales columns once",
}


@dataclass(frozen=True)
class Delivery:
    """Validation results and parsed records for a set of sales files.

    `findings` holds each file's `file_name`, `outcome`, `data_rows` count (if the outcome is `OK`) and any
    `read_error`. `lines` holds the data records of the valid files: `file_name`, `line_id` (the 1-based
    record number within the file) and the raw values of the twelve sales columns.
    """

    findings: DataFrame
    lines: DataFrame

    def outcomes(self, files_df: DataFrame) -> DataFrame:
        """Left-join validation results to a file listing. Files excluded by name are marked `SKIPPED`."""
        return files_df.join(self.findings, "file_name", "left").fillna(
            {"outcome": SKIPPED}
        )

    def union(self, other: Delivery) -> Delivery:
        return Delivery(
            self.findings.unionByName(other.findings),
            self.lines.unionByName(other.lines),
        )


def parse_header_layout(header: Column) -> Column:
    """Return each sales column's 1-based position, or null unless the header has exactly those columns."""
    names = F.transform(header, column_name)
    positions = F.transform(
        F.lit(SALES_COLUMNS), lambda name: F.array_position(names, name).cast("int")
    )
    return F.when(F.sort_array(names) == F.lit(sorted(SALES_COLUMNS)), positions)


def classify_file() -> Column:
    """Derive a file's validation outcome from the metrics collected by `sales_files`."""
    return F.expr(f"""CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN NOT decodable THEN '{UNREADABLE}'
            WHEN record_count = 0 THEN '{EMPTY}'
            WHEN unclosed OR widest > first_width THEN '{CORRUPTED}'
            WHEN NOT has_layout THEN '{WRONG_COLUMNS}'
            ELSE '{OK}'
        END""")
