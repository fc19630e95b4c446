"""Schemas for the source data and the warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, key columns and SQL partition expression.

    Partitions are overwritten in full. Append-only tables set `months_of` to a date column instead,
    which splits each of their data folders into monthly subfolders.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    months_of: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(
            field.split(maxsplit=1) for field in re.split(r",\s+", self.schema.strip())
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def changes(self) -> Table:
        """The change log table, whose rows override this table's rows until compaction."""
        return Table(f"{self.name}_changes", f"{self.schema}, revision bigint")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in self.types.items()
            )
        )

    @property
    def empty_query(self) -> str:
        """A SQL query that returns an empty result with this table's schema."""
        null_exprs = (
            f"cast(null as {data_type}) as {name}"
            for name, data_type in self.types.items()
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.empty_query)

    def of(self, spark: SparkSession, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
        """Create a DataFrame with this schema from a few rows, such as job metrics. Missing columns are null."""
        if not rows:
            return self.empty(spark)
        arrow_table = pa.table(
            {name: [row.get(name) for row in rows] for name in self.columns}
        )
        return spark.createDataFrame(arrow_table, self.schema).coalesce(1)


SALE = Table(
    "sale",
    "transaction_id string, transaction_date date, customer_id string, first_name string, city string, "
    "email string, product_id string, product_name string, product_category string, price decimal(10,2), "
    "quantity int, load_timestamp timestamp_ntz",
)
SALES_COLUMNS = SALE.columns
SALES_AS_TEXT = ", ".join(f"{name} string" for name in SALES_COLUMNS)

# Maximum length, in characters, that downstream databases accept for each sales column.
COLUMN_WIDTHS = {
    **dict.fromkeys(SALES_COLUMNS, 255),
    **dict.fromkeys(["transaction_id", "customer_id", "product_id"], 50),
    **dict.fromkeys(["first_name", "city", "email", "product_category"], 100),
}

SUCCESS = "success"
FAILED = "failed"

RAW_SALES = Table(
    "raw_sales", f"line_id bigint, file_name string, {SALES_AS_TEXT}", key=("line_id",)
)
SALES_DELIVERIES = Table(
    "sales_deliveries", f"delivered_on date, {RAW_SALES.schema}", key=("line_id",)
)
INBOX_FILES = Table(
    "inbox_files",
    "file_name string, modified_at timestamp_ntz, file_bytes binary",
    key=("file_name",),
)
QUALITY_RULES = Table(
    "quality_rules",
    "rule_id bigint, target_table string, rule_type string, target_column string, min_value double, "
    "max_value double, regex string, value_set array<string>",
    key=("rule_id",),
)

STAGING = Table("stg_raw_sales", f"raw_id bigint, {SALE.schema}", key=("raw_id",))
INBOX_STAGING = Table(
    "stg_inbox_sales",
    f"{STAGING.schema}, file_name string, line_id bigint, modified_at timestamp_ntz",
    key=("raw_id",),
)
DEAD_LETTERS = Table(
    "failed_sales",
    f"raw_id bigint, {SALES_AS_TEXT}, rejection_reason string, file_name string, line_id bigint, load_id bigint",
    key=("raw_id",),
)
QUARANTINE = Table(
    "quarantined_sales",
    f"batch_no bigint, {STAGING.schema}, outcome string, file_name string",
)

_VALIDITY_COLUMNS_DDL = (
    "start_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)
CUSTOMERS = Table(
    "dim_customer",
    f"customer_sk bigint, customer_id string, first_name string, city string, email string, {_VALIDITY_COLUMNS_DDL}",
    key=("customer_sk",),
)
PRODUCTS = Table(
    "dim_product",
    f"product_sk bigint, product_id string, name string, price decimal(10,2), category string, {_VALIDITY_COLUMNS_DDL}",
    key=("product_sk",),
)
SALES = Table(
    "fact_sales",
    "sale_id bigint, transaction_id string, customer_sk bigint, product_sk bigint, sale_date date, "
    "amount decimal(10,2), quantity int, loaded_at timestamp_ntz",
    key=("sale_id",),
    months_of="sale_date",
)
# The fact table plus each sale's source file, if any. Readers using the base schema ignore this column.
SALES_WITH_LINEAGE = replace(SALES, schema=f"{SALES.schema}, file_name string")

LEDGER = Table(
    "etl_stats",
    "id bigint, file_name string, status string, error_message string, processed_at timestamp_ntz",
    key=("id",),
)
# Ledger rows written by this library, extended with per-load metrics.
FILE_LOADS = Table(
    "file_loads",
    f"{LEDGER.schema}, failed_at string, rows_read bigint, rows_rejected bigint, rows_staged bigint, "
    "staged_value decimal(38,2), sales_added bigint, customer_versions_added bigint, "
    "product_versions_added bigint, batch_no bigint, revenue_added decimal(38,2), rows_skipped bigint, "
    "rows_bad_amount bigint, rows_no_version bigint, rows_many_versions bigint, size bigint, modified_at timestamp_ntz",
    key=("id",),
)
# One row per validation run on the staging table or a file, with a result for each rule.
VALIDATIONS = Table(
    "validation_runs",
    "run_no bigint, run_name string, run_at timestamp_ntz, source string, scope string, results "
    "array<struct<rule_name:string,checked:bigint,unexpected:bigint,unexpected_percent:double,success:boolean>>",
    key=("run_no",),
)
# The audit record a load writes for each file. The same data folder is published to the ledger and both tables above.
FILE_RECORDS = replace(FILE_LOADS, schema=f"{FILE_LOADS.schema}, {VALIDATIONS.schema}")

STAR_TABLES = (SALES, CUSTOMERS, PRODUCTS)
WAREHOUSE_TABLES = (
    STAGING,
    DEAD_LETTERS,
    QUARANTINE,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    LEDGER,
    FILE_LOADS,
    VALIDATIONS,
)
