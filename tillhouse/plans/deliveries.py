"""Jobs for pending deliveries and for dead-letter records from earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import deliveries, estimates
from tillhouse.operators.cleaning import classify_lines, rejected_lines, valid_lines
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.sources.folders import materialize
from tillhouse.sources.store import Store, read_table, read_tables, save_table
from tillhouse.tables import (
    DEAD_LETTERS,
    INBOX_FILES,
    LEDGER,
    PRODUCTS,
    RAW_SALES,
    SALES,
    SALES_COLUMNS,
    STAGING,
    Table,
)

_STAGING_BY_FILE = Table(
    STAGING.name, f"{STAGING.schema}, file_name string", STAGING.key
)


def clean_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite staging with raw lines that are complete, parseable and the last for their transaction and file."""
    valid = valid_lines(classify_lines(read_table(spark, source, RAW_SALES)))
    staged = save_table(
        _STAGING_BY_FILE, valid.withColumnRenamed("line_id", "raw_id"), target
    )
    return staged.select(F.col("raw_id").alias("line_id"), "file_name", *SALES_COLUMNS)


def quarantine_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append rejected raw lines to the dead-letter table, skipping any already present."""
    store = Store(spark, target)
    line_keys = ["file_name", "line_id"]
    rejected = rejected_lines(classify_lines(read_table(spark, source, RAW_SALES)))
    newly_rejected = rejected.join(store.read(DEAD_LETTERS), line_keys, "left_anti")
    with store.transaction() as txn:
        keyed = with_surrogate_keys(
            newly_rejected, "raw_id", store.last_key(DEAD_LETTERS), line_keys, line_keys
        )
        txn.append(DEAD_LETTERS, keyed.withColumn("load_id", F.lit(None)))
    return store.read(DEAD_LETTERS).select(*rejected.columns)


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of every raw file to detect data-quality issues before loading."""
    return deliveries.profile_columns(read_table(spark, source, RAW_SALES))


def approx_heavy_keys(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent products, customers and cities (heavy hitters) in the raw lines."""
    return estimates.find_heavy_hitters(
        read_table(spark, source, RAW_SALES),
        ["product_id", "customer_id", "city"],
        min_share,
    )


def find_resent_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions that a load would silently skip as duplicates."""
    lines, sales = read_tables(spark, source, RAW_SALES, SALES)
    return deliveries.find_duplicate_transactions(
        valid_lines(classify_lines(lines)), sales
    )


def check_file_headers(spark: SparkSession, source: str) -> DataFrame:
    """List the header layouts of the inbox files to detect schema drift."""
    return deliveries.profile_headers(read_table(spark, source, INBOX_FILES))


def list_pending_files(spark: SparkSession, source: str) -> DataFrame:
    """Use the ledger to determine which inbox files the next run should load, retry or only archive."""
    return deliveries.classify_pending_files(
        *read_tables(spark, source, INBOX_FILES, LEDGER)
    )


def summarize_dead_letters(spark: SparkSession, source: str) -> DataFrame:
    """Summarize dead-letter records by month and reason, including how many of their sales are still missing."""
    return deliveries.dead_letter_summary(
        *read_tables(spark, source, DEAD_LETTERS, SALES)
    )


def replay_dead_letters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reprice and stage dead-letter records that only lack a price, and return each candidate's outcome.

    The dead-letter table is not modified.
    """
    repriced = materialize(
        deliveries.reprice_dead_letters(
            *read_tables(spark, source, DEAD_LETTERS, PRODUCTS, SALES)
        )
    )
    save_table(
        STAGING, repriced.filter(F.col("outcome") == deliveries.RECOVERED), target
    )
    sale_cols = [
        "transaction_id",
        "raw_id",
        "customer_id",
        "product_id",
        "transaction_date",
        "quantity",
    ]
    return repriced.select(*sale_cols, "outcome", "price", "amount")
