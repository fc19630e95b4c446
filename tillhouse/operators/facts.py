"""Build fact rows from staged rows, recording the reason for each row that is not loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MAX_AMOUNT, ONE_CENT
from tillhouse.operators.keys import BUCKET_COLUMN, with_surrogate_keys
from tillhouse.tables import SALES_WITH_LINEAGE

# Possible load outcomes for a staged row.
LOADED = "loaded"
DUPLICATE = "duplicate"
ALREADY_LOADED = "already_loaded"
BAD_AMOUNT = "bad_amount"
NO_VERSION = "no_version"
MANY_VERSIONS = "many_versions"
UNUSABLE = "unusable"
SKIPPED = (DUPLICATE, ALREADY_LOADED)
VIOLATIONS = (BAD_AMOUNT, NO_VERSION, MANY_VERSIONS)

# Candidate fact rows, each with a reference to its staged row and its load outcome.
CANDIDATE_SALES = replace(
    SALES_WITH_LINEAGE,
    schema=f"{SALES_WITH_LINEAGE.schema}, batch_no bigint, raw_id bigint, outcome string",
)

HAS_BAD_AMOUNT = f"price * quantity NOT BETWEEN {ONE_CENT} AND {MAX_AMOUNT}"
_ROW_LEVEL_OUTCOME = f"""
    CASE
        WHEN superseded THEN '{DUPLICATE}'
        WHEN {HAS_BAD_AMOUNT} THEN '{BAD_AMOUNT}'
        WHEN customer_sk IS NULL OR product_sk IS NULL THEN '{NO_VERSION}'
        WHEN customer_matches > 1 OR product_matches > 1 THEN '{MANY_VERSIONS}'
        ELSE '{LOADED}'
    END"""


def find_loaded_transactions(sales: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the distinct staged transaction ids already in the fact table, reading only its id column."""
    return (
        sales.select("transaction_id")
        .join(staged, "transaction_id", "left_semi")
        .distinct()
    )


def candidate_sales(
    enriched: DataFrame, loaded_ids: DataFrame, last_sale_id: int, all_or_nothing: bool
) -> DataFrame:
    """Map usable staged rows to the fact schema and add an `outcome`; those marked loaded are the fact rows.

    `enriched` has `batch_no`, `file_name`, `superseded` and the as-of lookup results for both dimensions.
    A transaction is loaded once: it is skipped if it is in `loaded_ids`, which must be distinct, or if an earlier
    batch loads it. With `all_or_nothing`, a batch that succeeds loads every new transaction it contains.
    """
    candidates = enriched.selectExpr(
        "transaction_id",
        "customer_sk",
        "product_sk",
        "transaction_date AS sale_date",
        "try_cast(price * quantity AS decimal(10,2)) AS amount",
        "quantity",
        "file_name",
        "batch_no",
        "raw_id",
        f"{_ROW_LEVEL_OUTCOME} AS outcome",
    )
    # Treat existing ids as loaded before the first batch, so detecting them reuses the surrogate key shuffle.
    existing = loaded_ids.selectExpr(
        "transaction_id", f"'{LOADED}' AS outcome", "true AS is_known"
    )
    candidates = candidates.unionByName(existing, allowMissingColumns=True)
    outcome = F.col("outcome")
    transaction_id = F.col("transaction_id")
    # Salt duplicates across all buckets, so a transaction's own bucket gets one row per batch.
    bucket_by = [transaction_id, F.when(outcome == DUPLICATE, F.col("raw_id"))]
    order_by = ["transaction_id", "batch_no", "raw_id"]
    candidates = with_surrogate_keys(
        candidates, "sale_id", last_sale_id, bucket_by, order_by
    )

    counts_as_loaded = outcome != DUPLICATE if all_or_nothing else outcome == LOADED
    preceding = (
        Window.partitionBy(BUCKET_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    already_loaded = (
        F.last(F.when(counts_as_loaded, transaction_id), ignorenulls=True).over(
            preceding
        )
        == transaction_id
    )
    outcome = F.when(already_loaded & (outcome != DUPLICATE), ALREADY_LOADED).otherwise(
        outcome
    )
    classified = candidates.withColumns(
        {"outcome": outcome, "loaded_at": F.localtimestamp()}
    )
    return CANDIDATE_SALES.conform(classified.filter("is_known IS NULL"))
