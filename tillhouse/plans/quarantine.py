"""Reprocess quarantined rows to recover the revenue from late-arriving sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount
from tillhouse.operators.asof import match_versions
from tillhouse.operators.facts import (
    ALREADY_LOADED,
    MANY_VERSIONS,
    NO_VERSION,
    find_loaded_transactions,
)
from tillhouse.operators.history import CUSTOMER, PRODUCT, Dimension
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.sources.store import Store
from tillhouse.tables import QUARANTINE, SALES, STAR_TABLES, SALES_WITH_LINEAGE

KEPT, RELEASED = "kept", "released"

_RELEASED_SALES = replace(
    SALES_WITH_LINEAGE,
    schema=f"{SALES_WITH_LINEAGE.schema}, batch_no bigint, raw_id bigint",
)


def release_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load sales quarantined for a missing or ambiguous dimension version, and report each row's outcome.

    Each sale uses the last inserted version valid on its sale date, falling back to the last inserted version
    with the earliest start date. Sales are deduplicated by transaction id: the row whose file name sorts first
    is `RELEASED`, while its duplicates and any sales already in the fact table are "already_loaded". Only rows
    with an invalid amount or a missing value stay in quarantine (`KEPT`). The fact and quarantine tables are
    updated in a single commit, so reruns are idempotent.
    """
    store = Store(spark, warehouse)
    sales, customers, products, quarantined = store.read_existing(
        *STAR_TABLES, QUARANTINE
    )
    is_releasable = F.col("outcome").isin(NO_VERSION, MANY_VERSIONS)
    first_record = F.min_by(
        F.struct(*QUARANTINE.columns), F.struct("file_name", "batch_no", "raw_id")
    ).alias("first")
    deduplicated = (
        quarantined.filter(is_releasable)
        .groupBy("transaction_id")
        .agg(first_record)
        .select("first.*")
    )
    new_sales = deduplicated.join(
        find_loaded_transactions(sales, quarantined), "transaction_id", "left_anti"
    )
    resolved_sales = _with_nearest_version(
        _with_nearest_version(new_sales, CUSTOMER, customers), PRODUCT, products
    )
    facts = with_surrogate_keys(
        resolved_sales,
        "sale_id",
        store.last_key(SALES),
        ["transaction_id"],
        ["transaction_id"],
    )
    derived_columns = {
        "sale_date": F.col("transaction_date"),
        "amount": line_amount(),
        "loaded_at": F.localtimestamp(),
    }
    folder = store.write(_RELEASED_SALES, facts.withColumns(derived_columns))
    with store.transaction() as txn:
        txn.publish(SALES, folder)
        txn.replace(QUARANTINE, quarantined.filter(~is_releasable))

    detail_columns = ["amount", "city", "customer_start", "list_price", "product_start"]
    released_sales = (
        store.read_folders(_RELEASED_SALES, [folder])
        .join(
            customers.selectExpr("customer_sk", "city", "start_date AS customer_start"),
            "customer_sk",
        )
        .join(
            products.selectExpr(
                "product_sk", "price AS list_price", "start_date AS product_start"
            ),
            "product_sk",
        )
        .select("batch_no", "raw_id", *detail_columns)
    )
    outcome = (
        F.when(~is_releasable, KEPT)
        .when(F.isnull("amount"), ALREADY_LOADED)
        .otherwise(RELEASED)
    )
    report = quarantined.drop("city").join(
        released_sales, ["batch_no", "raw_id"], "left"
    )
    reason = F.col("outcome").alias("reason")
    return report.select(
        "file_name", "transaction_id", reason, outcome.alias("outcome"), *detail_columns
    )


def _with_nearest_version(
    sales: DataFrame, dimension: Dimension, versions: DataFrame
) -> DataFrame:
    """Add the surrogate key of the version valid on the sale date, falling back to the earliest version.

    Every row gets a key, because loads also merge quarantined rows into the dimensions.
    """
    natural_key = dimension.natural
    surrogate_key = dimension.surrogate
    earliest_key = F.min_by(
        surrogate_key, F.struct("start_date", F.bitwise_not(surrogate_key))
    ).alias("earliest")
    matched = match_versions(sales, dimension, versions, "transaction_date")
    with_fallback = skew_join(
        matched, versions.groupBy(natural_key).agg(earliest_key), [natural_key]
    )
    return with_fallback.withColumn(
        surrogate_key, F.coalesce(surrogate_key, "earliest")
    ).drop("earliest")
