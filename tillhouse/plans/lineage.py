"""Lineage and reconciliation queries for warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.star import with_sales_metrics
from tillhouse.functions.dates import day_of
from tillhouse.operators.facts import ALREADY_LOADED, LOADED
from tillhouse.operators.history import CUSTOMER, PRODUCT, Dimension
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import Ordering, running_count
from tillhouse.operators.upkeep import with_version_numbers
from tillhouse.sources.folders import materialize
from tillhouse.sources.store import read_table, read_tables
from tillhouse.tables import (
    CUSTOMERS,
    DEAD_LETTERS,
    FILE_LOADS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    SALES_WITH_LINEAGE,
)


def sales_by_file(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale loaded from a file, with its source file and the dimension versions it references."""
    sales, customers, products = read_tables(
        spark, warehouse, SALES_WITH_LINEAGE, CUSTOMERS, PRODUCTS
    )
    customer_columns = [
        "customer_sk",
        "customer_id",
        "city",
        "start_date AS customer_start",
    ]
    product_columns = [
        "product_sk",
        "product_id",
        "price AS list_price",
        "start_date AS product_start",
    ]
    return (
        sales.filter("file_name IS NOT NULL")
        .select(
            "transaction_id",
            "file_name",
            "sale_date",
            "quantity",
            "amount",
            "customer_sk",
            "product_sk",
        )
        .join(customers.selectExpr(*customer_columns), "customer_sk")
        .join(products.selectExpr(*product_columns), "product_sk")
        .drop("customer_sk", "product_sk")
    )


def versions_with_sales(
    spark: SparkSession, warehouse: str, dimension: Dimension
) -> DataFrame:
    """Return a dimension's versions, numbered per natural key, with their sale count and revenue."""
    sales, versions = read_tables(spark, warehouse, SALES, dimension.table)
    numbered_versions = with_version_numbers(dimension, materialize(versions))
    detail_columns = [
        *dimension.attributes,
        "start_date",
        "end_date",
        "is_current",
        "sale_count",
        "revenue",
    ]
    return with_sales_metrics(numbered_versions, sales, dimension.surrogate).select(
        dimension.natural, "version_no", *detail_columns
    )


def all_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union the customer and product versions, with nulls for attributes that a dimension lacks."""
    customers, products = (
        versions_with_sales(spark, warehouse, dimension)
        .withColumnsRenamed({dimension.natural: "natural_id", "first_name": "name"})
        .withColumn("dimension", F.lit(dimension.name))
        for dimension in (CUSTOMER, PRODUCT)
    )
    detail_columns = [
        "name",
        "city",
        "email",
        "category",
        "price",
        "start_date",
        "end_date",
        "is_current",
        "sale_count",
    ]
    versions = customers.unionByName(products, allowMissingColumns=True)
    return versions.select("dimension", "natural_id", "version_no", *detail_columns)


def get_load_attempts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the file load log, with an `attempt` number per file name and a `delivered_on` date."""
    loads = read_table(spark, warehouse, FILE_LOADS).withColumn(
        "delivered_on", day_of("modified_at")
    )
    return Ordering(loads, ["file_name"], ["id"]).scan(attempt=running_count())


def reconcile_lines(
    spark: SparkSession, warehouse: str, source_lines: DataFrame
) -> DataFrame:
    """Reconcile source lines against the warehouse, using each file's latest attempt in the main load.

    `source_lines` has `file_name`, `transaction_id` and a `line_id` that increases within each file. Each line
    gets its load status (`fate`) and any failure `reason`. Regardless of status, it also gets the amount and
    source file (`loaded_from`) of the stored sale with the same transaction id.
    """
    sales, dead_letters, loads, quarantined = read_tables(
        spark, warehouse, SALES_WITH_LINEAGE, DEAD_LETTERS, FILE_LOADS, QUARANTINE
    )
    latest_attempts = loads.groupBy("file_name").agg(
        F.max(F.struct("id", "batch_no", "failed_at")).alias("last")
    )
    ordered_lines = Ordering(
        source_lines.select("line_id", "file_name", "transaction_id"),
        ["file_name"],
        ["line_id"],
    )
    rejections = dead_letters.selectExpr(
        "load_id AS id", "line_id AS record_no", "rejection_reason"
    )
    stored_sales = sales.selectExpr(
        "transaction_id", "amount AS stored_amount", "file_name AS loaded_from"
    )
    status_expr = f"""CASE
        WHEN id IS NULL THEN 'not_taken'
        WHEN rejection_reason IS NOT NULL THEN 'rejected'
        WHEN failed_at IS NOT NULL THEN 'file_failed'
        WHEN outcome IS NOT NULL THEN 'quarantined'
        WHEN loaded_from = file_name THEN '{LOADED}'
        ELSE '{ALREADY_LOADED}'
    END AS fate"""
    reason_expr = "coalesce(rejection_reason, failed_at, outcome) AS reason"
    return (
        skew_join(
            ordered_lines.scan(record_no=running_count()),
            latest_attempts.select("file_name", "last.*"),
            ["file_name"],
        )
        .join(rejections, ["id", "record_no"], "left")
        .join(
            quarantined.selectExpr("batch_no", "raw_id AS record_no", "outcome"),
            ["batch_no", "record_no"],
            "left",
        )
        .join(stored_sales, "transaction_id", "left")
        .selectExpr(
            "line_id",
            "file_name",
            "transaction_id",
            status_expr,
            reason_expr,
            "stored_amount",
            "loaded_from",
        )
    )
