"""Star schema joins between sales and dimension versions. Sales with unmatched surrogate keys are dropped.

No broadcast hints are used because both dimensions grow with the business. When only one dimension
is needed, sales are pre-aggregated by the join key, which also removes skew from best-selling products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_money, coalesce_zero


def aggregate_sales(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Compute total `amount`, total `quantity` and `sale_count`, grouped by the `by` columns."""
    return sales.groupBy(*by).agg(
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("sale_count"),
    )


def aggregate_product_sales(
    sales: DataFrame, products: DataFrame, *by: Column | str
) -> DataFrame:
    """Aggregate sales by `product_sk` and the `by` columns, then join the product dimension."""
    return aggregate_sales(sales, "product_sk", *by).join(products, "product_sk")


def aggregate_customer_sales(
    sales: DataFrame, customers: DataFrame, *by: Column | str
) -> DataFrame:
    """Aggregate sales by `customer_sk` and the `by` columns, then join the customer dimension."""
    return aggregate_sales(sales, "customer_sk", *by).join(customers, "customer_sk")


def join_sales_dimensions(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each sale with `customer_id`, `city`, `product_id` and `category` as of the time of sale.

    Few sales share both keys, so pre-aggregation would not help. Both sides of each join come directly
    from a shuffle, which lets adaptive query execution split skewed partitions.
    """
    return sales.join(
        products.select("product_sk", "product_id", "category"), "product_sk"
    ).join(customers.select("customer_sk", "customer_id", "city"), "customer_sk")


def aggregate_daily_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate `amount` and `sale_count` by `customer_id` and `sale_date` across all customer versions."""
    return (
        sales.join(customers.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("sale_count"))
    )


def with_sales_metrics(versions: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Add `sale_count` and `revenue` to each dimension version, defaulting to 0 for versions without sales."""
    metric_cols = [
        coalesce_zero("sale_count").alias("sale_count"),
        to_money("amount").alias("revenue"),
    ]
    return versions.join(aggregate_sales(sales, key), key, "left").select(
        *versions.columns, *metric_cols
    )
