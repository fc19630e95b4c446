"""Metrics for the standard marts. Sales are attributed to the dimension versions resolved at load time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.star import (
    aggregate_customer_sales,
    aggregate_product_sales,
    join_sales_dimensions,
)
from tillhouse.functions.dates import day_of, start_of_month
from tillhouse.functions.money import MONEY_TYPE, divide_rounded, total
from tillhouse.operators.joins import skew_join
from tillhouse.operators.pareto import with_abc_classes
from tillhouse.sources.folders import materialize


def abc_analysis(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's revenue across all versions, with its cumulative share and ABC class."""
    product_revenue = (
        aggregate_product_sales(sales, products)
        .groupBy("product_id")
        .agg(total("amount").alias("revenue"))
    )
    return with_abc_classes(materialize(product_revenue))


def category_sales(sales: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    """Aggregate revenue and units by category and any additional sales columns in `by`."""
    return (
        aggregate_product_sales(sales, products, *by)
        .groupBy("category", *by)
        .agg(
            total("amount").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def price_elasticity(
    sales: DataFrame, products: DataFrame, load_date: date
) -> DataFrame:
    """Compute units sold per day at each price for products with multiple versions.

    Open versions are measured up to `load_date`, and every version counts for at least one day.
    """
    multi_version_products = products.groupBy("product_id").count().filter("count > 1")
    price_periods = skew_join(
        products, multi_version_products, ["product_id"], "left_semi"
    ).withColumns(
        {
            "price_start": day_of("start_date"),
            "price_end": F.coalesce(day_of("end_date"), F.lit(load_date)),
        }
    )
    return (
        aggregate_product_sales(sales, price_periods)
        .groupBy(
            "product_id", "name", "price", "is_current", "price_start", "price_end"
        )
        .agg(F.sum("quantity").alias("total_sold"))
        .withColumn(
            "days_on_sale",
            F.greatest(F.date_diff("price_end", "price_start"), F.lit(1)),
        )
        .withColumn(
            "sales_per_day",
            divide_rounded("total_sold", "days_on_sale", 2).cast(MONEY_TYPE),
        )
    )


def retention_percentage() -> Column:
    """Compute `returned` as a whole-number percentage of `total_customers`, or null if there are no customers."""
    return divide_rounded(F.col("returned") * 100, "total_customers", 0).cast(
        "decimal(10,2)"
    )


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the counts of purchasing and repeat customers, and the rounded retention percentage."""
    return (
        aggregate_customer_sales(sales, customers)
        .groupBy("customer_id")
        .agg(F.sum("sale_count").alias("sale_count"))
        .selectExpr(
            "count(*) AS total_customers", "count_if(sale_count >= 2) AS returned"
        )
        .withColumn("percentage", retention_percentage())
    )


def revenue_by_city(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue by customer city and product category at the time of sale."""
    return (
        join_sales_dimensions(sales, customers, products)
        .groupBy("city", "category")
        .agg(total("amount").alias("revenue"))
    )


def monthly_city_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, units and sale count by month, city and category. All three measures are additive."""
    return (
        join_sales_dimensions(sales, customers, products)
        .groupBy(start_of_month("sale_date").alias("sale_month"), "city", "category")
        .agg(
            total("amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("sale_count"),
        )
    )
