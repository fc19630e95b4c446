"""Revenue reports by location and time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.marts import category_sales, revenue_by_city
from tillhouse.analytics.star import aggregate_sales, join_sales_dimensions
from tillhouse.functions.dates import day_of, start_of_month
from tillhouse.functions.money import to_money, coalesce_zero, safe_divide, total
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.history import CUSTOMER, PRODUCT
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.partitions import repartition_by_row_count
from tillhouse.operators.upkeep import current_versions
from tillhouse.sources.folders import materialize

# Exactly 52 weeks, so weekdays align with the previous year.
DAYS_PER_TRADING_YEAR = 364


def normalized_city_revenue(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue by city and category, ignoring differences in case and accents."""
    return (
        revenue_by_city(sales, customers, products)
        .withColumns(
            {
                "same_city": fold_case_and_accents("city"),
                "same_category": fold_case_and_accents("category"),
            }
        )
        .groupBy("same_city", "same_category")
        .agg(
            F.min("city").alias("city"),
            F.min("category").alias("category"),
            total("revenue").alias("revenue"),
            F.count_distinct("city").alias("city_spellings"),
        )
        .drop("same_city", "same_category")
    )


def revenue_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of revenue, units, sale count and exact distinct customers over month, city and category.

    `rolled_up` is a bitmask of the omitted dimensions: month (4), city (2) and category (1). Sales are pre-aggregated
    per customer and cube cell before being exploded into the eight grouping sets. Partitioning by customer gives each
    task all rows for a bounded share of customers, so it counts them locally and the exploded rows are never shuffled.
    """
    dimension_bits = {"sale_month": 4, "city": 2, "category": 1}
    grouping_ids = list(range(8))
    month = start_of_month("sale_date").alias("sale_month")
    customer_totals = aggregate_sales(
        join_sales_dimensions(sales, customers, products),
        "customer_id",
        month,
        "city",
        "category",
    )
    return (
        repartition_by_row_count(
            customer_totals, sales.count() * len(grouping_ids), "customer_id"
        )
        .withColumn("rolled_up", F.explode(F.lit(grouping_ids)))
        .withColumns(
            {
                name: F.expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy("customer_id", "rolled_up", *dimension_bits)
        .agg(
            *(F.sum(name).alias(name) for name in ("amount", "quantity", "sale_count"))
        )
        .groupBy("rolled_up", *dimension_bits)
        .agg(
            total("amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.sum("sale_count").alias("sale_count"),
            F.count("customer_id").alias("customer_count"),
        )
        .select(
            "rolled_up",
            "sale_month",
            "city",
            "category",
            "revenue",
            "units",
            "sale_count",
            "customer_count",
        )
    )


def top_products_by_city(
    sales: DataFrame, customers: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` products by revenue per city. Each task keeps only its local top N before the shuffle."""
    grouped_sales = join_sales_dimensions(sales, customers, products).groupBy(
        "city", "product_id"
    )
    product_revenue = materialize(grouped_sales.agg(total("amount").alias("revenue")))
    revenue_rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("revenue"), "product_id")
    )
    return (
        product_revenue.withColumn("place", revenue_rank)
        .filter(F.col("place") <= top_n)
        .join(
            product_revenue.groupBy("city").agg(F.sum("revenue").alias("city_revenue")),
            "city",
        )
        .select(
            "city",
            "place",
            "product_id",
            "revenue",
            safe_divide("revenue", "city_revenue").alias("city_share"),
        )
    )


def category_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling sums and year-over-year growth."""
    daily_sales = materialize(category_sales(sales, products, "sale_date"))
    date_range = scalar_aggregate(
        daily_sales, F.sequence(F.min("sale_date"), F.max("sale_date"))
    )
    categories = (
        daily_sales.select("category").distinct().withColumn("days", date_range)
    )
    date_spine = categories.selectExpr("category", "explode(days) AS sale_date")
    category_window = Window.partitionBy("category").orderBy("sale_date")

    def rolling_revenue(window_days: int) -> Column:
        return to_money(
            F.sum("total_revenue").over(category_window.rowsBetween(1 - window_days, 0))
        ).alias(f"revenue_{window_days}d")

    return (
        date_spine.join(daily_sales, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            to_money("total_revenue").alias("revenue"),
            rolling_revenue(7),
            rolling_revenue(28),
        )
        .withColumn(
            "year_ago_28d",
            F.lag("revenue_28d", DAYS_PER_TRADING_YEAR).over(category_window),
        )
        .withColumn(
            "growth",
            safe_divide(F.col("revenue_28d") - F.col("year_ago_28d"), "year_ago_28d"),
        )
    )


def lateness_by_day(sales: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize load delays per sale date, including the days taken for 99% of revenue to arrive."""
    delay_days = F.date_diff(day_of("loaded_at"), "sale_date").alias("delay")
    date_window = Window.partitionBy("sale_date")
    is_nearly_complete = (
        F.sum("amount").over(date_window.orderBy("delay")) * 100
        >= F.sum("amount").over(date_window) * 99
    )
    is_late = F.col("delay") > grace_days
    return (
        aggregate_sales(sales, "sale_date", delay_days)
        .withColumn("nearly_complete", is_nearly_complete)
        .groupBy("sale_date")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            total("amount").alias("revenue"),
            coalesce_zero(F.sum(F.when(is_late, F.col("sale_count")))).alias(
                "late_count"
            ),
            total(F.when(is_late, F.col("amount"))).alias("late_revenue"),
            F.max("delay").alias("max_delay"),
            F.min(F.when(F.col("nearly_complete"), F.col("delay"))).alias("days_to_99"),
        )
    )


def denormalize_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich sales with point-in-time and current customer and product attributes; unmatched keys yield nulls."""
    current_cities = current_versions(CUSTOMER, customers).selectExpr(
        "customer_id", "city AS current_city"
    )
    current_prices = current_versions(PRODUCT, products).selectExpr(
        "product_id", "price AS current_price"
    )
    return (
        sales.join(
            skew_join(customers, current_cities, ["customer_id"]), "customer_sk", "left"
        )
        .join(skew_join(products, current_prices, ["product_id"]), "product_sk", "left")
        .select(
            "sale_id",
            "transaction_id",
            "sale_date",
            start_of_month("sale_date").alias("sale_month"),
            "amount",
            "quantity",
            "customer_id",
            "city",
            "current_city",
            "product_id",
            F.col("name").alias("product_name"),
            "category",
            F.col("price").alias("list_price"),
            "current_price",
        )
    )
