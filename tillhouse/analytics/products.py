"""Product, pricing and market basket reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.star import (
    aggregate_product_sales,
    aggregate_sales,
    join_sales_dimensions,
)
from tillhouse.functions.dates import day_of, start_of_month, months_apart
from tillhouse.functions.money import (
    MONEY_TYPE,
    divide_rounded,
    to_money,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.ordered import Ordering, previous
from tillhouse.operators.pareto import with_abc_classes
from tillhouse.sources.folders import materialize


def abc_snapshots(
    sales: DataFrame, products: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Compute each product's ABC class and previous class per load date, using sales loaded before that date.

    Sales are scanned once: each is assigned to the earliest snapshot that includes it, and running totals
    carry it forward to later snapshots.
    """
    snapshot_dates = sorted(set(load_dates))
    first_snapshot = F.coalesce(
        *(
            F.when(day_of("loaded_at") < day, index)
            for index, day in enumerate(snapshot_dates)
        )
    )
    eligible_sales = sales.filter(day_of("loaded_at") < snapshot_dates[-1])
    product_window = Window.partitionBy("product_id").orderBy("snapshot")
    end_snapshot = (
        F.lead("snapshot", default=len(snapshot_dates)).over(product_window) - 1
    )
    snapshot_revenue = (
        aggregate_product_sales(
            eligible_sales, products, first_snapshot.alias("snapshot")
        )
        .groupBy("product_id", "snapshot")
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {
                "revenue": F.sum("amount").over(product_window).cast(MONEY_TYPE),
                "until": end_snapshot,
            }
        )
        .select(
            "product_id",
            "revenue",
            F.explode(F.sequence("snapshot", "until")).alias("snapshot"),
        )
    )
    return with_abc_classes(materialize(snapshot_revenue), within=["snapshot"]).select(
        F.lit(snapshot_dates)[F.col("snapshot")].alias("load_date"),
        "product_id",
        "revenue",
        "running_share",
        "abc_category",
        F.lag("abc_category").over(product_window).alias("previous_category"),
    )


def abc_xyz_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Classify products within each category by revenue (ABC) and monthly demand variability (XYZ).

    `variation` is the coefficient of variation of monthly units, including months without sales.
    X is at most 0.5 and Y at most 1; thresholds are evaluated with exact integer arithmetic.
    """
    units = F.col("quantity").cast("decimal(18,0)")
    demand = (
        aggregate_product_sales(
            sales, products, start_of_month("sale_date").alias("sale_month")
        )
        .groupBy("category", "product_id", "sale_month")
        .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
        .groupBy("category", "product_id")
        .agg(
            total("amount").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.sum(units * units).alias("squares"),
            F.min("sale_month").alias("first_month"),
            F.max("sale_month").alias("last_month"),
        )
    )
    demand = materialize(demand)
    month_count = scalar_aggregate(
        demand, months_apart(F.max("last_month"), F.min("first_month")) + 1
    )
    scaled_variance = F.col("months") * F.col("squares") - units * units
    units_squared = units * units
    return (
        with_abc_classes(demand, within=["category"])
        .withColumn("months", month_count)
        .select(
            "category",
            "product_id",
            "revenue",
            "abc_category",
            F.sqrt(safe_divide(scaled_variance, units_squared)).alias("variation"),
            F.when(scaled_variance * 4 <= units_squared, "X")
            .when(scaled_variance <= units_squared, "Y")
            .otherwise("Z")
            .alias("xyz_category"),
        )
    )


def get_effective_versions(products: DataFrame, as_of: date) -> DataFrame:
    """Return versions effective for at least a day, with their duration in `days` (up to `as_of` if still open)."""
    effective_days = F.date_diff(
        F.coalesce(day_of("end_date"), F.lit(as_of)), day_of("start_date")
    )
    return products.withColumn("days", effective_days).filter("days >= 1")


def with_units_sold(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the `units` sold for each product version, defaulting to 0 for versions without sales."""
    version_sales = versions.join(
        aggregate_sales(sales, "product_sk"), "product_sk", "left"
    )
    return version_sales.select(
        *versions.columns, coalesce_zero("quantity").alias("units")
    )


def price_change_response(
    sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute units sold per day before and after each price change, and the resulting arc elasticity."""
    versions = get_effective_versions(products, as_of)
    sales_rates = with_units_sold(versions, sales).withColumn(
        "rate", safe_divide("units", "days")
    )
    old_price, new_price, old_rate, new_rate = map(
        F.col, ("old.price", "price", "old.rate", "rate")
    )
    elasticity = safe_divide(new_rate - old_rate, new_rate + old_rate) / safe_divide(
        new_price - old_price, new_price + old_price
    )
    return (
        Ordering(versions, ["product_id"], ["product_sk"])
        .scan(sales_rates, old=previous(F.struct("price", "rate")))
        .filter(old_price != new_price)
        .select(
            "product_sk",
            "product_id",
            day_of("start_date").alias("change_date"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            old_rate.alias("old_rate"),
            new_rate.alias("new_rate"),
            elasticity.alias("elasticity"),
        )
    )


def price_volume_bridge(sales: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Split each product's year-over-year revenue change for `year` into volume, price and assortment effects."""
    two_year_sales = sales.filter(
        F.col("sale_date").between(date(year - 1, 1, 1), date(year, 12, 31))
    )
    is_report_year = F.col("is_new")
    yearly_totals = (
        aggregate_product_sales(
            two_year_sales, products, (F.year("sale_date") == year).alias("is_new")
        )
        .groupBy("product_id")
        .agg(
            coalesce_zero(F.sum(F.when(~is_report_year, F.col("quantity")))).alias(
                "old_units"
            ),
            coalesce_zero(F.sum(F.when(is_report_year, F.col("quantity")))).alias(
                "new_units"
            ),
            total(F.when(~is_report_year, F.col("amount"))).alias("old_revenue"),
            total(F.when(is_report_year, F.col("amount"))).alias("new_revenue"),
        )
    )
    sold_in_both_years = (F.col("old_units") > 0) & (F.col("new_units") > 0)
    revenue_change = F.col("new_revenue") - F.col("old_revenue")
    volume_effect = divide_rounded(
        (F.col("new_units") - F.col("old_units")) * F.col("old_revenue"), "old_units", 2
    )
    return (
        yearly_totals.withColumn(
            "volume_effect", to_money(F.when(sold_in_both_years, volume_effect))
        )
        .withColumn(
            "price_effect",
            to_money(
                F.when(sold_in_both_years, revenue_change - F.col("volume_effect"))
            ),
        )
        .withColumn(
            "assortment_effect", to_money(F.when(~sold_in_both_years, revenue_change))
        )
    )


def _basket_entries(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct (basket, item) rows, with baskets keyed by customer, sale date and load timestamp."""
    basket_key = F.struct("customer_id", "sale_date", "loaded_at").alias("basket")
    basket_items = join_sales_dimensions(sales, customers, products).select(
        basket_key, F.col("product_id").alias("item")
    )
    return materialize(basket_items.distinct())


def find_frequent_product_pairs(
    sales: DataFrame, customers: DataFrame, products: DataFrame, min_baskets: int
) -> DataFrame:
    """Find product pairs in at least `min_baskets` baskets, with lift and confidence in each direction."""
    basket_items = _basket_entries(sales, customers, products)
    support_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        pairs = skew_join(
            pairs,
            support_counts.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    total_baskets = scalar_aggregate(basket_items, F.count_distinct("basket"))
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "basket_count",
        safe_divide("basket_count", "baskets_a").alias("confidence_a"),
        safe_divide("basket_count", "baskets_b").alias("confidence_b"),
        (
            safe_divide("basket_count", "baskets_a")
            * safe_divide(total_baskets, "baskets_b")
        ).alias("lift"),
    )


def find_frequent_product_sets(
    sales: DataFrame, customers: DataFrame, products: DataFrame, min_baskets: int
) -> DataFrame:
    """Find all itemsets of two or more products that appear in at least `min_baskets` baskets."""
    return frequent_sets(
        _basket_entries(sales, customers, products), min_baskets
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "basket_count",
        "is_maximal",
    )
