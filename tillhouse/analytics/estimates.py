"""Approximate analytics that use bounded-size sketches and histograms to avoid large shuffles and sorts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.analytics.star import aggregate_customer_sales, join_sales_dimensions
from tillhouse.functions.dates import start_of_month
from tillhouse.functions.money import ONE_CENT, safe_divide, total
from tillhouse.operators.pareto import CLASS_A_PERCENT, CLASS_B_PERCENT
from tillhouse.sources.folders import materialize

# 2^14 registers give a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000
HISTOGRAM_BUCKETS = 4096


def build_customer_sketches(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a HyperLogLog `sketch` of customer IDs and an exact `sale_count` per category and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    return (
        join_sales_dimensions(sales, customers, products)
        .groupBy("category", start_of_month("sale_date").alias("sale_month"))
        .agg(F.count("*").alias("sale_count"), sketch.alias("sketch"))
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers over a category and month cube, using only `build_customer_sketches` output."""
    grains = F.lit(["category_month", "category", "month", "all"])
    return (
        sketches_df.withColumn(
            "sale_month", F.substring(F.col("sale_month").cast("string"), 1, 7)
        )
        .cube("category", "sale_month")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("grain", "category", "sale_month", "sale_count", "approx_customers")
    )


def estimate_amount_quantiles(
    sales: DataFrame, products: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate sale amount percentiles per category, with a relative rank error of at most 1 / `QUANTILE_ACCURACY`."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.join(products, "product_sk")
        .groupBy("category")
        .agg(F.count("*").alias("sale_count"), quantiles.alias("approx_amount"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "category", "sale_count", F.inline(F.arrays_zip("pct", "approx_amount"))
        )
        .select("category", "pct", "sale_count", "approx_amount")
    )


def classify_customers_abc(
    sales: DataFrame, customers: DataFrame, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Classify customers as A, B or C by cumulative revenue share, without a global sort.

    The two class boundaries are revenue thresholds derived from a histogram. Only customers whose
    cumulative share is within `tolerance` of a boundary can be misclassified.
    """
    by_customer = aggregate_customer_sales(sales, customers).groupBy("customer_id")
    revenue_df = materialize(by_customer.agg(total("amount").alias("revenue")))
    # Logarithmic buckets 1% wide cover the full revenue range in a few thousand rows.
    histogram = _build_histogram(
        revenue_df, F.floor(F.log(1.01, F.greatest("revenue", F.lit(ONE_CENT))))
    )
    total_revenue = sum(bucket.mass for bucket in histogram)
    above_a_threshold, above_b_threshold = (
        F.col("revenue")
        > _find_threshold(
            revenue_df,
            histogram,
            total_revenue * percent / Decimal(100),
            total_revenue * tolerance,
        )
        for percent in (CLASS_A_PERCENT, CLASS_B_PERCENT)
    )
    return revenue_df.withColumn(
        "abc_category",
        F.when(above_a_threshold, "A").when(above_b_threshold, "B").otherwise("C"),
    )


def _build_histogram(revenue_df: DataFrame, bucket: Column) -> list[Row]:
    """Collect each bucket's minimum (`low`), maximum (`high`) and total (`mass`) revenue, sorted by `high` descending."""
    agg_exprs = [
        F.max("revenue").alias("high"),
        F.min("revenue").alias("low"),
        F.sum("revenue").alias("mass"),
    ]
    return sorted(
        revenue_df.groupBy(bucket).agg(*agg_exprs).collect(),
        key=lambda row: row.high,
        reverse=True,
    )


def _find_threshold(
    revenue_df: DataFrame,
    histogram: list[Row],
    revenue_budget: Decimal,
    abs_tolerance: Decimal,
) -> Decimal:
    """Find a threshold above which customer revenues sum to at most `revenue_budget`, within `abs_tolerance` of the largest such sum."""
    for bucket in histogram:
        if bucket.mass <= revenue_budget:
            revenue_budget -= bucket.mass
        elif bucket.low == bucket.high or revenue_budget <= abs_tolerance:
            return bucket.high
        else:
            bucket_df = revenue_df.filter(
                F.col("revenue").between(bucket.low, bucket.high)
            )
            sub_bucket = F.floor(
                safe_divide(
                    F.col("revenue") - bucket.low, F.lit(bucket.high - bucket.low)
                )
                * HISTOGRAM_BUCKETS
            )
            return _find_threshold(
                bucket_df,
                _build_histogram(bucket_df, sub_bucket),
                revenue_budget,
                abs_tolerance,
            )
    return Decimal(0)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least `min_share` of each column's non-empty values, with their counts.

    The first pass uses 2 / `min_share` counters, which guarantees no false negatives. The second broadcasts
    the candidates and counts them exactly. Neither pass shuffles the column's distinct values.
    """

    def find_frequent_values(column: str) -> DataFrame:
        values_df = df.select(F.col(column).alias("cell")).filter("cell != ''")
        candidates_df = values_df.freqItems(["cell"], min_share / 2).select(
            F.explode("cell_freqItems").alias("key_value")
        )
        return (
            values_df.join(
                F.broadcast(candidates_df), F.col("cell") == F.col("key_value"), "left"
            )
            .groupBy("key_value")
            .count()
            .selectExpr(
                "sum(count) AS cell_count",
                "collect_list(struct(key_value, count)) AS counts",
            )
            .select("cell_count", F.inline("counts"))
            .filter(
                F.col("key_value").isNotNull()
                & (safe_divide("count", "cell_count") >= min_share)
            )
            .select(
                F.lit(column).alias("column_name"),
                "key_value",
                "cell_count",
                F.col("count").alias("approx_count"),
            )
        )

    return reduce(DataFrame.union, map(find_frequent_values, columns))
