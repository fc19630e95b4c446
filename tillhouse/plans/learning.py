"""Machine learning jobs trained on the sales history.

The predictive jobs hold out the most recent days of the history, so their predictions can be evaluated
against actual customer behavior.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import category_sales
from tillhouse.analytics.products import get_effective_versions, with_units_sold
from tillhouse.analytics.star import (
    aggregate_daily_customer_sales,
    join_sales_dimensions,
)
from tillhouse.functions.money import coalesce_zero
from tillhouse.models import (
    demand,
    elasticity,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.operators.joins import scalar_aggregate
from tillhouse.plans.marts import DEFAULT_LOAD_DATE
from tillhouse.sources.folders import materialize
from tillhouse.sources.store import read_tables, save_table
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES


def predict_repeat_purchase(
    spark: SparkSession, source: str, horizon_days: int = 90, target: str | None = None
) -> DataFrame:
    """Train and save the repeat-purchase model, then score customers as of `horizon_days` before the last sale."""
    purchase_days = materialize(
        aggregate_daily_customer_sales(
            *read_tables(spark, source, SALES, CUSTOMERS)
        ).select("customer_id", "sale_date")
    )
    last_sale_date = (
        purchase_days.agg(F.max("sale_date")).first()[0] or DEFAULT_LOAD_DATE
    )
    cutoff = last_sale_date - timedelta(horizon_days)
    model = save_table(
        repeat_purchase.COEFFICIENTS,
        repeat_purchase.train(purchase_days, cutoff, horizon_days),
        target,
    )
    predictions = repeat_purchase.score(purchase_days, model, cutoff)
    return predictions.select(
        "customer_id", "recency_days", "bought_again", "probability"
    )


def segment_customers(
    spark: SparkSession, source: str, count: int = 5, target: str | None = None
) -> DataFrame:
    """Fit and save `count` segment centroids, then assign each customer to a segment."""
    profiles = segments.build_rfm_profiles(
        *read_tables(spark, source, SALES, CUSTOMERS)
    )
    return segments.assign_segments(
        profiles,
        save_table(segments.CENTROIDS, segments.train(profiles, count), target),
    )


def recommend_products(
    spark: SparkSession, source: str, slots: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Recommend products that each customer has not bought, excluding the last `holdout_days` of sales."""
    sales = join_sales_dimensions(*read_tables(spark, source, *STAR_TABLES))
    cutoff = scalar_aggregate(sales, F.date_sub(F.max("sale_date"), holdout_days))
    return recommendations.recommend(sales.filter(F.col("sale_date") <= cutoff), slots)


def fit_price_elasticity(
    spark: SparkSession, source: str, as_of: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Estimate price elasticity per category: the percentage change in demand for a 1% price increase."""
    sales, products = read_tables(spark, source, SALES, PRODUCTS)
    return elasticity.fit_elasticities(
        with_units_sold(get_effective_versions(products, as_of), sales)
    )


def forecast_category_demand(
    spark: SparkSession, source: str, horizon_days: int = 28
) -> DataFrame:
    """Backtest each category's demand forecast on the last `horizon_days`, returning forecast and actual units."""
    daily_sales = category_sales(
        *read_tables(spark, source, SALES, PRODUCTS), "sale_date"
    )
    daily_sales = materialize(
        daily_sales.select(
            "category", "sale_date", F.col("total_quantity").alias("units")
        )
    )
    forecast_start = scalar_aggregate(
        daily_sales, F.date_sub(F.max("sale_date"), horizon_days - 1)
    )
    return (
        demand.forecast(daily_sales, forecast_start, horizon_days)
        .join(daily_sales, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            coalesce_zero("units").alias("actual_units"),
            "baseline_units",
            "forecast_units",
        )
    )
