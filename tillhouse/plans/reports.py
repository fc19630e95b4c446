"""Report jobs that read from the warehouse or table directory at `source`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, estimates, ledger, products, revenue
from tillhouse.plans.marts import DEFAULT_LOAD_DATE
from tillhouse.sources.store import read_table, read_tables, save_table
from tillhouse.tables import CUSTOMERS, LEDGER, PRODUCTS, SALES, STAR_TABLES, Table

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    "category string, sale_month date, sale_count bigint, sketch binary",
    key=("category", "sale_month"),
)


def purchase_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's purchases and add days since the previous purchase and cumulative revenue."""
    return customers.purchase_sequence(*read_tables(spark, source, SALES, CUSTOMERS))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(*read_tables(spark, source, SALES, CUSTOMERS))


def customer_lifecycle_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month."""
    return customers.lifecycle_by_month(*read_tables(spark, source, SALES, CUSTOMERS))


def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(*read_tables(spark, source, SALES, CUSTOMERS))


def summarize_customer_moves(spark: SparkSession, source: str) -> DataFrame:
    """Summarize customer relocations and subsequent revenue by origin and destination city."""
    return customers.customer_relocations(*read_tables(spark, source, SALES, CUSTOMERS))


def restate_city_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compare each city's historical revenue with revenue restated by the customer's current city."""
    return customers.restated_city_revenue(
        *read_tables(spark, source, SALES, CUSTOMERS)
    )


def link_customer_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by shared email addresses to identify duplicate customers."""
    linked = customers.find_linked_accounts(
        *read_tables(spark, source, SALES, CUSTOMERS)
    )
    return linked.select("customer_id", "group_id", "group_size", "group_sales")


def aggregate_revenue_by_normalized_city(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by city and category using case- and accent-insensitive grouping."""
    return revenue.normalized_city_revenue(*read_tables(spark, source, *STAR_TABLES))


def build_revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue, units and customer counts by month, city and category, with all subtotals."""
    return revenue.revenue_cube(*read_tables(spark, source, *STAR_TABLES))


def rank_top_products_by_city(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return the top `places` products by revenue in each city."""
    return revenue.top_products_by_city(
        *read_tables(spark, source, *STAR_TABLES), places
    )


def compute_category_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per category, with rolling sums and year-over-year growth."""
    return revenue.category_trend(*read_tables(spark, source, SALES, PRODUCTS))


def late_sales_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Summarize late-arriving sales and their revenue by sale date."""
    return revenue.lateness_by_day(read_table(spark, source, SALES))


def classify_abc_xyz_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Classify products per category by revenue share (ABC) and demand variability (XYZ) for inventory planning."""
    return products.abc_xyz_classes(*read_tables(spark, source, SALES, PRODUCTS))


def compute_price_change_response(
    spark: SparkSession, source: str, as_of: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Compare daily demand before and after each price change and compute the price elasticity."""
    return products.price_change_response(
        *read_tables(spark, source, SALES, PRODUCTS), as_of
    )


def build_price_volume_bridge(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Split each product's year-over-year revenue change in `year` into price, volume and assortment effects."""
    return products.price_volume_bridge(
        *read_tables(spark, source, SALES, PRODUCTS), year
    )


def find_products_bought_together(
    spark: SparkSession, source: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that appear together in at least `min_baskets` baskets."""
    return products.find_frequent_product_pairs(
        *read_tables(spark, source, *STAR_TABLES), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles."""
    return products.find_frequent_product_sets(
        *read_tables(spark, source, *STAR_TABLES), min_baskets
    )


def build_daily_load_report(
    spark: SparkSession, source: str, report_day: date | None = None
) -> DataFrame:
    """Count successful and failed loads on `report_day`, which defaults to the latest date in the ledger."""
    return ledger.daily_report(read_table(spark, source, LEDGER), report_day)


def build_load_report_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the daily load report for every date, including dates with no loads."""
    return ledger.report_history(read_table(spark, source, LEDGER))


def get_load_retry_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report which failed files succeeded on retry and which are still failing."""
    return ledger.retry_outcomes(read_table(spark, source, LEDGER))


def find_load_failure_streaks(
    spark: SparkSession, source: str, min_failures: int = 3
) -> DataFrame:
    """Find outages, defined as at least `min_failures` consecutive failed loads."""
    return ledger.failure_streaks(read_table(spark, source, LEDGER), min_failures)


def estimate_customer_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save a cardinality sketch per category and month, then estimate distinct customer counts from the sketches."""
    sketches = estimates.build_customer_sketches(
        *read_tables(spark, source, *STAR_TABLES)
    )
    return estimates.estimate_distinct_customers(
        save_table(CUSTOMER_SKETCHES, sketches, target)
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, percents: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate sale amount quantiles per category, for setting data quality thresholds."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, source, SALES, PRODUCTS), percents
    )


def estimate_customer_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ABC classes for a customer base that is too large for a global sort."""
    return estimates.classify_customers_abc(
        *read_tables(spark, source, SALES, CUSTOMERS)
    )
