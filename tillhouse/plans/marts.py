"""Analytics jobs that write marts as one snapshot per load date, each with a view of its latest snapshot.

`refresh_marts` builds all standard marts inside a warehouse. The single-mart jobs read the star schema at
`source` and write to `target`, which defaults to the scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import marts
from tillhouse.analytics.star import aggregate_sales
from tillhouse.functions.columns import quoted
from tillhouse.functions.money import total
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import literal_path, materialize, scratch_scope
from tillhouse.sources.store import Store, Transaction, read_tables
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, Table

# Fixed rather than read from the system clock, so that reruns are deterministic. Pass your own load date.
DEFAULT_LOAD_DATE = date(2025, 1, 1)

# "upsert" replaces rows by key and keeps the rest of the load date partition; "snapshot" overwrites all of it.
WriteMode = Literal["upsert", "snapshot"]

_VIEW_DATABASE = "views.database"


@dataclass(frozen=True)
class Mart:
    """A snapshot table definition. `control` is the column summed as a control total after a refresh."""

    name: str
    figures: str
    key: tuple[str, ...]
    control: str
    view_order: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            f"{self.figures}, load_date date",
            (*self.key, "load_date"),
            partition="load_date",
        )

    @property
    def view(self) -> str:
        return f"{self.name}_latest"


ABC_ANALYSIS = Mart(
    "abc_analysis",
    "product_id string, revenue decimal(38,2), running_share decimal(5,4), abc_category string",
    key=("product_id",),
    control="revenue",
    view_order=("abc_category",),
)
CATEGORY_SALES = Mart(
    "category_sales",
    "category string, total_revenue decimal(38,2), total_quantity bigint",
    key=("category",),
    control="total_revenue",
)
CATEGORY_SALES_DAILY = Mart(
    "category_sales_daily",
    "category string, sale_date date, total_revenue decimal(38,2), total_quantity bigint",
    key=("category", "sale_date"),
    control="total_revenue",
)
PRICE_ELASTICITY = Mart(
    "price_elasticity",
    "product_id string, name string, price decimal(10,2), is_current boolean, price_start date, price_end date, "
    "total_sold bigint, days_on_sale int, sales_per_day decimal(38,2)",
    key=("product_id", "name", "price", "is_current", "price_start", "price_end"),
    control="days_on_sale",
    view_order=("name", "price"),
)
CUSTOMER_RETENTION = Mart(
    "customer_retention",
    "total_customers bigint, returned bigint, percentage decimal(10,2)",
    key=(),
    control="returned",
)
REVENUE_BY_CITY = Mart(
    "revenue_by_city",
    "city string, category string, revenue decimal(38,2)",
    key=("city", "category"),
    control="revenue",
)
STANDARD_MARTS = (
    ABC_ANALYSIS,
    CATEGORY_SALES,
    PRICE_ELASTICITY,
    CUSTOMER_RETENTION,
    REVENUE_BY_CITY,
)


def latest_load_date(store: Store, mart: Mart) -> str | None:
    """Return the latest load date with rows, using the partition list without scanning any data."""
    return max(store.pieces(mart.table), default=None)


def latest_load(store: Store, mart: Mart) -> DataFrame:
    """Return the rows for the mart's latest load date, regardless of write order."""
    return store.read(mart.table, [latest_load_date(store, mart)])


def register_views(store: Store, *of: Mart) -> None:
    """Register each mart's latest snapshot as the SQL view `<mart>_latest`. Every mart write refreshes its view.

    Creates session-scoped temporary views and, after `share_views` has been called, permanent views too.
    """
    database = store.mark(_VIEW_DATABASE)
    for mart in of:
        rows = latest_load(store, mart)
        (
            rows.orderBy(*mart.view_order) if mart.view_order else rows
        ).createOrReplaceTempView(mart.view)
        if database:
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{mart.view} AS {_latest_query(store, mart)}"
            )


def share_views(
    store: Store, database: str, of: Sequence[Mart] = STANDARD_MARTS
) -> None:
    """Publish the latest-snapshot views to a Spark catalog database for dashboards; later writes refresh them."""
    with store.transaction() as txn:
        txn.mark(_VIEW_DATABASE, store.spark.catalog.getDatabase(database).name)
    register_views(store, *of)


def _latest_query(store: Store, mart: Mart) -> str:
    partition_path = store.pieces(mart.table).get(latest_load_date(store, mart))
    if not partition_path:
        return mart.table.empty_query
    order_clause = f" ORDER BY {', '.join(mart.view_order)}" if mart.view_order else ""
    return f"SELECT * FROM parquet.{quoted(literal_path(partition_path))}{order_clause}"


def write_mart(
    store: Store,
    mart: Mart,
    rows: DataFrame,
    load_date: date,
    mode: WriteMode = "upsert",
) -> DataFrame:
    """Commit `rows` to the `load_date` partition and return its contents. Other partitions are unchanged."""
    with store.transaction() as txn:
        _add_snapshot(txn, mart, rows, load_date, mode)
    register_views(store, mart)
    return store.read(mart.table, [load_date.isoformat()])


def _add_snapshot(
    txn: Transaction, mart: Mart, rows: DataFrame, load_date: date, mode: WriteMode
) -> None:
    snapshot = rows.withColumn("load_date", F.lit(load_date))
    if mode == "upsert":
        txn.upsert(mart.table, snapshot)
    elif mode == "snapshot":
        txn.replace_partition(mart.table, load_date.isoformat(), snapshot)
    else:
        raise ValueError(f"mode must be 'upsert' or 'snapshot', not {mode!r}")


def refresh_marts(
    spark: SparkSession, warehouse: str, load_date: date, mode: WriteMode = "upsert"
) -> Store:
    """Build the five standard marts from a warehouse's committed star schema, and commit them there atomically.

    Missing marts are created. A refresh that fails partway publishes nothing and is safe to retry.
    """
    store = Store(spark, warehouse)
    sales, customers, products = store.read_existing(*STAR_TABLES)
    with scratch_scope(spark), store.transaction() as txn:
        # Three of the marts only need totals per product version, so they share one scan of the fact table.
        sales_by_version = materialize(aggregate_sales(sales, "product_sk"))
        builders = {
            ABC_ANALYSIS: partial(marts.abc_analysis, sales_by_version, products),
            CATEGORY_SALES: partial(marts.category_sales, sales_by_version, products),
            PRICE_ELASTICITY: partial(
                marts.price_elasticity, sales_by_version, products, load_date
            ),
            CUSTOMER_RETENTION: partial(marts.customer_retention, sales, customers),
            REVENUE_BY_CITY: partial(marts.revenue_by_city, sales, customers, products),
        }

        def make_refresh_task(mart: Mart) -> Callable[[], None]:
            return lambda: _add_snapshot(txn, mart, builders[mart](), load_date, mode)

        run_concurrently(spark, *map(make_refresh_task, STANDARD_MARTS))
    register_views(store, *STANDARD_MARTS)
    return store


def mart_status(store: Store, of: Sequence[Mart] = STANDARD_MARTS) -> DataFrame:
    """Return each mart's row count and latest load date, with that load's row count and control total."""

    def get_status(mart: Mart) -> DataFrame:
        is_latest = F.col("load_date") == F.lit(latest_load_date(store, mart)).cast(
            "date"
        )
        return store.read(mart.table).agg(
            F.lit(mart.name).alias("mart"),
            F.count("*").alias("stored_rows"),
            F.max("load_date").alias("latest_load_date"),
            F.count_if(is_latest).alias("latest_rows"),
            total(F.when(is_latest, F.col(mart.control))).alias("control_total"),
        )

    return reduce(DataFrame.union, map(get_status, of))


def refresh_and_report(
    spark: SparkSession,
    source: str,
    load_dates: Sequence[date] = (
        DEFAULT_LOAD_DATE,
        date(2025, 1, 2),
        date(2025, 1, 2),
    ),
    target: str | None = None,
) -> DataFrame:
    """Branch the star schema at `source`, refresh its marts for each of `load_dates`, and return `mart_status`.

    Refreshes are idempotent: repeating a date, as in a rerun, adds no rows.
    """
    store = Store(spark, source).branch(STAR_TABLES, target)
    for load_date in load_dates:
        store = refresh_marts(spark, store.location, load_date)
    return mart_status(store)


def abc_analysis(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the ABC mart, which classifies products by cumulative revenue share."""
    with scratch_scope(spark):
        rows = marts.abc_analysis(*read_tables(spark, source, SALES, PRODUCTS))
        return write_mart(Store(spark, target), ABC_ANALYSIS, rows, load_date)


def category_sales(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write revenue and units by product category."""
    rows = marts.category_sales(*read_tables(spark, source, SALES, PRODUCTS))
    return write_mart(Store(spark, target), CATEGORY_SALES, rows, load_date)


def category_sales_daily(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write revenue and units by product category and sale date."""
    rows = marts.category_sales(
        *read_tables(spark, source, SALES, PRODUCTS), "sale_date"
    )
    return write_mart(Store(spark, target), CATEGORY_SALES_DAILY, rows, load_date)


def price_elasticity(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the price elasticity mart, which shows a product's units sold per day at each of its prices."""
    rows = marts.price_elasticity(
        *read_tables(spark, source, SALES, PRODUCTS), load_date
    )
    return write_mart(Store(spark, target), PRICE_ELASTICITY, rows, load_date)


def customer_retention(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the retention mart, which counts customers with at least two purchases."""
    rows = marts.customer_retention(*read_tables(spark, source, SALES, CUSTOMERS))
    return write_mart(Store(spark, target), CUSTOMER_RETENTION, rows, load_date).select(
        "load_date", *rows.columns
    )


def revenue_by_city(
    spark: SparkSession,
    source: str,
    load_date: date = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write revenue by city and category, both as of the time of sale."""
    rows = marts.revenue_by_city(*read_tables(spark, source, *STAR_TABLES))
    return write_mart(Store(spark, target), REVENUE_BY_CITY, rows, load_date)
