"""Mart maintenance: backfills, reruns, incremental updates, and the denormalized export for dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import (
    category_sales,
    monthly_city_sales,
    revenue_by_city,
)
from tillhouse.analytics.products import abc_snapshots
from tillhouse.analytics.revenue import denormalize_sales
from tillhouse.functions.dates import month_starts
from tillhouse.plans.marts import (
    ABC_ANALYSIS,
    CATEGORY_SALES,
    REVENUE_BY_CITY,
    WriteMode,
    latest_load,
    register_views,
    write_mart,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder, literal_path, new_scratch_location
from tillhouse.sources.store import Store, read_tables
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, Table

ABC_SNAPSHOTS = replace(
    ABC_ANALYSIS,
    name="abc_snapshots",
    figures=f"{ABC_ANALYSIS.figures}, previous_category string",
)
MONTHLY_CITY_SALES = Table(
    "monthly_city_sales",
    "sale_month date, city string, category string, revenue decimal(38,2), units bigint, sale_count bigint, "
    "last_increment int",
    key=("sale_month", "city", "category"),
    partition="sale_month",
)
_APPLIED_INCREMENTS = f"{MONTHLY_CITY_SALES.name}.increments"


def _between(column: str, start: date | None, end: date | None) -> Column:
    """Build a filter for [`start` 00:00, `end` 00:00) that allows predicate pushdown; None means unbounded."""
    start_condition = F.lit(True) if start is None else F.col(column) >= start
    return start_condition if end is None else start_condition & (F.col(column) < end)


def backfill_abc_snapshots(
    spark: SparkSession,
    source: str,
    load_dates: Sequence[date] = tuple(month_starts(date(2023, 2, 1), 24)),
    target: str | None = None,
) -> DataFrame:
    """Backfill ABC mart snapshots as of past load dates, including each product's previous class."""
    snapshots = abc_snapshots(*read_tables(spark, source, SALES, PRODUCTS), load_dates)
    store = Store(spark, target)
    with store.transaction() as txn:
        txn.upsert(ABC_SNAPSHOTS.table, snapshots.hint("rebalance", "load_date"))
    register_views(store, ABC_SNAPSHOTS)
    return store.read(ABC_SNAPSHOTS.table).select(*snapshots.columns)


def backfill_category_snapshots(
    spark: SparkSession,
    source: str,
    load_dates: Sequence[date] = (
        date(2024, 4, 1),
        date(2024, 10, 1),
        date(2024, 7, 1),
    ),
    target: str | None = None,
) -> DataFrame:
    """Backfill the category mart as of past load dates, in the order given, and return its latest snapshot.

    Backfilling an older date afterwards does not change the snapshot that dashboards read.
    """
    sales, products = read_tables(spark, source, SALES, PRODUCTS)
    store = Store(spark, target)
    for load_date in load_dates:
        loaded_sales = sales.filter(_between("loaded_at", None, load_date))
        write_mart(
            store, CATEGORY_SALES, category_sales(loaded_sales, products), load_date
        )
    return latest_load(Store(spark, store.location), CATEGORY_SALES)


@dataclass(frozen=True)
class MartRun:
    """The load date and sale date range (end exclusive) of a single mart run."""

    load_date: date
    sales_from: date | None = None
    sales_before: date | None = None


YEAR_END_RUNS = (
    MartRun(date(2024, 12, 31), sales_before=date(2024, 1, 1)),
    MartRun(date(2025, 1, 1)),
    MartRun(date(2025, 1, 1), sales_from=date(2024, 10, 1)),
)


def compare_write_modes(
    spark: SparkSession,
    source: str,
    runs: Sequence[MartRun] = YEAR_END_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Apply the same runs to one city mart per write mode, to show which stale rows an upsert retains.

    Returns the final stored rows, with `written_by` set to the number of the run that wrote each row.
    """
    sales, customers, products = read_tables(spark, source, *STAR_TABLES)
    mart = replace(
        REVENUE_BY_CITY,
        name="revenue_by_city_runs",
        figures=f"{REVENUE_BY_CITY.figures}, written_by int",
    )
    target = target or new_scratch_location(spark)

    def apply_runs(mode: WriteMode) -> DataFrame:
        store = Store(spark, f"{target}/{mode}")
        for run_number, run in enumerate(runs, start=1):
            run_sales = sales.filter(
                _between("sale_date", run.sales_from, run.sales_before)
            )
            rows = revenue_by_city(run_sales, customers, products).withColumn(
                "written_by", F.lit(run_number)
            )
            write_mart(store, mart, rows, run.load_date, mode)
        stored_rows = store.read(mart.table).withColumn("write_mode", F.lit(mode))
        return stored_rows.select(
            "write_mode", "load_date", "city", "category", "revenue", "written_by"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(apply_runs, mode) for mode in get_args(WriteMode))
        ),
    )


def apply_increment(
    store: Store,
    number: int,
    new_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> bool:
    """Merge newly loaded sales into the monthly mart, rewriting only the affected month partitions.

    The increment number is committed in the same transaction as the aggregates. Returns False, and changes
    nothing, if the increment has already been applied.
    """
    applied_increments = store.mark(_APPLIED_INCREMENTS, [])
    if number in applied_increments:
        return False

    def merge_aggregates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("revenue", "units", "sale_count"))
        last_increment = F.max("last_increment").alias("last_increment")
        return (
            existing.union(incoming)
            .groupBy(*MONTHLY_CITY_SALES.key)
            .agg(*sums, last_increment)
        )

    aggregates = monthly_city_sales(new_sales, customers, products).withColumn(
        "last_increment", F.lit(number)
    )
    with store.transaction() as txn:
        txn.merge(MONTHLY_CITY_SALES, aggregates, merge_aggregates)
        txn.mark(_APPLIED_INCREMENTS, [*applied_increments, number])
    return True


def update_mart_incrementally(
    spark: SparkSession,
    source: str,
    cutoffs: Sequence[date] = (date(2024, 7, 1), date(2024, 12, 1)),
    increments: Sequence[int] = (1, 2, 2, 3),
    target: str | None = None,
) -> DataFrame:
    """Apply fact table increments to the monthly mart idempotently, and return the mart.

    `cutoffs` split the sales by load time into increments, which are numbered from 1.
    """
    sales, customers, products = read_tables(spark, source, *STAR_TABLES)
    store = Store(spark, target)
    bounds = [None, *cutoffs, None]
    for number in increments:
        new_sales = sales.filter(
            _between("loaded_at", bounds[number - 1], bounds[number])
        )
        apply_increment(store, number, new_sales, customers, products)
    return store.read(MONTHLY_CITY_SALES)


def export_sales_wide(
    spark: SparkSession,
    source: str,
    month: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Export the star schema as a denormalized Parquet dataset, partitioned by `sale_month`, and read it back.

    If `month` is given, only that partition is read and overwritten. A refreshed month that no longer has any
    sales is removed from the export. Replaced partitions are archived in the hidden `_runs` folder.
    """
    store = Store(spark, source)
    export_folder = Folder(spark, target or new_scratch_location(spark))
    sales = (
        store.read_month(SALES, month) if month else store.read(store.require(SALES))
    )
    wide_sales = denormalize_sales(sales, *store.read_existing(CUSTOMERS, PRODUCTS))
    run_path = f"_runs/{uuid.uuid4().hex}"
    wide_sales.hint("rebalance", "sale_month").write.partitionBy("sale_month").parquet(
        f"{export_folder.uri}/{run_path}/new"
    )

    partition_prefix = f"sale_month={month.replace(day=1) if month else ''}"
    for origin, destination in (
        (".", f"{run_path}/replaced"),
        (f"{run_path}/new", "."),
    ):
        for name in export_folder.names(origin):
            if name.startswith(partition_prefix):
                export_folder.move(f"{origin}/{name}", f"{destination}/{name}")
    return (
        spark.read.schema(wide_sales.schema)
        .parquet(literal_path(export_folder.uri))
        .select(*wide_sales.columns)
    )
