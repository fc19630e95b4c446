"""Jobs that load the staging table at `source` into its star schema and report the results.

They commit to the warehouse `target`, which starts as a branch of `source` and may be `source` itself.
Without a target they are dry runs in the scratch directory.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MAX_AMOUNT, line_amount, total
from tillhouse.operators.facts import LOADED, UNUSABLE
from tillhouse.operators.history import is_usable
from tillhouse.operators.joins import scalar_aggregate
from tillhouse.plans.star_load import load_batch
from tillhouse.sources.store import Store, read_table, read_tables
from tillhouse.tables import CUSTOMERS, PRODUCTS, STAGING, STAR_TABLES


def load_fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged rows as one batch, quarantining those that cannot be loaded.

    Returns the outcome of every staged row. Loaded rows also include the sale amount and attributes
    of the matched dimension versions.
    """
    staged = read_table(spark, source, STAGING)
    store = Store(spark, source).branch(STAR_TABLES, target)
    candidates = load_batch(store, staged, "quarantine").candidates
    customers = store.read(CUSTOMERS).selectExpr(
        "customer_sk", "city", "start_date AS customer_start"
    )
    products = store.read(PRODUCTS).selectExpr(
        "product_sk", "price AS list_price", "start_date AS product_start"
    )
    base_columns = ["raw_id", "transaction_id", "outcome"]
    loaded = (
        candidates.filter(F.col("outcome") == LOADED)
        .join(customers, "customer_sk")
        .join(products, "product_sk")
        .select(
            *base_columns,
            "amount",
            "city",
            "customer_start",
            "list_price",
            "product_start",
        )
    )
    rejected = candidates.filter(F.col("outcome") != LOADED).select(*base_columns)
    unusable = (
        staged.filter(~is_usable())
        .withColumn("outcome", F.lit(UNUSABLE))
        .select(*base_columns)
    )
    return loaded.unionByName(rejected.unionByName(unusable), allowMissingColumns=True)


def commit_staged_batch(
    spark: SparkSession,
    source: str,
    period_start: date = date(2025, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Load the staged rows in two attempts, each a transaction that rolls back on any constraint violation.

    The first includes all usable rows. The second filters out common causes of backfill rollbacks:
    rows dated before `period_start` and amounts out of range for the fact table. Returns each attempt's
    commit status, along with the star schema's row counts and revenue as seen by a new reader afterwards.
    """
    staged = read_table(spark, source, STAGING)
    amount_in_range = (F.col("quantity") >= 1) & (line_amount() <= MAX_AMOUNT)
    attempts = [
        staged,
        staged.filter(amount_in_range & (F.col("transaction_date") >= period_start)),
    ]
    store = Store(spark, source).branch(STAR_TABLES, target)
    reports = []
    for attempt_no, batch in enumerate(attempts, start=1):
        committed = load_batch(store, batch).committed
        sales, customers, products = read_tables(spark, store.location, *STAR_TABLES)
        reports.append(
            sales.agg(
                F.count("*").alias("sale_count"), total("amount").alias("revenue")
            ).select(
                F.lit(attempt_no).alias("attempt"),
                F.lit(committed).alias("committed"),
                scalar_aggregate(customers, F.count("*")).alias("customer_versions"),
                scalar_aggregate(products, F.count("*")).alias("product_versions"),
                "*",
            )
        )
    return reduce(DataFrame.union, reports)
