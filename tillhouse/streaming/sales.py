"""Streaming queries that update tables in the `target` store from staged sales, loaded sales or the ledger.

No query sets a watermark because sales must be counted however late they arrive. State is therefore retained
indefinitely, in RocksDB by default (see `session`). The only stateful operators are plain aggregations, which
partially aggregate hot keys before the shuffle. Joins run inside each micro-batch, where Spark can split skewed
keys. For `every`, see `commits.start`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.ledger import hourly_alerts
from tillhouse.analytics.marts import retention_percentage
from tillhouse.functions.dates import start_of_month
from tillhouse.functions.money import line_amount, coalesce_zero
from tillhouse.operators.asof import match_versions
from tillhouse.operators.history import (
    CUSTOMER,
    PRODUCT,
    RECENCY_ORDER,
    is_complete,
    is_usable,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import Ordering, previous, running_count
from tillhouse.operators.quality import MIN_PRICE, QUANTITY_RANGE
from tillhouse.operators.upkeep import current_versions
from tillhouse.sources.folders import Folder, materialize
from tillhouse.sources.store import Store, Transaction
from tillhouse.streaming.commits import start_transactional_stream, read_table_stream
from tillhouse.tables import Table

NEW_TRANSACTIONS = Table(
    "new_transactions",
    "transaction_id string, raw_id bigint, transaction_date date, customer_id string, product_id string, "
    "price decimal(10,2), quantity int",
    key=("transaction_id",),
)
_LOADED_IDS = Table("loaded_transactions", "transaction_id string")
ENRICHED_SALES = Table(
    "enriched_sales",
    "raw_id bigint, transaction_id string, customer_matches bigint, customer_sk bigint, city string, "
    "product_matches bigint, product_sk bigint, category string, list_price decimal(10,2)",
    key=("raw_id",),
)
CATEGORY_REVENUE = Table(
    "category_revenue",
    "transaction_date date, product_category string, revenue decimal(38,2), units bigint, sale_count bigint",
    key=("transaction_date", "product_category"),
    partition="trunc(transaction_date, 'month')",
)
PRICE_CHANGES = Table(
    "price_changes",
    "raw_id bigint, product_id string, change_no bigint, old_price decimal(10,2), new_price decimal(10,2)",
    key=("raw_id",),
)
LAST_PRICES = Table(
    "last_prices",
    "product_id string, last_price decimal(10,2), changes bigint",
    ("product_id",),
)
CURRENT_CUSTOMERS = Table(
    "current_customers",
    "customer_id string, first_name string, city string, email string, transaction_date date, raw_id bigint, "
    "first_date date, rows_seen bigint",
    key=("customer_id",),
)
BUYERS = Table(
    "buyers",
    "customer_id string, first_date date, sale_count bigint",
    key=("customer_id",),
)
RETENTION_BY_FIRST_MONTH = Table(
    "retention_by_first_month",
    "first_month date, total_customers bigint, returned bigint, percentage decimal(10,2)",
    key=("first_month",),
)
LOAD_ALERTS = Table(
    "load_alerts",
    "hour_start timestamp_ntz, failed_count bigint, success_count bigint, failure_rate double, "
    "last_file string, last_error string",
    key=("hour_start",),
)


def deduplicate_transactions(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by transaction, keeping `raw_id` and `columns` of the first record. Use in update mode.

    `dropDuplicates` would keep an arbitrary record among duplicates in the same micro-batch. This aggregation
    keeps the lowest `raw_id` and emits it only in the micro-batch where the transaction first appears.
    In a streaming query, `current_timestamp()` returns the micro-batch timestamp.
    """
    return (
        staged.withColumn("step", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("step", "raw_id", *columns)).alias("first"),
            F.max("step").alias("last_step"),
        )
        .filter("first.step = last_step")
        .select("transaction_id", "first.*")
        .drop("step")
    )


def stream_new_transactions(
    staged: DataFrame, sales: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each complete transaction to `NEW_TRANSACTIONS` once, skipping those in `sales` at the first start.

    The fact table is read only on the first start, never in later micro-batches or on restart. Its IDs seed the
    deduplication state in the first micro-batch as records with a null `raw_id`, which sort before all others.
    """

    def append_new(txn: Transaction, batch_df: DataFrame, _temp_dir: str) -> None:
        txn.append(NEW_TRANSACTIONS, batch_df)

    seed_folder = Folder(staged.sparkSession, f"{target}/_streams/{_LOADED_IDS.name}")
    if not seed_folder.exists("ids"):
        temp_name = uuid.uuid4().hex
        _LOADED_IDS.conform(sales).write.parquet(f"{seed_folder.uri}/{temp_name}")
        seed_folder.move(temp_name, "ids")
    loaded_ids_df = read_table_stream(
        staged.sparkSession, f"{seed_folder.uri}/ids", _LOADED_IDS
    )
    combined_df = staged.filter(is_complete()).unionByName(
        loaded_ids_df, allowMissingColumns=True
    )
    deduped_df = deduplicate_transactions(
        combined_df, NEW_TRANSACTIONS.columns[2:]
    ).filter("raw_id IS NOT NULL")
    return start_transactional_stream(
        deduped_df, target, NEW_TRANSACTIONS.name, append_new, "update", every
    )


def stream_category_revenue(
    staged: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `CATEGORY_REVENUE`. Each transaction counts once, on its transaction date even if late."""
    metric_columns = CATEGORY_REVENUE.columns[2:]

    def sum_metrics(*dfs: DataFrame) -> DataFrame:
        combined_df = reduce(DataFrame.unionByName, dfs)
        return combined_df.groupBy(*CATEGORY_REVENUE.key).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    def merge_revenue(txn: Transaction, batch_df: DataFrame, _temp_dir: str) -> None:
        sales_df = batch_df.withColumns(
            {
                "revenue": line_amount(),
                "units": F.col("quantity"),
                "sale_count": F.lit(1),
            }
        )
        txn.merge(CATEGORY_REVENUE, sum_metrics(sales_df), sum_metrics)

    valid_df = staged.filter(is_usable() & ~QUANTITY_RANGE.broken())
    deduped_df = deduplicate_transactions(
        valid_df, [*CATEGORY_REVENUE.key, "price", "quantity"]
    )
    return start_transactional_stream(
        deduped_df, target, CATEGORY_REVENUE.name, merge_revenue, "update", every
    )


def stream_enrich_sales(
    staged: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append every staged row to `ENRICHED_SALES`, joined to the dimension versions as of its transaction date."""

    def append_enriched(txn: Transaction, batch_df: DataFrame, _temp_dir: str) -> None:
        df = batch_df
        for dimension, dimension_df, attribute_exprs in (
            (CUSTOMER, customers, ["city"]),
            (PRODUCT, products, ["category", "price AS list_price"]),
        ):
            versions_df = _filter_by_batch_keys(
                dimension_df, batch_df, dimension.natural
            )
            df = match_versions(df, dimension, versions_df, "transaction_date")
            df = df.join(
                versions_df.selectExpr(dimension.surrogate, *attribute_exprs),
                dimension.surrogate,
                "left",
            )
        txn.append(ENRICHED_SALES, df)

    sale_keys_df = staged.select(
        "raw_id", "transaction_id", "transaction_date", "customer_id", "product_id"
    )
    return start_transactional_stream(
        sale_keys_df, target, ENRICHED_SALES.name, append_enriched, every=every
    )


def stream_price_changes(
    staged: DataFrame, products: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append an event to `PRICE_CHANGES` whenever a row's price differs from its product's last known price.

    Each product's baseline is its current list price. Last prices are stored in a table committed with the
    events, because per-key streaming state would send all rows for a hot key to a single task for sorting.
    """

    def get_last_known_prices(store: Store, batch_df: DataFrame) -> DataFrame:
        list_prices_df = current_versions(
            PRODUCT, _filter_by_batch_keys(products, batch_df, "product_id")
        )
        last_prices_df = _filter_by_batch_keys(
            store.read(LAST_PRICES), batch_df, "product_id"
        )
        known_prices_df = last_prices_df.join(list_prices_df, "product_id", "full")
        return known_prices_df.selectExpr(
            "product_id", "coalesce(last_price, price) AS last_price", "changes"
        )

    def append_changes(txn: Transaction, batch_df: DataFrame, temp_dir: str) -> None:
        store = txn.store
        arrival_order = Ordering(batch_df, ["product_id"], ["raw_id"])
        candidates_df = arrival_order.scan(old_price=previous("price")).filter(
            "NOT old_price <=> price"
        )
        changed_df = (
            skew_join(
                candidates_df, get_last_known_prices(store, batch_df), ["product_id"]
            )
            .withColumn("old_price", F.coalesce("old_price", "last_price"))
            .filter("NOT old_price <=> price")
        )
        events_df = arrival_order.scan(
            materialize(changed_df, temp_dir), number=running_count()
        ).withColumns(
            {
                "change_no": coalesce_zero("changes") + F.col("number"),
                "new_price": F.col("price"),
            }
        )
        folder = store.write(PRICE_CHANGES, events_df)
        latest_aggs = [
            F.max_by("new_price", "change_no").alias("last_price"),
            F.max("change_no").alias("changes"),
        ]
        txn.publish(PRICE_CHANGES, folder)
        txn.upsert(
            LAST_PRICES,
            store.read_folders(PRICE_CHANGES, [folder])
            .groupBy("product_id")
            .agg(*latest_aggs),
        )

    valid_prices_df = (
        staged.select("raw_id", "product_id", "price")
        .dropna()
        .filter(F.col("price") >= MIN_PRICE)
    )
    return start_transactional_stream(
        valid_prices_df, target, PRICE_CHANGES.name, append_changes, every=every
    )


def stream_current_customers(
    staged: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest attributes into `CURRENT_CUSTOMERS`; late, older rows never overwrite them."""
    latest_df = (
        staged.filter(is_complete())
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*RECENCY_ORDER, *CUSTOMER.attributes)).alias("latest"),
            F.min("transaction_date").alias("first_date"),
            F.count("*").alias("rows_seen"),
        )
        .select("customer_id", "latest.*", "first_date", "rows_seen")
    )
    return _upsert_updates(latest_df, CURRENT_CUSTOMERS, target, every)


def stream_customer_retention(
    sales: DataFrame, customers: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `RETENTION_BY_FIRST_MONTH` from a stream of fact rows.

    A late-arriving sale can move a customer to an earlier cohort. Each micro-batch therefore subtracts its customers'
    previous contributions, based on `BUYERS`, and adds their updated ones. Other customers are not recounted.
    """

    def aggregate_purchases(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.min("first_date").alias("first_date"),
            F.sum("sale_count").alias("sale_count"),
        )

    def compute_cohort_deltas(buyers_df: DataFrame, sign: int) -> DataFrame:
        return buyers_df.select(
            start_of_month("first_date"),
            F.lit(sign),
            F.expr(f"if(sale_count >= 2, {sign}, 0)"),
        )

    def update_retention(txn: Transaction, batch_df: DataFrame, temp_dir: str) -> None:
        store = txn.store
        customer_sales_df = aggregate_purchases(batch_df, "customer_sk").join(
            customers, "customer_sk"
        )
        batch_buyers_df = materialize(
            aggregate_purchases(customer_sales_df, "customer_id"), temp_dir
        )
        previous_buyers_df = materialize(
            store.read(BUYERS).join(batch_buyers_df, "customer_id", "left_semi"),
            temp_dir,
        )
        updated_buyers_df = aggregate_purchases(
            previous_buyers_df.union(batch_buyers_df), "customer_id"
        )
        cohorts_df = (
            store.read(RETENTION_BY_FIRST_MONTH)
            .drop("percentage")
            .union(compute_cohort_deltas(previous_buyers_df, -1))
            .union(compute_cohort_deltas(updated_buyers_df, 1))
            .groupBy("first_month")
            .agg(
                F.sum("total_customers").alias("total_customers"),
                F.sum("returned").alias("returned"),
            )
            .filter("total_customers > 0")
        )
        txn.upsert(BUYERS, updated_buyers_df)
        txn.replace(
            RETENTION_BY_FIRST_MONTH,
            cohorts_df.withColumn("percentage", retention_percentage()),
        )

    purchases_df = sales.selectExpr(
        "customer_sk", "sale_date AS first_date", "1 AS sale_count"
    )
    return start_transactional_stream(
        purchases_df,
        target,
        RETENTION_BY_FIRST_MONTH.name,
        update_retention,
        every=every,
    )


def stream_load_alerts(
    ledger: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row into `LOAD_ALERTS` per hour with a failed load. Consumers are responsible for sending alerts."""
    return _upsert_updates(hourly_alerts(ledger), LOAD_ALERTS, target, every)


def _filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter `stored_df` to the keys in the micro-batch, so a small batch does not shuffle the whole table."""
    return skew_join(stored_df, batch_df.select(key).distinct(), [key], "left_semi")


def _upsert_updates(
    aggregated_df: DataFrame, table: Table, target: str, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table` on each micro-batch."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _temp_dir: str) -> None:
        txn.upsert(table, batch_df)

    return start_transactional_stream(
        aggregated_df, target, table.name, upsert_batch, "update", every
    )
