"""Jobs that build, merge and repair the customer and product slowly changing dimensions (SCDs).

Jobs read tables from `source` and commit to the `target` store, which may be the same location. Without
a target, they perform a dry run in the scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.deliveries import preview_merge
from tillhouse.analytics.star import with_sales_metrics
from tillhouse.functions.dates import day_of, month_starts
from tillhouse.operators import upkeep
from tillhouse.operators.history import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    as_daily_batches,
    to_final_versions,
    history_by_sale_date,
    is_complete,
    is_usable,
    merge_batch,
    opened_versions,
    build_state_runs,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import materialize, scratch_scope
from tillhouse.sources.store import Store, read_table, read_tables, save_table
from tillhouse.tables import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAGING,
    SALES_WITH_LINEAGE,
    Table,
)

MONTH_ENDS = tuple(
    day - timedelta(days=1) for day in month_starts(date(2023, 2, 1), 24)
)


def merge_staged(
    spark: SparkSession, source: str, dimension: Dimension, target: str | None = None
) -> DataFrame:
    """Merge usable staged rows into a dimension, writing only inserted, closed or corrected versions.

    If the target differs from the source, it references the source's folders for unchanged versions. Returns
    the stored versions with `version_no`, plus `action` and `corrected` as defined by `merge_batch`.
    """
    table = dimension.table
    source_store = Store(spark, source)
    target_store = Store(spark, target)
    staged, existing = source_store.read_existing(STAGING, table)
    change_log = _extend_schema(table.changes, "action string, corrected boolean")
    with scratch_scope(spark), target_store.transaction() as txn:
        if target_store.location != source_store.location:
            txn.adopt(table, source_store)
        merged = merge_batch(dimension, existing, staged.filter(is_usable()), "inner")
        revision = F.lit(max(source_store.next_revision, target_store.next_revision))
        changes_folder = target_store.write(
            change_log,
            merged.filter("action != 'kept' OR corrected").withColumn(
                "revision", revision
            ),
        )
        txn.publish_changes(table, changes_folder)
    target_store.tidy()
    actions = target_store.read_folders(change_log, [changes_folder]).select(
        dimension.surrogate, "action", "corrected"
    )
    other_columns = [name for name in table.columns if name != dimension.natural]
    return (
        upkeep.with_version_numbers(dimension, target_store.read(table))
        .join(actions, dimension.surrogate, "left")
        .fillna({"action": "kept", "corrected": False})
        .select(dimension.natural, "version_no", *other_columns, "action", "corrected")
    )


def merge_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the staged batch into the customer dimension, tracking all attributes as SCD Type 2."""
    return merge_staged(spark, source, CUSTOMER, target).drop("corrected")


def merge_product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the staged batch into the product dimension, tracking all attributes as SCD Type 2."""
    return merge_staged(spark, source, PRODUCT, target).drop("corrected")


def merge_customers_overwrite_name(
    spark: SparkSession,
    source: str,
    keep_history: Sequence[str] = ("city", "email"),
    target: str | None = None,
) -> DataFrame:
    """Merge customers, tracking only `keep_history` as SCD Type 2 so that name corrections create no new version."""
    merged = merge_staged(
        spark, source, CUSTOMER.with_history_for(*keep_history), target
    )
    return merged.withColumnRenamed("corrected", "renamed").drop(
        "customer_sk", "action"
    )


def merge_customers_ignoring_spelling(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge customers using case- and accent-insensitive comparison, so "MALMO" matches "Malmö".

    Text is normalized as in `preview_customer_changes`. IDs are still compared exactly, and new versions
    use the spelling from the latest row.
    """
    return merge_staged(
        spark, source, replace(CUSTOMER, ignore_spelling=True), target
    ).drop("corrected")


def preview_customer_changes(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the customer merge, distinguishing real changes from case or accent differences."""
    staged, customers = read_tables(spark, source, STAGING, CUSTOMERS)
    return preview_merge(CUSTOMER, customers, staged.filter(is_usable()))


def backfill_product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the product dimension in one run, equivalent to merging each export day's rows in order."""
    staged = read_table(spark, source, STAGING).filter(is_usable())
    runs = build_state_runs(
        PRODUCT, as_daily_batches(staged, day_of("load_timestamp")), last_key=0
    )
    versions = to_final_versions(opened_versions(PRODUCT, runs)).withColumn(
        "batch_day", F.date_from_unix_date("opened_in")
    )
    numbered = upkeep.with_version_numbers(
        PRODUCT,
        save_table(_extend_schema(PRODUCTS, "batch_day date"), versions, target),
    )
    validity_columns = ["start_date", "end_date", "is_current"]
    return numbered.select(
        "product_id", "version_no", "batch_day", *PRODUCT.attributes, *validity_columns
    )


def rebuild_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension by sale date so that late-arriving rows are ordered correctly."""
    versions = history_by_sale_date(
        CUSTOMER, read_table(spark, source, STAGING).filter(is_complete())
    )
    stored = save_table(_extend_schema(CUSTOMERS, "row_count bigint"), versions, target)
    return stored.select(
        "customer_id",
        "start_date",
        *CUSTOMER.attributes,
        "end_date",
        "is_current",
        "row_count",
    )


def catalog_at_month_ends(
    spark: SparkSession, source: str, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return a point-in-time snapshot of the product catalog, including prices, for each date in `days`."""
    return upkeep.snapshots(PRODUCT, read_table(spark, source, PRODUCTS), days)


def compact_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge consecutive identical customer versions and remap their sales to the surviving version.

    Returns the stored versions, each with its merged version count and sales metrics.
    """
    sales, customers = read_tables(spark, source, SALES_WITH_LINEAGE, CUSTOMERS)
    table = _extend_schema(CUSTOMERS, "versions_merged bigint")
    with scratch_scope(spark):
        runs = materialize(upkeep.with_survivors(CUSTOMER, materialize(customers)))
        # Materialize the mapping first so that, if it is small, Spark broadcasts it instead of shuffling the fact table.
        key_mapping = materialize(
            runs.filter("customer_sk != survivor").selectExpr(
                "customer_sk", "survivor AS new_key"
            )
        )
        remapped_sales = upkeep.remap_surrogate_keys(sales, CUSTOMER, key_mapping)
        store = _publish_dimension_and_fact(
            table, upkeep.compact_versions(CUSTOMER, runs), remapped_sales, target
        )
    return with_sales_metrics(store.read(table), store.read(SALES), "customer_sk")


def repair_product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair product validity intervals corrupted by late-arriving files and remap sales to the repaired versions.

    Returns the stored versions, each with its sale count and the number of sales remapped from other versions.
    """
    sales, products = read_tables(spark, source, SALES_WITH_LINEAGE, PRODUCTS)
    repaired = materialize(upkeep.repair_history(PRODUCT, products))
    key_mapping = materialize(
        upkeep.build_key_remapping(PRODUCT, sales, products, repaired)
    )
    remapped_sales = upkeep.remap_surrogate_keys(
        sales, PRODUCT, key_mapping, also_by=["sale_date"]
    )
    store = _publish_dimension_and_fact(PRODUCTS, repaired, remapped_sales, target)
    remapped_count = F.when(
        F.col("product_sk") != F.col("new_key"), F.col("sale_count")
    )
    metrics = key_mapping.groupBy("new_key").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum(remapped_count).alias("sales_moved"),
    )
    versions = store.read(PRODUCTS).drop("name", "category")
    return versions.join(
        metrics.withColumnRenamed("new_key", "product_sk"), "product_sk", "left"
    ).fillna(0, ["sale_count", "sales_moved"])


def _extend_schema(table: Table, columns: str) -> Table:
    """Return the table definition with extra columns, which readers using the base schema ignore."""
    return replace(table, schema=f"{table.schema}, {columns}")


def _publish_dimension_and_fact(
    table: Table, versions: DataFrame, sales: DataFrame, target: str | None
) -> Store:
    """Atomically publish a dimension and the fact table that references it, preserving source file lineage."""
    store = Store(sales.sparkSession, target)
    with store.transaction() as txn:
        writes = partial(store.write, SALES_WITH_LINEAGE, sales), partial(
            txn.replace, table, versions
        )
        fact_folder, _ = run_concurrently(store.spark, *writes)
        txn.clear(SALES)
        txn.publish(SALES, fact_folder)
    return store
