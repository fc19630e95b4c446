"""Bulk load for inboxes with many small files, where one commit per file would be too slow.

`ingest_inbox` validates all pending files at once and stages those that pass. `load_staged_groups` then
loads the staged rows into the star schema, with one batch per file arrival month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, start_of_month
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.parsing import null_if_missing
from tillhouse.operators.cleaning import (
    classify_lines,
    mark_superseded,
    rejected_lines,
    valid_lines,
)
from tillhouse.operators.facts import find_loaded_transactions
from tillhouse.operators.gate import validate_files
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import Ordering, running_count, sum_before
from tillhouse.plans.file_load import (
    LoadOptions,
    as_file_records,
    get_terminal_statuses,
    publish_file_records,
    get_pending_files,
)
from tillhouse.plans.star_load import (
    STANDARD_DIMENSIONS,
    StagedBatches,
    PreparedLoad,
    create_warehouse,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder, materialize, scratch_scope
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.sales_csv import Delivery
from tillhouse.sources.sales_files import read_files
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import (
    DEAD_LETTERS,
    FILE_LOADS,
    FILE_RECORDS,
    INBOX_STAGING,
    LEDGER,
    QUARANTINE,
    SALES,
    SALES_COLUMNS,
    SUCCESS,
    Table,
)

GROUP_LOADS = Table(
    "group_loads",
    "batch_month date, rows_staged bigint, sales_added bigint, rows_skipped bigint, rows_quarantined bigint, "
    "revenue_added decimal(38,2), customer_versions_added bigint, product_versions_added bigint, "
    "batch_no bigint, last_raw_id bigint",
    key=("batch_no",),
)
_WATERMARK_KEY = "inbox.loaded_up_to"


def validate_inbox_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Report whether each file in an inbox is readable by a load and, if not, why."""
    source_inbox = Inbox(spark, inbox)
    files = source_inbox.files()
    return (
        read_files(source_inbox, files)
        .outcomes(files)
        .select("file_name", "outcome", "data_rows")
    )


def read_sales_records(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the records of an inbox's readable sales files as string columns, with missing values as nulls."""
    source_inbox = Inbox(spark, inbox)
    lines = read_files(source_inbox, source_inbox.files()).lines
    columns = (null_if_missing(name).alias(name) for name in SALES_COLUMNS)
    return lines.select("file_name", F.col("line_id").alias("record_no"), *columns)


def ingest_inbox(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Read, clean and validate all pending sales files, and return the full file load history.

    Each file is validated independently. Staged rows, dead letters and ledger rows are committed atomically,
    and the files are then moved to the processed or failed folder. Files with invalid names are left in
    place. Rerunning is a no-op.
    """
    source_inbox = Inbox(spark, inbox, options.processed, options.failed)
    store = create_warehouse(spark, warehouse)
    with Folder.temporary(spark) as scratch_dir:
        ingest_listed(store, source_inbox, source_inbox.files(scratch_dir), options)
    return store.read(FILE_LOADS)


def ingest_listed(
    store: Store, inbox: Inbox, listing: DataFrame, options: LoadOptions
) -> None:
    """Stage and route the sales files in a materialized listing. Missing or unreadable files are marked failed."""
    with Folder.temporary(store.spark) as scratch_dir, store.transaction() as txn:
        pending = materialize(get_pending_files(listing, store, options), scratch_dir)
        if not pending.isEmpty():
            _stage_delivery(
                txn,
                read_files(inbox, pending, scratch_dir),
                pending,
                options,
                scratch_dir,
            )
    store.tidy()
    inbox.route(get_terminal_statuses(listing, store, options))


def _stage_delivery(
    txn: Transaction,
    delivery: Delivery,
    listing: DataFrame,
    options: LoadOptions,
    scratch_dir: str,
) -> None:
    """Add the staged rows, dead letters and ledger rows of the listed files to a transaction.

    Row keys are assigned by file name, then position within the file. This only requires sorting the file listing.
    """
    store = txn.store
    tables = (LEDGER, INBOX_STAGING, DEAD_LETTERS)
    files = delivery.outcomes(listing)
    parse_options = (options.missing_markers, options.timestamp_formats)
    classified, name_ordering, (file_count, line_count), last_keys = run_concurrently(
        store.spark,
        lambda: materialize(
            classify_lines(delivery.lines, *parse_options, scratch_dir), scratch_dir
        ),
        lambda: Ordering(listing, [], ["file_name"]),
        files.agg(F.count("*"), coalesce_zero(F.sum("data_rows"))).first,
        lambda: {table: store.last_key(table) for table in tables},
    )
    files = name_ordering.scan(
        files, file_no=running_count(), lines_before=sum_before("data_rows")
    )
    files = files.withColumn("id", last_keys[LEDGER] + F.col("file_no"))
    results = materialize(validate_files(files, classified, options.rules), scratch_dir)

    file_metadata = results.selectExpr(
        "file_name", "modified_at", "status", "lines_before", "id AS load_id"
    )
    row_offset = coalesce_zero("lines_before") + F.col("line_id")
    staged = valid_lines(classified).join(
        file_metadata.filter(F.col("status") == SUCCESS), "file_name"
    )
    rejected = rejected_lines(classified).join(file_metadata, "file_name")
    # These files are loaded into the star schema in groups, so their per-file load metrics stay null.
    records = as_file_records(results, store).unionByName(
        FILE_LOADS.empty(store.spark), allowMissingColumns=True
    )
    ledger_folder, *folders = run_concurrently(
        store.spark,
        lambda: store.write(FILE_RECORDS, records),
        lambda: store.write(
            INBOX_STAGING,
            staged.withColumn("raw_id", last_keys[INBOX_STAGING] + row_offset),
        ),
        lambda: store.write(
            DEAD_LETTERS,
            rejected.withColumn("raw_id", last_keys[DEAD_LETTERS] + row_offset),
        ),
    )
    publish_file_records(txn, ledger_folder, file_count)
    for table, folder in zip((INBOX_STAGING, DEAD_LETTERS), folders):
        txn.publish(table, folder, last_key=last_keys[table] + line_count)


def load_staged_groups(
    spark: SparkSession,
    warehouse: str,
    dimensions: Sequence[Dimension] = STANDARD_DIMENSIONS,
) -> DataFrame:
    """Incrementally load staged inbox rows into the star schema and return the full group load history.

    Files are batched by arrival month, and batches are committed in month order. Rows that violate a
    constraint are quarantined until released, so one late-arriving sale cannot block thousands of files.
    """
    store = create_warehouse(spark, warehouse)
    pending = _pending_rows(store)
    monthly_stats = pending.groupBy("batch_month").agg(
        F.count("*").alias("rows_staged"),
        F.max("raw_id").alias("last_raw_id"),
        F.min("transaction_date").alias("first_day"),
    )
    months = sorted(monthly_stats.collect())
    chunk_size = PreparedLoad.batches_at_once(dimensions, len(months))
    for start in range(0, len(months), chunk_size):
        with scratch_scope(spark):
            _load_months(store, pending, months[start : start + chunk_size], dimensions)
    if months:
        with store.transaction() as txn:
            txn.mark(_WATERMARK_KEY, max(month.last_raw_id for month in months))
        store.tidy()
    return store.read(GROUP_LOADS)


def load_inbox_in_groups(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Ingest an inbox of small files, load them into the star schema and return the full group load history."""
    ingest_inbox(spark, inbox, warehouse, options)
    return load_staged_groups(spark, warehouse, options.dimensions)


def _load_months(
    store: Store,
    pending: DataFrame,
    monthly_stats: list[Row],
    dimensions: Sequence[Dimension],
) -> None:
    """Prepare several monthly batches together, then commit each with its `GROUP_LOADS` row."""
    months = dict(enumerate(monthly_stats, start=store.next_revision))
    batch_by_month = {month.batch_month: batch_no for batch_no, month in months.items()}
    batch_rows = pending.withColumn(
        "batch_no", lookup(batch_by_month, "batch_month")
    ).filter("batch_no IS NOT NULL")
    batches = StagedBatches(
        rows=mark_superseded(batch_rows, ["transaction_id", "batch_no"], "raw_id"),
        first_days={batch_no: month.first_day for batch_no, month in months.items()},
        known=find_loaded_transactions(store.read(SALES), batch_rows),
    )
    load = PreparedLoad(store, batches, "quarantine", dimensions)
    load_records = []
    for batch_no, month in months.items():
        metrics = load.figures(batch_no)
        extra_fields = {
            "batch_no": batch_no,
            "rows_quarantined": sum(metrics.violations.values()),
        }
        load_records.append(month.asDict() | asdict(metrics) | extra_fields)
    quarantine_folders, record_folders = run_concurrently(
        store.spark,
        load.write_quarantine,
        lambda: store.write_split(
            GROUP_LOADS, GROUP_LOADS.of(store.spark, load_records), F.col("batch_no")
        ),
    )
    for batch_no in months:
        with store.transaction() as txn:
            load.publish(txn, batch_no)
            txn.publish(QUARANTINE, quarantine_folders.get(str(batch_no)))
            txn.publish(GROUP_LOADS, record_folders[str(batch_no)])


def _pending_rows(store: Store) -> DataFrame:
    """Return the staged rows not yet processed by any batch, with their `batch_month`.

    The high-water mark of the last completed run prunes the scan. Per-month watermarks (one row per
    calendar month) handle runs that were interrupted between batches.
    """
    monthly_watermarks = (
        store.read(GROUP_LOADS)
        .groupBy("batch_month")
        .agg(F.max("last_raw_id").alias("loaded_up_to"))
    )
    return (
        store.read(INBOX_STAGING)
        .filter(F.col("raw_id") > store.mark(_WATERMARK_KEY, 0))
        .withColumn("batch_month", start_of_month(day_of("modified_at")))
        .join(F.broadcast(monthly_watermarks), "batch_month", "left")
        .filter(F.col("raw_id") > coalesce_zero("loaded_up_to"))
    )
