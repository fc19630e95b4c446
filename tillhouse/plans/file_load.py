"""Main load: run sales files through cleaning, the quality gate, SCD merges and the fact load.

Each file is a separate batch and commit, and sees the data committed by earlier files. Processing is
grouped, however: a group of files is read, cleaned and validated together, and the fact table is scanned
once per group. The merges for all accepted files are then computed in one plan, which must be recomputed
for the files following a constraint violation. To make that rare, invalid amounts are detected up front,
and a plan ends at the first late-arriving file. In quarantine mode violations never fail a file, so one plan suffices.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import MISSING_MARKERS
from tillhouse.functions.text import is_sales_file
from tillhouse.operators.cleaning import (
    CLASSIFIED_LINES,
    classify_lines,
    rejected_lines,
    valid_lines,
)
from tillhouse.operators.facts import (
    BAD_AMOUNT,
    HAS_BAD_AMOUNT,
    LOADED,
    MANY_VERSIONS,
    NO_VERSION,
    find_loaded_transactions,
)
from tillhouse.operators.gate import validate_files
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import prevent_large_broadcast, lookup
from tillhouse.operators.partitions import tasks_sized_for
from tillhouse.operators.quality import GATE_RULES, Rule
from tillhouse.plans.marts import refresh_marts
from tillhouse.plans.star_load import (
    STANDARD_DIMENSIONS,
    StagedBatches,
    BatchMetrics,
    OnViolation,
    PreparedLoad,
    create_warehouse,
)
from tillhouse.session import default_setting, run_concurrently
from tillhouse.sources.folders import Folder, materialize
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.sales_csv import Delivery
from tillhouse.sources.sales_files import read_files
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import (
    DEAD_LETTERS,
    FAILED,
    FILE_LOADS,
    FILE_RECORDS,
    LEDGER,
    QUARANTINE,
    SALES,
    STAGING,
    SUCCESS,
    VALIDATIONS,
    Table,
)

log = logging.getLogger(__name__)

CONSTRAINT = "constraint"
# Maximum concurrent staging writers per task. Spark falls back to sorting rows only above this limit.
OPEN_STAGING_FILES = 24

_LISTING = Table(
    "listing",
    "id bigint, file_name string, batch_no bigint, size bigint, modified_at timestamp_ntz",
)
# Ledger rows written by this library also record the size and modification time that identify a delivery.
_ATTEMPTS = Table(
    LEDGER.name, f"{LEDGER.schema}, size bigint, modified_at timestamp_ntz"
)
# Classified lines are written once. Valid lines go to one folder per file, which is reused as the staging table.
_STAGED_LINES = Table(
    STAGING.name, f"raw_id bigint, batch_no bigint, {CLASSIFIED_LINES.schema}"
)


@dataclass(frozen=True)
class LoadOptions:
    """Options for validating, loading and routing files.

    on_violation       whether a sale that violates a fact table constraint fails its file or is quarantined
    retry_failed       whether to retry a failed file that is redelivered under the same name
    reload_succeeded   whether to reload a successful file on redelivery; existing fact rows are unchanged
    dimensions         text comparison and history-tracked attributes for customers and products
    rules              quality gate rules, which must be row-level checks
    missing_markers    cell values treated as null
    timestamp_formats  Spark datetime patterns accepted for `load_timestamp` in addition to the default
    processed, failed  destinations for finished files; default to hidden folders in the inbox
    files_per_group    number of large files that share one scan of the fact and dimension tables
    before_commit      callback invoked with each large file's name after its writes; raising aborts the run
    """

    on_violation: OnViolation = "fail"
    retry_failed: bool = False
    reload_succeeded: bool = False
    dimensions: Sequence[Dimension] = STANDARD_DIMENSIONS
    rules: Sequence[Rule] = GATE_RULES
    missing_markers: Sequence[str] = MISSING_MARKERS
    timestamp_formats: Sequence[str] = ()
    processed: str | None = None
    failed: str | None = None
    files_per_group: int = 64
    before_commit: Callable[[str], None] | None = None


def load_files(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load an inbox's pending sales files in name order and return the full file load history.

    Creates the warehouse if needed. A failed file leaves the dimension and fact tables unchanged and does
    not block later files. Rejected lines, the ledger row and the staging table are committed on both success
    and failure, and the file is then moved to the processed or failed folder. An interrupted run can be
    resumed by calling this again: a delivery recorded in the ledger is never loaded twice.
    """
    source_inbox = Inbox(spark, inbox, options.processed, options.failed)
    store = create_warehouse(spark, warehouse)
    with Folder.temporary(spark) as scratch_dir:
        load_listed(store, source_inbox, source_inbox.files(scratch_dir), options)
    return store.read(FILE_LOADS)


def load_and_refresh(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    load_date: date,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load all pending files, then refresh the data marts from the committed data."""
    file_loads = load_files(spark, inbox, warehouse, options)
    refresh_marts(spark, warehouse, load_date)
    return file_loads


def load_listed(
    store: Store, inbox: Inbox, listing: DataFrame, options: LoadOptions
) -> None:
    """Load and route the sales files in a materialized listing, collecting only one group of names at a time."""
    pending = get_pending_files(listing, store, options)
    group_size = options.files_per_group
    last_file_name = ""
    while (
        files := pending.filter(F.col("file_name") > last_file_name)
        .orderBy("file_name")
        .take(group_size)
    ):
        _load_group(store, inbox, files, options)
        last_file_name = files[-1].file_name
        if len(files) < group_size:
            break
    inbox.route(get_terminal_statuses(listing, store, options))


def get_terminal_statuses(
    listing: DataFrame, store: Store, options: LoadOptions
) -> DataFrame:
    """Return the `file_name` and ledger `status` of listed sales files that should not be reprocessed.

    A delivery is identified by file name, size and modification time. One already in the ledger is final
    regardless of the retry and reload options, because the previous run may have stopped before moving it.
    """
    reload_by_status = {FAILED: options.retry_failed, SUCCESS: options.reload_succeeded}
    status = F.col("status")
    same_delivery = F.expr(
        "file.size <=> attempt.size AND file.modified_at <=> attempt.modified_at"
    )
    return (
        store.read(_ATTEMPTS)
        .alias("attempt")
        .join(
            listing.filter(is_sales_file(F.col("file_name"))).alias("file"), "file_name"
        )
        .filter(
            same_delivery
            | status.isin(
                [name for name, reload in reload_by_status.items() if not reload]
            )
        )
        .groupBy("file_name")
        .agg(
            F.max_by(status, F.struct(same_delivery, status == SUCCESS)).alias("status")
        )
    )


def get_pending_files(
    listing: DataFrame, store: Store, options: LoadOptions
) -> DataFrame:
    """Return the listed sales files that still need to be loaded."""
    terminal_statuses = get_terminal_statuses(listing, store, options)
    return listing.filter(is_sales_file(F.col("file_name"))).join(
        terminal_statuses, "file_name", "left_anti"
    )


def as_file_records(validation_results: DataFrame, store: Store) -> DataFrame:
    """Add timestamps and run metadata to validation results whose `id`s continue from the last ledger key."""
    audit_columns = {
        "processed_at": F.localtimestamp(),
        "run_no": F.col("id") - store.last_key(LEDGER) + store.last_key(VALIDATIONS),
        "run_name": F.concat(F.lit("load "), "id"),
        "run_at": F.localtimestamp(),
        "source": F.col("file_name"),
        "scope": F.lit("all"),
    }
    return validation_results.withColumns(audit_columns)


def publish_file_records(txn: Transaction, folder: str, record_count: int) -> None:
    """Publish a folder of `record_count` file records to the ledger, file load history and validation history."""
    txn.publish(FILE_LOADS, folder)
    for table in (LEDGER, VALIDATIONS):
        txn.publish(table, folder, last_key=txn.store.last_key(table) + record_count)


def _load_group(
    store: Store, inbox: Inbox, files: Sequence[Row], options: LoadOptions
) -> None:
    with Folder.temporary(store.spark) as scratch_dir, tasks_sized_for(
        store.spark, sum(file.size for file in files)
    ):
        group = _FileGroup(store, inbox, files, options, scratch_dir)
        pending, lookahead = group.files, len(files)
        while pending:
            committed_count = group.settle(
                pending[: PreparedLoad.batches_at_once(options.dimensions, lookahead)]
            )
            # Cap the lookahead at twice the number of files just committed to bound the work wasted by failures.
            pending, lookahead = pending[committed_count:], 2 * committed_count
    store.tidy()


@dataclass
class _LedgerEntry:
    """Mutable ledger row for one file, populated during the load."""

    id: int
    file_name: str
    batch_no: int
    size: int
    modified_at: datetime
    status: str
    failed_at: str | None
    error_message: str
    first_sale_date: date | None
    bad_amounts: int | None
    rows_read: int
    rows_rejected: int
    rows_staged: int
    staged_value: Decimal
    results: list[dict]
    sales_added: int = 0
    revenue_added: Decimal = Decimal(0)
    rows_skipped: int = 0
    rows_bad_amount: int = 0
    rows_no_version: int = 0
    rows_many_versions: int = 0
    customer_versions_added: int = 0
    product_versions_added: int = 0

    def accept(self, metrics: BatchMetrics) -> None:
        self.sales_added = metrics.sales_added
        self.revenue_added = metrics.revenue_added
        self.rows_skipped = metrics.rows_skipped
        self.rows_bad_amount = metrics.violations.get(BAD_AMOUNT, 0)
        self.rows_no_version = metrics.violations.get(NO_VERSION, 0)
        self.rows_many_versions = metrics.violations.get(MANY_VERSIONS, 0)
        self.customer_versions_added = metrics.customer_versions_added
        self.product_versions_added = metrics.product_versions_added

    def refuse(self, violations: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{outcome}: {row_count}" for outcome, row_count in violations.items()
        )
        self.status, self.failed_at = FAILED, CONSTRAINT
        self.error_message = f"new sales break the constraints of the fact ({summary})"


def _truncate_after_first_late_file(files: list[_LedgerEntry]) -> list[_LedgerEntry]:
    """Truncate after the first file whose sales start before the previous file's, as it is likely to be rejected."""
    staged_files = [
        file for file in files if file.status == SUCCESS and file.rows_staged
    ]
    cutoff = next(
        (
            file
            for prev, file in pairwise(staged_files)
            if file.first_sale_date < prev.first_sale_date
        ),
        files[-1],
    )
    return files[: files.index(cutoff) + 1]


class _FileGroup:
    """A group of files that are cleaned and validated together on construction, then committed individually."""

    def __init__(
        self,
        store: Store,
        inbox: Inbox,
        files: Sequence[Row],
        options: LoadOptions,
        scratch_dir: str,
    ):
        self.store, self.options = store, options
        self.batches = {
            file.file_name: batch_no
            for batch_no, file in enumerate(files, start=store.next_revision)
        }
        self.ids = {
            name: key
            for key, name in enumerate(self.batches, start=store.last_key(LEDGER) + 1)
        }
        numbered_files = zip(files, self.ids.values(), self.batches.values())
        listing = _LISTING.of(
            store.spark,
            [
                file.asDict() | {"id": key, "batch_no": batch_no}
                for file, key, batch_no in numbered_files
            ],
        )
        delivery = read_files(inbox, listing, scratch_dir)
        self.staging = self._clean(delivery, scratch_dir)
        lines = store.read_folders(_STAGED_LINES, self.staging.values())
        last_dead_letter_key = store.last_key(DEAD_LETTERS)
        self.files, self.dead_letters, self.known = run_concurrently(
            store.spark,
            lambda: self._gate(delivery.outcomes(listing), lines),
            lambda: self._write_dead_letters(lines, last_dead_letter_key),
            lambda: self._find_known(lines, scratch_dir),
        )
        self.last_dead_letter = last_dead_letter_key + (
            max(file.rows_read for file in self.files) + 1
        ) * len(files)
        if options.on_violation == "fail":
            self._refuse_bad_amounts()

    def settle(self, files: list[_LedgerEntry]) -> int:
        """Commit files up to and including the first actual or likely rejection, and return the number committed."""
        if self.options.on_violation == "fail":
            files = _truncate_after_first_late_file(files)
        to_merge = [
            file for file in files if file.status == SUCCESS and file.rows_staged
        ]
        if not to_merge:
            self._commit(files, None)
            return len(files)

        start_dates = {file.batch_no: file.first_sale_date for file in to_merge}
        batches = StagedBatches(
            self._staged(to_merge).withColumn("superseded", F.lit(False)),
            start_dates,
            self.known,
        )
        load = PreparedLoad(
            self.store, batches, self.options.on_violation, self.options.dimensions
        )
        rejected_file = self._check_constraints(to_merge, load)
        files = files[: files.index(rejected_file) + 1] if rejected_file else files
        self._commit(files, load)

        is_published = F.col("batch_no").isin(
            [file.batch_no for file in files if file.status == SUCCESS]
        )
        inserted_sales = load.candidates.filter(
            is_published & (F.col("outcome") == LOADED)
        )
        self.known = self.known.union(inserted_sales.select("transaction_id"))
        return len(files)

    def _staged(self, files: list[_LedgerEntry]) -> DataFrame:
        return self.store.read_folders(
            _STAGED_LINES, (self.staging[str(file.batch_no)] for file in files)
        )

    def _refuse_bad_amounts(self) -> None:
        """Before merging, reject files in which the first occurrence of a new transaction has an invalid amount."""
        staged_files = [file for file in self.files if file.rows_staged]
        if not (
            flagged_files := {
                file.batch_no: file for file in staged_files if file.bad_amounts
            }
        ):
            return
        invalid = self._staged(list(flagged_files.values())).filter(HAS_BAD_AMOUNT)
        occurrences = self._staged(staged_files).join(
            invalid.join(self.known, "transaction_id", "anti"), "transaction_id", "semi"
        )
        first_occurrence_expr = F.expr(
            f"min(struct(batch_no, {HAS_BAD_AMOUNT} AS bad)) AS first"
        )
        first_occurrences = occurrences.groupBy("transaction_id").agg(
            first_occurrence_expr
        )
        for batch_no, row_count in (
            first_occurrences.filter("first.bad")
            .groupBy("first.batch_no")
            .count()
            .collect()
        ):
            flagged_files[batch_no].refuse({BAD_AMOUNT: row_count})

    def _clean(self, delivery: Delivery, scratch_dir: str) -> dict[str, str]:
        """Classify and write lines, partitioning valid lines by batch and rejected lines into a separate folder."""
        parse_options = self.options.missing_markers, self.options.timestamp_formats
        classified = classify_lines(
            delivery.lines, *parse_options, scratch_dir, numbered=True
        )
        classified = classified.withColumns(
            {"raw_id": F.col("line_id"), "batch_no": lookup(self.batches, "file_name")}
        )
        partition_key = F.expr(
            "if(rejection_reason IS NULL, cast(batch_no AS string), 'rejected')"
        )
        with default_setting(
            self.store.spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(OPEN_STAGING_FILES),
        ):
            return self.store.write_split(_STAGED_LINES, classified, partition_key)

    def _gate(self, files: DataFrame, lines: DataFrame) -> list[_LedgerEntry]:
        """Return ledger entries in load order, with each file's read, cleaning and quality gate results."""
        results = validate_files(files, lines, self.options.rules).drop(
            "outcome", "data_rows", "read_error"
        )
        return sorted(
            (_LedgerEntry(**result) for result in results.toArrow().to_pylist()),
            key=lambda file: file.id,
        )

    def _find_known(self, lines: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the transaction IDs of valid lines that already exist in the fact table."""
        staged = prevent_large_broadcast(valid_lines(lines), lines.count())
        return materialize(
            find_loaded_transactions(self.store.read(SALES), staged), scratch_dir
        )

    def _write_dead_letters(self, lines: DataFrame, last_key: int) -> dict[str, str]:
        """Write rejected lines by batch. Line numbers are interleaved across files to generate unique keys."""
        batch_no = lookup(self.batches, "file_name")
        file_count = len(self.batches)
        raw_id = last_key + F.col("line_id") * file_count + batch_no % file_count
        rejected = rejected_lines(lines).withColumns(
            {"raw_id": raw_id, "load_id": lookup(self.ids, "file_name")}
        )
        return self.store.write_split(DEAD_LETTERS, rejected, batch_no)

    def _check_constraints(
        self, files: list[_LedgerEntry], load: PreparedLoad
    ) -> _LedgerEntry | None:
        """Accept files until one is rejected for a constraint violation, and return that file, if any."""
        rejected_file = None
        for file in files:
            metrics = load.figures(file.batch_no)
            if rejected_file:
                # These metrics assume the rejected file was loaded, but invalid amounts are violations regardless.
                if BAD_AMOUNT in metrics.violations:
                    file.refuse({BAD_AMOUNT: metrics.violations[BAD_AMOUNT]})
            elif metrics.violations and self.options.on_violation == "fail":
                file.refuse(metrics.violations)
                rejected_file = file
            else:
                file.accept(metrics)
        return rejected_file

    def _commit(self, files: list[_LedgerEntry], load: PreparedLoad | None) -> None:
        """Atomically commit each file's staging table, dead letters, ledger row, dimension versions and sales."""
        results = FILE_RECORDS.of(self.store.spark, [asdict(file) for file in files])
        record_folders = self.store.write_split(
            FILE_RECORDS, as_file_records(results, self.store), F.col("batch_no")
        )
        quarantine_folders = (
            load.write_quarantine()
            if load and self.options.on_violation == "quarantine"
            else {}
        )
        for file in files:
            batch_key = str(file.batch_no)
            with self.store.transaction() as txn:
                txn.clear(STAGING)
                txn.publish(STAGING, self.staging.get(batch_key))
                txn.publish(
                    DEAD_LETTERS,
                    self.dead_letters.get(batch_key),
                    last_key=self.last_dead_letter,
                )
                publish_file_records(txn, record_folders[batch_key], 1)
                if load and file.status == SUCCESS:
                    load.publish(txn, file.batch_no)
                    txn.publish(QUARANTINE, quarantine_folders.get(batch_key))
                if self.options.before_commit:
                    self.options.before_commit(file.file_name)
            if file.status == SUCCESS:
                log.info("loaded %s: %d sales added", file.file_name, file.sales_added)
            else:
                log.warning("could not load %s: %s", file.file_name, file.error_message)
