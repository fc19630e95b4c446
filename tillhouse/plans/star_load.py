"""Load staged batches into the star schema, updating both dimensions and the fact table atomically."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from itertools import accumulate
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day
from tillhouse.operators.asof import last_change_day, valid_versions
from tillhouse.operators.cleaning import mark_superseded
from tillhouse.operators.facts import (
    CANDIDATE_SALES,
    LOADED,
    SKIPPED,
    UNUSABLE,
    VIOLATIONS,
    candidate_sales,
    find_loaded_transactions,
)
from tillhouse.operators.history import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    is_usable,
    build_state_runs,
    build_version_states,
    with_version_closures,
    with_corrections,
)
from tillhouse.operators.joins import skew_join, prevent_large_broadcast, lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import DENSE_PARQUET, Folder, materialize, scratch_scope
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import (
    CUSTOMERS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    STAGING,
    WAREHOUSE_TABLES,
    Table,
)

# How to handle a late-arriving sale with no matching dimension version, or a sale with an out-of-range amount:
# reject the whole batch, or quarantine those rows and load the rest.
OnViolation = Literal["fail", "quarantine"]
# Both dimensions, with SCD Type 2 history for every attribute and exact string comparison.
STANDARD_DIMENSIONS = (CUSTOMER, PRODUCT)
# Maximum number of violating row IDs to broadcast. Broadcasting avoids shuffling their batches.
MAX_BROADCAST_VIOLATIONS = 500_000
# Up to this many batches, sales are written by the tasks that validate them. More would produce too many small files.
MAX_UNCOMPACTED_BATCHES = 16


def create_warehouse(spark: SparkSession, location: str | None = None) -> Store:
    """Open a warehouse and create any missing tables. Existing tables keep their rows."""
    return Store(spark, location).create(*WAREHOUSE_TABLES)


@dataclass(frozen=True)
class StagedBatches:
    """Usable staged rows to load in batch order.

    `rows` holds the staging columns plus `batch_no`, `file_name` and `superseded`. `first_days` maps each batch to
    its earliest sale date, in load order. `known` holds the staged transaction IDs already in the fact table.
    Batch numbers order the dimension change logs, so they increment from the store's `next_revision`, and
    each batch number must have its own commit.
    """

    rows: DataFrame
    first_days: Mapping[int, date]
    known: DataFrame


@dataclass(frozen=True)
class BatchMetrics:
    """Load metrics for one batch, assuming it is published. `violations` holds row counts by outcome."""

    sales_added: int
    revenue_added: Decimal
    rows_skipped: int
    violations: dict[str, int]
    customer_versions_added: int
    product_versions_added: int


@dataclass(frozen=True)
class _DimensionMerge:
    """A dimension's per-batch change log and the version lookup (`matches`) joined to sales as of `lookup_day`."""

    dimension: Dimension
    last_key_before: int
    log: dict[str, str]
    lookup_day: Column
    matches: DataFrame

    def bind(self, rows: DataFrame) -> DataFrame:
        join_keys = [self.dimension.natural, "lookup_day", "batch_no"]
        return rows.withColumn("lookup_day", self.lookup_day).join(
            self.matches, join_keys, "left"
        )


class PreparedLoad:
    """Pending changes for a sequence of batches, written to the warehouse but not yet visible to readers.

    Each batch is computed assuming all earlier batches are published. The caller must publish them in order
    and, if it rejects one, prepare the later ones again. `candidates` holds the outcome of every row.
    """

    @staticmethod
    def batches_at_once(dimensions: Sequence[Dimension], pending_count: int) -> int:
        """Return how many batches can be prepared together. SCD Type 1 overwrites need earlier batches committed."""
        return (
            1
            if any(dimension.overwritten for dimension in dimensions)
            else max(pending_count, 1)
        )

    def __init__(
        self,
        store: Store,
        batches: StagedBatches,
        on_violation: OnViolation,
        dimensions: Sequence[Dimension],
    ):
        if sorted(dimension.name for dimension in dimensions) != [
            CUSTOMER.name,
            PRODUCT.name,
        ]:
            raise ValueError(
                "a load needs one customer dimension and one product dimension"
            )
        if on_violation not in get_args(OnViolation):
            raise ValueError(
                f"on_violation must be 'fail' or 'quarantine', not {on_violation!r}"
            )
        self._store, self._batches = store, batches
        with Folder.temporary(store.spark) as scratch_dir:
            self._last_sale_id, *self._merges = run_concurrently(
                store.spark,
                partial(store.last_key, SALES),
                *(
                    partial(self._merge, dimension, scratch_dir)
                    for dimension in dimensions
                ),
            )
            joined = reduce(
                lambda rows, merge: merge.bind(rows), self._merges, batches.rows
            )
            candidates = candidate_sales(
                joined, batches.known, self._last_sale_id, on_violation == "fail"
            )
            label = F.expr(
                f"if(outcome = '{LOADED}', cast(batch_no AS string), 'not_loaded')"
            )
            should_compact = len(batches.first_days) > MAX_UNCOMPACTED_BATCHES
            self._sales = store.write_split(
                CANDIDATE_SALES, candidates, label, should_compact
            )
        self.candidates = store.read_folders(CANDIDATE_SALES, self._sales.values())
        self._tally = self._count()

    def figures(self, batch_no: int) -> BatchMetrics:
        """Return the load metrics for a batch, assuming all earlier batches are published."""
        stats = {row.kind: row for row in self._tally if row.batch_no == batch_no}
        row_counts = Counter({kind: row.row_count for kind, row in stats.items()})
        return BatchMetrics(
            sales_added=row_counts[LOADED],
            revenue_added=stats[LOADED].amount if LOADED in stats else Decimal(0),
            rows_skipped=sum(row_counts[outcome] for outcome in SKIPPED),
            violations={
                outcome: row_counts[outcome]
                for outcome in VIOLATIONS
                if row_counts[outcome]
            },
            customer_versions_added=row_counts[CUSTOMERS.name],
            product_versions_added=row_counts[PRODUCTS.name],
        )

    def violating_rows(self) -> DataFrame:
        """Return the staged rows that violate a fact table constraint, conformed to the quarantine schema.

        Only batches with violations are read, and only those that exceed the broadcast limit are shuffled.
        """
        counts = {
            batch_no: sum(self.figures(batch_no).violations.values())
            for batch_no in self._batches.first_days
        }
        affected = sorted(filter(counts.get, counts), key=counts.get)
        cutoff = bisect_right(
            list(accumulate(map(counts.get, affected))), MAX_BROADCAST_VIOLATIONS
        )
        use_broadcast = F.col("batch_no").isin(affected[:cutoff])
        use_shuffle = F.col("batch_no").isin(affected[cutoff:])
        join_keys = ["raw_id", "batch_no"]
        rows = self._batches.rows
        violations = self.candidates.filter(F.col("outcome").isin(*VIOLATIONS)).select(
            *join_keys, "outcome"
        )
        joined = rows.filter(use_broadcast).join(
            F.broadcast(violations.filter(use_broadcast)), join_keys
        )
        return QUARANTINE.conform(
            joined.union(
                rows.filter(use_shuffle).join(violations.filter(use_shuffle), join_keys)
            )
        )

    def write_quarantine(self) -> dict[str, str]:
        """Write `violating_rows` to one directory per batch."""
        return self._write_by_batch(
            QUARANTINE, self.violating_rows(), F.col("batch_no")
        )

    def publish(self, txn: Transaction, batch_no: int) -> None:
        """Add one batch's dimension versions and sales to a transaction."""
        for merge in self._merges:
            table = merge.dimension.table
            last_key = self._last_key(table.name, merge.last_key_before)
            txn.publish_changes(table, merge.log.get(str(batch_no)), last_key=last_key)
        last_key = self._last_key(LOADED, self._last_sale_id)
        txn.publish(SALES, self._sales.get(str(batch_no)), last_key=last_key)

    def _merge(self, dimension: Dimension, scratch_dir: str) -> _DimensionMerge:
        """Merge the batches into one dimension. The dimension is scanned once and is not shuffled for small loads."""
        table = dimension.table
        first_days = self._batches.first_days
        rows = self._batches.rows.withColumn(
            "batch_start", start_of_day(lookup(first_days, "batch_no"))
        )
        last_key = self._store.last_key(table)
        runs = materialize(
            build_state_runs(dimension, rows, last_key), scratch_dir, **DENSE_PARQUET
        )
        stored = self._store.read(table)
        if not dimension.overwritten:
            # Skip versions closed before the earliest sale, since they cannot be updated or matched.
            stored = stored.filter(
                f"is_current OR end_date IS NULL OR end_date > DATE '{min(first_days.values())}'"
            )
        run_count = runs.count()
        observation = Observation()
        closures = with_corrections(
            dimension,
            with_version_closures(
                dimension, stored, prevent_large_broadcast(runs, run_count)
            ),
        )
        metrics = last_change_day().alias("settled"), F.count("*").alias("row_count")
        closures = materialize(
            closures.observe(observation, *metrics), scratch_dir, **DENSE_PARQUET
        )
        states = build_version_states(dimension, runs, closures)
        changes = table.changes.conform(
            states.filter("seen_from IS NOT NULL").withColumnRenamed(
                "seen_from", "revision"
            )
        )
        if dimension.overwritten:
            corrected = closures.filter("corrected AND closed_in IS NULL").selectExpr(
                "*", "run.opened_in AS revision"
            )
            changes = changes.union(table.changes.conform(corrected))
        versions = prevent_large_broadcast(
            states, run_count + observation.get["row_count"]
        )
        change_log, (lookup_day, matches) = run_concurrently(
            self._store.spark,
            lambda: self._write_by_batch(table.changes, changes, F.col("revision")),
            lambda: self._match(
                dimension, versions, observation.get["settled"] or date.min, scratch_dir
            ),
        )
        return _DimensionMerge(dimension, last_key, change_log, lookup_day, matches)

    def _match(
        self,
        dimension: Dimension,
        versions: DataFrame,
        last_stored_change: date,
        scratch_dir: str,
    ) -> tuple[Column, DataFrame]:
        """Return the as-of lookup date expression and the dimension versions valid on those dates.

        Stored versions do not change after `last_stored_change`, and each batch's changes take effect on its
        earliest sale date. All dates from the latest change visible to a batch resolve to the same versions,
        so unless the batch arrives late, each key is looked up once rather than once per day.
        """
        first_days = self._batches.first_days
        _, *last_changes = accumulate(
            first_days.values(), max, initial=last_stored_change
        )
        lookup_day = F.least(
            "transaction_date", lookup(dict(zip(first_days, last_changes)), "batch_no")
        )
        rows = self._batches.rows.withColumn("lookup_day", lookup_day)
        matches = materialize(
            valid_versions(rows, dimension, versions, "lookup_day", "batch_no"),
            scratch_dir,
        )
        return lookup_day, prevent_large_broadcast(matches, matches.count())

    def _write_by_batch(
        self, table: Table, rows: DataFrame, label: Column
    ) -> dict[str, str]:
        return self._store.write_split(
            table, rows, label, gather=len(self._batches.first_days) > 1
        )

    def _count(self) -> list[Row]:
        """Collect per-batch statistics: one row per outcome and one for each dimension's new versions."""
        entries = self.candidates.selectExpr(
            "batch_no", "outcome AS kind", "sale_id AS key", "amount"
        )
        for merge in self._merges:
            table = merge.dimension.table
            changes = self._store.read_folders(table.changes, merge.log.values())
            new_versions = changes.filter(
                f"is_current AND {merge.dimension.surrogate} > {merge.last_key_before}"
            )
            entries = entries.union(
                new_versions.selectExpr(
                    "revision", f"'{table.name}'", *table.key, "NULL"
                )
            )
        agg_exprs = [
            F.count("*").alias("row_count"),
            F.sum("amount").alias("amount"),
            F.max("key").alias("last_key"),
        ]
        return entries.groupBy("batch_no", "kind").agg(*agg_exprs).collect()

    def _last_key(self, kind: str, before: int) -> int:
        return max([before, *(row.last_key for row in self._tally if row.kind == kind)])


@dataclass(frozen=True)
class BatchResult:
    """Result of `load_batch`. `candidates` holds the outcome of every usable row, even if nothing was committed."""

    committed: bool
    figures: BatchMetrics
    candidates: DataFrame


def load_batch(
    store: Store,
    staged: DataFrame,
    on_violation: OnViolation = "fail",
    dimensions: Sequence[Dimension] = STANDARD_DIMENSIONS,
) -> BatchResult:
    """Merge one batch of staged rows into both dimensions and append its new sales to the fact table.

    Rows with a null value or a non-positive price are excluded. With "fail", any fact table constraint
    violation leaves the warehouse unchanged. With "quarantine", violating and unusable rows go to the quarantine
    table and the rest are committed. Reloading a batch does not duplicate sales or quarantined rows.
    """
    batch_no = store.next_revision
    staged = staged.withColumns(
        {"batch_no": F.lit(batch_no), "file_name": F.lit(None).cast("string")}
    )
    usable = staged.filter(is_usable())
    with scratch_scope(store.spark), store.transaction() as txn:
        rows, (first_day,) = run_concurrently(
            store.spark,
            partial(mark_superseded, usable, ["transaction_id"], "raw_id"),
            usable.agg(F.min("transaction_date")).first,
        )
        batches = StagedBatches(
            rows,
            {batch_no: first_day or date.max},
            find_loaded_transactions(store.read(SALES), usable),
        )
        load = PreparedLoad(store, batches, on_violation, dimensions)
        metrics = load.figures(batch_no)
        if metrics.violations and on_violation == "fail":
            return BatchResult(False, metrics, load.candidates)

        load.publish(txn, batch_no)
        if on_violation == "quarantine":
            unusable = QUARANTINE.conform(
                staged.filter(~is_usable()).withColumn("outcome", F.lit(UNUSABLE))
            )
            rejected = load.violating_rows().union(unusable)
            quarantined = store.read(QUARANTINE).drop("batch_no")
            txn.append(
                QUARANTINE,
                skew_join(
                    rejected, quarantined, [*STAGING.columns, "outcome"], "left_anti"
                ),
            )
    store.tidy()
    return BatchResult(True, metrics, load.candidates)
