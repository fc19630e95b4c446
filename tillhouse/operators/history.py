"""Slowly changing dimensions (SCD type 2): incremental batch merges and full rebuilds.

Any number of batches are merged in one query plan, with the same result as merging them sequentially:

1. `build_state_runs` reduces the staged rows to runs: consecutive batches in which a key's state is unchanged.
2. `with_version_closures` determines whether a run continues each stored version, and which batch closes it.
3. `opened_versions` creates a new version for every run that does not continue a stored one.

Stored and new versions then have `closed_in` and `closed_at`. From those, `to_final_versions` builds the
final dimension and `build_version_states` the dimension as of each batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.keys import BUCKET_COLUMN, with_surrogate_keys
from tillhouse.operators.quality import MIN_PRICE
from tillhouse.sources.folders import materialize
from tillhouse.tables import CUSTOMERS, PRODUCTS, STAGING, Table

# The staged row that sorts last by these columns holds the latest state.
RECENCY_ORDER = ("transaction_date", "load_timestamp", "raw_id")


@dataclass(frozen=True)
class Dimension:
    """Configuration for loading a dimension from staged sales.

    `sources` maps each attribute to its staging column. A change to a `watched` attribute in any row of a
    batch opens a version, even if the batch later reverts it. `overwritten` attributes are updated in all
    versions without opening one (SCD type 1). Other attributes open a version if the latest row differs.
    Strings are compared exactly or, with `ignore_spelling`, after applying `text.fold_case_and_accents`.
    """

    name: str
    table: Table
    sources: Mapping[str, str]
    watched: tuple[str, ...]
    overwritten: tuple[str, ...] = ()
    ignore_spelling: bool = False

    @property
    def surrogate(self) -> str:
        return f"{self.name}_sk"

    @property
    def natural(self) -> str:
        return f"{self.name}_id"

    @property
    def attributes(self) -> list[str]:
        return list(self.sources)

    def comparable(self, attributes: Iterable[str]) -> Column:
        """Combine the given attributes into a struct for change detection; equal structs mean no change."""
        folded_cols = [
            name
            for name, dtype in self.table.types.items()
            if dtype == "string" and self.ignore_spelling
        ]
        return F.struct(
            *(
                fold_case_and_accents(name).alias(name) if name in folded_cols else name
                for name in attributes
            )
        )

    def state(self) -> Column:
        """Return the type 2 attributes as one comparable struct."""
        return self.comparable(
            name for name in self.attributes if name not in self.overwritten
        )

    def with_history_for(self, *attributes: str) -> Dimension:
        """Return a copy that tracks history for the given attributes only and overwrites the others."""
        if not attributes or not set(attributes) <= set(self.attributes):
            raise ValueError(
                f"choose attributes with history from {self.attributes}, not {list(attributes)}"
            )
        type1_attributes = tuple(
            name for name in self.attributes if name not in attributes
        )
        return replace(self, watched=attributes, overwritten=type1_attributes)


CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    sources={"first_name": "first_name", "city": "city", "email": "email"},
    watched=("city", "email"),
)
PRODUCT = Dimension(
    "product",
    PRODUCTS,
    sources={"name": "product_name", "price": "price", "category": "product_category"},
    watched=("price", "name"),
)


def is_complete() -> Column:
    """Check whether a staged row has no nulls."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in STAGING.columns))


def is_usable() -> Column:
    """Check whether a staged row can be loaded into both the customer and product dimensions."""
    return is_complete() & (F.col("price") >= MIN_PRICE)


def as_one_batch(staged: DataFrame) -> DataFrame:
    """Add `batch_no` and `batch_start` (00:00 on the earliest sale date, so that every sale matches a version)."""
    batch_start = scalar_aggregate(staged, start_of_day(F.min("transaction_date")))
    return staged.withColumns({"batch_no": F.lit(1), "batch_start": batch_start})


def as_daily_batches(staged: DataFrame, batch_date: Column) -> DataFrame:
    """Like `as_one_batch`, but with one batch per `batch_date`, numbered by days since the Unix epoch."""
    staged = staged.withColumn("batch_no", F.unix_date(batch_date))
    batch_starts = staged.groupBy("batch_no").agg(
        start_of_day(F.min("transaction_date")).alias("batch_start")
    )
    return staged.join(
        F.broadcast(batch_starts), "batch_no"
    )  # Safe to broadcast: one row per calendar day.


def get_latest_states(
    dimension: Dimension, staged: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate staged rows to one per natural key and `group_cols`, with map-side partial aggregation.

    The result has the latest row's attributes and `raw_id`, plus `row_count` and `wavers`, which is true if a
    watched attribute varies within the group. Some row differs from a version in a watched attribute if and
    only if `wavers` is true or the latest row differs, so merges never need to reread the individual rows.
    """
    watched = dimension.comparable(dimension.watched)
    latest_cols = (f"latest.{name}" for name in ("raw_id", *dimension.attributes))
    return (
        staged.withColumnsRenamed(
            {source: name for name, source in dimension.sources.items()}
        )
        .groupBy(dimension.natural, *group_cols)
        .agg(
            F.max(F.struct(*RECENCY_ORDER, *dimension.attributes)).alias("latest"),
            (F.min(watched) != F.max(watched)).alias("wavers"),
            F.count("*").alias("row_count"),
        )
        .selectExpr(dimension.natural, *group_cols, *latest_cols, "wavers", "row_count")
    )


def build_state_runs(
    dimension: Dimension, staged: DataFrame, last_key: int | Column
) -> DataFrame:
    """Build a candidate version for each key's first batch and for every batch that changes its state.

    `staged` must have `batch_no` and `batch_start`. `opened_in` is the batch that opens a run, `closed_in` the
    batch that opens the next, and `closed_at` the latter's start. The windows process one row per key and batch,
    regardless of sales volume, and share a shuffle with the assignment of surrogate keys above `last_key`.
    """
    natural_key = dimension.natural
    batch_states = get_latest_states(dimension, staged, "batch_no", "batch_start")
    window = Window.partitionBy(BUCKET_COLUMN, natural_key).orderBy("batch_no")
    return (
        with_surrogate_keys(
            batch_states,
            dimension.surrogate,
            last_key,
            [natural_key],
            [natural_key, "batch_no"],
        )
        .withColumn("state", dimension.state())
        .withColumn("earlier_state", F.lag("state").over(window))
        .filter("earlier_state IS NULL OR wavers OR state != earlier_state")
        .withColumns(
            {
                "closed_in": F.lead("batch_no").over(window),
                "closed_at": F.lead("batch_start").over(window),
            }
        )
        .selectExpr(
            dimension.surrogate,
            natural_key,
            *dimension.attributes,
            "batch_start AS start_date",
            "batch_no AS opened_in",
            "closed_in",
            "closed_at",
            "wavers",
            "earlier_state IS NULL AS is_first",
        )
    )


def with_version_closures(
    dimension: Dimension, stored: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `closed_in` and `closed_at` to the stored versions of the keys in `runs` (all keys if `how` is "left").

    A current version is `continued` if its key's first run has no changes, and then closes with that run.
    Any other current version closes when that run opens. The first run is included as the `run` struct.
    """
    run_struct = F.struct("*", dimension.state().alias("state")).alias("run")
    first_runs = runs.filter("is_first").select(dimension.natural, run_struct)
    is_continued = F.expr("is_current AND NOT run.wavers") & (
        F.col("run.state") == dimension.state()
    )
    return (
        skew_join(stored, first_runs, [dimension.natural], how)
        .withColumn("continued", is_continued)
        .selectExpr(
            "*",
            "CASE WHEN continued THEN run.closed_in WHEN is_current THEN run.opened_in END AS closed_in",
            "CASE WHEN continued THEN run.closed_at WHEN is_current THEN run.start_date END AS closed_at",
        )
    )


def with_corrections(dimension: Dimension, closures: DataFrame) -> DataFrame:
    """Apply one batch's type 1 updates to the output of `with_version_closures`, flagging changes as `corrected`."""
    changed_expr = " OR ".join(
        ["false", *(f"run.{name} != {name}" for name in dimension.overwritten)]
    )
    flagged = closures.selectExpr("*", f"({changed_expr}) IS TRUE AS corrected")
    return flagged.withColumns(
        {name: F.coalesce(f"run.{name}", name) for name in dimension.overwritten}
    )


def opened_versions(
    dimension: Dimension, runs: DataFrame, closures: DataFrame | None = None
) -> DataFrame:
    """Return a new current version, not yet closed, for each run that does not continue one in `closures`."""
    if closures is not None:
        continuing_runs = (
            closures.filter("continued")
            .selectExpr(dimension.natural, "run.opened_in")
            .distinct()
        )
        runs = runs.join(continuing_runs, [dimension.natural, "opened_in"], "left_anti")
    validity_exprs = ["cast(NULL AS timestamp_ntz) AS end_date", "true AS is_current"]
    return runs.drop("wavers", "is_first").selectExpr("*", *validity_exprs)


def to_final_versions(versions: DataFrame) -> DataFrame:
    """Set `end_date` and `is_current` on stored or new versions to their values after the last batch."""
    updates = {
        "end_date": F.coalesce("closed_at", "end_date"),
        "is_current": F.expr("is_current AND closed_in IS NULL"),
    }
    return versions.withColumns(updates)


def build_version_states(
    dimension: Dimension, runs: DataFrame, closures: DataFrame
) -> DataFrame:
    """Return each version's states across the batches: one row, or two if a batch closes the version.

    A state is visible from batch `seen_from` (inclusive) to `seen_until` (exclusive); null means unbounded.
    States with a non-null `seen_from` are therefore the rows written by that batch.
    """
    versions = closures.unionByName(
        opened_versions(dimension, runs, closures), allowMissingColumns=True
    )
    states = versions.selectExpr(
        "*",
        "explode(if(closed_in IS NULL, array(false), array(false, true))) AS closed",
    )
    return states.selectExpr(
        dimension.surrogate,
        dimension.natural,
        *dimension.attributes,
        "start_date",
        "if(closed, closed_at, end_date) AS end_date",
        "is_current AND NOT closed AS is_current",
        "if(closed, closed_in, opened_in) AS seen_from",
        "if(closed, NULL, closed_in) AS seen_until",
    )


def merge_batch(
    dimension: Dimension, stored: DataFrame, batch: DataFrame, how: str = "left"
) -> DataFrame:
    """Merge one batch of usable staged rows and return the full dimension. An empty batch is a no-op.

    `action` records whether a version was kept, closed or inserted, and `corrected` whether the batch
    changed one of its type 1 attributes. If `how` is "inner", only the batch's keys are returned.
    """
    last_key = scalar_aggregate(stored, coalesce_zero(F.max(dimension.surrogate)))
    runs = materialize(build_state_runs(dimension, as_one_batch(batch), last_key))
    closures = with_version_closures(dimension, stored, runs, how)
    existing = with_corrections(dimension, closures).selectExpr(
        "*", "if(closed_in IS NULL, 'kept', 'closed') AS action"
    )
    inserted = opened_versions(dimension, runs, closures).selectExpr(
        "*", "'inserted' AS action", "false AS corrected"
    )
    merged = to_final_versions(existing.unionByName(inserted, allowMissingColumns=True))
    return merged.selectExpr(*dimension.table.columns, "action", "corrected")


def history_by_sale_date(dimension: Dimension, staged: DataFrame) -> DataFrame:
    """Build a dimension in which each version is effective from the date of the first sale with its state.

    The result is independent of how the rows were batched, and has no zero-length or overlapping versions.
    `row_count` is the number of staged rows in a version. The windows process one row per key and day.
    """
    natural_key = dimension.natural
    daily_states = get_latest_states(dimension, staged, "transaction_date")
    window = Window.partitionBy(BUCKET_COLUMN, natural_key).orderBy("transaction_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_surrogate_keys(
            daily_states,
            dimension.surrogate,
            0,
            [natural_key],
            [natural_key, "transaction_date"],
        )
        .withColumn("state", dimension.state())
        .withColumns(
            {
                "earlier_state": F.lag("state").over(window),
                "rows_before": F.sum("row_count").over(window) - F.col("row_count"),
                "all_rows": F.sum("row_count").over(unbounded_window),
                "start_date": start_of_day(F.col("transaction_date")),
            }
        )
        .filter("earlier_state IS NULL OR state != earlier_state")
        .withColumns(
            {
                "end_date": F.lead("start_date").over(window),
                "rows_to_end": F.coalesce(
                    F.lead("rows_before").over(window), "all_rows"
                ),
            }
        )
        .withColumn("is_current", F.isnull("end_date"))
        .selectExpr(*dimension.table.columns, "rows_to_end - rows_before AS row_count")
    )
