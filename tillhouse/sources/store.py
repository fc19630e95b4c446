"""Parquet tables under one root directory, with atomic multi-table commits.

Every write goes to a new data directory, which becomes visible once a JSON manifest in `_commits` lists
it. A failed job therefore exposes no partial writes, and each reader keeps the snapshot it opened. Data
is never overwritten or deleted. The store assumes a single writer; a commit fails if its version
already exists.

A directory with plain `<table>.parquet` files and no commits can be read through the same API.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.folders import (
    DENSE_PARQUET,
    Folder,
    literal_path,
    new_scratch_location,
)
from tillhouse.tables import Table

# `Store.tidy` compacts a table or its change log once more than this many data directories have been added.
MAX_PIECES = 64

_PARTITION = "part"
_MONTH = "month"
_ADDED = "added-"
_FIRST_REVISION = "first_revision"


class Store:
    """A snapshot of the tables at one location, taken on open and advanced by this instance's own commits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the store at `location`, or an empty store in the shared scratch directory if omitted."""
        self.spark = spark
        self._root = Folder(spark, location or new_scratch_location(spark))
        self.location = self._root.uri
        version = self._last_commit()
        if version:
            self._state = json.loads(self._root.read_text(_commit_file_path(version)))
        else:
            parquet_files = [
                name for name in self._root.names() if name.endswith(".parquet")
            ]
            tables = {
                name.removesuffix(".parquet"): {name: name} for name in parquet_files
            }
            self._state = {"version": 0, "tables": tables, "schemas": {}, "marks": {}}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def next_revision(self) -> int:
        """A revision higher than that of any existing batch or changed row. Incremented by every commit."""
        return self.mark(_FIRST_REVISION, 1) + self.version

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def require(self, table: Table) -> Table:
        """Return `table`, or raise `FileNotFoundError` if it does not exist."""
        if not self.has(table):
            raise FileNotFoundError(f"table {table.name} not found in {self.location}")
        return table

    def pieces(self, table: Table) -> dict[str, str]:
        """Return the table's data directories by label. A partitioned table's labels are its partition values."""
        return {
            label: self.resolve(path)
            for label, path in self._state["tables"].get(table.name, {}).items()
        }

    def resolve(self, path: str) -> str:
        """Resolve a path from a commit manifest to a fully qualified URI."""
        return path if ":/" in path else f"{self.location}/{path}"

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables."""
        return self._state["marks"].get(name, default)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions with the change log applied. A missing table reads as empty."""
        data_dirs = self.pieces(table)
        labels = data_dirs if partitions is None else data_dirs.keys() & partitions
        base_df = self.read_folders(table, [data_dirs[label] for label in labels])
        if not self.pieces(table.changes):
            return base_df
        latest_row = F.max_by(F.struct(*table.columns), "revision").alias("row")
        changes_df = (
            self.read(table.changes).groupBy(*table.key).agg(latest_row).select("row.*")
        )
        return replace_by_key(base_df, changes_df, table.key)

    def read_month(self, table: Table, day: date) -> DataFrame:
        """Read the month containing `day` from a month-partitioned table, pruning the other partitions."""
        month_start, folders = day.replace(day=1), []
        for path in self.pieces(self.require(table)).values():
            months = [
                name
                for name in Folder(self.spark, path).names()
                if name.startswith(f"{_MONTH}=")
            ]
            # Plain Parquet files registered in the store have no month subdirectories.
            folders += (
                [
                    f"{path}/{name}"
                    for name in months
                    if name == f"{_MONTH}={month_start}"
                ]
                if months
                else [path]
            )
        return self.read_folders(table, folders).filter(
            f"{table.months_of} BETWEEN DATE '{month_start}' AND last_day(DATE '{month_start}')"
        )

    def read_existing(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from the same snapshot, raising if any is missing."""
        return [self.read(self.require(table)) for table in tables]

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with its stored schema, ignoring the schema declared by `table`."""
        if self.require(table).name in self._state["schemas"]:
            return self.read(self._declared(table.name))
        return self.spark.read.parquet(*map(literal_path, self.pieces(table).values()))

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories of a table, whether or not they are committed."""
        paths = [literal_path(folder) for folder in folders]
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", bool(table.months_of)
        )
        return reader.parquet(*paths) if paths else table.empty(self.spark)

    def last_key(self, table: Table) -> int:
        """Return the table's surrogate key high-water mark. Loads record it to avoid a table scan."""
        watermark = self.mark(_last_key_watermark_name(table))
        if watermark is not None:
            return watermark
        folders = [*self.pieces(table).values(), *self.pieces(table.changes).values()]
        if not folders:
            return 0
        return (
            self.read_folders(table, folders).agg(F.max(table.key[0])).first()[0] or 0
        )

    def write(self, table: Table, rows: DataFrame) -> str:
        """Write rows to a new, uncommitted directory and return its path."""
        return self._write(table, table.conform(rows), {}, gather=bool(table.months_of))

    def write_split(
        self, table: Table, rows: DataFrame, label: Column, gather: bool = False
    ) -> dict[str, str]:
        """Write rows partitioned by `label` to new, uncommitted directories in a single job.

        Set `gather` to rebalance first when each task holds many labels, to avoid writing many small files.
        """
        folder = self._write(
            table, table.conform(rows), {_PARTITION: label.cast("string")}, gather
        )
        partition_dirs = [
            name
            for name in Folder(self.spark, folder).names()
            if name.startswith(f"{_PARTITION}=")
        ]
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in partition_dirs
        }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them atomically if the block exits without an error."""
        state = copy.deepcopy(self._state)
        yield Transaction(self, state)
        if state != self._state:
            state["version"] += 1
            self._root.create_file(
                _commit_file_path(state["version"]), json.dumps(state).encode()
            )
            self._state = state

    def create(self, *tables: Table) -> Store:
        """Create any missing tables, leaving existing ones unchanged."""
        with self.transaction() as txn:
            for table in tables:
                if not self.has(table):
                    txn.clear(table)
        return self

    def branch(self, tables: Iterable[Table], location: str | None = None) -> Store:
        """Open another store and shallow-clone any of `tables` it lacks from this one, without copying data."""
        target_store = Store(self.spark, location)
        with target_store.transaction() as txn:
            for table in tables:
                if not target_store.has(table):
                    txn.adopt(table, self)
        return target_store

    def consolidate(self, *tables: Table) -> None:
        """Compact unpartitioned tables into one data directory each, merging in their change logs."""
        rewrites = (
            partial(self.write, table, self.read(table).hint("rebalance"))
            for table in tables
        )
        folders = run_concurrently(self.spark, *rewrites)
        with self.transaction() as txn:
            for table, folder in zip(tables, folders):
                txn.clear(table)
                txn.publish(
                    table, folder, last_key=self.mark(_last_key_watermark_name(table))
                )

    def tidy(self) -> None:
        """Compact tables to limit the number of directories that readers must open.

        Long change logs are merged into their base tables. Appended directories are compacted into one,
        which is excluded from later append compactions so they rewrite each row at most once.
        """
        self.consolidate(
            *(
                table
                for table in self._tables()
                if len(self.pieces(table.changes)) > MAX_PIECES
            )
        )
        for table in self._tables():
            appended = {
                label: folder
                for label, folder in self.pieces(table).items()
                if label.startswith(_ADDED)
            }
            if len(appended) > MAX_PIECES and not table.partition:
                reader = self.spark.read.options(
                    mergeSchema=True, recursiveFileLookup=True
                )
                compacted = self._write(
                    table,
                    reader.parquet(*map(literal_path, appended.values())),
                    {},
                    gather=False,
                )
                with self.transaction() as txn:
                    txn.exchange(table, appended, compacted)

    def unused_folders(self) -> list[str]:
        """List data directories that no table references, such as old staging data and rolled-back batches.

        They are safe to delete once no job is running, no reader holds an older snapshot, and no branch uses them.
        """
        referenced = {
            path
            for data_dirs in self._state["tables"].values()
            for path in data_dirs.values()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        table_names = {
            name
            for table in self._tables()
            for name in (table.name, table.changes.name)
        }
        all_dirs = {
            f"{table}/{folder}"
            for table in table_names
            for folder in self._root.names(table)
        }
        children = {
            f"{folder}/{name}"
            for folder in all_dirs & referenced_parents
            for name in self._root.names(folder)
        }
        candidates = (all_dirs - referenced_parents) | {
            path for path in children if f"/{_PARTITION}=" in path
        }
        return sorted(f"{self.location}/{path}" for path in candidates - referenced)

    def _last_commit(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(_commit_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _tables(self) -> list[Table]:
        return [self._declared(name) for name in self._state["schemas"]]

    def _declared(self, name: str) -> Table:
        metadata = self._state["schemas"][name]
        return Table(
            name,
            metadata["schema"],
            tuple(metadata["key"]),
            metadata["partition"],
            metadata.get("months_of"),
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        partition_cols: dict[str, Column],
        gather: bool,
    ) -> str:
        folder = f"{self.location}/{table.name}/{uuid.uuid4().hex}"
        if table.months_of:
            partition_cols = {
                **partition_cols,
                _MONTH: F.trunc(table.months_of, "month"),
            }
        rows = rows.withColumns(partition_cols)
        rows = rows.hint("rebalance", *partition_cols) if gather else rows
        rows.write.options(**DENSE_PARQUET).partitionBy(*partition_cols).parquet(folder)
        return folder


class Transaction:
    """Pending changes to a store's tables. They are not visible through `store` until committed."""

    def __init__(self, store: Store, state: dict[str, Any]):
        self.store = store
        self._state = state

    def mark(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value, such as a job's progress watermark."""
        self._state["marks"][name] = value

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._pieces(table).clear()
        self._state["tables"].pop(table.changes.name, None)

    def publish(
        self, table: Table, *folders: str | None, last_key: int | None = None
    ) -> None:
        """Add data directories to a table. None represents an empty write and is skipped."""
        prefix = _ADDED if self._pieces(table) else ""
        self._add(
            table, {prefix + uuid.uuid4().hex: folder for folder in folders if folder}
        )
        if last_key is not None:
            self.mark(_last_key_watermark_name(table), last_key)

    def publish_changes(
        self, table: Table, *folders: str | None, last_key: int | None = None
    ) -> None:
        """Add data directories to a table's change log."""
        if any(folders):
            self.publish(table.changes, *folders)
        self.publish(table, last_key=last_key)

    def exchange(self, table: Table, labels: Iterable[str], folder: str) -> None:
        """Replace the directories given by `labels` with one compacted directory holding the same rows."""
        for label in labels:
            del self._state["tables"][table.name][label]
        self._add(table, {uuid.uuid4().hex: folder})
        self.publish(table, last_key=self.store.mark(_last_key_watermark_name(table)))

    def adopt(self, table: Table, source: Store) -> None:
        """Replace the table with a shallow clone from `source`, sharing its data directories."""
        self.clear(source.require(table))
        self._add(table, source.pieces(table))
        self.publish_changes(table, *source.pieces(table.changes).values())
        self.mark(_FIRST_REVISION, max(source.next_revision, self.store.next_revision))

    def append(self, table: Table, rows: DataFrame) -> None:
        self.publish(table, self.store.write(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.clear(table)
        self.append(table, rows)

    def replace_partition(self, table: Table, partition: str, rows: DataFrame) -> None:
        """Overwrite one partition with `rows`, even if `rows` is empty."""
        new_dirs = self.store.write_split(table, rows, F.expr(table.partition))
        if new_dirs.keys() - {partition}:
            raise ValueError(
                f"rows for partition {partition} of {table.name} lie in {sorted(new_dirs)}"
            )
        self._pieces(table).pop(partition, None)
        self._add(table, new_dirs)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by `rows` as `merge_fn(stored, rows)`, leaving the others unchanged."""
        partition_expr = F.expr(table.partition)
        new_dirs = self.store.write_split(table, rows, partition_expr)
        data_dirs = self._pieces(table)
        overlap = new_dirs.keys() & data_dirs.keys()
        if overlap:
            stored_df = self.store.read_folders(
                table, [self.store.resolve(data_dirs.pop(name)) for name in overlap]
            )
            incoming_df = self.store.read_folders(
                table, [new_dirs.pop(name) for name in overlap]
            )
            new_dirs |= self.store.write_split(
                table, merge_fn(stored_df, incoming_df), partition_expr
            )
        self._add(table, new_dirs)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows` by key, replacing matching rows and inserting the rest.

        For a partitioned table, the affected partitions are rewritten. Otherwise the rows are only
        appended to the change log, so the cost is independent of the table size.
        """
        if table.partition:
            self.merge(table, rows, partial(replace_by_key, key=table.key))
        else:
            changes_df = rows.withColumn("revision", F.lit(self.store.next_revision))
            self.publish_changes(table, self.store.write(table.changes, changes_df))

    def _add(self, table: Table, folders: dict[str, str]) -> None:
        """Register data directories. Paths under the store root are kept relative so the store is relocatable."""
        root = f"{self.store.location}/"
        self._pieces(table).update(
            {label: folder.removeprefix(root) for label, folder in folders.items()}
        )

    def _pieces(self, table: Table) -> dict[str, str]:
        """Return the table's mutable directory map, recording its schema and invalidating its key watermark."""
        self._state["marks"].pop(_last_key_watermark_name(table), None)
        metadata = {
            "schema": table.schema,
            "key": list(table.key),
            "partition": table.partition,
        }
        self._state["schemas"][table.name] = metadata | {"months_of": table.months_of}
        return self._state["tables"].setdefault(table.name, {})


def replace_by_key(
    stored: DataFrame, arrived: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Upsert by key: return all `arrived` rows plus the `stored` rows that have no matching key."""
    return (
        stored.join(arrived, list(key), "left_anti")
        .selectExpr(*stored.columns)
        .unionByName(arrived)
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read tables from the latest snapshot of the store at `location`."""
    return Store(spark, location).read_existing(*tables)


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return read_tables(spark, location, table)[0]


def save_table(table: Table, rows: DataFrame, location: str | None = None) -> DataFrame:
    """Overwrite a table with `rows` and return the committed table."""
    store = Store(rows.sparkSession, location)
    with store.transaction() as txn:
        txn.replace(table, rows)
    return store.read(table)


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _last_key_watermark_name(table: Table) -> str:
    return f"last_key.{table.name}"
