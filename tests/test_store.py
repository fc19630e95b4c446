"""Tests for store commits, change logs, partitions and branches."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import collect_sorted_tuples
from tillhouse.sources import store as store_module
from tillhouse.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    materialize,
    new_scratch_location,
)
from tillhouse.sources.store import Store, read_table, save_table
from tillhouse.tables import Table

NOTES = Table("notes", "id bigint, note string", key=("id",))
SHELVES = Table(
    "shelves",
    "shelf string, id bigint, note string",
    key=("shelf", "id"),
    partition="shelf",
)


def rows(spark, table: Table, *values: tuple):
    return table.of(spark, [dict(zip(table.columns, row)) for row in values])


def upsert(store: Store, table: Table, *values: tuple) -> None:
    with store.transaction() as txn:
        txn.upsert(table, rows(store.spark, table, *values))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a [store] 100%"))


def test_transactions_are_atomic(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(NOTES, rows(spark, NOTES, (1, "lost")))
        txn.mark("progress", 1 / 0)
    reader = Store(spark, store.location)
    assert not reader.has(NOTES) and store.read(NOTES).isEmpty()

    with store.transaction() as txn:
        txn.append(NOTES, rows(spark, NOTES, (2, "kept")))
        txn.mark("progress", 2)
    assert not reader.has(NOTES)
    assert Store(spark, store.location).mark("progress") == 2
    assert collect_sorted_tuples(read_table(spark, store.location, NOTES)) == [
        (2, "kept")
    ]


def test_store_opens_latest_commit_and_rejects_stale_writer(spark, store):
    for number in range(1, 10):
        stale_writer = Store(spark, store.location)
        with store.transaction() as txn:
            txn.mark("progress", number)
        assert Store(spark, store.location).mark("progress") == number
    with pytest.raises(FileExistsError), stale_writer.transaction() as txn:
        txn.mark("progress", "mine")
    assert Store(spark, store.location).mark("progress") == 9


def test_read_returns_latest_upsert_in_branch_and_after_compaction(store, monkeypatch):
    upsert(store, NOTES, (1, "old"), (2, "old"))
    upsert(store, NOTES, (1, "newer"))
    branch = store.branch([NOTES])
    upsert(branch, NOTES, (1, "newest"), (3, "new"))
    expected = [(1, "newest"), (2, "old"), (3, "new")]
    assert (
        collect_sorted_tuples(branch.read(NOTES)) == expected
        and branch.last_key(NOTES) == 3
    )

    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    branch.tidy()
    assert collect_sorted_tuples(branch.read(NOTES)) == expected and not branch.pieces(
        NOTES.changes
    )
    assert collect_sorted_tuples(store.read(NOTES)) == [(1, "newer"), (2, "old")]


def test_appends_are_compacted_once_and_keep_all_columns(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PIECES", 1)
    notes_with_author = Table(NOTES.name, f"{NOTES.schema}, author string")
    folders = []
    for number in range(5):
        with store.transaction() as txn:
            txn.publish(
                NOTES,
                store.write(
                    notes_with_author,
                    rows(spark, notes_with_author, (number, "text", "Bo")),
                ),
                last_key=99,
            )
        store.tidy()
        folders.append(list(store.pieces(NOTES).values()))
    assert list(map(len, folders)) == [1, 2, 2, 3, 3] and folders[4][:2] == folders[2]
    assert collect_sorted_tuples(store.read(notes_with_author)) == [
        (number, "text", "Bo") for number in range(5)
    ]
    assert store.last_key(NOTES) == 99


def test_upsert_rewrites_only_affected_partitions_and_store_is_relocatable(
    spark, store, tmp_path
):
    upsert(store, SHELVES, ("a/b", 1, "old"), ("a/b", 2, "old"), ("c", 1, "old"))
    original_paths = store.pieces(SHELVES)
    upsert(store, SHELVES, ("a/b", 2, "new"))
    assert store.pieces(SHELVES)["c"] == original_paths["c"]
    unused = store.unused_folders()
    assert original_paths["a/b"] in unused and len(unused) == 2

    def ignore_unused(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if f"file:{folder}/{name}" in unused]

    new_location = shutil.copytree(
        urlparse(store.location).path, tmp_path / "moved", ignore=ignore_unused
    )
    copied_df = read_table(spark, str(new_location), SHELVES)
    assert collect_sorted_tuples(copied_df) == [
        ("a/b", 1, "old"),
        ("a/b", 2, "new"),
        ("c", 1, "old"),
    ]
    assert all("/moved/" in path for path in copied_df.inputFiles())


def test_replace_partition_rejects_rows_from_other_partitions(spark, store):
    with pytest.raises(ValueError, match="partition a"), store.transaction() as txn:
        txn.replace_partition(SHELVES, "a", rows(spark, SHELVES, ("b", 1, "stray")))


def test_missing_table_error_includes_table_name(spark, store):
    save_table(NOTES, NOTES.empty(spark), store.location)
    with pytest.raises(FileNotFoundError, match="shelves"):
        read_table(spark, store.location, SHELVES)


def test_scratch_tables_use_checkpoint_dir_and_temporary_folders_are_removed(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_location(spark).startswith(checkpoint_dir)
    with Folder.temporary(spark) as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
    assert checkpoint_dir in scratch and not Path(urlparse(scratch).path).exists()
