"""Test that every ingestion job writes one ledger row per inbox file, even when other files fail."""

import pytest

from tests.building import write_inbox_files, make_raw_line
from tests.comparing import collect_rows, collect_sorted_tuples
from tillhouse.plans.file_load import LoadOptions, load_files
from tillhouse.plans.inbox_load import ingest_inbox
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.store import Store
from tillhouse.streaming.files import stream_inbox_files, stream_sales_files
from tillhouse.tables import FILE_LOADS, LEDGER

STREAMS = [stream_sales_files, stream_inbox_files]
SPECIAL_CHARS_FILE_NAME = "raw_sales_2025-03-08T10:00:00 [1]%.csv"


@pytest.mark.parametrize("job", [load_files, ingest_inbox, *STREAMS])
def test_read_error_fails_only_affected_file_and_allows_retry(
    spark, tmp_path, monkeypatch, job
):
    inbox = tmp_path / "inbox"
    warehouse = str(tmp_path / "warehouse")

    def write_and_ingest(files: dict) -> Store:
        result = job(
            spark,
            write_inbox_files(inbox, files),
            warehouse,
            LoadOptions(retry_failed=True),
        )
        if job in STREAMS:
            result.awaitTermination()
        return Store(spark, warehouse)

    def read_with_injected_errors(*args):
        monkeypatch.undo()
        (inbox / "raw_sales_gone.csv").unlink()
        (inbox / "raw_sales_shut.csv").unlink()
        (inbox / "raw_sales_shut.csv").mkdir()
        return Inbox.read(*args)

    monkeypatch.setattr(Inbox, "read", read_with_injected_errors)
    names = [
        SPECIAL_CHARS_FILE_NAME,
        "raw_sales_gone.csv",
        "raw_sales_good.csv",
        "raw_sales_shut.csv",
    ]
    store = write_and_ingest(
        {name: [make_raw_line(name)] for name in names}
        | {"raw_sales_blank.csv": b"\n\r\n\n"}
    )
    assert collect_sorted_tuples(
        store.read(FILE_LOADS), "file_name", "failed_at", "rows_staged"
    ) == [
        (SPECIAL_CHARS_FILE_NAME, None, 1),
        ("raw_sales_blank.csv", "empty", 0),
        ("raw_sales_gone.csv", "not_found", 0),
        ("raw_sales_good.csv", None, 1),
        ("raw_sales_shut.csv", "not_processed", 0),
    ]
    errors = [
        attempt["error_message"]
        for attempt in collect_rows(store.read(LEDGER).orderBy("id"))
    ]
    assert (
        len(errors) == 5
        and "FileNotFoundError" in errors[2]
        and "directory" in errors[4]
    )
    assert sorted(path.name for path in inbox.glob("_failed/*")) == [
        "raw_sales_blank.csv",
        "raw_sales_shut.csv",
    ]
    assert not list(inbox.glob("*.csv"))

    retried_df = (
        write_and_ingest({"raw_sales_shut.csv": [], "raw_sales_good.csv": []})
        .read(FILE_LOADS)
        .filter("id > 5")
    )
    assert collect_sorted_tuples(retried_df, "file_name", "status") == [
        ("raw_sales_shut.csv", "success")
    ]
