"""The file loads as streams that watch an inbox.

Each step takes whatever is waiting, by the rules of the batch load, and moves it out of the inbox. So no step
lists or reads a finished file. The ledger row in a file's commit keeps a replayed step from counting twice.
For `every`, see `commits.start`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.file_load import LoadOptions, load_listed
from tillhouse.plans.inbox_load import ingest_listed
from tillhouse.plans.star_load import create_warehouse
from tillhouse.sources.folders import Folder, materialize
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.store import Store
from tillhouse.streaming.commits import start


def stream_sales_files(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Run the main load on sales files as they arrive: the waiting ones in name order, each with its own commit."""
    return _start_inbox_stream(spark, inbox, warehouse, load_listed, options, every)


def stream_inbox_files(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Stage small sales files as they arrive; each step commits its staged rows, dead letters and ledger."""
    return _start_inbox_stream(spark, inbox, warehouse, ingest_listed, options, every)


def _start_inbox_stream(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    take: Callable[[Store, Inbox, DataFrame, LoadOptions], None],
    options: LoadOptions,
    every: str | None,
) -> StreamingQuery:
    folder = Inbox(spark, inbox, options.processed, options.failed)

    def step(waiting: DataFrame, _number: int) -> None:
        with Folder.temporary(spark) as scratch:
            take(
                Store(spark, warehouse), folder, materialize(waiting, scratch), options
            )

    create_warehouse(spark, warehouse)
    return start(folder.watch(), warehouse, take.__name__, step, every=every)
