"""The landing directory for sales files. Files are listed, read and moved on the executors."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import file_access
from tillhouse.sources.folders import Folder, materialize
from tillhouse.sources.shipping import ship_library
from tillhouse.tables import FAILED, SUCCESS

log = logging.getLogger(__name__)

_LISTING_SCHEMA = from_arrow_schema(
    file_access.LISTING_SCHEMA, prefer_timestamp_ntz=True
)


class Inbox:
    """A landing directory. Completed files move to `processed` or `failed`, hidden subdirectories by default."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        processed: str | None = None,
        failed: str | None = None,
    ):
        folder = Folder(spark, location)
        if not folder.exists():
            raise FileNotFoundError(f"inbox {location} not found")
        ship_library(spark)
        self.spark = spark
        self.location = folder.uri
        self.destinations = {
            SUCCESS: (
                Folder(spark, processed).uri
                if processed
                else f"{folder.uri}/_processed"
            ),
            FAILED: Folder(spark, failed).uri if failed else f"{folder.uri}/_failed",
        }

    def files(self, scratch_dir: str | None = None) -> DataFrame:
        """Return a snapshot of the files in the inbox: `file_name`, `size` and `modified_at` in UTC."""
        location = self.location
        files_df = self.spark.range(0, 1, 1, 1).mapInArrow(
            lambda _: file_access.list_files(location), _LISTING_SCHEMA
        )
        return materialize(files_df, scratch_dir)

    def watch(self) -> DataFrame:
        """Stream the full `files` listing in each micro-batch. The consumer must move processed files out."""
        source = _create_pending_files_source()
        self.spark.dataSource.register(source)
        return (
            self.spark.readStream.format(source.name())
            .option("inbox", self.location)
            .load()
        )

    def read(
        self, ranges_df: DataFrame, num_tasks: int, width: int | None = None
    ) -> DataFrame:
        """Read byte ranges (`file_name`, `start`, `stop`) as `file_access.SPLIT_SCHEMA`. A null `stop` means EOF."""
        repartitioned_df = ranges_df.select("file_name", "start", "stop").repartition(
            num_tasks
        )
        read_splits = partial(
            file_access.read_pieces, folder=self.location, width=width
        )
        return repartitioned_df.mapInArrow(
            read_splits, from_arrow_schema(file_access.SPLIT_SCHEMA)
        )

    def route(self, outcomes_df: DataFrame) -> None:
        """Move each file, identified by `file_name`, to the directory for its `status`.

        Missing files are skipped, and files that cannot be moved remain for the next run. Existing files are
        never overwritten: on a name collision, the incoming file gets a suffix.
        """
        move_files = partial(
            file_access.move_files, folder=self.location, destinations=self.destinations
        )
        completed_df = outcomes_df.select("file_name", "status").dropna()
        repartitioned_df = completed_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_name"
        )
        if unmoved_count := repartitioned_df.mapInArrow(
            move_files, completed_df.schema
        ).count():
            log.warning(
                "%d finished files could not be moved out of %s",
                unmoved_count,
                self.location,
            )


def _create_pending_files_source() -> type[DataSource]:
    """Create the streaming data source for `Inbox.watch`.

    Spark's file source selects files by timestamp, never reprocesses a name, and fails on a single bad name. The
    classes are local so they are pickled by value: the stream planning process cannot import the shipped library.
    """

    class InboxStreamReader(DataSourceStreamReader):
        """Polls the inbox. Offsets are only poll timestamps; load progress is tracked in the ledger."""

        def __init__(self, location: str):
            self.location = location

        def initialOffset(self) -> dict:
            return {"polled_at": 0}

        def latestOffset(self) -> dict:
            return {"polled_at": time.time_ns()}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [InputPartition(self.location)]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            from tillhouse.sources.file_access import list_files

            return list_files(partition.value)

    class WaitingFiles(DataSource):
        def schema(self) -> StructType:
            return _LISTING_SCHEMA

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return InboxStreamReader(self.options["inbox"])

    return WaitingFiles
