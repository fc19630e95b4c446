"""Structured Streaming helpers that commit each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.folders import Folder, literal_path
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import Table


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, files_per_step: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame, oldest file first.

    Paths must not contain glob characters (`*?[]{}`), or Spark's file source would read files more than once.
    """
    if literal_path(folder) != folder:
        raise ValueError(f"cannot watch {folder}: its path looks like a glob pattern")
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_step:
        reader = reader.option("maxFilesPerTrigger", files_per_step)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    target: str,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and checkpoints inside the `target` store.

    `every` is the trigger interval, such as "1 minute". If set, the query keeps running; otherwise it processes
    the available input and stops. In both cases, a restart resumes from the checkpoint.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target}/_streams/{stream_name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_transactional_stream(
    stream_df: DataFrame,
    target: str,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame, str], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Like `start`, but run `apply_batch(txn, batch_df, temp_dir)` in one transaction per micro-batch.

    The batch ID is committed with the batch's changes. If the query stops between that commit and Spark's
    checkpoint commit, the replayed batch is evaluated to restore streaming state but is not applied again.
    """
    last_batch_key = f"stream.{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, target)
        if batch_id <= store.mark(last_batch_key, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with Folder.temporary(store.spark) as temp_dir, store.transaction() as txn:
            apply_batch(txn, batch_df, temp_dir)
            txn.mark(last_batch_key, batch_id)
        store.tidy()

    return start(stream_df, target, stream_name, commit_batch, output_mode, every)
