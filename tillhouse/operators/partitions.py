"""Partition sizing for stages that fan out rows, or whose rows are far larger in memory than on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import default_setting

ROWS_PER_TASK = 500_000
# Target bytes per task for CSV input, Parquet files and shuffle data. Each holds under a million sales.
TEXT_BYTES_PER_TASK = 32 << 20
STORED_BYTES_PER_TASK = 24 << 20
SHUFFLED_BYTES_PER_TASK = 16 << 20


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, targeting at most `ROWS_PER_TASK` rows per task out of `row_count` in total.

    Adaptive query execution sizes tasks by compressed input size rather than output row count,
    and never uses more tasks than the session's shuffle partition count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, row_count // ROWS_PER_TASK + 1), *keys)


@contextmanager
def tasks_sized_for(spark: SparkSession, text_bytes: int) -> Iterator[None]:
    """Temporarily scale the partition count with the input size so that sorts do not spill.

    Unlike a fixed partitioning, this lets Spark split skewed keys. Explicit session settings take precedence.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        text_bytes // TEXT_BYTES_PER_TASK + 1,
    )
    with (
        default_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(num_partitions),
        ),
        default_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(SHUFFLED_BYTES_PER_TASK),
        ),
        default_setting(
            spark, "spark.sql.files.maxPartitionBytes", str(STORED_BYTES_PER_TASK)
        ),
    ):
        yield
