"""Distributed surrogate key generation without a global counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COLUMN = "_lane"
NUM_BUCKETS = 65_536


def with_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    last_key: int | Column,
    bucket_by: Sequence[Column | str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add unique 64-bit surrogate keys greater than `last_key`.

    Rows are hashed into buckets on `bucket_by` and numbered within each; bucket i assigns the offsets equal
    to i modulo `NUM_BUCKETS`. If `order_by` is unique, the keys are deterministic, so a retried task assigns
    the same ones, and rows with the same `bucket_by` values get keys that increase in that order.
    The result stays partitioned by `BUCKET_COLUMN`, which downstream windows can use to avoid a shuffle.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy(BUCKET_COLUMN).orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    bucketed = rows.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(*bucket_by), F.lit(NUM_BUCKETS))
    )
    return bucketed.withColumn(
        key_col, row_index * NUM_BUCKETS + F.col(BUCKET_COLUMN) + 1 + last_key
    )
