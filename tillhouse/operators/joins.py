"""Helpers for joining detail rows with their aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import literal, quoted

MAX_BROADCAST_ROWS = 100_000
MAX_HASHED_ROWS_PER_TASK = 1_000_000


def skew_join(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` with an aggregated summary so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An aggregate
    on the join keys does not, because it is already partitioned by them. Null-safe equality joins on
    derived expressions, which forces both sides to be shuffled for the join. Null keys match each other.
    """
    aliases = {key: f"_summary_{index}" for index, key in enumerate(join_keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(summary.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def prevent_large_broadcast(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint that prevents broadcasting `rows`, unless the estimated `row_count` is small.

    Spark decides by compressed size, so it can end up sending millions of rows through the driver.
    A shuffle hash join avoids sorting either side, and is used as long as each partition fits in memory.
    """
    if row_count <= MAX_BROADCAST_ROWS:
        return rows
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint(
        "shuffle_hash"
        if row_count <= num_partitions * MAX_HASHED_ROWS_PER_TASK
        else "merge"
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate over `rows` as a scalar subquery that any other DataFrame can use."""
    return rows.agg(aggregate).scalar()


def lookup(values: Mapping[Any, Any], key: str) -> Column:
    """Look up the column `key` in a small mapping, returning null if there is no match."""
    return F.try_element_at(
        F.create_map(*(literal(item) for entry in values.items() for item in entry)),
        key,
    )
