"""Helpers for document DataFrames that avoid shuffling text and preserve unrelated columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted

# Broadcast join threshold for narrow tables (a few numeric columns), about 50 MB.
MAX_BROADCAST_ROWS = 1_000_000


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, fields)
    field_names = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def is_broadcastable(narrow_df: DataFrame) -> bool:
    """Check whether a materialized table of a few numeric columns is small enough to broadcast. Triggers a count."""
    return narrow_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Broadcast `narrow_df` if it is within the row limit, to avoid shuffling text. Larger joins shuffle both sides."""
    return F.broadcast(narrow_df) if is_broadcastable(narrow_df) else narrow_df


def deduplicate_by_group(
    rows: DataFrame, group_col: str, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep the row selected by `agg_func` for each value of `group_col`, and drop that column.

    Rows with a null group are all kept without a shuffle. Partial aggregation reduces the rest to one row per
    group in each task before the shuffle, so a group of any size is safe.
    """
    row_struct = F.struct(*(quoted(name) for name in rows.columns if name != group_col))
    deduplicated_df = (
        rows.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(agg_func(row_struct).alias("row"))
    )
    return (
        rows.filter(F.col(group_col).isNull())
        .drop(group_col)
        .union(deduplicated_df.select("row.*"))
    )
