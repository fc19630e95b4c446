"""As-of join: find the customer or product versions that were valid on the date of a sale.

Comparing every sale of a hot key with each of its versions would be quadratic. Instead, the range join
runs between a key's distinct dates and its distinct validity intervals, both bounded by the calendar,
and the result is joined back to the sales with an equi-join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ceil_to_date
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import skew_join


def valid_versions(
    df: DataFrame,
    dimension: Dimension,
    versions: DataFrame,
    date_col: str,
    batch_col: str | None = None,
) -> DataFrame:
    """Return the count and highest surrogate key of the versions valid at 00:00, per natural key and date in `df`.

    The count column is `<dimension>_matches`; unmatched keys produce no row. With `batch_col`, results are also
    per batch, and `versions` must come from `history.build_version_states`, which defines visibility per batch.
    """
    natural_key = dimension.natural
    surrogate_key = dimension.surrogate
    match_count_col = f"{dimension.name}_matches"
    lookup_keys = [natural_key, date_col]
    visibility_cols = []
    range_condition = _within(date_col, "first_day", "end_day")
    if batch_col:
        lookup_keys = [*lookup_keys, batch_col]
        visibility_cols = ["seen_from", "seen_until"]
        range_condition = (
            f"{range_condition} AND {_within(batch_col, *visibility_cols)}"
        )
    intervals = (
        versions.withColumns(
            {
                "first_day": ceil_to_date("start_date"),
                "end_day": ceil_to_date("end_date"),
            }
        )
        .filter("end_day IS NULL OR first_day < end_day")
        .groupBy(natural_key, "first_day", "end_day", *visibility_cols)
        .agg(
            F.max(surrogate_key).alias(surrogate_key),
            F.count("*").alias(match_count_col),
        )
    )
    matched = skew_join(
        df.select(*lookup_keys).distinct(), intervals, [natural_key], "inner"
    ).filter(range_condition)
    return matched.groupBy(*lookup_keys).agg(
        F.max(surrogate_key).alias(surrogate_key),
        F.sum(match_count_col).alias(match_count_col),
    )


def match_versions(
    df: DataFrame, dimension: Dimension, versions: DataFrame, date_col: str
) -> DataFrame:
    """Add the surrogate key and match count from `valid_versions`. Each input row is returned exactly once."""
    match_count_col = f"{dimension.name}_matches"
    version_lookup = valid_versions(df, dimension, versions, date_col)
    return skew_join(df, version_lookup, [dimension.natural, date_col]).withColumn(
        match_count_col, coalesce_zero(match_count_col)
    )


def last_change_day() -> Column:
    """Return an aggregate for the last date any version starts or ends. All later dates match the same versions."""
    # Cap at date.max: rounding up a timestamp on that day would overflow Python's date range.
    return F.max(
        F.least(
            F.greatest(ceil_to_date("start_date"), ceil_to_date("end_date")),
            F.lit(date.max),
        )
    )


def _within(value: str, start: str, end: str) -> str:
    """Build a SQL predicate for `value` in the half-open range [`start`, `end`). A null bound is unbounded."""
    return f"({start} IS NULL OR {start} <= {value}) AND ({end} IS NULL OR {value} < {end})"
