"""SCD Type 2 dimension maintenance: numbering, auditing, compacting and repairing versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_on
from tillhouse.operators.asof import match_versions
from tillhouse.operators.history import Dimension
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import (
    Ordering,
    following,
    last_known,
    max_before,
    min_after,
    previous,
    running_count,
)


def in_insert_order(dimension: Dimension, versions: DataFrame) -> Ordering:
    return Ordering(versions, [dimension.natural], [dimension.surrogate])


def with_version_numbers(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Add `version_no`, numbering each natural key's versions from 1."""
    return in_insert_order(dimension, versions).scan(version_no=running_count())


def current_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return each natural key's current surrogate key and attributes, using the latest if several are current."""
    latest = F.max(F.struct(dimension.surrogate, *dimension.attributes)).alias("newest")
    return (
        versions.filter("is_current")
        .groupBy(dimension.natural)
        .agg(latest)
        .select(dimension.natural, "newest.*")
    )


def find_history_problems(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return one row per version and `problem`: zero_length, reversed, overlap, broken_link, wrong_flag, unchanged."""
    start = F.col("start_date")
    end = F.col("end_date")
    attributes = F.struct(*dimension.attributes)
    windowed = in_insert_order(dimension, versions).scan(
        earlier_state=previous(attributes), next_start=following(start)
    )
    is_last = F.col("next_start").isNull()
    checks = {
        "zero_length": end == start,
        "reversed": end < start,
        "broken_link": ~is_last & ~end.eqNullSafe(F.col("next_start")),
        "wrong_flag": F.col("is_current") != is_last,
        "unchanged": attributes == F.col("earlier_state"),
    }
    flagged = windowed.withColumn(
        "problem",
        F.explode(F.array(*(F.when(cond, name) for name, cond in checks.items()))),
    )

    # When sorted by start date, a version overlaps another if and only if it overlaps the next version
    # or the earlier version with the latest end date, so no self-join is needed.
    non_empty_versions = versions.filter(end.isNull() | (end > start))
    overlapping = (
        Ordering(
            non_empty_versions, [dimension.natural], ["start_date", dimension.surrogate]
        )
        .scan(
            reach=max_before(end),
            open_before=max_before(end.isNull()),
            next_start=following(start),
        )
        .filter(
            F.col("open_before")
            | (F.col("reach") > start)
            | F.coalesce(F.col("next_start") < end, ~is_last)
        )
        .withColumn("problem", F.lit("overlap"))
    )
    report_cols = [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.surrogate).alias("version_sk"),
        "problem",
        F.col(dimension.natural).alias("natural_id"),
    ]
    return (
        flagged.dropna(subset="problem")
        .select(*report_cols)
        .union(overlapping.select(*report_cols))
    )


def snapshots(
    dimension: Dimension, versions: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the dimension as of each snapshot date, using the latest version if several are valid."""
    latest = F.max(F.struct(dimension.surrogate, *dimension.attributes))
    return (
        versions.withColumn(
            "snapshot_date",
            F.explode(F.lit(sorted(set(snapshot_dates))).cast("array<date>")),
        )
        .filter(is_valid_on(F.col("snapshot_date")))
        .groupBy("snapshot_date", dimension.natural)
        .agg(latest.alias("newest"), F.count("*").alias("valid_versions"))
        .select("snapshot_date", dimension.natural, "newest.*", "valid_versions")
    )


def with_survivors(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Add `survivor`: the first surrogate key in each run of contiguous versions with identical attributes."""
    ordering = in_insert_order(dimension, versions)
    attributes = F.struct(*dimension.attributes)
    windowed = ordering.scan(
        earlier=previous(F.struct(attributes.alias("state"), "end_date"))
    )
    continues_run = (F.col("earlier.state") == attributes) & (
        F.col("earlier.end_date") == F.col("start_date")
    )
    run_start_key = F.when(continues_run, None).otherwise(F.col(dimension.surrogate))
    return ordering.scan(windowed, survivor=last_known(run_start_key)).drop("earlier")


def compact_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Merge each run from `with_survivors` into one version spanning the run, with a `versions_merged` count."""
    key = dimension.surrogate
    return (
        versions.groupBy("survivor", dimension.natural, *dimension.attributes)
        .agg(
            F.min_by("start_date", key).alias("start_date"),
            F.max_by("end_date", key).alias("end_date"),
            F.max_by("is_current", key).alias("is_current"),
            F.count("*").alias("versions_merged"),
        )
        .withColumnRenamed("survivor", key)
    )


def repair_history(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """End each version at the earliest start date of those inserted after it, dropping empty date ranges."""
    return (
        in_insert_order(dimension, versions)
        .scan(end_date=min_after("start_date"))
        .withColumn("is_current", F.col("end_date").isNull())
        .filter(F.col("is_current") | (F.col("end_date") > F.col("start_date")))
    )


def build_key_remapping(
    dimension: Dimension, sales: DataFrame, original: DataFrame, repaired: DataFrame
) -> DataFrame:
    """Map each old surrogate key and `sale_date` to the repaired version's `new_key`, with a `sale_count`.

    Sales that predate all repaired versions map to the earliest one.
    """
    natural_key = dimension.natural
    key = dimension.surrogate
    counts = (
        sales.groupBy(key, "sale_date")
        .agg(F.count("*").alias("sale_count"))
        .join(original.select(key, natural_key), key)
    )
    matched = match_versions(
        counts.withColumnRenamed(key, "old_key"), dimension, repaired, "sale_date"
    )
    earliest = repaired.groupBy(natural_key).agg(F.min(key).alias("earliest"))
    return skew_join(matched, earliest, [natural_key]).select(
        F.col("old_key").alias(key),
        "sale_date",
        F.coalesce(key, "earliest").alias("new_key"),
        "sale_count",
    )


def remap_surrogate_keys(
    sales: DataFrame,
    dimension: Dimension,
    key_mapping: DataFrame,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Replace surrogate keys with `new_key`, joining on the key and `also_by`. Unmatched sales are unchanged."""
    key = dimension.surrogate
    changed_keys = key_mapping.filter(F.col(key) != F.col("new_key")).select(
        key, *also_by, "new_key"
    )
    return (
        sales.join(changed_keys, [key, *also_by], "left")
        .withColumn(key, F.coalesce("new_key", key))
        .select(*sales.columns)
    )
