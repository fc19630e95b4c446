"""Load health reports built from the ledger of file load attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, start_of_day
from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.ordered import Ordering, following
from tillhouse.tables import FAILED, SUCCESS

# Reports truncate error messages to this length; the ledger stores the full text.
ERROR_PREVIEW_LENGTH = 300


def _failed() -> Column:
    return F.col("status") == FAILED


def _is_successful() -> Column:
    return F.col("status") == SUCCESS


def _attempt_sort_key(*payload_cols: Column | str) -> Column:
    """Build a struct that sorts attempts by `processed_at` and `id`, with optional payload columns."""
    return F.struct("processed_at", "id", *payload_cols)


def _error_preview() -> Column:
    return F.substring("error_message", 1, ERROR_PREVIEW_LENGTH).alias("error")


def _filter_completed_attempts(ledger: DataFrame) -> DataFrame:
    return ledger.filter(
        F.col("processed_at").isNotNull() & F.col("status").isin(SUCCESS, FAILED)
    )


def _outcome_counts() -> list[Column]:
    return [
        F.count_if(_is_successful()).alias("success_count"),
        F.count_if(_failed()).alias("failed_count"),
    ]


def daily_report(ledger: DataFrame, report_date: date | None = None) -> DataFrame:
    """Return one row of success and failure counts for a date, defaulting to the latest in the ledger."""
    day = (
        F.lit(report_date)
        if report_date
        else scalar_aggregate(ledger, F.max("processed_at").cast("date"))
    )
    processed_at = F.col("processed_at")
    return (
        ledger.filter(
            (processed_at >= start_of_day(day))
            & (processed_at < start_of_day(F.date_add(day, 1)))
        )
        .agg(*_outcome_counts())
        .select(day.alias("report_date"), "*")
        .withColumn("total", F.col("success_count") + F.col("failed_count"))
        .withColumn("all_ok", F.col("failed_count") == 0)
    )


def report_history(ledger: DataFrame) -> DataFrame:
    """Return load counts and the rolling 7-day failure rate for every day in the ledger's date range."""
    daily_counts = (
        ledger.dropna(subset="processed_at")
        .groupBy(day_of("processed_at").alias("day"))
        .agg(*_outcome_counts())
    )
    date_spine = daily_counts.selectExpr(
        "sequence(min(day), max(day)) AS days"
    ).selectExpr("explode(days) AS report_date")
    # Explode each day into the seven report dates it contributes to, avoiding an unpartitioned window.
    exploded_counts = daily_counts.withColumn(
        "report_date", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    is_report_date = F.col("day") == F.col("report_date")
    load_count = F.col("success_count") + F.col("failed_count")
    return (
        date_spine.join(exploded_counts, "report_date", "left")
        .groupBy("report_date")
        .agg(
            coalesce_zero(F.sum(F.when(is_report_date, F.col("success_count")))).alias(
                "success_count"
            ),
            coalesce_zero(F.sum(F.when(is_report_date, F.col("failed_count")))).alias(
                "failed_count"
            ),
            coalesce_zero(F.sum(F.when(is_report_date, load_count))).alias("total"),
            safe_divide(F.sum("failed_count"), F.sum(load_count)).alias(
                "failure_rate_7d"
            ),
        )
    )


def retry_outcomes(ledger: DataFrame) -> DataFrame:
    """Return attempt counts, time to recovery and latest status for each file that has ever failed."""
    attempts = _filter_completed_attempts(ledger).dropna(subset="file_name")
    first_failures = (
        attempts.filter(_failed())
        .groupBy("file_name")
        .agg(F.min(_attempt_sort_key()).alias("first_failure"))
    )
    is_recovery = _is_successful() & (_attempt_sort_key() > F.col("first_failure"))
    first_failed_at = F.min("first_failure.processed_at")
    recovered_at = F.min(F.when(is_recovery, F.col("processed_at")))
    return (
        skew_join(attempts, first_failures, ["file_name"], "inner")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_failed()).alias("failures"),
            first_failed_at.alias("first_failed_at"),
            recovered_at.alias("recovered_at"),
            (recovered_at - first_failed_at).cast("bigint").alias("seconds_to_recover"),
            F.max(_attempt_sort_key("status"))["status"].alias("last_status"),
            F.max(F.when(_failed(), _attempt_sort_key(_error_preview())))[
                "error"
            ].alias("last_error"),
        )
    )


def failure_streaks(ledger: DataFrame, min_failures: int) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive failures across all files.

    Failures are grouped into streaks by the next successful attempt.
    """
    return (
        Ordering(_filter_completed_attempts(ledger), [], ["processed_at", "id"])
        .scan(recovery=following(F.when(_is_successful(), _attempt_sort_key())))
        .filter(_failed())
        .groupBy("recovery")
        .agg(
            F.min(_attempt_sort_key())["id"].alias("first_id"),
            F.min("processed_at").alias("started_at"),
            F.max("processed_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("file_name").alias("file_count"),
        )
        .filter(F.col("failures") >= min_failures)
        .withColumn("recovered_at", F.col("recovery.processed_at"))
        .drop("recovery")
    )


def hourly_alerts(ledger: DataFrame) -> DataFrame:
    """Return counts and the latest failure for each clock hour with failures. Supports streaming input."""
    hour_start = F.timestamp_add(
        "HOUR", F.hour("processed_at"), day_of("processed_at").cast("timestamp_ntz")
    )
    last_failure = F.max(
        F.when(_failed(), _attempt_sort_key("file_name", _error_preview()))
    ).alias("last_failure")
    return (
        _filter_completed_attempts(ledger)
        .groupBy(hour_start.alias("hour_start"))
        .agg(*_outcome_counts(), last_failure)
        .filter("failed_count > 0")
        .select(
            "hour_start",
            "failed_count",
            "success_count",
            safe_divide(
                "failed_count", F.col("failed_count") + F.col("success_count")
            ).alias("failure_rate"),
            F.col("last_failure.file_name").alias("last_file"),
            F.col("last_failure.error").alias("last_error"),
        )
    )
