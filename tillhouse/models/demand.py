"""Daily demand forecast per category: recent level times a weekday factor times last year's seasonal factor.

Weekday and seasonal factors are noisy for low-volume categories, so both are shrunk toward the pooled
estimates across all categories.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import DAYS_PER_TRADING_YEAR
from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.joins import scalar_aggregate

# Units sold at which a category's own estimate and the pooled estimate have equal weight.
POOLING_UNITS = 2000
# Damping exponent for the seasonal factor, since part of last year's change was noise.
SEASON_DAMPING = 0.8


def forecast(daily_sales: DataFrame, first_day: Column, horizon_days: int) -> DataFrame:
    """Forecast each category for `horizon_days` starting at `first_day`, using only earlier sales.

    `daily_sales` has `category`, `sale_date` and `units`. `baseline_units` is the daily mean over the
    `horizon_days` before `first_day`, and `forecast_units` is the model's prediction.
    """
    history = daily_sales.withColumn("first_day", first_day).filter(
        "sale_date < first_day"
    )
    age_days = F.date_diff("first_day", "sale_date")

    def sum_units_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("units"))))

    year_days = DAYS_PER_TRADING_YEAR
    aggregates = F.struct(
        F.sum("units").alias("all_units"),
        F.array(
            *(sum_units_where(F.weekday("sale_date") == day) for day in range(7))
        ).alias("weekdays"),
        sum_units_where(age_days <= horizon_days).alias("recent"),
        sum_units_where(
            age_days.between(year_days + 1, year_days + horizon_days)
        ).alias("recent_last_year"),
        sum_units_where(
            age_days.between(year_days - horizon_days + 1, year_days)
        ).alias("ahead_last_year"),
        F.max(age_days).alias("days_known"),
    )
    categories = history.groupBy("category", "first_day").agg(aggregates.alias("own"))
    categories = categories.withColumn("pool", scalar_aggregate(history, aggregates))
    category_stats = F.col("own")
    pooled_stats = F.col("pool")

    def shrink_ratio(
        numerator: Callable[[Column], Column], denominator: str, min_days: int
    ) -> Column:
        """Shrink a category's ratio toward the pooled ratio. Return null with fewer than `min_days` of history."""
        blended = (
            numerator(category_stats)
            + POOLING_UNITS
            * safe_divide(numerator(pooled_stats), pooled_stats[denominator])
        ) / (category_stats[denominator] + POOLING_UNITS)
        return F.when(pooled_stats["days_known"] >= min_days, blended)

    weekday_factor = 7 * shrink_ratio(
        lambda stats: stats["weekdays"][F.weekday("sale_date")], "all_units", 28
    )
    seasonal_factor = shrink_ratio(
        lambda stats: stats["ahead_last_year"],
        "recent_last_year",
        year_days + horizon_days,
    )
    baseline = category_stats["recent"] / horizon_days
    forecast_units = (
        baseline
        * F.coalesce(weekday_factor, F.lit(1.0))
        * F.coalesce(seasonal_factor**SEASON_DAMPING, F.lit(1.0))
    )
    forecast_dates = F.sequence("first_day", F.date_add("first_day", horizon_days - 1))
    return categories.withColumn("sale_date", F.explode(forecast_dates)).select(
        "category",
        "sale_date",
        baseline.alias("baseline_units"),
        forecast_units.alias("forecast_units"),
    )
