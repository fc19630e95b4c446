"""Cumulative totals and ABC (Pareto) classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import divide_rounded
from tillhouse.operators.joins import skew_join

# Inclusive upper bounds on cumulative revenue share, in percent, for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def cumulative_levels(
    df: DataFrame, within: Sequence[str], amount_col: str, weight: str
) -> DataFrame:
    """Return the cumulative `weight` for each distinct amount in each `within` group.

    `below` is the total weight of all smaller amounts, and `whole` is the group total.

    A single running sum would sort all amounts in one task. Instead, amounts are bucketed into bands by
    square root, summed within each band, and offset by the totals of the lower bands. Both windows stay
    small for any distribution: amounts totaling 10^14 span at most 70,000 bands, each with fewer than
    two million distinct values, because low bands are narrow and few amounts can be high.
    """
    band_keys = [*within, "band"]
    band_window = Window.partitionBy(*band_keys)
    group_window = Window.partitionBy(*within)
    levels = (
        df.groupBy(*within, amount_col)
        .agg(F.sum(weight).alias("level"))
        .withColumn("band", F.expr(f"floor(sqrt(greatest({amount_col}, 0)))"))
        .withColumn(
            "below_in_band",
            F.sum("level").over(band_window.orderBy(amount_col)) - F.col("level"),
        )
    )
    offsets = (
        levels.groupBy(*band_keys)
        .agg(F.sum("level").alias("level"))
        .select(
            *band_keys,
            (F.sum("level").over(group_window.orderBy("band")) - F.col("level")).alias(
                "below_band"
            ),
            F.sum("level").over(group_window).alias("whole"),
        )
    )
    return levels.join(offsets, band_keys).selectExpr(
        *within, amount_col, "below_band + below_in_band AS below", "whole"
    )


def with_abc_classes(items: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `running_share` and `abc_category` based on `revenue`, separately for each `within` group.

    An item's share is the revenue of all items earning at least as much, divided by the total, so ties
    get the same class. Classification uses the unrounded share. `items` is scanned more than once,
    so it should be materialized.
    """
    abc_category = f"""
        CASE
            WHEN top * 100 <= whole * {CLASS_A_PERCENT} THEN 'A'
            WHEN top * 100 <= whole * {CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END"""
    classes = (
        cumulative_levels(items, within, "revenue", weight="revenue")
        .withColumn("top", F.expr("whole - below"))
        .withColumn(
            "running_share", divide_rounded("top", "whole", 4).cast("decimal(5,4)")
        )
        .selectExpr(
            *within, "revenue", "running_share", f"{abc_category} AS abc_category"
        )
    )
    return skew_join(items, classes, ["revenue", *within])
