"""Price elasticity per category, estimated by Poisson maximum likelihood with product fixed effects.

Units are Poisson with mean level * days * price^b. Given b, each product's optimal level has a closed
form, and the profile log-likelihood is concave in b. Its derivative is the negative sum, over products, of
units times the difference between the expected and observed unit-weighted mean log price.
Each pass evaluates the derivative on a grid of b values for all categories at once and narrows each
category's bracket to the interval containing the root. Unlike Newton's method, this cannot diverge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import Folder, materialize

MAX_ABS_ELASTICITY = 10.0
# Three passes narrow the bracket to 0.001; linear interpolation then locates the root to about 1e-7.
CELLS, PASSES = 28, 3


def fit_elasticities(versions: DataFrame) -> DataFrame:
    """Fit one elasticity per category from versions with `category`, `product_id`, `price`, `days` and `units`.

    `elasticity` is null if no product in the category has both sales and at least two distinct prices.
    """
    with Folder.temporary(versions.sparkSession) as temp_dir:
        versions = materialize(
            versions.select("category", "product_id", "price", "days", "units"),
            temp_dir,
        )
        observations = materialize(_select_informative_versions(versions), temp_dir)
        bracketed = observations.withColumns(
            {"low": F.lit(-MAX_ABS_ELASTICITY), "high": F.lit(MAX_ABS_ELASTICITY)}
        )
        for _ in range(PASSES):
            brackets = materialize(_bracket_optimum(bracketed), temp_dir)
            bracketed = skew_join(observations, brackets, ["category"], "inner")
        category_stats = versions.groupBy("category").agg(
            F.count("*").alias("version_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.sum("units").alias("total_units"),
        )
        return materialize(
            category_stats.join(
                brackets.select("category", "elasticity"), "category", "left"
            )
        )


def _select_informative_versions(versions: DataFrame) -> DataFrame:
    """Return the versions of products with both sales and price variation, with a centred `log_price`."""
    product_keys = ["category", "product_id"]
    log_price = F.log(F.col("price").cast("double"))
    sold_log_price = F.when(F.col("units") > 0, log_price)
    mean_log_price = F.try_divide(F.sum(F.col("units") * log_price), F.sum("units"))
    products = versions.groupBy(*product_keys).agg(
        F.sum("units").alias("product_units"),
        (F.min("price") < F.max("price")).alias("repriced"),
        # Clamp the mean so it is exact when all units sold at one price; rounding error would create a spurious root.
        F.greatest(
            F.min(sold_log_price), F.least(F.max(sold_log_price), mean_log_price)
        ).alias("centre"),
    )
    informative = skew_join(
        versions,
        products.filter("repriced AND product_units > 0"),
        product_keys,
        "inner",
    )
    return informative.select(
        *product_keys,
        "product_units",
        "days",
        (log_price - F.col("centre")).alias("log_price"),
    )


def _bracket_optimum(observations: DataFrame) -> DataFrame:
    """Narrow each category's `low` and `high` to the grid interval with the optimum and interpolate `elasticity`."""
    low = F.col("low")
    high = F.col("high")
    slope = F.col("slope")

    def build_trial_sql(grid_index: int) -> str:
        trial = f"low + (high - low) * {grid_index} / {CELLS}"
        weight = f"days * exp(({trial}) * log_price)"
        return f"struct({trial} AS trial, sum({weight} * log_price) / sum({weight}) AS expected)"

    slopes = (
        observations.groupBy("product_id", "category", "product_units", "low", "high")
        .agg(
            F.expr(f"array({', '.join(map(build_trial_sql, range(CELLS + 1)))})").alias(
                "trials"
            )
        )
        .select("category", "product_units", F.inline("trials"))
        .groupBy("category", "trial")
        .agg((-F.sum(F.col("product_units") * F.col("expected"))).alias("slope"))
    )
    point = F.struct("trial", "slope")
    last_positive = F.max(F.when(slope > 0, point))
    first_nonpositive = F.min(F.when(slope <= 0, point))
    # If the slope never changes sign, both endpoints collapse to the search boundary.
    endpoints = [
        F.coalesce(last_positive, first_nonpositive).alias("left"),
        F.coalesce(first_nonpositive, last_positive).alias("right"),
    ]
    root_fraction = F.coalesce(
        F.try_divide("left.slope", F.col("left.slope") - F.col("right.slope")),
        F.lit(0.0),
    )
    return (
        slopes.groupBy("category")
        .agg(*endpoints)
        .withColumns({"low": F.col("left.trial"), "high": F.col("right.trial")})
        .select(
            "category",
            "low",
            "high",
            (low + (high - low) * root_fraction).alias("elasticity"),
        )
    )
