"""Repeat purchase probability: logistic regression on purchase history features.

Training uses no data after the cutoff. Features are computed as of one horizon before the cutoff,
and the label is whether the customer bought between that date and the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import log1p

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import Folder, materialize
from tillhouse.tables import Table

COEFFICIENTS = Table(
    "repeat_purchase_model", "term string, coefficient double", key=("term",)
)
INTERCEPT = "intercept"


def _features() -> dict[str, Column]:
    overdue_ratio = (
        F.col("recency_days") * F.col("purchase_days") / (F.col("tenure_days") + 30)
    )
    return {
        "recency": F.log1p("recency_days"),
        "recency_years": F.col("recency_days") / 365,
        "tenure": F.log1p("tenure_days"),
        "frequency": F.log1p("purchase_days"),
        "last_quarter": F.log1p("days_in_quarter"),
        "last_year": F.log1p("days_in_year"),
        "overdue": F.log1p(overdue_ratio),
    }


def build_customer_histories(daily_sales: DataFrame, as_of: date) -> DataFrame:
    """Summarize each customer's purchases up to `as_of` from the output of `star.aggregate_daily_customer_sales`.

    `bought_again` flags a later sale in `daily_sales`; no other column uses data after `as_of`.
    """
    age_days = F.when(
        F.col("sale_date") <= as_of, F.date_diff(F.lit(as_of), "sale_date")
    )
    return (
        daily_sales.groupBy("customer_id")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("purchase_days"),
            F.count_if(age_days < 90).alias("days_in_quarter"),
            F.count_if(age_days < 365).alias("days_in_year"),
            F.bool_or(age_days.isNull()).alias("bought_again"),
        )
        .filter("purchase_days > 0")
    )


def train(daily_sales: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Fit the model on sales up to `cutoff` and return its rows for `COEFFICIENTS`."""
    spark = daily_sales.sparkSession
    features = _features()
    examples = build_customer_histories(
        daily_sales.filter(F.col("sale_date") <= cutoff),
        cutoff - timedelta(horizon_days),
    ).select(
        F.array(*features.values()).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    # Two synthetic examples act as a prior: a customer last seen today who returns, and one last seen a year ago
    # who does not. They keep the fit well-defined when the history is too short to contain both classes.
    churned_features = {"recency": log1p(365), "recency_years": 1.0}
    prior = [
        {"features": [0.0] * len(features), "label": 1.0},
        {
            "features": [churned_features.get(name, 0.0) for name in features],
            "label": 0.0,
        },
    ]
    examples = examples.union(
        Table("prior", "features array<double>, label double").of(spark, prior)
    )
    # With so few features, reweighted least squares needs far fewer passes over the data than a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3
    )
    with Folder.temporary(spark) as temp_dir:
        training_data = materialize(examples, temp_dir)
        model = regression.fit(
            training_data.withColumn("features", array_to_vector(F.col("features")))
        )
    terms = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
    return COEFFICIENTS.of(
        spark, [{"term": term, "coefficient": value} for term, value in terms.items()]
    )


def score(daily_sales: DataFrame, model: DataFrame, as_of: date) -> DataFrame:
    """Return customer histories at `as_of`, with the repeat purchase `probability` predicted by a stored model."""
    weights = dict(model.select(*COEFFICIENTS.columns).collect())
    log_odds = sum(
        (feature * weights[name] for name, feature in _features().items()),
        F.lit(weights[INTERCEPT]),
    )
    return build_customer_histories(daily_sales, as_of).withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )
