"""Tests for the ML models: holdout accuracy, data leakage and edge-case sales histories."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.building import make_product, read_rows, make_sale, write_tables
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_tuples,
)
from tillhouse.analytics.star import aggregate_daily_customer_sales
from tillhouse.models import repeat_purchase, segments
from tillhouse.plans import learning
from tillhouse.sources.store import read_table, read_tables
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES

STAR_SALES = """
    SELECT customer_id, product_id, sale_date, max(sale_date) OVER () - 90 AS cutoff
    FROM fact_sales JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
"""


@pytest.fixture(scope="module")
def large_sample(samples) -> str:
    return f"{samples}/sf0.1"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_beats_recency_is_calibrated_and_round_trips(
    spark, large_sample, tmp_path
):
    predictions_df = learning.predict_repeat_purchase(
        spark, large_sample, target=str(tmp_path)
    )
    expected_sql = f"""
        SELECT customer_id, min(cutoff - sale_date) FILTER (sale_date <= cutoff) AS recency_days,
               bool_or(sale_date > cutoff) AS bought_again
        FROM ({STAR_SALES}) GROUP BY customer_id HAVING recency_days IS NOT NULL
    """
    assert_same_rows(
        predictions_df.drop("probability"), query_duckdb(expected_sql, large_sample)
    )
    scores = predictions_df.toPandas()
    recency_auc = compute_roc_auc(-scores.recency_days, scores.bought_again)
    assert compute_roc_auc(scores.probability, scores.bought_again) > recency_auc
    assert scores.probability.mean() == pytest.approx(
        scores.bought_again.mean(), abs=0.08
    )

    daily_sales_df = aggregate_daily_customer_sales(
        *read_tables(spark, large_sample, SALES, CUSTOMERS)
    )
    model = read_table(spark, str(tmp_path), repeat_purchase.COEFFICIENTS)
    rescored_df = repeat_purchase.score(
        daily_sales_df,
        model,
        query_duckdb(f"{STAR_SALES} LIMIT 1", large_sample)[0]["cutoff"],
    )
    assert_same_rows(
        rescored_df.select(*predictions_df.columns), collect_rows(predictions_df)
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, sample, tmp_path
):
    segmented_df = learning.segment_customers(spark, sample, target=str(tmp_path))
    rfm_sql = """
        SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
               count(*) AS sale_count, sum(amount) AS revenue
        FROM fact_sales JOIN dim_customer USING (customer_sk) GROUP BY customer_id
    """
    assert_same_rows(segmented_df.drop("segment"), query_duckdb(rfm_sql, sample))
    customers = segmented_df.toPandas()
    features = np.log1p(customers[list(segments.RFM_MEASURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()

    model = read_table(spark, str(tmp_path), segments.CENTROIDS)
    assert_same_rows(
        segments.assign_segments(segmented_df.drop("segment"), model),
        collect_rows(segmented_df),
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_recommendations_exclude_past_purchases_and_beat_best_seller_baseline(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in query_duckdb(STAR_SALES, source):
        (train if row["sale_date"] <= row["cutoff"] else holdout)[
            row["customer_id"]
        ].add(row["product_id"])
    buyer_counts = Counter(
        product_id for products in train.values() for product_id in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    recommendations = defaultdict(list)
    for customer_id, *recommendation in collect_sorted_tuples(
        learning.recommend_products(spark, source)
    ):
        recommendations[customer_id].append(recommendation)

    hits = best_seller_hits = 0
    assert recommendations.keys() <= train.keys()
    for customer_id, purchased in train.items():
        ranks, products, scores = (
            [row[index] for row in recommendations[customer_id]] for index in range(3)
        )
        assert ranks == list(range(1, min(10, len(buyer_counts) - len(purchased)) + 1))
        assert len(set(products) - purchased) == len(products) and scores == sorted(
            scores, reverse=True
        )
        hits += len(holdout[customer_id] & set(products))
        best_seller_hits += len(
            holdout[customer_id]
            & set(islice((p for p in best_sellers if p not in purchased), 10))
        )
    if tables == "large_sample":
        assert hits > best_seller_hits


def estimate_elasticity_mle(versions: pd.DataFrame) -> float | None:
    """Estimate elasticity by ternary search on the Poisson likelihood, profiling out each product's intercept."""
    versions = versions[versions.groupby("product_id").units.transform("sum") > 0]
    if not (versions.groupby("product_id").price.nunique() > 1).any():
        return None
    product_index = pd.factorize(versions.product_id)[0]
    units = versions.units.to_numpy(float)

    def log_likelihood(elasticity: float) -> float:
        exposure = versions.days.to_numpy() * versions.price.to_numpy() ** elasticity
        mean = (
            exposure
            * (
                np.bincount(product_index, units) / np.bincount(product_index, exposure)
            )[product_index]
        )
        return (units * np.log(mean) - mean).sum()

    low, high = -10.0, 10.0
    for _ in range(60):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return low


def test_elasticities_maximise_the_likelihood(spark, source):
    versions_sql = """
        SELECT category, product_id, price::DOUBLE AS price, coalesce(units, 0) AS units,
               coalesce(end_date::DATE, DATE '2025-01-01') - start_date::DATE AS days
        FROM dim_product LEFT JOIN (SELECT product_sk, sum(quantity) AS units FROM fact_sales GROUP BY ALL)
        USING (product_sk) WHERE days >= 1
    """
    versions = pd.DataFrame(
        query_duckdb(versions_sql, source),
        columns=["category", "product_id", "price", "units", "days"],
    )
    expected = [
        (
            category,
            len(rows),
            rows.product_id.nunique(),
            rows.units.sum(),
            estimate_elasticity_mle(rows),
        )
        for category, rows in versions.groupby("category")
    ]
    assert collect_sorted_tuples(learning.fit_price_elasticity(spark, source)) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_elasticity_is_clamped_to_bounds_and_null_without_sales(spark, tmp_path):
    units_at_10_and_20 = {
        "cheap only": (5, 0),
        "dear only": (0, 5),
        "quartered": (8, 2),
        "unsold": (0, 0),
    }
    products, sales = [], []
    for category, units_sold in units_at_10_and_20.items():
        for price, units in zip((10, 20), units_sold):
            key = len(products)
            products.append(
                make_product(
                    key,
                    category=category,
                    price=Decimal(price),
                    end_date=datetime(2021, 1, 1),
                )
            )
            sales += [make_sale(key, product_sk=key, quantity=units)] if units else []
    elasticities_df = learning.fit_price_elasticity(
        spark, write_tables(tmp_path, {PRODUCTS: products, SALES: sales})
    )
    expected = {"cheap only": -10, "dear only": 10, "quartered": -2, "unsold": None}
    assert dict(
        collect_sorted_tuples(elasticities_df, "category", "elasticity")
    ) == pytest.approx(expected, abs=1e-6)


def test_forecast_beats_four_week_mean_baseline(spark, large_sample):
    forecast = learning.forecast_category_demand(spark, large_sample).toPandas()
    assert (
        len(forecast) == 28 * forecast.category.nunique()
        and (forecast.forecast_units >= 0).all()
    )
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis="rows")
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_forecast_actuals_and_baseline_match_reference_query(spark, request, tables):
    expected_sql = """
        WITH sold AS (SELECT category, sale_date, quantity, max(sale_date) OVER () - 28 AS cutoff
                      FROM fact_sales JOIN dim_product USING (product_sk))
        SELECT category, cutoff + ahead::INT AS sale_date,
               coalesce(sum(quantity) FILTER (sale_date = cutoff + ahead::INT), 0) AS actual_units,
               coalesce(sum(quantity) FILTER (sale_date BETWEEN cutoff - 27 AND cutoff), 0) / 28 AS baseline_units
        FROM sold, range(1, 29) AS days(ahead) GROUP BY ALL HAVING bool_or(sale_date <= cutoff)
    """
    source = request.getfixturevalue(tables)
    forecast_df = learning.forecast_category_demand(spark, source)
    assert_same_rows(
        forecast_df.drop("forecast_units"), query_duckdb(expected_sql, source)
    )


@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (learning.predict_repeat_purchase, ["bought_again"]),
        (learning.recommend_products, []),
        (learning.forecast_category_demand, ["actual_units"]),
    ],
)
def test_holdout_sales_do_not_leak_into_models(spark, awkward, tmp_path, job, truth):
    tables = {
        table: read_rows(awkward, table) for table in (SALES, CUSTOMERS, PRODUCTS)
    }
    last_day: date = query_duckdb(f"{STAR_SALES} LIMIT 1", awkward)[0][
        "cutoff"
    ] + timedelta(90)
    copies = enumerate(tables[SALES][:300])
    tables[SALES] += [
        row | {"sale_id": key, "transaction_id": f"x{key}", "sale_date": last_day}
        for key, row in copies
    ]
    with_extra_holdout_df = job(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        with_extra_holdout_df.drop(*truth),
        collect_rows(job(spark, awkward).drop(*truth)),
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.predict_repeat_purchase,
        learning.segment_customers,
        learning.recommend_products,
        learning.forecast_category_demand,
    ],
)
def test_empty_sales_history_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
