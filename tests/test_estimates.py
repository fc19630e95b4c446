"""Tests that approximate reports match the exact results within their stated error bounds."""

from decimal import Decimal

import pytest

from tests.building import make_customer, make_sale
from tests.comparing import collect_rows, query_duckdb, collect_sorted_tuples
from tillhouse.analytics.estimates import classify_customers_abc
from tillhouse.plans import reports
from tillhouse.tables import CUSTOMERS, SALES


def test_customer_counts_are_within_tolerance_at_every_grain(spark, source):
    exact_sql = """
        SELECT ['category_month', 'category', 'month', 'all'][grouping(category, sale_month) + 1] AS grain,
               category, sale_month, count(*) AS sale_count, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS sale_month FROM fact_sales)
        JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
        GROUP BY CUBE (category, sale_month) HAVING count(*) > 0
    """
    expected = {
        tuple(row.values())[:-1]: row["customers"]
        for row in query_duckdb(exact_sql, source)
    }
    estimated = {
        row[:-1]: row[-1]
        for row in collect_sorted_tuples(
            reports.estimate_customer_counts(spark, source)
        )
    }
    assert estimated == pytest.approx(expected, rel=0.03, abs=1)


def test_amount_quantiles_are_within_rank_error_bound(spark, source):
    exact_sql = """
        SELECT category, list(amount ORDER BY amount) AS amounts
        FROM fact_sales JOIN dim_product USING (product_sk) GROUP BY category
    """
    amounts_by_category = {
        row["category"]: row["amounts"] for row in query_duckdb(exact_sql, source)
    }
    quantiles = collect_rows(reports.approx_amount_quantiles(spark, source))
    assert len(quantiles) == 6 * len(amounts_by_category)
    for row in quantiles:
        sorted_amounts = amounts_by_category[row["category"]]
        ranks = [
            rank
            for rank, amount in enumerate(sorted_amounts, start=1)
            if amount == row["approx_amount"]
        ]
        assert row["sale_count"] == len(sorted_amounts)
        assert (
            min(abs(rank - row["pct"] * len(sorted_amounts) / 100) for rank in ranks)
            <= 1 + len(sorted_amounts) / 1000
        )


def test_customer_abc_classes_are_exact_except_near_thresholds(spark, source):
    exact_sql = """
        SELECT customer_id, sum(amount) AS revenue,
               sum(revenue) OVER (ORDER BY revenue DESC) / sum(revenue) OVER () AS share
        FROM fact_sales JOIN dim_customer USING (customer_sk) GROUP BY customer_id
    """
    cumulative_shares = {
        (row["customer_id"], row["revenue"]): row["share"]
        for row in query_duckdb(exact_sql, source)
    }
    classes = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            reports.estimate_customer_abc_classes(spark, source)
        )
    }
    assert classes.keys() == cumulative_shares.keys()
    for key, share in cumulative_shares.items():
        assert classes[key] in {
            "ABC"[(bound > 0.80) + (bound > 0.95)]
            for bound in (share - 0.005, share + 0.005)
        }


def test_customer_abc_classification_handles_nearly_equal_revenues(spark):
    sales = [
        make_sale(key, customer_sk=key, amount=Decimal(1_000_000 + key) / 100)
        for key in range(1000)
    ]
    customers = [make_customer(key, f"c{key}") for key in range(1000)]
    classified_df = classify_customers_abc(
        SALES.of(spark, sales), CUSTOMERS.of(spark, customers)
    )
    labels = [
        label
        for _, label in collect_sorted_tuples(classified_df, "revenue", "abc_category")
    ]
    assert labels == sorted(labels, reverse=True)
    assert [labels.count(label) for label in "ABC"] == pytest.approx(
        [800, 150, 50], abs=5
    )
