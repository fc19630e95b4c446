"""Data quality audits for staging and warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_on
from tillhouse.functions.money import MONEY_TYPE, ONE_CENT, line_amount, coalesce_zero
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.ordered import Ordering, sum_before, sum_onward
from tillhouse.operators.quality import (
    EMAIL_FORMAT,
    ID_PRESENT,
    MIN_PRICE,
    PRICE_MIN,
    QUANTITY_RANGE,
    Rule,
)
from tillhouse.sources.folders import materialize
from tillhouse.tables import CUSTOMERS, FAILED, PRODUCTS, SALES, SUCCESS

# Maps each violation count column to its quality gate rule.
VIOLATION_COUNT_RULES = {
    "bad_emails": EMAIL_FORMAT,
    "bad_prices": PRICE_MIN,
    "bad_quantities": QUANTITY_RANGE,
}


def quality_by_day(staged_df: DataFrame) -> DataFrame:
    """Evaluate the staging quality rules per transaction date and flag the latest date."""
    latest_date = scalar_aggregate(staged_df, F.max("transaction_date"))
    return (
        staged_df.groupBy("transaction_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(ID_PRESENT.broken()).alias("null_ids"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            *(
                F.count_if(rule.broken()).alias(name)
                for name, rule in VIOLATION_COUNT_RULES.items()
            ),
        )
        .withColumn("success", F.greatest("null_ids", *VIOLATION_COUNT_RULES) == 0)
        .withColumn(
            "is_latest",
            F.coalesce(F.col("transaction_date") == latest_date, F.lit(False)),
        )
    )


def results_by_rule(runs_df: DataFrame, *run_columns: str) -> DataFrame:
    """Return one row per validation run and rule, with `run_columns` and the run's overall success flag."""
    return runs_df.selectExpr(
        *run_columns,
        "inline(results)",
        "forall(results, result -> result.success) AS suite_success",
    )


def rule_trends(runs_df: DataFrame) -> DataFrame:
    """Return `results_by_rule` with a `trend` against the previous run, or null if that run lacks the rule.

    Run numbers are consecutive, so a self-join finds the previous run without sorting a rule's history in one task.
    """
    results_df = results_by_rule(runs_df, "run_no", "source")
    previous_df = results_df.selectExpr(
        "run_no + 1 AS run_no", "rule_name", "success AS before"
    )
    trend_sql = "CASE WHEN success = before THEN 'same' WHEN before THEN 'broke' WHEN NOT before THEN 'recovered' END"
    return (
        results_df.join(previous_df, ["run_no", "rule_name"], "left")
        .withColumn("trend", F.expr(trend_sql))
        .drop("before")
    )


def constraint_report(
    sales: DataFrame, customers: DataFrame, products: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Report rows checked and violations for the unique, foreign key, not-null and check constraints."""
    status_rule = Rule("status_known", "in_set", "status", values=(SUCCESS, FAILED))
    checks = [
        _check_rows(
            sales,
            fact_not_null=_has_nulls(SALES.columns),
            fact_positive=(F.col("amount") < ONE_CENT) | (F.col("quantity") < 1),
        ),
        _check_unique("transaction_unique", sales, "transaction_id"),
        _check_reference("customer_exists", sales, customers, "customer_sk"),
        _check_reference("product_exists", sales, products, "product_sk"),
        _check_rows(customers, customer_not_null=_has_nulls(CUSTOMERS.columns)),
        _check_unique(
            "customer_one_current", customers, "customer_id", among="is_current"
        ),
        _check_rows(
            products,
            product_not_null=_has_nulls(PRODUCTS.columns),
            price_min=PRICE_MIN.broken(),
        ),
        _check_unique(
            "product_one_current", products, "product_id", among="is_current"
        ),
        _check_rows(
            ledger_df,
            status_known=status_rule.broken(),
            ledger_complete=_has_nulls(["file_name", "status", "processed_at"]),
        ),
    ]
    report_df = reduce(DataFrame.union, checks).toDF(
        "check_name", "checked", "violations"
    )
    return report_df.withColumn("passed", F.col("violations") == 0)


def _has_nulls(columns: Sequence[str]) -> Column:
    """Test whether any of `columns` is null, ignoring `end_date` because it is null for open versions."""
    return F.expr(
        " OR ".join(f"{name} IS NULL" for name in columns if name != "end_date")
    )


def _check_rows(df: DataFrame, **violation_conditions: Column) -> DataFrame:
    """Return one result row per named violation condition, computed in a single pass."""
    results = (
        F.struct(F.lit(name), F.count("*"), F.count_if(condition))
        for name, condition in violation_conditions.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _check_unique(
    check_name: str, df: DataFrame, key: str, among: str = "true"
) -> DataFrame:
    """Count rows with a duplicate non-null key, considering only those that match the SQL predicate `among`."""
    key_count = F.count_if(F.expr(among) & F.col(key).isNotNull())
    key_counts_df = df.groupBy(key).agg(
        F.count("*").alias("count"), F.when(key_count > 1, key_count).alias("offending")
    )
    return key_counts_df.agg(
        F.lit(check_name),
        coalesce_zero(F.sum("count")),
        coalesce_zero(F.sum("offending")),
    )


def _check_reference(
    check_name: str, df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count rows whose foreign key is missing from `parent_df`. Only distinct keys are joined."""
    key_counts_df = (
        df.groupBy(key)
        .count()
        .join(parent_df.select(key, F.lit(True).alias("found")).distinct(), key, "left")
    )
    orphan_count = F.when(F.col("found").isNull(), F.col("count"))
    return key_counts_df.agg(
        F.lit(check_name),
        coalesce_zero(F.sum("count")),
        coalesce_zero(F.sum(orphan_count)),
    )


def find_inconsistent_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales whose amount is not list price times quantity, or whose dimension versions are not valid on the sale date."""
    validity_columns = ["start_date", "end_date"]
    is_version_valid = F.coalesce(is_valid_on(F.col("sale_date")), F.lit(False))
    return (
        sales.join(
            customers.select("customer_sk", *validity_columns), "customer_sk", "left"
        )
        .withColumn("customer_valid", is_version_valid)
        .drop(*validity_columns)
        .join(
            products.select("product_sk", "price", *validity_columns),
            "product_sk",
            "left",
        )
        .select(
            "sale_id",
            "transaction_id",
            "amount",
            line_amount().cast(MONEY_TYPE).alias("expected_amount"),
            (F.col("amount") - line_amount()).cast(MONEY_TYPE).alias("difference"),
            "customer_valid",
            is_version_valid.alias("product_valid"),
        )
        .filter("difference != 0 OR NOT customer_valid OR NOT product_valid")
    )


def find_price_outliers(
    staged_df: DataFrame, factor: int = 3, min_rows: int = 3
) -> DataFrame:
    """Return staged rows whose price is more than `factor` times above or below their product's median.

    The exact lower median is computed from row counts per distinct price, so a high-volume product's rows
    are never shuffled into a single partition.
    """
    price = F.col("price")
    median_price = F.col("usual_price")
    prices_df = (
        staged_df.select("raw_id", "product_id", "price")
        .dropna()
        .filter(price >= MIN_PRICE)
    )
    medians_df = (
        Ordering(
            materialize(prices_df.groupBy("product_id", "price").count()),
            ["product_id"],
            ["price"],
        )
        .scan(cheaper=sum_before("count"), not_cheaper=sum_onward("count"))
        .groupBy("product_id")
        .agg(
            F.max(F.when(coalesce_zero("cheaper") < F.col("not_cheaper"), price)).alias(
                "usual_price"
            ),
            F.sum("count").alias("product_rows"),
        )
        .filter(F.col("product_rows") >= min_rows)
    )
    direction = F.when(price * factor < median_price, "low").when(
        price > median_price * factor, "high"
    )
    flagged_df = skew_join(prices_df, medians_df, ["product_id"], "inner").withColumn(
        "direction", direction
    )
    return flagged_df.filter("direction IS NOT NULL")
