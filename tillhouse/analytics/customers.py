"""Customer reports. Customers are identified by `customer_id`, combining sales across all dimension versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.star import (
    aggregate_daily_customer_sales,
    aggregate_customer_sales,
    aggregate_sales,
    with_sales_metrics,
)
from tillhouse.functions.dates import start_of_month, months_apart
from tillhouse.functions.money import (
    MONEY_TYPE,
    to_money,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import CUSTOMER
from tillhouse.operators.joins import skew_join, scalar_aggregate
from tillhouse.operators.ordered import (
    Ordering,
    last_known,
    previous,
    running_count,
    running_sum,
)
from tillhouse.operators.pareto import cumulative_levels
from tillhouse.operators.upkeep import current_versions, in_insert_order
from tillhouse.sources.folders import materialize


def purchase_sequence(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each sale with its per-customer purchase number, days since the previous purchase, and running revenue."""
    customer_sales_df = sales.join(customers, "customer_sk").select(
        "sale_id", "customer_id", "sale_date", "amount"
    )
    return (
        Ordering(
            materialize(customer_sales_df), ["customer_id"], ["sale_date", "sale_id"]
        )
        .scan(
            purchase_number=running_count(),
            previous_date=previous("sale_date"),
            spent=running_sum("amount"),
        )
        .select(
            "sale_id",
            "customer_id",
            "sale_date",
            "purchase_number",
            F.date_diff("sale_date", "previous_date").alias("days_since_previous"),
            F.col("spent").cast(MONEY_TYPE).alias("running_revenue"),
        )
    )


def _active_months(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer and month with sales, including the customer's first and previous active month."""
    customer_window = Window.partitionBy("customer_id").orderBy("sale_month")
    return (
        sales.join(customers, "customer_sk")
        .groupBy("customer_id", start_of_month("sale_date").alias("sale_month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("first_month", F.first("sale_month").over(customer_window))
        .withColumn("previous_month", F.lag("sale_month").over(customer_window))
    )


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase-month cohort."""
    activity_df = materialize(
        _active_months(sales, customers)
        .groupBy(F.col("first_month").alias("cohort_month"), "sale_month")
        .agg(F.count("*").alias("active"), F.sum("amount").alias("amount"))
    )
    months = F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    calendar_df = (
        activity_df.filter("sale_month = cohort_month")
        .withColumn("last_month", scalar_aggregate(activity_df, F.max("sale_month")))
        .select(
            "cohort_month",
            F.col("active").alias("cohort_size"),
            F.explode(months).alias("sale_month"),
        )
    )
    return calendar_df.join(activity_df, ["cohort_month", "sale_month"], "left").select(
        "cohort_month",
        months_apart("sale_month", "cohort_month").alias("month_offset"),
        "cohort_size",
        coalesce_zero("active").alias("active_customers"),
        safe_divide(coalesce_zero("active"), "cohort_size").alias("retention"),
        to_money("amount").alias("revenue"),
    )


def lifecycle_by_month(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new, retained and won-back customers per month, plus those who lapsed since the previous month."""
    month_gap = months_apart("sale_month", "previous_month")
    counts = {
        "active_customers": F.count("*"),
        "new_customers": F.count_if(month_gap.isNull()),
        "retained": F.count_if(month_gap == 1),
        "won_back": F.count_if(month_gap > 1),
    }
    monthly_activity = _active_months(sales, customers).groupBy("sale_month")
    monthly_activity = materialize(
        monthly_activity.agg(*(count.alias(name) for name, count in counts.items()))
    )
    months = F.sequence(
        F.min("sale_month"), F.max("sale_month"), F.expr("INTERVAL 1 MONTH")
    )
    previous_month_df = monthly_activity.selectExpr(
        "add_months(sale_month, 1) AS sale_month", "active_customers AS before"
    )
    return (
        monthly_activity.agg(months.alias("months"))
        .select(F.explode("months").alias("sale_month"))
        .join(monthly_activity, "sale_month", "left")
        .join(previous_month_df, "sale_month", "left")
        .fillna(0)
        .select(
            "sale_month", *counts, (F.col("before") - F.col("retained")).alias("lapsed")
        )
    )


def rfm_scores(sales: DataFrame, customers: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers from 1 to `levels` on recency, frequency and revenue, by the share of customers ranked lower.

    Ranks are exact and ties get the same score. To avoid sorting customers, the few score thresholds are
    derived from a cumulative count over the distinct values of each measure.
    """
    metrics_df = materialize(
        aggregate_daily_customer_sales(sales, customers)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("sale_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            total("amount").alias("revenue"),
        )
    )
    score_columns = {
        "last_day": "r_score",
        "frequency": "f_score",
        "revenue": "m_score",
    }
    unpivoted_df = metrics_df.unpivot(
        [], list(score_columns), "measure", "value"
    ).withColumn("customers", F.lit(1))
    thresholds = (
        cumulative_levels(unpivoted_df, ["measure"], "value", weight="customers")
        .groupBy(
            "measure",
            F.expr(f"cast(1 + below * {levels} div whole AS int)").alias("score"),
        )
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        candidate_scores = (
            F.when(F.col(measure) >= row.start, row.score)
            for row in thresholds
            if row.measure == measure
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores)).alias(
            score_columns[measure]
        )

    recency = (
        scalar_aggregate(metrics_df, F.max("last_day")) - F.col("last_day")
    ).alias("recency_days")
    return metrics_df.select(
        "customer_id",
        recency,
        "frequency",
        "revenue",
        *map(score_measure, score_columns),
    )


def customer_relocations(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate relocations by origin and destination city, with revenue up to each customer's next move."""
    ordering = in_insert_order(CUSTOMER, customers)
    versions_df = ordering.scan(previous_city=previous("city")).withColumn(
        "moves", F.expr("previous_city != city")
    )
    with_origin_df = ordering.scan(
        versions_df,
        from_city=last_known(F.when(F.col("moves"), F.col("previous_city"))),
    )
    return (
        with_origin_df.dropna(subset="from_city")
        .join(aggregate_sales(sales, "customer_sk"), "customer_sk", "left")
        .groupBy("from_city", F.col("city").alias("to_city"))
        .agg(
            F.count_if("moves").alias("move_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("amount").alias("revenue_after"),
        )
    )


def restated_city_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue per city, attributed both by the customer's city at the time of sale and by their current city."""
    current_cities_df = current_versions(CUSTOMER, customers).select(
        "customer_id", F.col("city").alias("home")
    )
    city_pair_revenue_df = (
        skew_join(
            aggregate_customer_sales(sales, customers),
            current_cities_df,
            ["customer_id"],
        )
        .groupBy(F.col("city").alias("then"), F.coalesce("home", "city").alias("now"))
        .agg(F.sum("amount").alias("amount"))
    )
    is_current_city = F.col("pos") == 1
    has_moved = F.col("then") != F.col("now")
    amount = F.col("amount")
    return (
        city_pair_revenue_df.select(
            "*", F.posexplode(F.array("then", "now")).alias("pos", "city")
        )
        .groupBy("city")
        .agg(
            total(F.when(~is_current_city, amount)).alias("revenue_then"),
            total(F.when(is_current_city, amount)).alias("revenue_now"),
            total(F.when(is_current_city & has_moved, amount)).alias("moved_in"),
            total(F.when(~is_current_city & has_moved, amount)).alias("moved_out"),
        )
    )


def find_linked_accounts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Group customer IDs into connected components by shared current or historical email addresses.

    Each customer is linked only to the smallest customer ID with the same email, so the edge count stays
    linear even for widely shared addresses.
    """
    normalized_email = ascii_lower(F.trim("email")).alias("email")
    emails_df = customers.select("customer_id", normalized_email).filter(
        F.col("email").contains("@")
    )
    shared_emails_df = (
        emails_df.groupBy("email")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user < last_user")
    )
    edges_df = skew_join(emails_df, shared_emails_df, ["email"], "inner").select(
        "customer_id", "first_user"
    )
    accounts_df = (
        with_sales_metrics(customers, sales, "customer_sk")
        .groupBy("customer_id")
        .agg(F.sum("sale_count").alias("sale_count"))
        .join(
            connected_components(edges_df).withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("group_id"),
            "sale_count",
        )
    )
    agg_exprs = [
        F.count("*").alias("group_size"),
        F.sum("sale_count").alias("group_sales"),
    ]
    groups_df = accounts_df.groupBy("group_id").agg(*agg_exprs)
    return skew_join(accounts_df.drop("sale_count"), groups_df, ["group_id"])
