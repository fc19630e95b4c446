"""Tests for physical plans: column pruning, predicate pushdown and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import marts
from tillhouse.operators.cleaning import classify_lines, mark_superseded, valid_lines
from tillhouse.operators.facts import candidate_sales
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import Ordering, running_count
from tillhouse.plans import reports
from tillhouse.sources.store import read_table, read_tables
from tillhouse.tables import RAW_SALES, SALES, STAR_TABLES

ROW_COUNT = 60_000


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame where half the rows share one `key`, with AQE size thresholds lowered to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id % 5000)) AS key"
    )


def get_max_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == ROW_COUNT
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


def test_skew_join_splits_hot_key_when_joining_aggregates(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts_df, "key")) >= 0.5
    assert get_max_task_share(skew_join(skewed, counts_df, ["key"])) < 0.2


def test_running_count_distributes_hot_key_across_tasks(skewed):
    assert (
        get_max_task_share(
            Ordering(skewed, ["key"], ["id"]).scan(number=running_count())
        )
        < 0.25
    )


def test_duplicate_transactions_do_not_skew_fact_load(spark, skewed):
    resolved_df = skewed.selectExpr(
        "id AS raw_id",
        "key AS transaction_id",
        "NULL AS file_name",
        "DATE '2025-01-10' AS transaction_date",
        *(
            f"1 AS {name}"
            for name in ("batch_no", "price", "quantity", "customer_sk", "product_sk")
        ),
        *(f"1 AS {name}_matches" for name in ("customer", "product")),
    )
    marked_df = mark_superseded(resolved_df, ["transaction_id"], "raw_id")
    existing_ids_df = SALES.empty(spark).select("transaction_id")
    assert get_max_task_share(marked_df) < 0.2
    assert (
        get_max_task_share(
            candidate_sales(marked_df, existing_ids_df, 0, all_or_nothing=True)
        )
        < 0.2
    )


def test_mart_prunes_columns_and_does_not_force_broadcast(
    spark, sample, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(marts.revenue_by_city(*read_tables(spark, sample, *STAR_TABLES)))
    assert "Broadcast" not in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "customer_sk:bigint,city:string",
        "customer_sk:bigint,product_sk:bigint,amount:decimal(10,2)",
        "product_sk:bigint,category:string",
    ]


def test_daily_load_report_pushes_down_date_filter(spark, sample, plan_of):
    plan = plan_of(reports.build_daily_load_report(spark, sample, date(2024, 5, 1)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(processed_at,2024-05-01.*LessThan\(processed_at",
        plan,
    )


def test_cleaning_parses_fields_once_and_avoids_shuffle_with_few_duplicates(
    spark, sample, plan_of
):
    plan = plan_of(valid_lines(classify_lines(read_table(spark, sample, RAW_SALES))))
    assert len(re.findall(r"RLIKE\(load_timestamp", plan)) == 1
    assert "hashpartitioning" not in plan and "Python" not in plan
