"""Tests for how marts and exports are stored. Their metrics are checked against SQL in `test_jobs_against_sql`."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import make_customer, make_product, make_sale, write_tables
from tests.comparing import collect_sorted_tuples
from tillhouse.analytics import marts as figures
from tillhouse.plans import marts
from tillhouse.plans.mart_upkeep import export_sales_wide
from tillhouse.plans.marts import (
    CATEGORY_SALES,
    STANDARD_MARTS,
    refresh_marts,
    write_mart,
)
from tillhouse.sources import store as store_module
from tillhouse.sources.store import Store
from tillhouse.tables import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def test_latest_load_view_reflects_every_write(spark):
    store = Store(spark)

    def write_and_read_view(
        load_date: date, categories: str, mode: marts.WriteMode = "upsert"
    ) -> list[tuple]:
        mart_df = CATEGORY_SALES.table.of(
            spark, [{"category": category} for category in categories]
        )
        write_mart(store, CATEGORY_SALES, mart_df, load_date, mode)
        return collect_sorted_tuples(
            spark.sql("SELECT category, load_date FROM category_sales_latest")
        )

    assert write_and_read_view(JUNE, "") == []
    assert write_and_read_view(JUNE, "a") == [("a", JUNE)]
    assert write_and_read_view(MAY, "z") == [("a", JUNE)]
    assert write_and_read_view(JUNE, "b") == [("a", JUNE), ("b", JUNE)]
    assert write_and_read_view(JUNE, "", "snapshot") == [("z", MAY)]
    with pytest.raises(ValueError, match="mode"):
        write_and_read_view(JUNE, "c", "append")


def test_shared_views_show_later_writes_to_other_sessions(spark):
    store = Store(spark)
    other_session = spark.newSession()
    marts.share_views(store, "default")
    assert other_session.table("default.category_sales_latest").isEmpty()

    mart_df = CATEGORY_SALES.table.of(spark, [{"category": "a"}])
    write_mart(Store(spark, store.location), CATEGORY_SALES, mart_df, JUNE)
    assert collect_sorted_tuples(
        other_session.table("default.category_sales_latest"), "category", "load_date"
    ) == [("a", JUNE)]


def test_failed_refresh_publishes_nothing_and_can_be_retried(
    spark, awkward, monkeypatch
):
    warehouse = Store(spark, awkward).branch(STAR_TABLES).location
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(figures, "abc_analysis", lambda *_: 1 / 0)
        refresh_marts(spark, warehouse, JUNE)
    assert not any(Store(spark, warehouse).has(mart.table) for mart in STANDARD_MARTS)

    store = refresh_marts(spark, warehouse, JUNE)
    assert all(store.has(mart.table) for mart in STANDARD_MARTS)
    classes = [row.abc_category for row in spark.table("abc_analysis_latest").collect()]
    prices = [
        (row.name, row.price)
        for row in spark.table("price_elasticity_latest").collect()
    ]
    assert classes == sorted(classes) and prices == sorted(prices)


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([80, 15, 5], "ABC"),
        ([8000001, 1499999, 500000], "BBC"),
        ([45, 45, 10], "BBC"),
        ([7], "C"),
    ],
)
def test_abc_thresholds_are_inclusive_and_exact_and_ties_share_a_class(
    spark, revenues, classes
):
    sales = [
        make_sale(key, product_sk=key, amount=Decimal(revenue))
        for key, revenue in enumerate(revenues)
    ]
    products = [make_product(key, f"p{key}") for key in range(len(revenues))]
    classified_df = figures.abc_analysis(
        SALES.of(spark, sales), PRODUCTS.of(spark, products)
    )
    assert (
        "".join(
            label
            for _, label in collect_sorted_tuples(
                classified_df, "product_id", "abc_category"
            )
        )
        == classes
    )


def test_reexporting_month_overwrites_only_its_partition(spark, tmp_path):
    def write_star_schema(name: str, city: str) -> str:
        sales = [
            make_sale(1, date(2024, 5, 31)),
            make_sale(2, JUNE),
            make_sale(3, date(2024, 6, 30)),
        ]
        tables = {
            SALES: sales,
            CUSTOMERS: [make_customer(1, city=city)],
            PRODUCTS: [make_product(1)],
        }
        return write_tables(tmp_path / name, tables)

    target = tmp_path / "export"
    export_sales_wide(spark, write_star_schema("before", "Lund"), target=str(target))
    exported_df = export_sales_wide(
        spark,
        write_star_schema("after", "Kiel"),
        month=date(2024, 6, 15),
        target=str(target),
    )
    assert collect_sorted_tuples(exported_df, "sale_id", "city") == [
        (1, "Lund"),
        (2, "Kiel"),
        (3, "Kiel"),
    ]
    assert {path.name for path in target.glob("sale_month=*")} == {
        "sale_month=2024-05-01",
        "sale_month=2024-06-01",
    }


@pytest.mark.parametrize("month", [JUNE, None])
def test_export_drops_stale_partition_when_month_has_no_sales(spark, tmp_path, month):
    dimensions = {CUSTOMERS: [make_customer(1)], PRODUCTS: [make_product(1)]}
    target = tmp_path / "export"
    source_before = write_tables(
        tmp_path / "before",
        {SALES: [make_sale(1, MAY), make_sale(2, JUNE)], **dimensions},
    )
    source_after = write_tables(
        tmp_path / "after", {SALES: [make_sale(1, MAY)], **dimensions}
    )
    export_sales_wide(spark, source_before, target=str(target))
    assert collect_sorted_tuples(
        export_sales_wide(spark, source_after, month, str(target)), "sale_id"
    ) == [(1,)]
    assert [path.name for path in target.glob("sale_month=*")] == [
        "sale_month=2024-05-01"
    ]


def test_monthly_export_prunes_other_fact_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PIECES", 0)
    store = Store(spark, str(tmp_path / "warehouse"))
    with store.transaction() as txn:
        txn.append(SALES, SALES.of(spark, [make_sale(1, MAY), make_sale(2, JUNE)]))
        txn.append(SALES, SALES.of(spark, [make_sale(3, MAY)]))
        txn.append(CUSTOMERS, CUSTOMERS.of(spark, [make_customer(1)]))
        txn.append(PRODUCTS, PRODUCTS.of(spark, [make_product(1)]))
    store.tidy()
    may_files = list(tmp_path.rglob("month=2024-05-01/*.parquet"))
    assert len(may_files) == 3
    for path in may_files:
        path.write_bytes(b"deliberately corrupted for this test")
    assert collect_sorted_tuples(
        export_sales_wide(spark, store.location, JUNE), "sale_id"
    ) == [(2,)]
