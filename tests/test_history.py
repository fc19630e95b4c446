"""Tests for merging batches into SCD Type 2 dimensions and committing them atomically with their sales."""

from datetime import date, datetime

import pytest

from tests import serial_model
from tests.building import (
    make_customer,
    make_product,
    read_rows,
    make_sale,
    make_staged_row,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillhouse.operators.history import CUSTOMER, merge_batch
from tillhouse.plans import history, staged_load
from tillhouse.plans.star_load import load_batch
from tillhouse.sources.store import Store, save_table
from tillhouse.tables import (
    CUSTOMERS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    STAGING,
    STAR_TABLES,
)

LONG_AGO = datetime(2020, 1, 1)
BATCH_START = datetime(2025, 1, 5)


def test_merge_applies_expected_action_for_each_change_type(spark):
    customer_ids = [
        "absent",
        "moved",
        "renamed",
        "renamed back",
        "returned",
        "same",
        "tied",
    ]
    existing_rows = [
        make_customer(key, customer_id) for key, customer_id in enumerate(customer_ids)
    ]
    existing_rows.append(make_customer(9, "same day", start_date=BATCH_START))
    batch = [
        make_staged_row(1, 5, customer_id="same"),
        make_staged_row(2, 9, customer_id="new"),
        make_staged_row(3, 9, customer_id="moved", city="Kiel"),
        make_staged_row(4, 6, customer_id="moved", city="Ulm"),
        make_staged_row(5, 9, customer_id="renamed", first_name="Bo"),
        make_staged_row(6, 6, customer_id="renamed back", first_name="Bo"),
        make_staged_row(7, 9, customer_id="renamed back"),
        make_staged_row(8, 6, customer_id="returned", city="Kiel"),
        make_staged_row(9, 9, customer_id="returned"),
        make_staged_row(10, 9, customer_id="same day", city="Kiel"),
        make_staged_row(12, 9, customer_id="tied", city="Kiel"),
        make_staged_row(11, 9, customer_id="tied", city="Ulm"),
    ]
    merged_df = merge_batch(
        CUSTOMER, CUSTOMERS.of(spark, existing_rows), STAGING.of(spark, batch)
    )
    assert collect_sorted_tuples(
        merged_df,
        "customer_id",
        "action",
        "first_name",
        "city",
        "start_date",
        "end_date",
    ) == [
        ("absent", "kept", "Ada", "Lund", LONG_AGO, None),
        ("moved", "closed", "Ada", "Lund", LONG_AGO, BATCH_START),
        ("moved", "inserted", "Ada", "Kiel", BATCH_START, None),
        ("new", "inserted", "Ada", "Lund", BATCH_START, None),
        ("renamed", "closed", "Ada", "Lund", LONG_AGO, BATCH_START),
        ("renamed", "inserted", "Bo", "Lund", BATCH_START, None),
        ("renamed back", "kept", "Ada", "Lund", LONG_AGO, None),
        ("returned", "closed", "Ada", "Lund", LONG_AGO, BATCH_START),
        ("returned", "inserted", "Ada", "Lund", BATCH_START, None),
        ("same", "kept", "Ada", "Lund", LONG_AGO, None),
        ("same day", "closed", "Ada", "Lund", BATCH_START, BATCH_START),
        ("same day", "inserted", "Ada", "Kiel", BATCH_START, None),
        ("tied", "closed", "Ada", "Lund", LONG_AGO, BATCH_START),
        ("tied", "inserted", "Ada", "Kiel", BATCH_START, None),
    ]


def test_change_detection_can_ignore_case_and_accents(spark, tmp_path):
    cities_by_customer = {
        "moved": ["malmo", "KIEL"],
        "respelled": ["MALMO", "malmö"],
        "returned": ["Kiel", "MALMÖ"],
        "spaced": ["Malmö "],
    }
    existing_rows = [
        make_customer(key, customer_id, city="Malmö")
        for key, customer_id in enumerate(cities_by_customer)
    ]
    updates = [
        (customer_id, city)
        for customer_id, cities in cities_by_customer.items()
        for city in cities
    ] + [("respelled", None)]
    batch = [
        make_staged_row(key, customer_id=customer_id, city=city, first_name="ADA")
        for key, (customer_id, city) in enumerate(updates)
    ]
    source = write_tables(tmp_path, {CUSTOMERS: existing_rows, STAGING: batch})
    assert collect_sorted_tuples(
        history.merge_customers_ignoring_spelling(spark, source),
        "customer_id",
        "version_no",
        "city",
    ) == [
        ("moved", 1, "Malmö"),
        ("moved", 2, "KIEL"),
        ("respelled", 1, "Malmö"),
        ("returned", 1, "Malmö"),
        ("returned", 2, "MALMÖ"),
        ("spaced", 1, "Malmö"),
        ("spaced", 2, "Malmö "),
    ]


@pytest.mark.parametrize("in_place", [True, False])
def test_merge_writes_only_changed_versions(spark, tmp_path_factory, in_place):
    existing_rows = [make_customer(key, f"c{key}") for key in range(20)]
    batch = [
        make_staged_row(1, customer_id="c1", city="Kiel"),
        make_staged_row(2, customer_id="c2"),
    ]
    source = write_tables(
        tmp_path_factory.mktemp("source"), {CUSTOMERS: existing_rows, STAGING: batch}
    )
    target = source if in_place else str(tmp_path_factory.mktemp("target"))
    history.merge_customer_history(spark, source, target)
    assert Store(spark, target).read(CUSTOMERS.changes).count() == 2

    save_table(
        STAGING,
        STAGING.of(spark, [make_staged_row(3, 20, customer_id="c1", city="Ulm")]),
        target,
    )
    merged_df = history.merge_customer_history(spark, target, target).filter(
        "customer_id = 'c1'"
    )
    assert collect_sorted_tuples(
        merged_df, "version_no", "city", "is_current", "action"
    ) == [
        (1, "Lund", False, "kept"),
        (2, "Kiel", False, "closed"),
        (3, "Ulm", True, "inserted"),
    ]
    assert Store(spark, target).read(CUSTOMERS).count() == 22


def test_with_history_for_rejects_unknown_attributes():
    with pytest.raises(ValueError, match="shoe_size"):
        CUSTOMER.with_history_for("city", "shoe_size")


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_batch_commit_is_atomic_and_matches_serial_model(spark, request, tables):
    source = request.getfixturevalue(tables)
    rows = sorted(read_rows(source, STAGING), key=lambda row: row["raw_id"])
    usable_rows = [row for row in rows if None not in row.values() and row["price"] > 0]
    on_time_rows = [
        row for row in usable_rows if row["transaction_date"] >= date(2025, 1, 1)
    ]
    star, expected = serial_model.StarSchema.read(source), []
    for batch in (
        usable_rows,
        [row for row in on_time_rows if 0 < row["price"] * row["quantity"] < 10**8],
    ):
        updated_star, outcomes = star.load(batch)
        committed = not any(outcomes[outcome] for outcome in serial_model.VIOLATIONS)
        star = updated_star if committed else star
        row_counts = dict(star.sizes())
        metrics = {
            "sale_count": row_counts.pop("sales"),
            "revenue": sum(sale["amount"] for sale in star.sales.values()),
        }
        expected.append(
            {"attempt": len(expected) + 1, "committed": committed}
            | row_counts
            | metrics
        )
    assert_same_rows(staged_load.commit_staged_batch(spark, source), expected)


def test_reloading_batch_does_not_duplicate_sales_or_quarantined_rows(spark, tmp_path):
    source = write_tables(
        tmp_path,
        {
            CUSTOMERS: [make_customer(1)],
            PRODUCTS: [make_product(1)],
            SALES: [make_sale(7)],
        },
    )
    store = Store(spark, source).branch(STAR_TABLES)
    batch = [
        make_staged_row(1),
        make_staged_row(2, quantity=0),
        make_staged_row(3, email=None),
        make_staged_row(4, transaction_date=date(2019, 1, 1)),
    ]
    results = [
        load_batch(store, STAGING.of(spark, batch), "quarantine") for _ in range(2)
    ]

    assert [result.figures.sales_added for result in results] == [1, 0]
    (old_key, old_transaction_id), (new_key, new_transaction_id) = (
        collect_sorted_tuples(store.read(SALES), "sale_id", "transaction_id")
    )
    assert (old_key, old_transaction_id, new_transaction_id) == (
        7,
        "s7",
        "t1",
    ) and new_key > old_key
    expected_quarantined = [(2, "bad_amount"), (3, "unusable"), (4, "no_version")]
    assert (
        collect_sorted_tuples(store.read(QUARANTINE), "raw_id", "outcome")
        == expected_quarantined
    )


def test_history_compaction_preserves_sale_attributes_and_is_idempotent(
    spark, tmp_path, awkward
):
    def collect_enriched_sales(location: str) -> list[tuple]:
        sales_df, customers_df = Store(spark, location).read_existing(SALES, CUSTOMERS)
        return collect_sorted_tuples(
            sales_df.join(customers_df, "customer_sk", "left"),
            "sale_id",
            "amount",
            "customer_id",
            "city",
        )

    compacted_df = history.compact_customer_history(spark, awkward, str(tmp_path))
    assert compacted_df.count() < len(read_rows(awkward, CUSTOMERS))
    assert collect_enriched_sales(str(tmp_path)) == collect_enriched_sales(awkward)
    assert set(
        collect_sorted_tuples(
            history.compact_customer_history(spark, str(tmp_path)), "versions_merged"
        )
    ) == {(1,)}


def test_history_repair_publishes_sales_referencing_repaired_versions(
    spark, tmp_path, awkward
):
    report_df = history.repair_product_history(spark, awkward, str(tmp_path)).filter(
        "sale_count > 0"
    )
    sales_df, products_df = Store(spark, str(tmp_path)).read_existing(SALES, PRODUCTS)
    sale_counts_df = (
        sales_df.join(products_df, "product_sk").groupBy("product_sk").count()
    )
    assert collect_sorted_tuples(sale_counts_df) == collect_sorted_tuples(
        report_df, "product_sk", "sale_count"
    )
    original_sales = sorted(
        (row["sale_id"], row["amount"]) for row in read_rows(awkward, SALES)
    )
    assert collect_sorted_tuples(sales_df, "sale_id", "amount") == original_sales
