"""Tests that every job expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tillhouse.plans import (
    history,
    history_sql,
)

MERGES = {
    "customer": (history.merge_customer_history, history_sql.MERGED_CUSTOMERS),
    "product": (history.merge_product_history, history_sql.MERGED_PRODUCTS),
}


@pytest.mark.parametrize("name", MERGES)
def test_merge_matches_sql_and_assigns_unique_surrogate_keys(spark, source, name):
    job, sql = MERGES[name]
    versions = collect_rows(job(spark, source))
    sk_column = f"{name}_sk"
    assert len({version[sk_column] for version in versions} - {None}) == len(versions)
    without_new_keys = [
        version | {sk_column: None} if version["action"] == "inserted" else version
        for version in versions
    ]
    assert_same_rows(without_new_keys, query_duckdb(sql, source))
