"""Tests that exact deduplication matches the reference SQL and that the Bloom filter has no false negatives."""

import hashlib

import pyarrow as pa
import pytest

from tests.comparing import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    has_all_bits,
    build_duplicate_filter,
)

LONG_TEXT = "long " * 400_000
TEXTS = [
    "Same",
    "sAME",
    None,
    "",
    "É",
    "é",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    "twice",
    "twice",
    "no id",
    "no id",
    "alone",
]
IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, 10, None]


def test_duplicate_groups_match_reference_sql(spark, sample):
    expected = query_duckdb(queries_sql.EXACT_DUPLICATE_GROUPS, sample)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample), expected)


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8], ids=["roomy", "saturated"])
def test_classifies_edge_case_rows_regardless_of_bloom_filter_size(
    spark, max_filter_bytes
):
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_documents(spark, TEXTS, IDS), "kept"),
        max_filter_bytes,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 10, 2, False),
        *((1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)),
        *((doc_id, doc_id, 1, True) for doc_id in (5, 6, 7, 8)),
        *((9, 9, 2, True), (9, 9, 2, True), (10, 10, 2, True)),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_documents(spark, TEXTS, IDS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        collect_rows(deduped_df)
    )
    assert [doc_id for doc_id, in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests = [
        hashlib.sha256(str(number).encode()).digest() for number in range(100_000)
    ]
    input_table = pa.table({"digest": digests + digests[:1000] + digests[:1] * 50_000})
    flagged = has_all_bits(
        build_duplicate_filter(spark.createDataFrame(input_table).repartition(3)),
        pa.array(digests),
    )
    assert flagged[:1000].all() and flagged[1000:].mean() < 0.005


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
