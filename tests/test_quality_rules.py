"""Tests for declarative data quality rules."""

from decimal import Decimal

import pytest

from tests.building import make_staged_row
from tests.comparing import collect_sorted_tuples
from tillhouse.operators.quality import ID_UNIQUE, Rule, evaluate
from tillhouse.tables import STAGING, Table

STAGED = [
    make_staged_row(1, transaction_id="t", price=Decimal("0.01")),
    make_staged_row(2, transaction_id="t", price=Decimal("0.00"), city="lund"),
    make_staged_row(3, 31, transaction_id="T", price=None, city=None, quantity=1001),
    make_staged_row(4, transaction_id=None),
]
ERROR_RESULT = ("error", None, None)
RULES_AND_RESULTS = [
    ("not_null", "transaction_id", {}, ("failed", 4, 1)),
    ("not_null", "raw_id", {}, ("passed", 4, 0)),
    ("matches", "city", {"regex": "un"}, ("passed", 3, 0)),
    ("matches", "city", {"regex": "^L"}, ("failed", 3, 1)),
    ("matches", "transaction_date", {"regex": r"^\d{4}-01-10$"}, ("failed", 4, 1)),
    ("in_range", "price", {"min_value": 0.01}, ("failed", 3, 1)),
    ("in_range", "quantity", {"min_value": 2.0, "max_value": 1000.5}, ("failed", 4, 1)),
    ("in_range", "quantity", {}, ("passed", 4, 0)),
    ("in_set", "city", {"value_set": ["Lund", None]}, ("failed", 3, 1)),
    ("in_set", "city", {"value_set": []}, ("failed", 3, 3)),
    ("distinct_count", "transaction_id", {"max_value": 2.0}, ("passed", 2, None)),
    ("distinct_count", "transaction_id", {"min_value": 3.0}, ("failed", 2, None)),
    ("columns_match", None, {"value_set": STAGING.columns[::-1]}, ("passed", 13, 0)),
    (
        "columns_match",
        None,
        {"value_set": ["RAW_ID", *STAGING.columns[1:]]},
        ("failed", 13, 2),
    ),
    ("not_null", "status", {"target_table": "etl_stats"}, ("failed", 1, 1)),
    ("not_null", "amount", {"target_table": "nowhere"}, ERROR_RESULT),
    ("not_null", "CITY", {}, ERROR_RESULT),
    ("not_null", None, {}, ERROR_RESULT),
    ("is_pretty", "city", {}, ERROR_RESULT),
    ("matches", "city", {"regex": "("}, ERROR_RESULT),
    ("matches", "city", {}, ERROR_RESULT),
    ("matches", "quantity", {"regex": "1"}, ERROR_RESULT),
    ("in_range", "city", {"min_value": 1.0}, ERROR_RESULT),
    ("in_set", "city", {}, ERROR_RESULT),
    ("columns_match", None, {}, ERROR_RESULT),
]


def test_uniqueness_and_length(spark):
    rules = [ID_UNIQUE, Rule("short_city", "length", "city", max_value=3)]
    assert collect_sorted_tuples(evaluate(STAGING.of(spark, STAGED), rules)) == [
        ("short_city", "failed", 3, 3),
        ("transaction_id_unique", "failed", 3, 2),
    ]
