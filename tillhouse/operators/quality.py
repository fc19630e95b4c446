"""Declarative data-quality rules, evaluated as Spark aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from tillhouse.functions.columns import quoted
from tillhouse.functions.money import ONE_CENT, coalesce_zero
from tillhouse.operators.joins import skew_join
from tillhouse.tables import COLUMN_WIDTHS, SALE, STAGING

PASSED = "passed"
FAILED = "failed"
ERROR = "error"

# Supported data types for each kind of column rule.
_COLUMN_KINDS: dict[str, tuple[type[DataType], ...]] = {
    "not_null": (DataType,),
    "matches": (StringType, DateType),
    "in_range": (NumericType,),
    "in_set": (StringType,),
    "length": (StringType,),
    "unique": (DataType,),
    "distinct_count": (DataType,),
}
_ROW_KINDS = ("not_null", "matches", "in_range", "in_set", "length")


@dataclass(frozen=True)
class Rule:
    """A data-quality rule for a table. Bounds are inclusive and optional; only `not_null` rejects nulls.

    not_null        the column has no nulls
    matches         `regex` is found in every value; dates are formatted as yyyy-MM-dd
    in_range        every number is within the bounds
    in_set          every string is one of `values`
    length          the length of every string is within the bounds
    unique          the column has no duplicates
    distinct_count  the number of distinct values is within the bounds
    columns_match   the table's columns are exactly `values`
    """

    name: str
    kind: str
    column: str | None = None
    min_value: float | Decimal | None = None
    max_value: float | Decimal | None = None
    regex: str | None = None
    values: Sequence[str] | None = None

    @property
    def judges_rows(self) -> bool:
        """Whether this is a row-level rule, which each row passes or fails independently."""
        return self.kind in _ROW_KINDS

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating this row-level rule, and never null."""
        value = self.value()
        match self.kind:
            case "not_null":
                return value.isNull()
            case "matches":
                is_valid = value.cast("string").rlike(self.regex)
            case "in_range":
                is_valid = self.within_bounds(value)
            case "in_set":
                is_valid = value.isin(
                    [allowed for allowed in self.values if allowed is not None]
                )
            case "length":
                is_valid = self.within_bounds(F.length(value))
            case _:
                raise ValueError(
                    f"rule {self.name} of kind {self.kind} does not judge single rows"
                )
        return value.isNotNull() & ~is_valid

    def value(self) -> Column:
        return F.col(quoted(self.column))

    def within_bounds(self, value: Column) -> Column:
        meets_min = F.lit(True) if self.min_value is None else value >= self.min_value
        meets_max = F.lit(True) if self.max_value is None else value <= self.max_value
        return meets_min & meets_max


# Constraints on staged sales.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+"
MIN_PRICE = ONE_CENT
MIN_QUANTITY, MAX_QUANTITY = 1, 1000
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

ID_PRESENT = Rule("transaction_id_not_null", "not_null", "transaction_id")
ID_UNIQUE = Rule("transaction_id_unique", "unique", "transaction_id")
EMAIL_FORMAT = Rule("email_format", "matches", "email", regex=rf"\A{EMAIL_PATTERN}\z")
PRICE_MIN = Rule("price_min", "in_range", "price", min_value=MIN_PRICE)
QUANTITY_RANGE = Rule(
    "quantity_range", "in_range", "quantity", MIN_QUANTITY, MAX_QUANTITY
)
STAGING_RULES = (
    Rule("column_set", "columns_match", values=tuple(STAGING.columns)),
    ID_PRESENT,
    Rule("transaction_id_distinct", "distinct_count", "transaction_id"),
    Rule("date_format", "matches", "transaction_date", regex=rf"\A{DATE_PATTERN}\z"),
    EMAIL_FORMAT,
    PRICE_MIN,
    QUANTITY_RANGE,
)
# Staging rules that a line can still violate after passing cleaning.
GATE_RULES = (EMAIL_FORMAT, PRICE_MIN, QUANTITY_RANGE)
# Add these to the quality gate if the tables are exported to a database with length-limited string columns.
WIDTH_RULES = tuple(
    Rule(f"{name}_width", "length", name, max_value=COLUMN_WIDTHS[name])
    for name, data_type in SALE.types.items()
    if data_type == "string"
)


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its `rule_name`, `status`, and counts of `checked` and `unexpected` values.

    All row-level rules are evaluated in a single pass. A rule with an invalid kind, column or
    parameters gets the status `error` and does not prevent the others from running.
    """
    spark = df.sparkSession
    runnable = [rule for rule in rules if _can_run(rule, df)]
    results = [
        unrunnable_results(spark, [rule for rule in rules if rule not in runnable])
    ]
    row_rules = [rule for rule in runnable if rule.judges_rows]
    if row_rules:
        row_results = df.agg(
            F.array(*map(_evaluate_row_rule, row_rules)).alias("results")
        )
        results.append(row_results.select(F.inline("results")))
    results += [
        _evaluate_table_rule(rule, df) for rule in runnable if not rule.judges_rows
    ]
    return reduce(DataFrame.unionByName, results)


def unrunnable_results(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return `error` results for rules that cannot run, in the output schema of `evaluate`."""
    rule_names = F.lit([rule.name for rule in rules]).cast("array<string>")
    null_count = F.lit(None).cast("bigint")
    rules_df = spark.sql("VALUES (1)").select(F.explode(rule_names).alias("rule_name"))
    return rules_df.withColumns(
        {"status": F.lit(ERROR), "checked": null_count, "unexpected": null_count}
    )


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated rule, with `rule_name` and the `bad_value` as a string."""
    violation_cols = []
    for index, rule in enumerate(rules):
        if rule.kind == "unique":
            flag = f"_repeated_{index}"
            duplicates = (
                _value_counts(rule, df)
                .filter("count > 1")
                .select(rule.value(), F.lit(True).alias(flag))
            )
            df, is_violation = skew_join(df, duplicates, [rule.column]), F.col(flag)
        else:
            is_violation = rule.broken()
        violation = F.struct(
            F.lit(rule.name).alias("rule_name"),
            rule.value().cast("string").alias("bad_value"),
        )
        violation_cols.append(F.when(is_violation, violation))
    input_cols = [name for name in df.columns if not name.startswith("_repeated_")]
    return df.select(*input_cols, F.inline(F.array(*violation_cols))).filter(
        F.col("rule_name").isNotNull()
    )


def _build_result(
    rule: Rule, checked: Column, unexpected: Column, passed: Column | None = None
) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.when(unexpected == 0 if passed is None else passed, PASSED)
        .otherwise(FAILED)
        .alias("status"),
        checked.cast("bigint").alias("checked"),
        unexpected.cast("bigint").alias("unexpected"),
    )


def _evaluate_row_rule(rule: Rule) -> Column:
    checked = F.count(F.lit(1) if rule.kind == "not_null" else rule.value())
    return _build_result(rule, checked, F.count_if(rule.broken()))


def _value_counts(rule: Rule, df: DataFrame) -> DataFrame:
    return df.filter(rule.value().isNotNull()).groupBy(rule.value()).count()


def _evaluate_table_rule(rule: Rule, df: DataFrame) -> DataFrame:
    if rule.kind == "columns_match":
        mismatched_cols = set(df.columns) ^ (set(rule.values) - {None})
        result = _build_result(
            rule, F.lit(len(df.columns)), F.lit(len(mismatched_cols))
        )
        return (
            df.sparkSession.sql("VALUES (1)")
            .select(result.alias("result"))
            .select("result.*")
        )
    if rule.kind == "unique":
        duplicate_count = F.sum(F.when(F.col("count") > 1, F.col("count")))
        result = _build_result(
            rule, coalesce_zero(F.sum("count")), coalesce_zero(duplicate_count)
        )
    else:
        distinct_count = F.count(F.lit(1))
        result = _build_result(
            rule, distinct_count, F.lit(None), passed=rule.within_bounds(distinct_count)
        )
    return _value_counts(rule, df).agg(result.alias("result")).select("result.*")


def _can_run(rule: Rule, df: DataFrame) -> bool:
    if rule.kind == "columns_match":
        return rule.values is not None
    if rule.kind not in _COLUMN_KINDS or rule.column not in df.columns:
        return False
    if not isinstance(df.schema[rule.column].dataType, _COLUMN_KINDS[rule.kind]):
        return False
    if rule.kind == "matches":
        return rule.regex is not None and _is_valid_regex(df.sparkSession, rule.regex)
    return rule.kind != "in_set" or rule.values is not None


def _is_valid_regex(spark: SparkSession, regex: str) -> bool:
    """Validate the pattern in Spark, since Java's regex syntax differs from Python's."""
    try:
        spark.sql("VALUES ('')").select(F.col("col1").rlike(regex)).first()
    except PySparkException:
        return False
    return True
