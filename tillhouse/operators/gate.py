"""All-or-nothing data quality gate that validates any number of files in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount, to_money, coalesce_zero, safe_divide
from tillhouse.operators.facts import HAS_BAD_AMOUNT
from tillhouse.operators.quality import GATE_RULES, STAGING_RULES, Rule
from tillhouse.sources.sales_csv import OK, PROBLEMS
from tillhouse.tables import FAILED, STAGING, SUCCESS

GATE = "gate"


def count_file_violations(
    classified: DataFrame, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Aggregate classified lines to one row per file, with a violation count column named after each rule.

    Only lines that passed cleaning are checked, but a single violation sets the file's `passed` to false.
    """
    is_valid = F.col("rejection_reason").isNull()
    flagged = classified.withColumns(
        {rule.name: is_valid & rule.broken() for rule in rules}
    )
    has_violation = F.array_contains(
        F.array(F.lit(False), *(rule.name for rule in rules)), True
    )
    return (
        flagged.groupBy("file_name")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(is_valid).alias("valid_rows"),
            F.sum(F.when(is_valid, line_amount())).alias("valid_value"),
            F.min(F.when(is_valid, F.col("transaction_date"))).alias("first_sale_date"),
            F.count_if(is_valid & F.expr(HAS_BAD_AMOUNT)).alias("bad_amounts"),
            F.min(F.when(has_violation, F.col("line_id"))).alias("first_bad_line"),
            *(F.count_if(rule.name).alias(rule.name) for rule in rules),
        )
        .withColumn("passed", F.col("first_bad_line").isNull())
    )


def validate_files(
    files: DataFrame, classified: DataFrame, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Add the ledger columns and per-rule validation `results` to each file in a delivery."""
    failed_at = F.when(F.col("outcome") != OK, F.col("outcome")).when(
        ~F.col("passed"), GATE
    )
    is_accepted = F.col("failed_at").isNull()
    counts = (
        F.when(
            F.col(rule.name) > 0, F.concat(F.lit(f"{rule.name}: "), F.col(rule.name))
        )
        for rule in rules
    )
    template = "refused by the quality gate, first at record %d (%s)"
    message = F.when(
        F.col("failed_at") == GATE,
        F.format_string(template, "first_bad_line", F.concat_ws(", ", *counts)),
    )
    for outcome, description in PROBLEMS.items():
        message = message.when(
            F.col("failed_at") == outcome,
            F.concat_ws(": ", F.lit(description), "read_error"),
        )
    result_columns = {
        "status": F.when(is_accepted, SUCCESS).otherwise(FAILED),
        "error_message": message.otherwise(""),
        "rows_read": coalesce_zero("rows_read"),
        "rows_rejected": coalesce_zero(F.col("rows_read") - F.col("valid_rows")),
        "rows_staged": coalesce_zero(F.when(is_accepted, F.col("valid_rows"))),
        "staged_value": to_money(F.when(is_accepted, F.col("valid_value"))),
        "results": _rule_results(rules),
    }
    return (
        files.join(count_file_violations(classified, rules), "file_name", "left")
        .withColumn("failed_at", failed_at)
        .withColumns(result_columns)
        .select(
            *files.columns,
            "failed_at",
            "first_sale_date",
            "bad_amounts",
            *result_columns,
        )
    )


def _rule_results(rules: Sequence[Rule]) -> Column:
    """Build the results array for the gate rules and the other staging rules, which cleaning already guarantees."""
    row_count = coalesce_zero("valid_rows")

    def build_result(rule: Rule) -> Column:
        unexpected = coalesce_zero(rule.name) if rule in rules else F.lit(0)
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            (
                F.lit(len(STAGING.columns))
                if rule.kind == "columns_match"
                else row_count
            ).alias("checked"),
            unexpected.alias("unexpected"),
            (
                safe_divide(unexpected * 100, row_count)
                if rule.judges_rows
                else F.lit(None)
            ).alias("unexpected_percent"),
            (unexpected == 0).alias("success"),
        )

    guaranteed_rules = [
        rule for rule in STAGING_RULES if rule not in (*GATE_RULES, *rules)
    ]
    return F.array(*map(build_result, [*guaranteed_rules, *rules]))
