"""Pre-load profiling of incoming files and post-load analysis of dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    MONEY_TYPE,
    line_amount,
    coalesce_zero,
    safe_divide,
)
from tillhouse.functions.parsing import parse_iso_date, parse_timestamp, null_if_missing
from tillhouse.functions.text import column_name, fold_case_and_accents, is_sales_file
from tillhouse.operators.asof import match_versions
from tillhouse.operators.cleaning import BAD_CELL_REASON
from tillhouse.operators.facts import ALREADY_LOADED, find_loaded_transactions
from tillhouse.operators.history import PRODUCT, Dimension, get_latest_states
from tillhouse.operators.ordered import Ordering, running_count
from tillhouse.operators.quality import QUANTITY_RANGE
from tillhouse.operators.upkeep import current_versions
from tillhouse.sources.folders import materialize
from tillhouse.tables import COLUMN_WIDTHS, FAILED, SALES_COLUMNS, STAGING, SUCCESS

RECOVERED, NO_PRICE = "recovered", "no_price"
# Strings that represent null in dead letters written after parsing.
DEAD_LETTER_NULL_MARKERS = ("", "nan", "NaT")


def profile_headers(files_df: DataFrame) -> DataFrame:
    """Group sales files (`file_name`, `modified_at`, `file_bytes`) by header and report missing and extra columns."""
    text = F.col("file_bytes").cast("string")
    header_line = F.regexp_extract(
        text, r"\A\uFEFF?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1
    )
    actual_columns = F.split("layout", ",")
    expected_columns = F.lit(SALES_COLUMNS)
    missing = F.array_except(expected_columns, actual_columns)
    extra = F.array_except(actual_columns, expected_columns)
    return (
        files_df.filter(
            is_sales_file(F.col("file_name"))
            & F.is_valid_utf8(text)
            & (header_line != "")
        )
        .groupBy(column_name(F.replace(header_line, F.lit('"'))).alias("layout"))
        .agg(
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("missing_columns", F.array_join(F.sort_array(missing), ","))
        .withColumn("extra_columns", F.array_join(F.sort_array(extra), ","))
        .withColumn("conforms", F.size(missing) + F.size(extra) == 0)
    )


def classify_pending_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Assign each pending sales file an action (load, retry or archive), with a queue position for loads and retries."""
    load_history_df = ledger_df.groupBy("file_name").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("status") == SUCCESS).alias("succeeded"),
        F.bool_or(F.col("status") == FAILED).alias("failed"),
    )
    action = (
        F.when(F.col("succeeded"), "archive")
        .when(F.col("failed"), "retry")
        .otherwise("load")
    )
    classified_df = materialize(
        files_df.filter(is_sales_file(F.col("file_name")))
        .join(load_history_df, "file_name", "left")
        .select(
            "file_name",
            coalesce_zero("attempts").alias("attempts"),
            action.alias("action"),
            "modified_at",
        )
    )
    queue_ordering = Ordering(
        classified_df.filter("action != 'archive'"), [], ["modified_at", "file_name"]
    )
    queued_df = queue_ordering.scan(queue_position=running_count())
    to_archive_df = classified_df.filter("action = 'archive'")
    return queued_df.unionByName(to_archive_df, allowMissingColumns=True).drop(
        "modified_at"
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each column per file: minimum and maximum length, and counts of missing, distinct and over-length values."""
    value = F.col("value")
    value_count = F.col("count")
    length = F.length("value")
    length_limits = F.map_from_arrays(
        F.lit(list(COLUMN_WIDTHS)), F.lit(list(COLUMN_WIDTHS.values()))
    )
    return (
        raw_df.unpivot("file_name", SALES_COLUMNS, "column_name", "cell")
        .groupBy("file_name", "column_name", null_if_missing("cell").alias("value"))
        .count()
        .groupBy("file_name", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            coalesce_zero(F.sum(F.when(value.isNull(), value_count))).alias(
                "missing_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            coalesce_zero(
                F.sum(F.when(length > length_limits[F.col("column_name")], value_count))
            ).alias("too_long_count"),
        )
    )


def find_duplicate_transactions(valid_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return transactions that appear in multiple files or are already loaded, flagging conflicting values."""
    compared_columns = {
        "sale_date": F.col("transaction_date"),
        "quantity": F.col("quantity"),
        "amount": line_amount(),
    }
    incoming_df = valid_df.groupBy("transaction_id").agg(
        F.count("*").alias("deliveries"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.struct(
            *(F.min(value).alias(name) for name, value in compared_columns.items())
        ).alias("least"),
        F.struct(
            *(F.max(value).alias(name) for name, value in compared_columns.items())
        ).alias("greatest"),
    )
    existing_df = sales.select(
        "transaction_id",
        F.struct(*compared_columns)
        .cast(incoming_df.schema["least"].dataType)
        .alias("stored"),
    )
    in_warehouse = F.col("stored").isNotNull()
    has_conflict = (F.col("least") != F.col("greatest")) | (
        in_warehouse & (F.col("least") != F.col("stored"))
    )
    return (
        incoming_df.join(existing_df, "transaction_id", "left")
        .filter(in_warehouse | (F.col("deliveries") > 1))
        .withColumns({"in_warehouse": in_warehouse, "conflicting": has_conflict})
        .drop("least", "greatest", "stored")
    )


def preview_merge(
    dimension: Dimension, existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Dry-run an SCD Type 2 merge, reporting why each key in the batch would or would not get a new version.

    The `verdict` is new, changed, respelled (only case or accents differ), reverted (an earlier row
    differs but the latest does not), renamed (only an untracked attribute differs) or unchanged.
    """
    current_df = current_versions(dimension, existing_df).select(
        dimension.natural,
        F.col(dimension.surrogate).alias("current_sk"),
        F.struct(*dimension.attributes).alias("held"),
    )
    staged_values = F.struct(*dimension.watched)
    current_values = F.struct(*(f"held.{name}" for name in dimension.watched))

    def normalize(values: Column) -> Column:
        """Fold case and accents in the tracked attributes, only where the staged and current values differ."""
        return F.array(
            *(
                fold_case_and_accents(
                    F.when(staged_values != current_values, values[name].cast("string"))
                )
                for name in dimension.watched
            )
        )

    change_type = (
        F.when(F.col("current_sk").isNull(), "new")
        .when(normalize(staged_values) != normalize(current_values), "changed")
        .when(staged_values != current_values, "respelled")
        .when(F.col("wavers"), "reverted")
        .when(F.struct(*dimension.attributes) != F.col("held"), "renamed")
        .otherwise("unchanged")
    )
    return (
        get_latest_states(dimension, batch_df)
        .join(current_df, dimension.natural, "left")
        .select(
            dimension.natural,
            F.col("row_count").alias("staged_rows"),
            F.col("raw_id").alias("latest_raw_id"),
            "current_sk",
            change_type.alias("verdict"),
        )
    )


def dead_letter_summary(dead_letters_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize dead letters by load month and reason, counting transactions still missing from the fact table."""
    load_month = F.nullif(
        F.regexp_extract("load_timestamp", r"\A\d{4}-\d{2}", 0), F.lit("")
    )
    transactions_df = dead_letters_df.groupBy(
        F.coalesce(load_month, F.lit("unknown")).alias("load_month"),
        F.coalesce("rejection_reason", F.lit("unknown")).alias("rejection_reason"),
        null_if_missing("transaction_id", ("", "nan")).alias("transaction_id"),
    ).count()
    loaded_df = find_loaded_transactions(sales, dead_letters_df).withColumn(
        "loaded", F.lit(True)
    )
    return (
        transactions_df.join(loaded_df, "transaction_id", "left")
        .groupBy("load_month", "rejection_reason")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("transaction_id").alias("transaction_count"),
            (F.count("transaction_id") - F.count("loaded")).alias("still_missing"),
        )
        .withColumn(
            "share_of_month",
            safe_divide(
                "row_count", F.sum("row_count").over(Window.partitionBy("load_month"))
            ),
        )
    )


def reprice_dead_letters(
    dead_letters_df: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Rebuild staging rows for dead letters where only the price is invalid, using the list price as of the transaction date.

    `outcome` is recovered, already_loaded or no_price; only recovered rows have a `price` and an `amount`.
    """
    parsed_columns = {
        name: null_if_missing(name, DEAD_LETTER_NULL_MARKERS)
        for name in SALES_COLUMNS
        if name != "price"
    }
    parsed_columns["transaction_date"] = parse_iso_date(F.col("transaction_date"))
    parsed_columns["quantity"] = F.regexp_substr(
        "quantity", F.lit(r"\A\d++(?=(?:\.\d*+)?\z)")
    ).try_cast("int")
    candidates_df = materialize(
        dead_letters_df.filter(
            F.col("rejection_reason") == BAD_CELL_REASON.format(column="price")
        )
        .withColumns(parsed_columns)
        .dropna(subset=list(parsed_columns))
        .filter(~QUANTITY_RANGE.broken())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("raw_id", *parsed_columns)).alias("last"))
        .select("last.*")
    )
    outcome = (
        F.when(F.col("loaded"), ALREADY_LOADED)
        .when(F.isnull("product_sk"), NO_PRICE)
        .otherwise(RECOVERED)
    )
    return (
        match_versions(candidates_df, PRODUCT, products, "transaction_date")
        .join(products.select("product_sk", "price"), "product_sk", "left")
        .join(
            find_loaded_transactions(sales, candidates_df).withColumn(
                "loaded", F.lit(True)
            ),
            "transaction_id",
            "left",
        )
        .withColumns(
            {
                "outcome": outcome,
                "load_timestamp": parse_timestamp(F.col("load_timestamp")),
            }
        )
        .withColumn("price", F.when(F.col("outcome") == RECOVERED, F.col("price")))
        .select(
            *STAGING.columns, "outcome", line_amount().cast(MONEY_TYPE).alias("amount")
        )
    )
