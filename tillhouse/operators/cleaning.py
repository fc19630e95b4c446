"""Parse raw text lines into typed sales records, with exactly one rejection reason per rejected line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    MISSING_MARKERS,
    is_missing,
    parse_compact_date,
    parse_price,
    parse_quantity,
    parse_timestamp,
    null_if_missing,
)
from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import materialize
from tillhouse.tables import SALE, SALES_COLUMNS, Table

# Rejection reasons recorded in the dead-letter table.
DUPLICATE_REASON = "duplicated transaction_id"
BAD_CELL_REASON = 'empty or wrong data in "{column}" column'

# Broadcast limits for duplicate keys and for bitmaps. Each bitmap covers 4,096 rows.
MAX_BROADCAST_KEYS = 20_000
MAX_BROADCAST_BITMAPS = 100_000

_TYPED_COLUMNS = [name for name, dtype in SALE.types.items() if dtype != "string"]
_RECEIVED = "struct<" + ",".join(f"{name}:string" for name in _TYPED_COLUMNS) + ">"
CLASSIFIED_LINES = Table(
    "judged_lines",
    f"line_id bigint, file_name string, {SALE.schema}, rejection_reason string, received {_RECEIVED}",
)


def mark_superseded(
    rows: DataFrame,
    same: Sequence[str],
    position: str,
    scratch: str | None = None,
    numbered_in: str | None = None,
) -> DataFrame:
    """Flag a row as `superseded` if one with a higher `position` matches on the key columns `same` (null-safe).

    The last occurrence is found with an aggregate rather than a window, because a broken export may use
    one id for most of its lines. Duplicate keys are materialized first: if there are few, Spark broadcasts
    them and the rows are not shuffled. `numbered_in` optionally names a column of `same` within which
    positions are unique. A bitmap with one bit per row then avoids the shuffle even with many duplicate keys.
    """
    bounds = F.min(position).alias("first_copy"), F.max(position).alias("last_copy")
    key_stats = (
        rows.groupBy(*same)
        .agg(*bounds, F.count("*").alias("copies"))
        .filter("first_copy < last_copy")
    )
    duplicate_keys = materialize(
        key_stats if numbered_in else key_stats.select(*same, "last_copy"), scratch
    )
    last_positions = duplicate_keys.select(*same, "last_copy")
    if numbered_in and duplicate_keys.count() <= MAX_BROADCAST_KEYS:
        last_positions = F.broadcast(last_positions)
    elif numbered_in:
        superseded_rows = _find_superseded_duplicates(
            rows, duplicate_keys, same, position, scratch
        )
        bitmaps = materialize(
            _build_bitmaps(superseded_rows, numbered_in, position), scratch
        )
        if bitmaps.count() <= MAX_BROADCAST_BITMAPS:
            block, word, bit = _locate_in_bitmap(position)
            joined = skew_join(
                rows.withColumn("block", block),
                F.broadcast(bitmaps),
                [numbered_in, "block"],
            )
            is_set = F.getbit(F.get("words", word), bit).eqNullSafe(1)
            return joined.withColumn("superseded", is_set).drop("block", "words")
    is_superseded = F.expr(f"({position} < last_copy) IS TRUE")
    return (
        skew_join(rows, last_positions, same)
        .withColumn("superseded", is_superseded)
        .drop("last_copy")
    )


def classify_lines(
    lines: DataFrame,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    timestamp_formats: Sequence[str] = (),
    scratch: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Parse raw lines (`file_name`, `line_id` and twelve string columns) and add a `rejection_reason`.

    Lines are deduplicated by transaction id within each file, keeping the last; missing ids count as one id.
    The last line is then rejected if a value is missing or fails to parse, so an invalid correction also
    discards the lines it supersedes. Rejected lines keep the raw text of their typed columns in the
    `received` struct. Set `numbered` if `line_id` is unique within each file, which avoids a shuffle.
    """
    parsed_columns = {
        "parsed_transaction_date": parse_compact_date(F.col("transaction_date")),
        "parsed_price": parse_price(F.col("price")),
        "parsed_quantity": parse_quantity(F.col("quantity")),
        "parsed_load_timestamp": parse_timestamp(
            F.col("load_timestamp"), timestamp_formats
        ),
    }
    reason = F.when(F.col("superseded"), DUPLICATE_REASON)
    for name in SALES_COLUMNS:
        is_invalid = (
            F.isnull(f"parsed_{name}")
            if name in _TYPED_COLUMNS
            else is_missing(name, missing_markers)
        )
        reason = reason.when(is_invalid, BAD_CELL_REASON.format(column=name))

    lines = lines.withColumn(
        "copy_of", null_if_missing("transaction_id", missing_markers)
    )
    lines = mark_superseded(
        lines,
        ["copy_of", "file_name"],
        "line_id",
        scratch,
        "file_name" if numbered else None,
    )
    lines = _with_columns_no_pushdown(
        _with_columns_no_pushdown(lines, parsed_columns), {"rejection_reason": reason}
    )
    value_exprs = (
        f"parsed_{name} AS {name}" if name in _TYPED_COLUMNS else name
        for name in SALES_COLUMNS
    )
    received_expr = f"if(rejection_reason IS NULL, NULL, struct({', '.join(_TYPED_COLUMNS)})) AS received"
    return lines.selectExpr(
        "line_id", "file_name", *value_exprs, "rejection_reason", received_expr
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    """Return the typed, complete lines that were not rejected."""
    return classified.filter("rejection_reason IS NULL").selectExpr(
        "line_id", "file_name", *SALES_COLUMNS
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw values and rejection reason."""
    raw_columns = (
        f"received.{name}" if name in _TYPED_COLUMNS else name for name in SALES_COLUMNS
    )
    rejected = classified.filter("rejection_reason IS NOT NULL")
    return rejected.selectExpr("line_id", "file_name", *raw_columns, "rejection_reason")


def _find_superseded_duplicates(
    rows: DataFrame,
    duplicate_keys: DataFrame,
    same: Sequence[str],
    position: str,
    scratch: str | None,
) -> DataFrame:
    """Return the key and position of all but the last duplicate. Only keys with more than two rows need a join."""
    joined = skew_join(
        rows.select(*same, position),
        materialize(duplicate_keys.filter("copies > 2"), scratch),
        same,
        "inner",
    )
    middle_rows = joined.filter(f"first_copy < {position} AND {position} < last_copy")
    return middle_rows.select(*same, position).union(
        duplicate_keys.select(*same, "first_copy")
    )


def _build_bitmaps(rows: DataFrame, group_col: str, position: str) -> DataFrame:
    """Build a bitmap of 64 `words` per group and non-empty `block` of positions, with one bit set per row."""
    block, word, bit = _locate_in_bitmap(position)
    return (
        rows.select(
            group_col, block.alias("block"), word.alias("word"), bit.alias("bit")
        )
        .groupBy(group_col, "block", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy(group_col, "block")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS bits"))
        .select(
            group_col,
            "block",
            F.expr(
                "transform(sequence(0, 63), word -> try_element_at(bits, word)) AS words"
            ),
        )
    )


def _locate_in_bitmap(position: str) -> tuple[Column, Column, Column]:
    """Return a position's block, word index within the block and bit index within the word."""
    word, bit = (
        F.shiftright(position, shift).bitwiseAND(63).cast("int") for shift in (6, 0)
    )
    return F.shiftright(position, 12), word, bit


def _with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through expensive expressions.

    Spark pushes a filter through a projection by inlining the projected expressions, which would parse
    every value several times. It does not push such a filter through a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
