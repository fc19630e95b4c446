"""Read sales files of any size and number, validating each independently and mapping columns by its own header.

Files are divided into splits at line boundaries. Arrow parses the regular splits, and column expressions parse
the rest by the same rules. A single-split file is validated and numbered in the task that reads it. For larger
files, the per-split summaries are aggregated. If a split boundary falls inside a quoted field, the file's splits
are realigned to record boundaries and it is reread. The result is therefore independent of file size and of the
other files in the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    first_record,
    has_balanced_quotes,
    split_fields,
    split_records,
)
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import is_sales_file
from tillhouse.sources.folders import DENSE_PARQUET, materialize
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.sales_csv import OK, Delivery, classify_file, parse_header_layout
from tillhouse.tables import SALES_COLUMNS

PIECE_BYTES = 4 << 20
BYTES_PER_TASK = 64 << 20
SPLITS_PER_TASK = 2_000

# Metric name -> (per-split expression, per-file aggregate expression).
_FILE_METRIC_EXPRS = {
    "failure": ("failure", "min(failure)"),
    "read_error": ("read_error", "min_by(read_error, failure)"),
    "decodable": ("decodable", "bool_and(decodable)"),
    "record_count": ("bigint(size(records))", "sum(record_count)"),
    "unclosed": (
        "size(records) > 0 AND try_element_at(records, -1) IS NULL",
        "bool_or(unclosed)",
    ),
    "widest": (
        "array_max(transform(records, fields -> array_size(fields)))",
        "max(widest)",
    ),
    "first_width": (
        "array_size(get(records, 0))",
        "min_by(first_width, if(record_count > 0, start, NULL))",
    ),
    "has_layout": ("layout IS NOT NULL", "bool_and(has_layout)"),
}
_IS_WHOLE_FILE = "(start = 0 AND stop IS NULL)"


def read_files(
    inbox: Inbox, files_df: DataFrame, scratch_dir: str | None = None
) -> Delivery:
    """Read the listed files that match the sales export naming pattern. Other files are not opened."""
    start, size = F.col("start"), F.col("size")
    ranges_df = (
        files_df.filter(is_sales_file(F.col("file_name")))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(PIECE_BYTES))
            ),
        )
        .withColumn("stop", F.when(start + PIECE_BYTES < size, start + PIECE_BYTES))
    )
    length = F.coalesce("stop", size) - start
    num_splits, num_boundaries, total_bytes = ranges_df.agg(
        F.count("*"), F.count("stop"), coalesce_zero(F.sum(length))
    ).first()
    num_cores = inbox.spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(num_cores, num_splits),
        total_bytes // BYTES_PER_TASK,
        num_splits // SPLITS_PER_TASK,
    )
    if num_tasks > num_cores:
        # Round up to a multiple of the core count: tasks take equally long, so a partial wave leaves cores idle.
        num_tasks += -num_tasks % num_cores

    records = materialize(
        _read_records(inbox.read(ranges_df, num_tasks, len(SALES_COLUMNS))),
        scratch_dir,
        **DENSE_PARQUET,
    )
    if not num_boundaries:
        return _assemble_whole_files(records, _extract_summaries(records))
    # Materialize the summaries so Spark knows they are small and numbers the lines without shuffling them.
    summaries_df = materialize(_extract_summaries(records), scratch_dir)
    misaligned_df = summaries_df.filter("unclosed AND stop IS NOT NULL")
    if not misaligned_df.isEmpty():
        aligned_df = materialize(
            _align_splits_to_records(
                inbox.read(
                    ranges_df.join(misaligned_df, "file_name", "semi"), num_tasks
                )
            ),
            scratch_dir,
        )
        reread_df = materialize(
            _read_records(inbox.read(aligned_df, num_tasks, len(SALES_COLUMNS))),
            scratch_dir,
            **DENSE_PARQUET,
        )
        records = records.join(aligned_df, "file_name", "anti").unionByName(reread_df)
        summaries_df = materialize(_extract_summaries(records), scratch_dir)
    return _assemble_whole_files(records, summaries_df).union(
        _assemble_split_files(records, summaries_df)
    )


def _read_records(splits_df: DataFrame) -> DataFrame:
    """Parse each split into a `summary` row at `place` 0, followed by its records mapped to the sales columns."""
    text = F.col("content").cast("string")
    header = F.make_valid_utf8(F.col("header").cast("string"))
    fields = F.transform(
        split_records(text),
        lambda record: F.when(has_balanced_quotes(record), split_fields(record)),
    )
    summary = F.struct(
        *(
            F.expr(split_expr).alias(name)
            for name, (split_expr, _) in _FILE_METRIC_EXPRS.items()
        )
    )
    column_exprs = (
        f"try_element_at(fields, layout[{index}]) AS {name}"
        for index, name in enumerate(SALES_COLUMNS)
    )
    should_emit = f"if({_IS_WHOLE_FILE}, outcome = '{OK}', has_layout)"
    return (
        splits_df.withColumn("decodable", F.is_valid_utf8(text))
        .withColumn(
            "records",
            F.coalesce("records", F.when(F.col("decodable"), fields), F.array()),
        )
        .withColumn(
            "layout",
            F.when(
                has_balanced_quotes(header), parse_header_layout(split_fields(header))
            ),
        )
        .select(
            "file_name", "start", "stop", "records", "layout", summary.alias("summary")
        )
        .select("*", "summary.*")
        .withColumn("outcome", classify_file())
        .selectExpr(
            "*",
            f"posexplode(concat(array(NULL), if({should_emit}, records, array()))) AS (place, fields)",
        )
        .selectExpr(
            "file_name",
            "start",
            "stop",
            "place",
            "if(place = 0, summary, NULL) AS summary",
            *column_exprs,
        )
    )


def _extract_summaries(records: DataFrame) -> DataFrame:
    return records.filter("place = 0").select("file_name", "start", "stop", "summary.*")


def _build_findings(metrics_df: DataFrame) -> DataFrame:
    data_rows = f"if(outcome = '{OK}', record_count - 1, NULL) AS data_rows"
    return metrics_df.withColumn("outcome", classify_file()).selectExpr(
        "file_name", "outcome", data_rows, "read_error"
    )


def _assemble_whole_files(records: DataFrame, summaries_df: DataFrame) -> Delivery:
    records = records.filter(_IS_WHOLE_FILE)
    lines_df = records.filter("place > 1").selectExpr(
        "file_name", "bigint(place - 1) AS line_id", *SALES_COLUMNS
    )
    return Delivery(_build_findings(summaries_df.filter(_IS_WHOLE_FILE)), lines_df)


def _assemble_split_files(records: DataFrame, summaries_df: DataFrame) -> Delivery:
    records = records.filter(f"NOT {_IS_WHOLE_FILE}")
    splits_df = summaries_df.filter(f"NOT {_IS_WHOLE_FILE}")
    aggregates = (
        F.expr(file_expr).alias(name)
        for name, (_, file_expr) in _FILE_METRIC_EXPRS.items()
    )
    findings_df = _build_findings(splits_df.groupBy("file_name").agg(*aggregates))
    valid_df = splits_df.join(
        findings_df.filter(F.col("outcome") == OK), "file_name", "semi"
    )
    offsets_df = valid_df.select(
        "file_name",
        "start",
        _aggregate_preceding_splits(F.sum("record_count")).alias("before"),
    )
    lines_df = records.filter("place > 0").join(offsets_df, ["file_name", "start"])
    numbered_df = lines_df.selectExpr(
        "file_name", "before + place - 1 AS line_id", *SALES_COLUMNS
    )
    return Delivery(findings_df, numbered_df.filter("line_id > 0"))


def _align_splits_to_records(splits_df: DataFrame) -> DataFrame:
    """Return byte ranges aligned to record boundaries. Files that end inside quotes are omitted as corrupted.

    Whether a split starts inside quotes depends on all preceding splits. However, each split either preserves
    the quote state, toggles it, or resets it to a fixed value. The starting state is therefore the value of
    the last reset, adjusted by the parity of the toggles since then.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    quote_prefixed_text = F.concat(F.lit('"'), text)
    record_tail = first_record(quote_prefixed_text)
    opens_quote, stays_open, toggle_count, start = map(
        F.col, ("opens", "stays_open", "flips", "start")
    )
    last_reset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") - toggle_count),
        ignorenulls=True,
    )
    ends_in_quotes = F.when(F.col("inside"), stays_open).otherwise(opens_quote)
    file_window = Window.partitionBy("file_name")
    return (
        splits_df.filter("start = 0 OR length(content) > 0")
        .select(
            "file_name",
            F.col("first_byte").alias("start"),
            _ends_in_quotes(text).alias("opens"),
            _ends_in_quotes(quote_prefixed_text).alias("stays_open"),
            F.when(
                has_balanced_quotes(record_tail), F.octet_length(record_tail) - 1
            ).alias("rest"),
        )
        .withColumn(
            "flips", _aggregate_preceding_splits(F.count_if(opens_quote & ~stays_open))
        )
        .withColumn(
            "inside",
            F.pmod(_aggregate_preceding_splits(last_reset) + toggle_count, F.lit(2))
            == 1,
        )
        .withColumn("unclosed", F.max_by(ends_in_quotes, start).over(file_window))
        .filter("NOT unclosed")
        .selectExpr("file_name", "start + if(inside, rest, 0) AS start")
        .dropna()
        .distinct()
        .withColumn("stop", F.lead(start).over(file_window.orderBy(start)))
    )


def _aggregate_preceding_splits(aggregate: Column) -> Column:
    """Aggregate over a file's preceding splits. The window holds only one row per few megabytes of the file."""
    window = (
        Window.partitionBy("file_name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(aggregate.over(window))


def _ends_in_quotes(text: Column) -> Column:
    return F.coalesce(
        ~has_balanced_quotes(F.try_element_at(split_records(text), F.lit(-1))),
        F.lit(False),
    )
