"""Skew-resistant running aggregates and lag/lead values over ordered groups of any size.

A window function sorts each group in a single task, which stalls a job when one customer or product
accounts for a large share of the rows, or when the whole table is one group. `Ordering` range-partitions
such groups into blocks, runs the window on each block, and carries one summary row per block into the
subsequent blocks. The result matches a plain window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, scalar_aggregate

# Block boundaries are sampled as in a range partitioner. A group with at least half of one shuffle partition's
# samples, and about MIN_ROWS_TO_CUT rows or more, is split at each of its samples. MAX_SAMPLES bounds the
# amount of data collected or broadcast.
SAMPLES_PER_PARTITION = 32
MAX_SAMPLES = 100_000
MIN_ROWS_TO_CUT = 500

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or the following rows if `backward`. Nulls are ignored."""

    kind: Literal["sum", "max", "min", "nearest"]
    value: Column | str
    includes_row: bool
    backward: bool = False

    def over(
        self,
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        includes_row: bool,
    ) -> Column:
        """Apply this aggregate to `value` as a plain window function."""
        sort_cols = [
            F.desc(name) if self.backward else F.asc(name) for name in order_by
        ]
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
        if self.kind == "nearest":
            return F.last(value, ignorenulls=True).over(frame)
        return F.call_function(self.kind, value).over(frame)

    def of_block(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a whole block, to be carried into subsequent blocks."""
        if self.kind == "nearest":
            agg_func = F.min_by if self.backward else F.max_by
            return agg_func(self.value, F.when(F.isnotnull(self.value), sort_key))
        return F.call_function(self.kind, self.value)

    def combine(self, local: Column, carried: Column) -> Column:
        """Merge a row's block-local result with the aggregate carried over from other blocks."""
        if self.kind == "sum":
            return F.coalesce(local + carried, local, carried)
        return {"nearest": F.coalesce, "max": F.greatest, "min": F.least}[self.kind](
            local, carried
        )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate("sum", F.lit(1), includes_row=True)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate("sum", value, includes_row=True)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum of the preceding rows, or null for the first row."""
    return RunningAggregate("sum", value, includes_row=False)


def sum_onward(value: Column | str) -> RunningAggregate:
    """Return the sum from the current row to the end of the group."""
    return RunningAggregate("sum", value, includes_row=True, backward=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate("max", value, includes_row=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over the following rows."""
    return RunningAggregate("min", value, includes_row=False, backward=True)


def last_known(value: Column | str) -> RunningAggregate:
    """Forward-fill nulls with the nearest preceding non-null value."""
    return RunningAggregate("nearest", value, includes_row=True)


def previous(value: Column | str) -> RunningAggregate:
    """Return the nearest preceding non-null value. Pass a struct to always get the previous row, like `lag`."""
    return RunningAggregate("nearest", value, includes_row=False)


def following(value: Column | str) -> RunningAggregate:
    """Return the nearest following non-null value. Pass a struct to always get the next row, like `lead`."""
    return RunningAggregate("nearest", value, includes_row=False, backward=True)


class Ordering:
    """Rows grouped by `partition_by` (empty for a single group) and sorted ascending by `order_by`.

    The constructor counts the rows and reads these columns once to sample block boundaries, so pass a
    materialized table. The ordering can then scan that table or any DataFrame with similar groups, such as
    one derived from it. In the scanned rows, `order_by` must be unique within each group.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        self.rows = rows
        self.by = list(partition_by)
        self.order = list(order_by)
        sort_keys = rows.select(*partition_by, *order_by)
        boundaries = _sample_range_boundaries(sort_keys, self.by)
        self._cut_count = boundaries.num_rows if boundaries else 0
        self._cuts = (
            rows.sparkSession.createDataFrame(boundaries, sort_keys.schema).coalesce(1)
            if boundaries
            else None
        )

    def scan(
        self, rows: DataFrame | None = None, /, **aggs: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate to `rows`, which defaults to the constructor's DataFrame."""
        rows = self.rows if rows is None else rows
        if self._cuts is None:
            return rows.withColumns(self._within(self.by, aggs))

        block_keys = [*self.by, _BLOCK]
        rows = self._with_blocks(rows)
        scanned = rows.withColumns(self._within(block_keys, aggs))
        combined = {
            name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, agg in aggs.items()
        }
        carried = F.broadcast(self._carried(rows, aggs))
        return (
            skew_join(scanned, carried, block_keys)
            .withColumns(combined)
            .drop(_BLOCK, "_carried")
        )

    def _within(
        self, partition_by: Sequence[str], aggs: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, partition_by, self.order, agg.includes_row)
            for name, agg in aggs.items()
        }

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block number by binary search over the sorted boundaries."""
        sort_key = F.struct(*self.by, *self.order)
        strides = F.lit(
            [1 << bit for bit in reversed(range(self._cut_count.bit_length()))]
        )

        def advance(block: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at("_cuts", block + stride) <= sort_key, block + stride
            ).otherwise(block)

        rows = rows.withColumn(
            "_cuts",
            scalar_aggregate(self._cuts, F.sort_array(F.collect_list(sort_key))),
        )
        return rows.withColumn(_BLOCK, F.aggregate(strides, F.lit(0), advance)).drop(
            "_cuts"
        )

    def _carried(self, rows: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each block of a split group: at most two rows per boundary."""
        if self.by:
            rows = skew_join(
                rows, F.broadcast(self._cuts.select(*self.by)), self.by, "left_semi"
            )
        sort_key = F.struct(*self.order)
        partial_aggs = [
            agg.of_block(sort_key).alias(name) for name, agg in aggs.items()
        ]
        carried_aggs = [
            agg.over(name, self.by, [_BLOCK], False).alias(name)
            for name, agg in aggs.items()
        ]
        blocks = rows.groupBy(*self.by, _BLOCK).agg(*partial_aggs)
        return blocks.select(
            *self.by, _BLOCK, F.struct(*carried_aggs).alias("_carried")
        )


def _sample_range_boundaries(
    sort_keys: DataFrame, partition_by: Sequence[str]
) -> pa.Table | None:
    """Sample block boundaries from the groups that are too large for a single task."""
    row_count = sort_keys.count()
    if row_count <= MIN_ROWS_TO_CUT:
        return None
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = (
        min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLES, row_count) / row_count
    )
    samples = sort_keys.sample(fraction, seed=0).toArrow()
    group_keys = [
        tuple(sample[name] for name in partition_by) for sample in samples.to_pylist()
    ]
    sample_counts = Counter(group_keys)
    min_samples = max(SAMPLES_PER_PARTITION / 2, MIN_ROWS_TO_CUT * fraction)
    return samples.filter(
        pa.array([sample_counts[key] >= min_samples for key in group_keys], pa.bool_())
    )
