"""Select the candidate tiles of the overlap matrix to compute.

Sets are partitioned into blocks, and a tile is a pair of blocks, `left` and `right`. Candidates are generated between
units: a unit is either one block or a group of blocks whose mutual edges are resolved (a component or a clique).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join

# These sizes affect performance only, not the result.
MAX_ENTRIES_PER_BLOCK = 500_000
MAX_SETS_PER_BLOCK = 1000
MIN_SETS_PER_BLOCK = 64


def assign_blocks(prefixes_df: DataFrame) -> DataFrame:
    """Partition each anchor's sets into `parts` blocks, enough to bound block size and give every task a tile."""
    num_partitions = int(
        prefixes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_entries = F.sum(
        F.greatest("size", F.lit(MAX_ENTRIES_PER_BLOCK // MAX_SETS_PER_BLOCK))
    )
    blocks_for_parallelism = F.least(
        F.count("*") / MIN_SETS_PER_BLOCK, F.lit(2 * math.isqrt(num_partitions))
    )
    num_blocks = F.ceil(
        F.greatest(num_entries / MAX_ENTRIES_PER_BLOCK, blocks_for_parallelism)
    )
    block_counts_df = prefixes_df.groupBy("anchor").agg(num_blocks.alias("parts"))
    return (
        skew_join(prefixes_df, block_counts_df.filter("parts > 1"), ["anchor"])
        .fillna({"parts": 1})
        .withColumn("part", F.pmod("key", "parts"))
        .withColumn("block", F.xxhash64("anchor", "part"))
        .withColumn("unit", F.col("block"))
    )


def spanning_tree_tiles(rows: DataFrame) -> DataFrame:
    """Pair each block with itself and its parent in a per-anchor tree, enough to connect a near-duplicate cluster."""
    self_and_parent = F.array_distinct(
        F.array("block", F.xxhash64("anchor", F.expr("part div 2")))
    )
    blocks_df = rows.select("anchor", "part", "block").distinct()
    return blocks_df.select(
        F.col("block").alias("left"), F.explode(self_and_parent).alias("right")
    )


def with_component_units(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Collapse each anchor's largest known component into one unit with its own blocks and no internal tiles."""
    rows = rows.join(components_df, "key", "left")
    sizes_df = rows.groupBy("anchor", "component").count().dropna()
    largest_df = sizes_df.groupBy("anchor").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    in_largest_component = F.col("component") == F.col("largest")
    assignments = {
        "block": F.when(
            in_largest_component, F.xxhash64("block", "component")
        ).otherwise(F.col("block")),
        "unit": F.when(in_largest_component, F.col("component")).otherwise(
            F.col("unit")
        ),
    }
    return (
        skew_join(rows, largest_df, ["anchor"])
        .withColumns(assignments)
        .drop("component", "largest")
    )


def candidate_tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all tiles that may contain a matching pair, using prefix and size filtering."""
    # Positional filter: if this is the first shingle two sets share, their overlap is limited to it and the
    # shingles after it. That gives an upper bound on the size of the other set.
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = F.expr(
        f"(size - unshared - place) * {numerator + denominator} div {numerator} - size"
    )
    unresolved_count = F.expr("count_if(unit = block) AS unsettled")
    postings_df = (
        rows.select(
            "unit",
            "block",
            "size",
            "unshared",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "unit")
        .agg(
            F.min("size").alias("smallest"),
            F.max(max_match_size).alias("reach"),
            unresolved_count,
        )
    )
    # The smaller set of a matching pair also satisfies its own size bound, which prunes most postings on one side.
    smaller_df = postings_df.filter("reach >= smallest").alias("a")
    other_df = postings_df.alias("b")
    tiles = (
        smaller_df.join(other_df, "shingle")
        .filter(
            "a.reach >= b.smallest AND b.reach >= a.smallest AND (a.unit != b.unit OR a.unsettled > 1)"
        )
        .select(
            F.least("a.unit", "b.unit").alias("left"),
            F.greatest("a.unit", "b.unit").alias("right"),
        )
        .distinct()
    )
    resolved_blocks_df = rows.filter("unit != block").select("unit", "block").distinct()
    for side in ("left", "right"):
        tiles = tiles.join(resolved_blocks_df.toDF(side, "block"), side, "left")
        tiles = tiles.withColumn(side, F.coalesce("block", side)).drop("block")
    return tiles


def sides_of(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per distinct `block`, flagged as `on_left`, `on_right` or both."""
    sides_df = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return sides_df.withColumns(
        {f"on_{side}": F.col("block") == F.col(side) for side in ("left", "right")}
    )
