"""Exact frequent pair and itemset mining for baskets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import materialize, new_scratch_location, scratch_scope

# Approximate number of items per tile. Pairs are generated from tiles, never from a whole large basket.
TILE_ITEMS = 64


def frequent_pairs(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs (`item_a` < `item_b`) with their `basket_count`, given distinct `basket`, `item` rows."""
    entries = _filter_frequent_items(entries, min_baskets).select("basket", "item")
    pairs = (
        _pairs_in_small_baskets(entries)
        if _large_baskets(entries).isEmpty()
        else _generate_candidate_pairs(entries, min_baskets)
    )
    counts = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("basket_count"))
    return counts.filter(F.col("basket_count") >= min_baskets)


def frequent_sets(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent itemsets of size two or more as sorted `items` arrays, with `basket_count` and `is_maximal`.

    Itemsets grow one item per level. Two frequent itemsets in the same basket that differ only in their
    last item form a candidate for the next level, so each level is a frequent pair search over itemsets.
    """
    output_location = new_scratch_location(entries.sparkSession)
    with scratch_scope(entries.sparkSession):
        itemsets = materialize(_grow_sets(entries, min_baskets), output_location)
    subsets = itemsets.select("items", F.explode("items").alias("item")).select(
        F.array_remove("items", F.col("item")).alias("items"),
        F.lit(False).alias("is_maximal"),
    )
    return itemsets.join(subsets.distinct(), "items", "left").fillna(
        {"is_maximal": True}
    )


def _grow_sets(entries: DataFrame, min_baskets: int) -> DataFrame:
    level = entries.select("basket", F.array("item").alias("item"))
    itemsets_by_level, all_small = [], False
    while True:
        level = _filter_frequent_items(level, min_baskets)
        itemsets_by_level.append(
            level.select(F.col("item").alias("items"), "basket_count")
        )
        if level.isEmpty():
            break
        prefix = F.slice("item", 1, len(itemsets_by_level) - 1).alias("prefix")
        by_prefix = level.select(F.struct("basket", prefix).alias("basket"), "item")
        # Longer prefixes have fewer extensions, so small baskets stay small at later levels.
        all_small = all_small or _large_baskets(by_prefix).isEmpty()
        pairs = (
            _pairs_in_small_baskets(by_prefix)
            if all_small
            else _generate_candidate_pairs(by_prefix, min_baskets)
        )
        level = pairs.select(
            "basket.basket", F.array_union("item_a", "item_b").alias("item")
        )
    return reduce(
        DataFrame.union, itemsets_by_level[1:] or itemsets_by_level
    ).distinct()


def _filter_frequent_items(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Keep entries whose item appears in at least `min_baskets` baskets, and add its `basket_count`."""
    counts = entries.groupBy("item").agg(F.count("*").alias("basket_count"))
    return materialize(
        skew_join(
            entries,
            counts.filter(F.col("basket_count") >= min_baskets),
            ["item"],
            "inner",
        )
    )


def _pairs_in_small_baskets(entries: DataFrame) -> DataFrame:
    """Generate `basket`, `item_a`, `item_b` rows, assuming every basket fits in a single tile."""
    return _pairs_within_tiles(
        entries.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )


def _generate_candidate_pairs(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Generate `basket`, `item_a`, `item_b` rows, complete for every pair in at least `min_baskets` baskets.

    To avoid a quadratic blowup on very large baskets, such as a million-item wholesale order, each item's
    `min_baskets` - 1 largest baskets are deferred. A frequent pair still appears in its smallest shared
    basket, which cannot have been deferred for either item. Only the candidates found this way are then
    looked up in the deferred baskets.
    """
    large_baskets = _large_baskets(entries)
    largest_first = Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    ranked = skew_join(entries, large_baskets, ["basket"], "inner").withColumn(
        "rank", F.row_number().over(largest_first)
    )
    deferred = materialize(
        ranked.filter(F.col("rank") < min_baskets).select("basket", "item")
    )
    remaining = materialize(entries.join(deferred, ["basket", "item"], "left_anti"))
    direct_pairs = materialize(_pairs_by_tile(remaining))

    candidates = direct_pairs.select("item_a", "item_b").distinct()
    deferred_a_pairs = candidates.join(
        deferred.toDF("basket", "item_a"), "item_a"
    ).join(entries.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi")
    deferred_b_pairs = candidates.join(
        deferred.toDF("basket", "item_b"), "item_b"
    ).join(remaining.toDF("basket", "item_a"), ["basket", "item_a"], "left_semi")
    return direct_pairs.unionByName(deferred_a_pairs).unionByName(deferred_b_pairs)


def _large_baskets(entries: DataFrame) -> DataFrame:
    return entries.groupBy("basket").count().filter(F.col("count") > TILE_ITEMS)


def _pairs_by_tile(entries: DataFrame) -> DataFrame:
    """Generate item pairs, hashing the items of large baskets into tiles to distribute the work across tasks."""
    tiles = (
        skew_join(entries, _large_baskets(entries), ["basket"])
        .withColumn(
            "tile",
            F.pmod(
                F.xxhash64("item"),
                F.coalesce(F.ceil(F.col("count") / TILE_ITEMS), F.lit(1)),
            ),
        )
        .groupBy("basket", "tile")
        .agg(F.collect_list("item").alias("items"))
    )
    preceding_tiles = F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile")
    cross_tile_pairs = (
        tiles.filter("tile > 0")
        .select("basket", preceding_tiles, F.col("items").alias("others"))
        .join(tiles, ["basket", "tile"])
        .select("basket", "others", F.explode("items").alias("one"))
        .select("basket", "one", F.explode("others").alias("other"))
        .select(
            "basket",
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
    return _pairs_within_tiles(tiles).unionByName(cross_tile_pairs)


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    return (
        tiles.filter(F.size("items") > 1)
        .select("basket", "items", F.explode("items").alias("item_a"))
        .select("basket", "item_a", F.explode("items").alias("item_b"))
        .filter("item_a < item_b")
    )
