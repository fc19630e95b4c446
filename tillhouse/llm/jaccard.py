"""An exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

If A is the incidence matrix of shingle sets by shingles, A times its transpose holds all pairwise overlaps. Nearly
all of them are below the threshold, and the job finds the rest without computing the full product:

1. Identical sets are deduplicated into one row. Columns with one entry contribute to no pair and are dropped, as
   are rows left with too few entries for their size.
2. The remaining rows are partitioned into bounded blocks, with near-duplicates usually in the same block.
3. A pair of blocks (a tile) is multiplied only if the blocks share a rare shingle early enough for sets of
   their sizes. These are the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection" (2008), applied to whole blocks.
4. Each tile accumulates its overlaps and returns link counts and a spanning forest instead of individual pairs.

A large cluster of near-duplicates would require all of its tiles. To avoid this, a first pass that is linear in the
cluster size resolves most of it, and candidate tile generation treats that part as a single unit. When counting links,
the resolved part is the clique around the cluster's core; otherwise it is whatever a spanning tree of tiles connects.

No step introduces false negatives. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import cliques, incidence, tiling
from tillhouse.llm.rows import (
    broadcast_if_small,
    deduplicate_by_group,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from tillhouse.llm.runtime import batch_udf, to_list_array
from tillhouse.llm.shingles import ShingleSets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import Folder, materialize

# These settings affect performance only, never the result.
ENTRIES_PER_COLUMN_BLOCK = 2_000_000
MIN_COMMON_HOLDERS = 1000
MAX_COMMON_SHINGLES = 100_000
MIN_PARTS_TO_SETTLE = 16


def link_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each input row.

    Two rows are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    `n_links` counts a row's matches, including exact duplicates, and `component_id` is the minimum id in its
    connected component. A text shorter than `width` words is a single shingle. A text that is null or has no
    words is never linked.

    Ids only label the result: rows with a null or duplicate id are linked like any other, and a component with
    only null ids has a null `component_id`. Texts are compared without truncation, and other columns are not
    read. Empty input produces an empty result.
    """
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    ]
    linked = _link_rows(documents, width, threshold, count_links)
    return linked.selectExpr(
        *columns, *(["coalesce(n_links, 0) AS n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, leaving its columns unchanged.

    Null ids sort last. If rows tie on both id and text, exactly one is kept, chosen arbitrarily. Rows without
    words are always kept.
    """
    locator_col = unique_column_name(documents, "_locator")
    group_col = unique_column_name(documents, "_component")
    linked = _link_rows(documents, width, threshold, count_links=False).filter(
        "component IS NOT NULL"
    )
    groups = materialize(
        linked.select(
            F.col("locator").alias(locator_col), F.col("component").alias(group_col)
        ).distinct()
    )
    marked = documents.join(
        broadcast_if_small(groups), _locator() == F.col(locator_col), "left"
    ).drop(locator_col)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", _locator())
    return deduplicate_by_group(marked, group_col, lambda row: F.min_by(row, sort_key))


def _locator() -> Column:
    """Return a row hash to use as a join key, since `doc_id` can be of any type and need not be unique."""
    return F.xxhash64("doc_id", "text")


def _link_rows(
    documents: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's set key and size and, for linked rows, `component`, `component_id` and the `n_links` found."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be at least 1, and the threshold above 0 and at most 1"
        )
    spark = documents.sparkSession
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    summary = batch_udf(
        spark, partial(incidence.summarize, width=width), incidence.SUMMARY_SCHEMA
    )(sanitized_text())
    keyed_docs = documents.select("doc_id", "text", _locator().alias("locator"))
    summaries = materialize(with_struct_fields(keyed_docs, summary).drop("text"))

    with Folder.temporary(spark) as scratch:
        set_aggs = (
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min("locator").alias("locator"),
        )
        sets = materialize(
            summaries.filter("size > 0").groupBy("key", "size").agg(*set_aggs), scratch
        )
        prefixes = materialize(
            _compute_prefixes(
                documents, sets, _build_layout(summaries, width, min_jaccard)
            ),
            scratch,
        )
        rows = materialize(tiling.assign_blocks(prefixes), scratch)

        def find_tile_links(tiles: DataFrame, rows: DataFrame) -> DataFrame:
            sides = materialize(tiling.sides_of(tiles), scratch)
            required_sets = (
                rows.join(sides, "block", "semi")
                .join(sets, "key")
                .select("key", "block", "copies", "locator")
            )
            shingled = _with_shingles(
                materialize(required_sets, scratch), keyed_docs, width
            )
            by_tile = shingled.join(sides, "block").groupBy("left", "right")
            links = by_tile.applyInArrow(
                lambda tile: incidence.multiply_tile(tile, min_jaccard),
                incidence.TILE_LINKS_SCHEMA,
            )
            return materialize(links, scratch)

        link_dfs = []
        if not (
            large_clusters := rows.filter(F.col("parts") >= MIN_PARTS_TO_SETTLE)
        ).isEmpty():
            if count_links:
                link_dfs.append(
                    _find_clique_links(
                        large_clusters.join(sets, "key"),
                        keyed_docs,
                        width,
                        min_jaccard,
                        scratch,
                    )
                )
                components = link_dfs[0].selectExpr("key", "root AS component")
            else:
                link_dfs.append(
                    find_tile_links(
                        tiling.spanning_tree_tiles(large_clusters), large_clusters
                    )
                )
                components = _find_connected_components(link_dfs[0], scratch)
            rows = materialize(tiling.with_component_units(rows, components), scratch)
        link_dfs.append(
            find_tile_links(tiling.candidate_tiles(rows, min_jaccard), rows)
        )
        linked_sets = materialize(
            _assign_components(sets, reduce(DataFrame.union, link_dfs), scratch)
        )
    return summaries.drop("frequent").join(
        broadcast_if_small(linked_sets), "key", "left"
    )


def _build_layout(
    summaries: DataFrame, width: int, threshold: Fraction
) -> incidence.MatrixLayout:
    n_entries = summaries.agg(F.sum("size")).first()[0] or 0
    common = (
        summaries.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") >= MIN_COMMON_HOLDERS)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    n_blocks = max(1, math.ceil(n_entries / ENTRIES_PER_COLUMN_BLOCK))
    return incidence.MatrixLayout(
        width,
        threshold,
        n_blocks,
        common["shingle"].to_numpy(),
        common["holders"].to_numpy(),
    )


def _compute_prefixes(
    documents: DataFrame, sets: DataFrame, layout: incidence.MatrixLayout
) -> DataFrame:
    """Compute set prefixes: shuffle by column to count shingle frequencies, then shuffle shared entries by row."""
    broadcast_layout = documents.sparkSession.sparkContext.broadcast(layout)
    sizes = sets.select(F.pmod("key", layout.blocks).alias("block"), "key", "size")
    return (
        documents.select(sanitized_text().alias("text"))
        .mapInArrow(
            lambda batches: broadcast_layout.value.split_by_column(batches),
            incidence.COLUMN_ENTRIES_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(
            lambda entries: broadcast_layout.value.count_columns(entries),
            incidence.ROW_ENTRIES_SCHEMA,
        )
        .groupBy("block")
        .cogroup(sizes.groupBy("block"))
        .applyInArrow(
            lambda entries, block_sets: broadcast_layout.value.take_prefixes(
                entries, block_sets
            ),
            incidence.PREFIXES_SCHEMA,
        )
    )


def _with_shingles(
    required_sets: DataFrame, keyed_docs: DataFrame, width: int
) -> DataFrame:
    """Recompute `shingles` from one text per required set, which is cheaper than storing them for every set."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        return to_list_array(sets.hashes, sets.sizes)

    texts = (
        keyed_docs.select("locator", "text")
        .join(broadcast_if_small(required_sets), "locator")
        .dropDuplicates(["key"])
    )
    hashes = batch_udf(required_sets.sparkSession, shingle_batch, "array<long>")(
        sanitized_text()
    )
    return texts.select(
        *required_sets.drop("locator").columns, hashes.alias("shingles")
    )


def _find_clique_links(
    clusters: DataFrame,
    keyed_docs: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: str,
) -> DataFrame:
    """Return the links within the cliques of large clusters, in the same schema as tile links."""
    sets = materialize(
        clusters.select("key", "anchor", "part", "parts", "block", "copies", "locator"),
        scratch,
    )
    first_blocks = sets.filter("part = 0").select("key", "anchor", "parts", "locator")
    cores = cliques.compute_cores(
        _with_shingles(first_blocks, keyed_docs, width), scratch
    )
    block_cores = skew_join(
        sets.select("anchor", "block").distinct(), cores, ["anchor"], "inner"
    )
    shingled = _with_shingles(
        sets.select("key", "block", "copies", "locator"), keyed_docs, width
    )
    return materialize(
        cliques.clique_links(
            shingled, materialize(block_cores, scratch), threshold, scratch
        ),
        scratch,
    )


def _find_connected_components(links: DataFrame, scratch: str) -> DataFrame:
    return connected_components(links.select("key", "root"), scratch).withColumnRenamed(
        "node", "key"
    )


def _assign_components(sets: DataFrame, links: DataFrame, scratch: str) -> DataFrame:
    """Return the sets that have duplicates or links, each with its component and per-document link count."""
    totals = links.groupBy("key").agg(F.sum("links").alias("links"))
    linked = (
        sets.join(totals, "key", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(_find_connected_components(links, scratch), "key", "left")
        .select(
            "key",
            "least_id",
            "n_links",
            F.coalesce("component", "key").alias("component"),
        )
    )
    component_ids = linked.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(linked.drop("least_id"), component_ids, ["component"])
