"""Count the links within a large cluster of near-duplicates without enumerating its pairs.

Let C be any shingle set, called the core. Sets x and y that contain a and b of its shingles overlap in at least
a + b - |C|, and they are linked at threshold t if (1 + t) times their overlap is at least t (|x| + |y|). That condition
separates into one term per set, so all sets with (1 + t) (2 a - |C|) >= 2 t |x| are pairwise linked and form a clique.

Multiplying each block by the core once finds these sets. A poor core only leaves more sets for tile multiplication.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import gather
from tillhouse.llm.runtime import to_list_array, lengths_to_offsets
from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import materialize


def compute_cores(first_blocks: DataFrame, scratch: str) -> DataFrame:
    """Compute a `core` and its id, `clique`, for each `anchor` from the `shingles` of one of its `parts`.

    Near-duplicates that lack their cluster's anchor are grouped under another one. Such anchors usually have
    the same maximum core shingle, in which case they all use the core of the anchor with the most parts.
    """
    cores = first_blocks.groupBy("anchor").applyInArrow(
        _compute_core_shingles, "anchor long, parts long, core array<long>"
    )
    cores = materialize(
        cores.filter("size(core) > 0").withColumn("clique", F.array_max("core")),
        scratch,
    )
    clique_cores = cores.groupBy("clique").agg(
        F.max_by("core", F.struct("parts", "anchor")).alias("core")
    )
    return cores.select("anchor", "clique").join(clique_cores, "clique")


def clique_links(
    sets: DataFrame, cores: DataFrame, threshold: Fraction, scratch: str
) -> DataFrame:
    """Return each clique member's `key`, the clique's minimum key as `root`, and its number of in-clique `links`.

    `sets` has `key`, `block`, `copies` and `shingles`. `cores` has at most one `core` and `clique` per `block`.
    """
    by_block = sets.groupBy("block").cogroup(cores.groupBy("block"))
    near_core = by_block.applyInArrow(
        lambda block, core: _filter_near_core(block, core, threshold),
        "key long, copies long, clique long",
    )
    members = materialize(near_core, scratch)
    totals = members.groupBy("clique").agg(
        F.min("key").alias("root"), F.sum("copies").alias("documents")
    )
    return skew_join(members, totals, ["clique"]).selectExpr(
        "key", "root", "documents - copies AS links"
    )


def _compute_core_shingles(block: pa.Table) -> pa.Table:
    shingles, frequencies = np.unique(*gather(block, "shingles"), return_counts=True)
    core = shingles[2 * frequencies > len(block)]
    return block.select(["anchor", "parts"])[:1].append_column(
        "core", to_list_array(core, [len(core)])
    )


def _filter_near_core(
    block: pa.Table, cores: pa.Table, threshold: Fraction
) -> pa.Table:
    (shingles,), (core,) = gather(block, "shingles"), gather(cores, "core")
    sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
    overlap = np.diff(
        lengths_to_offsets(np.isin(shingles, core))[lengths_to_offsets(sizes)]
    )
    numer, denom = threshold.as_integer_ratio()
    members = block.select(["key", "copies"]).filter(
        (numer + denom) * (2 * overlap - len(core)) >= 2 * numer * sizes
    )
    return members.append_column(
        "clique", cores["clique"].take(np.zeros(len(members), np.int64))
    )
