"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. With intra-document attention, the cost
is the sum of the squared piece lengths. Pieces are assigned in descending length order to the best-fitting
sequence with enough capacity in all three dimensions. See Ding et al., "Fewer Truncations Improve Language
Modeling" (2024), and Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.llm.rows import broadcast_if_small, unique_column_name, sanitized_text
from tillhouse.llm.runtime import (
    batch_udf,
    from_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    configure_session,
)
from tillhouse.llm.tokenizing import ChunkEncoder
from tillhouse.sources.folders import materialize

TOKEN_TYPE = np.dtype("<u4")
# Pieces are hash-partitioned into pools of about this size, and each pool is packed independently. The overhead
# is about one sequence in every few thousand, regardless of corpus size.
POOL_PIECES = 10_000
PLACEMENT_ORDER = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "piece", "hash")),
]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing the best fit.

    `attention` is a fraction of the cost of one full-length document. With all capacities normalized to 1, the
    "norm" rule minimizes the weighted squared residual capacity, and "dot" maximizes the weighted dot product
    of the remaining capacity and the piece's demand. `weights` apply to tokens, documents and attention.
    """

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0 or self.rule not in (
            "norm",
            "dot",
        ):
            raise ValueError(
                'capacities must be positive, and the rule "norm" or "dot"'
            )

    @property
    def capacities(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, math.ceil(self.attention * self.tokens**2)]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))


def tokenize_and_split(
    documents: DataFrame,
    encoder: ChunkEncoder,
    eos_token_id: int,
    config: PackingConfig,
) -> DataFrame:
    """Tokenize each text in full, append `eos_token_id`, and split only those too long for an empty sequence.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `tokens` as
    little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token. Each row produces
    its own pieces, even if its ID is null or duplicated. Other columns are not read.
    """
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    max_length = config.longest_piece

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_encoder.value.encode(texts)
        token_counts = token_ids.value_lengths().to_numpy()
        tokens = np.insert(
            token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
        ).astype(TOKEN_TYPE)
        piece_counts = token_counts // max_length + 1
        starts = (
            np.repeat(lengths_to_offsets(token_counts + 1)[:-1], piece_counts)
            + positions_in_runs(piece_counts) * max_length
        )
        byte_offsets = np.append(starts, len(tokens)) * TOKEN_TYPE.itemsize
        return to_list_array(
            from_byte_buffers(tokens.view(np.uint8), byte_offsets), piece_counts
        )

    tokenized = documents.select(
        "doc_id",
        batch_udf(spark, tokenize_batch, "array<binary>")(sanitized_text()).alias(
            "pieces"
        ),
    )
    return tokenized.select(
        "doc_id", F.posexplode_outer("pieces").alias("piece", "tokens")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.octet_length("tokens") / TOKEN_TYPE.itemsize).cast("long").alias("length"),
        "tokens",
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig, pool_size: int = POOL_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`, preserving other columns.

    Offsets are contiguous from 0. Length ties are broken by ID and fit ties by the earliest sequence, so the
    result is independent of input partitioning. A piece whose length is null, non-positive or too large for an
    empty sequence gets nulls in both columns. Empty input returns no rows.

    Only piece metadata is shuffled to the pools and placements are joined back, so packing tasks never load tokens.
    """
    configure_session(pieces.sparkSession)
    pieces, tag_col = pieces.drop("sequence_id", "offset"), unique_column_name(
        pieces, "_tag"
    )
    content_hash = F.xxhash64(
        *(quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype)
    ).alias("hash")
    tagged = materialize(
        pieces.withColumn(
            tag_col,
            F.struct(F.monotonically_increasing_id().alias("number"), content_hash),
        )
    )
    num_pools = max(1, math.ceil(tagged.count() / pool_size))
    row_id_col = unique_column_name(tagged, "_number")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(PLACEMENT_ORDER)
        sequence_ids, offsets = pack_best_fit(
            pool["length"].fill_null(0).to_numpy(), config
        )
        columns = {
            row_id_col: pool["number"],
            "sequence_id": sequence_ids * num_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }
        return pa.table(columns).filter(sequence_ids >= 0)

    pooled = tagged.select("doc_id", "piece", "length", f"{tag_col}.*").withColumn(
        "pool", F.pmod("hash", num_pools)
    )
    schema = f"{row_id_col} long, sequence_id long, offset long"
    placements = materialize(pooled.groupBy("pool").applyInArrow(pack_pool, schema))
    return tagged.join(
        broadcast_if_small(placements),
        F.col(tag_col)["number"] == F.col(row_id_col),
        "left",
    ).drop(tag_col, row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `tokens` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.tokens", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence IDs (-1 if a piece cannot be packed) and offsets."""
    capacities = config.capacities
    max_length = config.longest_piece
    weights = (np.array(config.weights) / capacities.astype(float) ** 2)[:, None]
    remaining = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    num_sequences = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        if not 0 < length <= max_length:
            continue
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= length)
        candidates = candidates[(remaining[:, candidates] >= demand).all(axis=0)]
        if not candidates.size:
            best = num_sequences
            num_sequences = num_sequences + 1
        elif config.rule == "norm":
            best = candidates[
                (weights * (remaining[:, candidates] - demand).astype(float) ** 2)
                .sum(axis=0)
                .argmin()
            ]
        else:
            best = candidates[
                (weights * demand * remaining[:, candidates]).sum(axis=0).argmax()
            ]
        sequence_ids[piece_idx], offsets[piece_idx] = (
            best,
            config.tokens - remaining[0, best],
        )
        remaining[:, best] -= demand[:, 0]
    return sequence_ids, offsets
