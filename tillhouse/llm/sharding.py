"""Stable sharding with jump consistent hashing, using only built-in Spark SQL functions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key's shard depends only on
the key and the number of shards, so no lookup table is needed. Going from n to n + 1 shards moves about one row
in n + 1, and every row that moves goes to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import as_column, quoted
from tillhouse.llm.rows import unique_column_name

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
LOW_BITS_MASK = (1 << 32) - 1
# A key needs about ln(num_shards) jumps. Even with 2^31 shards, the probability of exceeding this is below 1e-50.
MAX_JUMPS = 128
BUCKETS_PER_PARTITION = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard of a 64-bit `key`. Matches the published algorithm, so it is reproducible outside Spark."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be between 1 and 2^31 - 1")

    def jump(state: Column, _: Column) -> Column:
        return F.when(
            state["target"] < num_shards,
            _next_jump_state(state["target"], state["high"], state["low"]),
        ).otherwise(state)

    initial_state = _next_jump_state(
        F.lit(0).cast("long"),
        F.shiftrightunsigned(key, 32),
        key.bitwiseAND(LOW_BITS_MASK),
    )
    iterations = F.array_repeat(F.lit(0), min(num_shards, MAX_JUMPS))
    # The result is never null. Marking it non-nullable stops joins from recomputing it for a null check.
    return F.coalesce(
        F.aggregate(
            iterations, initial_state, jump, lambda state: state["shard"].cast("int")
        ),
        F.lit(0),
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for any key, including null. Keys are hashed as strings so type widening keeps shards stable."""
    return jump_hash(F.xxhash64(as_column(key).cast("string")), num_shards)


def assign_shards(
    documents: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of `doc_id`, giving each shard a deterministic pseudorandom order. Rows with the
    same ID, including null, get adjacent slots in arbitrary order. Text is ignored; empty input produces empty output.

    Each shard is split into buckets by ranges of that hash, which are numbered in parallel, so no task processes
    a whole shard even if the key is heavily skewed.
    """
    order_col, bucket_col, offset_col = (
        unique_column_name(documents, name) for name in ("_order", "_lane", "_before")
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = max(
        num_partitions, BUCKETS_PER_PARTITION * num_partitions // max(num_shards, 1)
    ).bit_length()
    sharded_df = documents.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            order_col: F.xxhash64(F.lit("slot"), F.col("doc_id").cast("string")),
        }
    ).withColumn(bucket_col, F.shiftright(order_col, 64 - bucket_bits))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, bucket_offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(order_col, "doc_id")
    )
    indexed_df = sharded_df.join(offsets_df, ["shard", bucket_col]).withColumn(
        "slot", F.col(offset_col) + row_number - 1
    )
    return indexed_df.select(
        *map(quoted, documents.drop("shard", "slot").columns), "shard", "slot"
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to the new directory `path`, partitioned by shard (`shard=N`).

    Each file holds one sorted range of slots; a large shard is written by multiple tasks.
    """
    sharded_df = assign_shards(documents, num_shards, key).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _next_jump_state(shard: Column, high: Column, low: Column) -> Column:
    """Advance the generator for a key in `shard`, returning the new state and the resulting jump `target`.

    The next state is (state * LCG_MULTIPLIER + 1) mod 2^64.
    Spark raises on overflow, so the state is split into 32-bit halves. Treating the multiplier's low half as
    signed keeps every product within a long.
    """
    multiplier_low = (LCG_MULTIPLIER & LOW_BITS_MASK) - (1 << 32)
    multiplier_high = (LCG_MULTIPLIER >> 32) + 1
    next_low = low * multiplier_low + 1
    next_high = (
        high * multiplier_low + low * multiplier_high + F.shiftright(next_low, 32)
    ).bitwiseAND(LOW_BITS_MASK)
    target = F.floor(
        (shard + 1) * (F.lit(float(1 << 31)) / (F.shiftright(next_high, 1) + 1))
    )
    state = {
        "shard": shard,
        "target": target,
        "high": next_high,
        "low": next_low.bitwiseAND(LOW_BITS_MASK),
    }
    return F.struct(*(value.alias(name) for name, value in state.items()))
