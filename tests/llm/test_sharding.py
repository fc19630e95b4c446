"""Test jump consistent hashing against the published algorithm, and slot numbering within shards."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def has_contiguous_slots(rows: list[dict]) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(2)
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual_df = make_documents(spark, [None] * len(keys), keys).select(
        "doc_id",
        *(
            jump_hash(F.col("doc_id"), num_shards).alias(f"of_{num_shards}")
            for num_shards in shard_counts
        ),
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (key, *(reference_jump_hash(key, num_shards) for num_shards in shard_counts))
        for key in keys
    )


def test_shards_are_balanced_and_keys_move_only_to_added_shard(spark):
    assignments_df = spark.range(82_000).select(
        shard_for_key("id", 40).alias("before"), shard_for_key("id", 41).alias("after")
    )
    transitions = collect_sorted_tuples(
        assignments_df.groupBy("before", "after").count()
    )
    assert all(after in (before, 40) for before, after, _ in transitions)
    shard_sizes = sum(
        (Counter({after: row_count}) for _, after, row_count in transitions), Counter()
    )
    assert list(shard_sizes.values()) == pytest.approx([2000] * 41, rel=0.1)


def test_slots_are_contiguous_for_edge_case_rows_and_skewed_key(spark):
    documents_df = make_documents(
        spark,
        [None, "", "long " * 200_000, *"x" * 300],
        [None, None, 7, 7, *range(299)],
    )
    for key, expected_shard_count in (("doc_id", 5), ("label", 1)):
        rows = collect_rows(
            assign_shards(
                with_conflicting_columns(documents_df, "shard", "slot"), 5, key
            )
        )
        assert (
            len(rows) == 303
            and has_contiguous_slots(rows)
            and preserves_conflicting_columns(rows)
        )
        assert len({row["shard"] for row in rows}) == expected_shard_count
        assert len({(row["doc_id"], row["shard"]) for row in rows}) == 300
    assert assign_shards(make_documents(spark, []), 5).isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents_df, 0)


def test_written_rows_match_shard_and_slot_assignments(spark, tmp_path):
    documents_df = make_documents(spark, [f"text {i}" for i in range(50)])
    write_shards(documents_df, str(tmp_path / "shards"), 3)
    expected_df = assign_shards(documents_df, 3)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_manifest_lists_all_documents_without_python_udfs(spark, sample, capsys):
    manifest_df = queries.shard_manifest(spark, sample)
    rows = collect_rows(manifest_df)
    documents = read_table_by_id(sample, "documents")
    assert {row["doc_id"]: row["size"] - 16 for row in rows} == {
        doc_id: len(row["text"].encode()) for doc_id, row in documents.items()
    }
    manifest_df.explain()
    assert has_contiguous_slots(rows) and "Python" not in capsys.readouterr().out
