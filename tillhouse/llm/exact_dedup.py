"""Exact deduplication using a two-pass Bloom filter.

The first pass sets each text's bits in the filter and records which bits are set more than once. In the second
pass, a text with any bit that was set only once is guaranteed unique and skips the shuffle. Only the remaining
candidates are shuffled and compared by SHA-256, so a false positive costs time but never changes the result.

Texts are equal when they are identical after lower-casing A-Z. Null and empty texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import gather, scatter
from tillhouse.llm.rows import deduplicate_by_group, unique_column_name, sanitized_text
from tillhouse.llm.runtime import batch_udf, to_byte_buffers
from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import Folder, materialize

# Maximum filter size to collect and broadcast; enough for about 300 million documents. A larger
# filter is folded down to this size, which only sends more unique rows through the shuffle.
MAX_FILTER_BYTES = 64 << 20

TEXTS_PER_WORD = 2
BITS_PER_TEXT = 6
WORDS_PER_SEGMENT = 1 << 15


def find_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    In each group of equal texts, the row with the largest id is kept; null ids rank lowest. Rows with the same
    id and text each count towards `group_size` and get the same `kept` value. Texts are read once, regardless
    of length, and other columns are not read. Empty input produces an empty result.
    """
    digests = materialize(
        documents.select("doc_id", _digest(documents).alias("digest"))
    )
    is_candidate = _build_duplicate_candidate_udf(digests, max_filter_bytes)(
        "digest"
    ).isNotNull()
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return unique.unionByName(skew_join(candidates, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and leaving its columns unchanged.

    Null ids rank lowest. If rows tie on both id and text, exactly one is kept, chosen arbitrarily.
    """
    digest = _digest(documents)
    group_col = unique_column_name(documents, "_digest")
    with Folder.temporary(documents.sparkSession) as scratch:
        candidate_udf = _build_duplicate_candidate_udf(
            materialize(documents.select(digest.alias("digest")), scratch),
            max_filter_bytes,
        )
    # The explode stops Spark from inlining the digest into a filter, which would require a second Python worker.
    marked = documents.withColumn(group_col, F.explode(F.array(candidate_udf(digest))))
    return deduplicate_by_group(
        marked, group_col, lambda row: F.max_by(row, F.struct("doc_id"))
    )


def build_duplicate_filter(
    digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build a Bloom filter, as 64-bit words, holding only the bits set by two or more digests (first pass).

    The full filter grows with the corpus, so it stays distributed. Each batch sends the words it updates
    to the tasks that own their segments.
    """
    words = 1 << (digests.count() // TEXTS_PER_WORD).bit_length()
    folded_words = min(words, 1 << (max(max_bytes // 8, 1).bit_length() - 1))
    partial_filters = digests.select("digest").mapInArrow(
        partial(_set_bits, words=words),
        "block long, word array<long>, once array<long>, twice array<long>",
    )
    repeated_bits = (
        partial_filters.groupBy("block")
        .applyInArrow(_merge_segment, "word long, twice long")
        .groupBy((F.col("word") % folded_words).alias("word"))
        .agg(F.bit_or("twice").alias("twice"))
        .toArrow()
    )
    bloom = np.zeros(folded_words, np.int64)
    bloom[repeated_bits["word"].to_numpy()] = repeated_bits["twice"].to_numpy()
    return bloom


def has_all_bits(bloom: np.ndarray, digests: pa.Array) -> np.ndarray:
    """Test each digest against the Bloom filter (second pass). False means the digest is guaranteed unique."""
    word_idx, mask = _get_bloom_positions(digests, len(bloom))
    return bloom[word_idx] & mask == mask


def _digest(documents: DataFrame) -> Column:
    def sha256(texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(pc.ascii_lower(texts))
        return pa.array(
            [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])],
            pa.binary(),
        )

    return batch_udf(documents.sparkSession, sha256, "binary")(sanitized_text())


def _build_duplicate_candidate_udf(
    digests: DataFrame, max_bytes: int
) -> Callable[..., Column]:
    """Build a UDF that returns the digest if it may be a duplicate, and null otherwise."""
    spark = digests.sparkSession
    bloom = spark.sparkContext.broadcast(build_duplicate_filter(digests, max_bytes))
    return batch_udf(
        spark,
        lambda batch: pc.if_else(has_all_bits(bloom.value, batch), batch, None),
        "binary",
    )


def _get_bloom_positions(
    digests: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's word index and bit mask. All its bits are in one word, so one lookup is enough."""
    hashes = to_byte_buffers(digests)[0].view("<i8").reshape(-1, 4)
    mask = np.zeros(len(hashes), np.int64)
    for bit in range(BITS_PER_TEXT):
        mask |= 1 << (hashes[:, 1] >> (6 * bit) & 63)
    return hashes[:, 0] & (words - 1), mask


def _set_bits(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_idx, mask = _get_bloom_positions(batch["digest"], words)
        word_idx, once, twice = _merge_words(word_idx, mask, np.zeros_like(mask))
        yield scatter(
            word_idx // WORDS_PER_SEGMENT, word=word_idx, once=once, twice=twice
        )


def _merge_segment(pieces: pa.Table) -> pa.Table:
    word_idx, _, twice = _merge_words(*gather(pieces, "word", "once", "twice"))
    return pa.table({"word": word_idx[twice != 0], "twice": twice[twice != 0]})


def _merge_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index pairwise, recording bits set in both entries in `twice`."""
    order = np.argsort(word_idx)
    word_idx, once, twice = word_idx[order], once[order], twice[order]
    parity = 0
    while (left := np.flatnonzero(word_idx[1:] == word_idx[:-1])).size:
        left, parity = left[left % 2 == parity], 1 - parity
        twice[left] |= twice[left + 1] | (once[left] & once[left + 1])
        once[left] |= once[left + 1]
        word_idx, once, twice = (
            np.delete(values, left + 1) for values in (word_idx, once, twice)
        )
    return word_idx, once, twice
