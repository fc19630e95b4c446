"""Tests for vector best-fit packing: token preservation, capacity constraints and packing efficiency."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents,
    preserves_conflicting_columns,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    TOKEN_TYPE,
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tillhouse.llm.tokenizing import WordEndEncoder, vocabulary_file


@pytest.fixture(scope="module")
def encoder() -> WordEndEncoder:
    return WordEndEncoder.from_file(vocabulary_file(queries.WORD_VOCABULARY))


def validate_and_count_sequences(pieces: list[dict], config: PackingConfig) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        lengths = [piece["length"] for piece in sequence_pieces]
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *accumulate(lengths),
        ][:-1]
        assert sum(lengths) <= config.tokens and len(lengths) <= config.documents
        assert (
            sum(length**2 for length in lengths) <= config.attention * config.tokens**2
        )
    return len(sequences)


def test_chunked_encoding_matches_full_text_encoding(encoder):
    texts = [
        "",
        "a <|endoftext|> b",
        "İstanbul ΟΔΟΣ. plain words",
        *generate_edge_case_texts(3000),
    ]
    for batch in (texts, ["only plain words that are new"]):
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            encoder.tokenizer.encode(text).ids for text in batch
        ]
    with pytest.raises(ValueError, match="ends of words"):
        WordEndEncoder.from_file(vocabulary_file("byte_bpe_50k.json"))


def test_sample_packing_uses_near_minimum_sequence_count(spark, sample, encoder):
    expected = []
    for doc_id, document in sorted(read_table_by_id(sample, "documents").items()):
        token_ids = np.array(
            [*encoder.tokenizer.encode(document["text"]).ids, 1], TOKEN_TYPE
        )
        chunks = [
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    packed_df = queries.packed_pieces(spark, sample)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        validate_and_count_sequences(collect_rows(packed_df), PackingConfig())
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packs_edge_case_rows_within_all_capacity_limits(spark, encoder, rule):
    rng = random.Random(3)
    config = PackingConfig(tokens=64, documents=4, attention=0.25, rule=rule)
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        "a " * 5000,
        "b",
        "b",
        *("c " * rng.randrange(40) for _ in range(200)),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 5, *range(10, 210)]),
        "pieces",
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(documents_df, encoder, 1, config), "offset"
        ),
        config,
        100,
    )
    pieces = collect_rows(packed_df)

    assert preserves_conflicting_columns(pieces)
    lengths = {
        doc_id: sorted(row["length"] for row in pieces if row["doc_id"] == doc_id)
        for doc_id in (None, 1, 2, 3, 5)
    }
    assert lengths == {None: [1], 1: [1], 2: [32], 3: [1, 32], 5: [2, 2]}
    assert sum(piece["length"] for piece in pieces) == sum(
        len((text or "").split()) + 1 for text in texts
    )
    sequences = {
        row["sequence_id"]: row["tokens"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert len(sequences) == validate_and_count_sequences(pieces, config)
    assert all(
        sequences[row["sequence_id"]].startswith(row["tokens"], 4 * row["offset"])
        for row in pieces
    )


@pytest.mark.parametrize(
    ("packing", "sequences"),
    [
        (PackingConfig(10), [0, 1, 0]),
        (PackingConfig(10, rule="dot"), [0, 1, 1]),
        (PackingConfig(10, attention=0.5), [0, 1, 1]),
        (PackingConfig(10, documents=1), [0, 1, 2]),
    ],
)
def test_best_fit_rule_selects_among_sequences_with_capacity(packing, sequences):
    assert pack_best_fit(np.array([7, 5, 3]), packing)[0].tolist() == sequences


def test_pieces_with_invalid_length_get_null_offset(spark, encoder):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
    pieces_df = spark.createDataFrame(rows, "doc_id int, piece int, length int")
    assert collect_sorted_tuples(
        pack_pieces(pieces_df, PackingConfig(10)), "doc_id", "offset"
    ) == [(1, None), (2, None), (3, None), (4, 0)]
    assert pack_pieces(
        tokenize_and_split(make_documents(spark, []), encoder, 1, PackingConfig()),
        PackingConfig(),
    ).isEmpty()
