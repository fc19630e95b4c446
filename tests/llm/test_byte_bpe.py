"""Tests for byte-level BPE: round trips, and parity with tiktoken and the underlying tokenizer on full texts."""

import base64
import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken

from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents,
    preserves_conflicting_columns,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.byte_bpe import ByteLevelBpe, decode, encode
from tillhouse.llm.tokenizing import vocabulary_file

# GPT-2's pre-tokenization regex.
GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> ByteLevelBpe:
    return ByteLevelBpe.from_file(vocabulary_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def yardstick() -> tiktoken.Encoding:
    lines = map(
        bytes.split, vocabulary_file(queries.BYTE_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=GPT2_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, yardstick):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "a long text. " * 100_000,
        "ab" * 3000,
        *generate_edge_case_texts(300),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "token_ids"
    )
    rows = collect_rows(decode(encode(docs_df, vocabulary), vocabulary))
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == yardstick.encode_ordinary(text)
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == vocabulary.tokenizer.encode(text).offsets
        )
    assert decode(encode(make_documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_encoding_matches_tiktoken_for_all_tokens_and_unicode_range(
    vocabulary, yardstick
):
    tokens = [token.decode(errors="ignore") for token in yardstick.token_byte_values()]
    characters = [chr(code_point) for code_point in range(0x3100)]
    texts = [
        *tokens,
        *(token * 2 for token in tokens[::7]),
        *(f"a{c} {c}  {c}1" for c in characters),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        yardstick.encode_ordinary(text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 2000)
    encoder = ByteLevelBpe.from_file(vocabulary_file("byte_bpe_50k.json"))
    texts = generate_edge_case_texts(3000)
    batches = (
        encoder.encode(pa.array(texts)[start : start + 100])
        for start in range(0, len(texts), 100)
    )
    assert [ids for batch in batches for ids in batch.to_pylist()] == [
        encoder.tokenizer.encode(t).ids for t in texts
    ]


def test_incomplete_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, yardstick
):
    lead_id, continuation_id = (
        yardstick.encode_single_token(bytes([byte])) for byte in "é".encode()
    )
    ids = [[lead_id, continuation_id], [lead_id], [10**6, -1, None], None]
    tokens_df = spark.createDataFrame(
        list(enumerate(ids)), "doc_id int, token_ids array<int>"
    )
    assert collect_sorted_tuples(
        decode(tokens_df, vocabulary), "doc_id", "decoded_text", "decoded_bytes"
    ) == [
        (0, "é", "é".encode()),
        (1, "\ufffd", b"\xc3"),
        (2, "\ufffd" * 3, "\ufffd".encode() * 3),
        (3, "", b""),
    ]


def test_round_trip_report_contains_token_and_text_digests(spark, sample, yardstick):
    expected = []
    for doc_id, document in sorted(read_table_by_id(sample, "documents").items()):
        ids = yardstick.encode_ordinary(document["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), document["text"].encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(queries.token_round_trip(spark, sample)) == expected
