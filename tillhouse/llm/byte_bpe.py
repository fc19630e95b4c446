"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The `tokenizers` library works on characters, so each byte is mapped to one printable character.
Decoding reverses that mapping. A token may end in the middle of a character, so token bytes are
concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.rows import sanitized_text, with_struct_fields
from tillhouse.llm.runtime import (
    batch_udf,
    from_byte_buffers,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from tillhouse.llm.tokenizing import ChunkEncoder

REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_to_character_map() -> dict[int, int]:
    """Map printable Latin-1 bytes to their own code points, and all other bytes to code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | {
        byte: 256 + index for index, byte in enumerate(non_printable)
    }


BYTE_TO_CHARACTER = _build_byte_to_character_map()
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


class ByteLevelBpe(ChunkEncoder):
    """A byte-level BPE vocabulary with GPT-2's split pattern. Special token strings are encoded as ordinary text."""

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelBpe:
        """Load a `tokenizers` JSON file, or a rank file with one base64-encoded token and its rank per line."""
        if Path(path).suffix == ".json":
            return cls._of_model(Tokenizer.from_file(str(path)).model)
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteLevelBpe:
        """Build a vocabulary in which any two tokens that form a third can merge, lowest resulting rank first."""
        vocab = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in vocab and right in vocab
        ]
        return cls._of_model(models.BPE(vocab, merges, ignore_merges=True))

    @classmethod
    def _of_model(cls, model: models.BPE) -> ByteLevelBpe:
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return cls(tokenizer)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final replacement entry for unknown ids."""
        vocabulary = self.tokenizer.get_vocab()
        table = [REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            table[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(table, pa.binary())

    def tokens_per_word(self, words: pa.Array, ids: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(self._byte_offsets(ids), to_byte_buffers(words)[1])
        )

    def character_spans(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets. Tokens that split a character each span all of it."""
        data, text_offsets = to_byte_buffers(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        counts = ids.value_lengths().to_numpy()
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], counts)
        bounds = self._byte_offsets(ids.flatten().to_numpy())
        starts = char_offsets[bounds[:-1] + 1] - 1 - text_starts
        ends = char_offsets[bounds[1:]] - text_starts
        return to_list_array(starts.astype(np.int32), counts), to_list_array(
            ends.astype(np.int32), counts
        )

    def _byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(np.diff(to_byte_buffers(self.token_bytes)[1])[ids])


def encode(
    documents: DataFrame, vocabulary: ByteLevelBpe, offsets: bool = True
) -> DataFrame:
    """Add `token_ids` and, if `offsets` is set, `token_starts` and `token_ends` (in code points, end-exclusive).

    Each row is encoded independently, without truncation or a shuffle. Null or empty text produces
    no tokens.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    output_columns = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        spans = broadcast_vocab.value.character_spans(texts, ids) if offsets else ()
        return to_struct_array(**dict(zip(output_columns, (ids, *spans))))

    result_type = ", ".join(f"{name} array<int>" for name in output_columns)
    return with_struct_fields(
        documents, batch_udf(spark, encode_batch, result_type)(sanitized_text())
    )


def decode(df: DataFrame, vocabulary: ByteLevelBpe) -> DataFrame:
    """Decode `token_ids`, adding the exact bytes as `decoded_bytes` and their UTF-8 text as `decoded_text`.

    A null array is treated as empty. Null and out-of-vocabulary ids decode to U+FFFD, which also
    replaces incomplete UTF-8 sequences in `decoded_text`.
    """
    spark = df.sparkSession
    lookup = spark.sparkContext.broadcast(vocabulary.token_bytes)

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(lookup.value) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, bounds = to_byte_buffers(
            lookup.value.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return from_byte_buffers(
            data,
            bounds[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    decoded = df.withColumn(
        "decoded_bytes", batch_udf(spark, decode_batch, "binary")("token_ids")
    )
    return decoded.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )
