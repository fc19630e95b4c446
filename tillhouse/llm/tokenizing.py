"""Tokenize Arrow batches with the `tokenizers` library, encoding each distinct word once.

Texts are split into chunks at boundaries where the tokenizer itself always splits, so concatenating the chunks'
token IDs gives the text's token IDs. Only chunks missing from the worker's cache go to the library; the rest is
vectorized. This is several times faster than encoding whole texts, and long texts need no extra memory.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.runtime import from_byte_buffers, to_byte_buffers, to_list_array

MAX_MEMO_BYTES = 48 << 20
WORDS_PER_CALL = 100
PLAIN_WORD = r"^[ \n]\pL+$"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_CHUNK_START = _byte_mask(b" \n.,")
IS_LETTER = _byte_mask(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
IN_MULTIBYTE_SPACE = _byte_mask(b"\xc2\x80\x81\x9a\xa0")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 split offsets: between texts, where whitespace starts, and between a letter and a period or comma."""
    candidates = np.flatnonzero(IS_CHUNK_START[data[2:]]) + 2
    prev_bytes = data[candidates - 1]
    after_non_space = (prev_bytes > 0x20) & ~(
        (prev_bytes >= 0x80) & IN_MULTIBYTE_SPACE[data[candidates - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 0x20, after_non_space, IS_LETTER[prev_bytes]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder(ABC):
    """A tokenizer with a size-bounded cache of encoded chunks.

    Broadcast the encoder so that workers reuse the cache across tasks. Losing the cache only affects performance.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def tokens_per_word(self, words: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return the token count of each word, given the token `ids` of the concatenated `words`."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, text_offsets = to_byte_buffers(texts)
        boundaries = chunk_offsets(data, text_offsets)
        chunks = (
            from_byte_buffers(data, boundaries).view(pa.string()).dictionary_encode()
        )
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        chunk_indices = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = np.flatnonzero(
            chunk_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(
            pc.match_substring_regex(chunks.take(misses), PLAIN_WORD), bool
        )
        words = chunks.take(misses[is_word])
        non_words = chunks.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._chunks
        ) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_words(words),
                self._encode_each(non_words.to_pylist()),
            ]
        )
        self._chunks = pa.concat_arrays([self._chunks, words, non_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, which halves the time spent in the tokenizer."""
        data, offsets = to_byte_buffers(words)
        batches = from_byte_buffers(
            data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1])
        ).view(pa.string())
        ids = self._encode_each(batches.to_pylist()).flatten()
        counts = self.tokens_per_word(words, ids.to_numpy())
        return (
            to_list_array(ids, counts)
            if len(counts) == len(words)
            else self._encode_each(words.to_pylist())
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self.tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            pa.list_(pa.int32()),
        )


class WordEndEncoder(ChunkEncoder):
    """An encoder for BPE tokenizers that split on whitespace and punctuation and use an end-of-word suffix."""

    @classmethod
    def from_file(cls, path: str | Path) -> WordEndEncoder:
        tokenizer = Tokenizer.from_file(str(path))
        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            raise ValueError(f"{path} does not mark the ends of words")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer)

    def tokens_per_word(self, words: pa.Array, ids: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return ends_word
