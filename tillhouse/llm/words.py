"""Tokenize and dictionary-encode a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """A batch's words in order, each encoded as an `index` into the `distinct` vocabulary, with `counts` per text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace. `texts` must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().fill_null(0).to_numpy(),
        )

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text within the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
