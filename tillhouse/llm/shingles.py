"""Compute shingle (word n-gram) sets for a batch of texts, as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.runtime import lengths_to_offsets, positions_in_runs
from tillhouse.llm.words import Words

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle `hashes` of each text in one flat array, with the `sizes` of the sets."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `width` words. A shorter text yields one, or none if it has no words."""
        words = Words.of(pc.ascii_lower(texts))
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

        # Zero-pad each text so that no window extends into the next one.
        padded = np.insert(
            word_hashes[words.index], np.repeat(np.cumsum(words.counts), width), 0
        )
        window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
        for shift in range(width):
            window_hashes += padded[shift : shift + len(window_hashes)]
            window_hashes *= HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(32)

        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        starts = np.repeat(lengths_to_offsets(words.counts + width)[:-1], counts)
        return cls._distinct(
            window_hashes[starts + positions_in_runs(counts)].view(np.int64), counts
        )

    @classmethod
    def _distinct(cls, hashes: np.ndarray, counts: np.ndarray) -> ShingleSets:
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(
            hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each set: the sum of its hashes, or 0 for an empty set."""
        return np.diff(lengths_to_offsets(self.hashes)[lengths_to_offsets(self.sizes)])

    def without_copies(self) -> ShingleSets:
        """Deduplicate the sets, keeping the first occurrence of each."""
        is_first = np.zeros(len(self.sizes), bool)
        is_first[np.unique(self.keys(), return_index=True)[1]] = True
        return ShingleSets(
            self.hashes[np.repeat(is_first, self.sizes)], self.sizes[is_first]
        )
