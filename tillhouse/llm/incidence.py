"""The work on single blocks of the matrix of shingle sets by shingles; `jaccard` has the job that runs it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.blocks import gather, find_runs, scatter
from tillhouse.llm.runtime import (
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    to_struct_array,
)
from tillhouse.llm.shingles import ShingleSets

# A batch reports the shingles that at least this many of its texts have.
MIN_BATCH_FREQUENCY = 8
# A tile is multiplied in dense panels of this many columns.
PANEL_COLUMNS = 1024

SUMMARY_SCHEMA = (
    "key long, size long, frequent array<struct<shingle: long, holders: long>>"
)
COLUMN_ENTRIES_SCHEMA = "block long, key array<long>, cell array<int>"
ROW_ENTRIES_SCHEMA = (
    "block long, key array<long>, shingle array<long>, holders array<int>"
)
PREFIXES_SCHEMA = "key long, size long, anchor long, unshared long, prefix array<long>"
TILE_LINKS_SCHEMA = "key long, root long, links long"


def summarize(texts: pa.Array, width: int) -> pa.Array:
    """The name and size of each text's set. The first row also carries the batch's frequent shingles."""
    sets = ShingleSets.of(texts, width)
    shingles, holders = np.unique(sets.hashes, return_counts=True)
    often = holders >= MIN_BATCH_FREQUENCY
    reported = np.where(np.arange(len(texts)) == 0, often.sum(), 0)
    frequent = to_list_array(
        to_struct_array(shingle=shingles[often], holders=holders[often]), reported
    )
    return to_struct_array(key=sets.keys(), size=sets.sizes, frequent=frequent)


@dataclass(frozen=True)
class MatrixLayout:
    """How the matrix is cut into `blocks` of columns, and later of rows.

    Within its block, a column is known by 32 bits of its hash. Columns that share them merge, which can only
    add candidates. The columns of `common` shingles would overload a block. Their entries are spread by row
    over further blocks, and their `common_holders` are known beforehand.
    """

    width: int
    threshold: Fraction
    blocks: int
    common: np.ndarray
    common_holders: np.ndarray

    def split_by_column(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send every entry of every set to the block of its column."""
        for batch in batches:
            sets = ShingleSets.of(batch["text"], self.width).without_copies()
            key = np.repeat(sets.keys(), sets.sizes)
            block = (sets.hashes >> 32) % self.blocks
            cell = sets.hashes.astype(np.int32)
            number = pc.index_in(sets.hashes, pa.array(self.common))
            common = np.flatnonzero(number.is_valid())
            block[common], cell[common] = (
                self.blocks + key[common] % self.blocks,
                number.drop_null().to_numpy(),
            )
            yield scatter(block, key=key, cell=cell)

    def count_columns(self, pieces: pa.Table) -> pa.Table:
        """Count the sets in each column of a block, and send the entries of shared columns to their rows."""
        block = pieces["block"][0].as_py()
        key, cell = gather(pieces, "key", "cell")
        once = _first_occurrence_mask(
            key, pc.list_value_length(pieces["key"]).to_numpy()
        )
        key, cell = key[once], cell[once]
        if block < self.blocks:
            _, column, counts = np.unique(cell, return_inverse=True, return_counts=True)
            shingle = (block << 32) + cell.view(np.uint32).astype(np.int64)
            holders = counts[column]
        else:
            shingle = -1 - cell.astype(np.int64)
            holders = self.common_holders[cell]
        shared = holders > 1
        holders = np.minimum(holders[shared], np.iinfo(np.int32).max).astype(np.int32)
        return pa.table(
            scatter(
                key[shared] % self.blocks,
                key=key[shared],
                shingle=shingle[shared],
                holders=holders,
            )
        )

    def take_prefixes(self, pieces: pa.Table, sets: pa.Table) -> pa.Table:
        """For each of `sets` that shares enough to have a link: its rarest shared shingles, and its anchor.

        With all shingles in one order, rarest first, two linked sets must meet before either has passed more
        shingles than the threshold lets it miss. Those shingles are the prefix. The anchor is the least of the
        shingles about as frequent as the prefix's last; near copies mostly agree on it.
        """
        key, shingle, holders = gather(pieces, "key", "shingle", "holders")
        row = pc.index_in(key, sets["key"].combine_chunks()).to_numpy()
        size = sets["size"].to_numpy()[row]
        holders = holders.astype(np.int64)
        hopeful = np.flatnonzero(np.bincount(row)[row] >= self._least_overlap(size))
        order = hopeful[np.lexsort((shingle[hopeful], holders[hopeful], row[hopeful]))]
        shingle, holders = shingle[order], holders[order]
        starts, shared = find_runs(row[order])
        key = key[order[starts]]
        size = size[order[starts]]

        lengths = shared - self._least_overlap(size) + 1
        prefix = to_list_array(
            shingle[positions_in_runs(shared) < np.repeat(lengths, shared)], lengths
        )
        typical = np.repeat(holders[starts + lengths - 1], shared)
        alike = (2 * holders >= typical) & (holders <= 2 * typical)
        anchor = np.minimum.reduceat(
            np.where(alike, shingle, np.iinfo(np.int64).max), starts
        )
        return pa.table(
            {
                "key": key,
                "size": size,
                "anchor": anchor,
                "unshared": size - shared,
                "prefix": prefix,
            }
        )

    def _least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)


def multiply_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply the sets `on_left` with those `on_right`, and condense the pairs that reach the threshold.

    Each linked set gets one row: how many documents it is linked with here, and the least set that it
    reaches within the tile. Pairs never leave the task.
    """
    tile = tile.sort_by("key")
    key, copies, on_left, on_right = (
        tile[name].to_numpy() for name in ("key", "copies", "on_left", "on_right")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlap = _count_overlaps(*gather(tile, "shingles"), sizes, on_left, on_right)

    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    union = sizes[left, None] + sizes[right] - overlap
    x, y = np.nonzero(overlap * threshold.denominator >= union * threshold.numerator)
    x, y = left[x], right[y]
    # On the diagonal every set is on both sides, so each pair shows twice and each set meets itself.
    counted = (x < y) | ~on_right[x]
    x, y = x[counted], y[counted]
    links = (
        np.bincount(x, copies[y], len(key)) + np.bincount(y, copies[x], len(key))
    ).astype(np.int64)
    return pa.table(
        {"key": key, "root": key[_find_component_roots(len(key), x, y)], "links": links}
    ).filter(links > 0)


def _count_overlaps(
    shingles: np.ndarray, sizes: np.ndarray, on_left: np.ndarray, on_right: np.ndarray
) -> np.ndarray:
    """The left rows of a tile times its transposed right rows, over the columns that add to some pair."""
    order = np.argsort(shingles)
    row = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts, holders = find_runs(shingles[order])
    in_left, in_right = (
        np.logical_or.reduceat(side[row], starts) for side in (on_left, on_right)
    )
    useful = (holders > 1) & in_left & in_right
    row, holders = row[np.repeat(useful, holders)], holders[useful]
    offsets = lengths_to_offsets(holders)

    overlap = np.zeros((on_left.sum(), on_right.sum()), np.int64)
    for first in range(0, len(holders), PANEL_COLUMNS):
        counts = holders[first : first + PANEL_COLUMNS]
        panel = np.zeros((len(sizes), len(counts)), np.float32)
        panel[
            row[offsets[first] : offsets[first + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        overlap += (panel[on_left] @ panel[on_right].T).astype(np.int64)
    return overlap


def _find_component_roots(nodes: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    root = np.arange(nodes)
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _first_occurrence_mask(key: np.ndarray, piece_lengths: np.ndarray) -> np.ndarray:
    """Mark each set's entries in the first piece that has it; copies in other batches send the same again."""
    starts = np.union1d(find_runs(key)[0], lengths_to_offsets(piece_lengths)[:-1])
    is_first = np.zeros(len(starts), bool)
    is_first[np.unique(key[starts], return_index=True)[1]] = True
    return np.repeat(is_first, np.diff(starts, append=len(key)))
