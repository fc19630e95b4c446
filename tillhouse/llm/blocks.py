"""Helpers for shuffling many small entries efficiently by packing them into one row of arrays per block and batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.runtime import to_list_array


def scatter(block_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack `columns` into one row of arrays per distinct block id, preserving the order within each block."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(block_ids[order])
    list_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch(
        {"block": block_ids[order[starts]].astype(np.int64), **list_columns}
    )


def gather(packed_rows: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten each named list column of rows packed by `scatter` into a NumPy array."""
    return [
        packed_rows[name].combine_chunks().flatten().to_numpy() for name in column_names
    ]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))
