"""Executor-side file operations for an inbox: listing files, reading splits and moving files.

Uses Arrow file systems because an inbox must track each file individually. Spark's built-in readers skip
empty files, cannot open names containing a colon, and fail the whole job on a single bad file.
"""

from __future__ import annotations

import io
import logging
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs

log = logging.getLogger(__name__)

NOT_FOUND = "not_found"
NOT_PROCESSED = "not_processed"

LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)
SPLIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "first_byte": pa.int64(),
        "header": pa.binary(),
        "content": pa.binary(),
        "records": pa.list_(pa.list_(pa.string())),
        "failure": pa.string(),
        "read_error": pa.string(),
    }
)
FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 << 20
# Smaller splits do not justify the overhead of an Arrow parser call and a separate batch.
MIN_BYTES_TO_SPLIT = 16 << 10
# Well above the size of the twelve column names, regardless of quoting.
HEADER_BYTES = 4096


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, remainder = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, safe='/:@')}"
    )


def list_files(folder: str) -> Iterator[pa.RecordBatch]:
    """List the files in a directory non-recursively, with modification times in UTC."""
    file_system, path = resolve_file_system(folder)
    entries = file_system.get_file_info(fs.FileSelector(path))
    for offset in range(0, len(entries), FILES_PER_BATCH):
        files = (
            entry
            for entry in entries[offset : offset + FILES_PER_BATCH]
            if entry.is_file
        )
        rows = [
            dict(
                zip(
                    LISTING_SCHEMA.names,
                    (file.base_name, file.size, file.mtime_ns // 1000),
                )
            )
            for file in files
        ]
        yield pa.RecordBatch.from_pylist(rows, LISTING_SCHEMA)


def read_pieces(
    ranges: Iterator[pa.RecordBatch], folder: str, width: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Read the complete lines that begin in each byte range [`start`, `stop`), or record the read error.

    If `width` is set, large splits that `try_parse_regular_csv` can parse populate `records` instead of `content`.
    """
    file_system, path = resolve_file_system(folder)
    splits, buffered_bytes = [], 0
    for split in (row for batch in ranges for row in batch.to_pylist()):
        try:
            with io.BufferedReader(
                file_system.open_input_file(f"{path}/{split['file_name']}")
            ) as file:
                split["header"] = _read_first_line(file)
                split["first_byte"], split["content"] = _read_line_range(
                    file, split["start"], split["stop"]
                )
        except Exception as error:
            split["failure"] = (
                NOT_FOUND if isinstance(error, FileNotFoundError) else NOT_PROCESSED
            )
            split["read_error"] = f"{type(error).__name__}: {error}"
        content = split.get("content", b"")
        records = (
            try_parse_regular_csv(content, width)
            if width and len(content) >= MIN_BYTES_TO_SPLIT
            else None
        )
        if records is not None:
            batch = pa.RecordBatch.from_pylist([split | {"content": b""}], SPLIT_SCHEMA)
            nested_records = pa.ListArray.from_arrays([0, len(records)], records)
            yield batch.set_column(
                SPLIT_SCHEMA.get_field_index("records"), "records", nested_records
            )
            continue
        splits.append(split)
        buffered_bytes += len(content)
        if buffered_bytes >= BYTES_PER_BATCH or len(splits) >= FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(splits, SPLIT_SCHEMA)
            splits, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(splits, SPLIT_SCHEMA)


def try_parse_regular_csv(content: bytes, width: int) -> pa.ListArray | None:
    """Parse CSV records into fields, matching `csv_text` but much faster. Return None for irregular input.

    Regular CSV is UTF-8 with no NUL or bare CR, has balanced quotes, and has `width` fields in every record.
    """
    if b"\0" in content or content.count(b"\r") != content.count(b"\r\n"):
        return None
    column_names = [str(index) for index in range(width)]
    # The leading newline stops Arrow from stripping a BOM. The sentinel record detects an unclosed quote.
    padded = b"\n" + content + b"\n" + b",".join([b"end"] * width)
    try:
        table = csv.read_csv(
            pa.BufferReader(padded),
            csv.ReadOptions(
                column_names=column_names, use_threads=False, block_size=len(padded) + 1
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(column_types=dict.fromkeys(column_names, pa.string())),
        )
    except pa.ArrowInvalid:
        return None
    if table.columns[-1][-1].as_py() != "end":
        return None
    column_major = pa.concat_arrays(
        [chunk for column in table.columns for chunk in column.chunks]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(width, -1).T[:-1].ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(row_major) + 1, width, dtype=np.int32), row_major
    )


def move_files(
    outcomes: Iterator[pa.RecordBatch], folder: str, destinations: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Move each file to the destination for its `status` and yield the rows whose move failed."""
    file_system, path = resolve_file_system(folder)
    target_dirs = {
        status: resolve_file_system(uri)[1] for status, uri in destinations.items()
    }

    def move_or_flag_failure(file_name: str, status: str) -> bool:
        try:
            source, target = file_system.get_file_info(
                [f"{path}/{file_name}", f"{target_dirs[status]}/{file_name}"]
            )
            if source.type != fs.FileType.NotFound:
                file_system.create_dir(target_dirs[status])
                suffix = (
                    ""
                    if target.type == fs.FileType.NotFound
                    else f".{uuid.uuid4().hex}"
                )
                file_system.move(source.path, target.path + suffix)
        except OSError as error:
            log.warning("could not move %s: %s", file_name, error)
            return True
        return False

    for batch in outcomes:
        yield batch.filter(
            pa.array(
                [move_or_flag_failure(**row) for row in batch.to_pylist()], pa.bool_()
            )
        )


def _read_first_line(file: BinaryIO) -> bytes:
    line = file.readline(HEADER_BYTES).removeprefix(BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = file.readline(HEADER_BYTES)
    return line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n")


def _read_line_range(file: BinaryIO, start: int, stop: int | None) -> tuple[int, bytes]:
    file.seek(max(start - 1, 0))
    if start:
        file.readline(-1 if stop is None else stop - start + 1)
    first_byte = file.tell()
    content = file.read(-1 if stop is None else stop - first_byte)
    if content and not content.endswith(b"\n"):
        content += file.readline()
    return first_byte, content if start else content.removeprefix(BOM_UTF8)
