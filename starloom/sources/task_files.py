"""File operations that Spark's file sources lack: listing empty files, hashing files of any size, and writing named files.

These functions run on executors, over Arrow batches whose ``part`` column is a file path relative to ``root``.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Number of path segments in SITE/AREA/batch_date=DAY.
BATCH_FOLDER_DEPTH = 3

_LISTED_PER_BATCH = 2_000

_BLOCK_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("first_record", pa.int64())]
)
LISTING_SCHEMA = pa.schema(
    [("object_key", pa.string()), ("part", pa.string()), ("size_bytes", pa.int64())]
)
FILE_STATS_SCHEMA = pa.schema(
    [
        *LISTING_SCHEMA,
        ("sha256", pa.string()),
        ("lines", pa.int64()),
        ("blocks", pa.list_(_BLOCK_TYPE)),
    ]
)


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop URI."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))


def _entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """List a folder's entries, or return an empty list if the path is missing or is a file."""
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        return []
    return filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive))


def list_folders(batches: Batches) -> Batches:
    """Yield the names of the immediate subfolders of each ``root`` in a ``prefix`` column."""
    for batch in batches:
        for root in batch["root"].to_pylist():
            names = [
                entry.base_name
                for entry in _entries(*_resolve_filesystem(root))
                if entry.type == fs.FileType.Directory
            ]
            yield pa.record_batch({"prefix": pa.array(names, pa.string())})


def list_files(root: str, batches: Batches) -> Batches:
    """Recursively list the files under each ``prefix``.

    Part files in a ``NAME.csv`` folder with a ``_SUCCESS`` marker share that folder as their object key.
    """
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        rows = (
            row
            for prefix in batch["prefix"].to_pylist()
            for row in _list_files(filesystem, base_path, prefix)
        )
        while chunk := list(islice(rows, _LISTED_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, LISTING_SCHEMA)


def _list_files(
    filesystem: fs.FileSystem, base_path: str, prefix: str
) -> Iterator[dict]:
    """List files one batch folder at a time, because a site's file count grows with every delivery."""
    recursive = len(prefix.split("/")) >= BATCH_FOLDER_DEPTH
    entries = _entries(filesystem, f"{base_path}/{prefix}", recursive=recursive)
    sizes = {
        file.path.removeprefix(f"{base_path}/"): file.size
        for file in entries
        if file.is_file
    }
    for part, size in sizes.items():
        folder, _, name = part.rpartition("/")
        is_multipart = folder.endswith(".csv") and f"{folder}/_SUCCESS" in sizes
        if not (is_multipart and name.startswith((".", "_"))):
            yield {
                "object_key": folder if is_multipart else part,
                "part": part,
                "size_bytes": size,
            }
    for entry in entries:
        if entry.type == fs.FileType.Directory and not recursive:
            yield from _list_files(filesystem, base_path, f"{prefix}/{entry.base_name}")


def measure_files(
    root: str, block_bytes: int, max_record_bytes: int, batches: Batches
) -> Batches:
    """Add each file's SHA-256, physical line count, and record-aligned CSV blocks that tasks can parse independently.

    Each file is read once, in chunks. A record that far exceeds the size limit gets a block with a null length.
    """
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            with filesystem.open_input_stream(
                f"{base_path}/{row['part']}", compression=None
            ) as stream:
                chunk_size = min(block_bytes, row["size_bytes"] + 1)
                row |= _compute_file_stats(
                    iter(lambda: stream.read(chunk_size), b""),
                    max_record_bytes + len("\r\n"),
                )
        yield pa.RecordBatch.from_pylist(rows, FILE_STATS_SCHEMA)


def _compute_file_stats(chunks: Iterator[bytes], max_record_bytes: int) -> dict:
    digest = hashlib.sha256()
    blocks = []
    last_byte = b"\n"
    offset = block_start = record_count = quote_count = line_count = 0
    for chunk in chunks:
        digest.update(chunk)
        line_count += (
            chunk.count(b"\n")
            + chunk.count(b"\r")
            - chunk.count(b"\r\n")
            - (last_byte + chunk[:1] == b"\r\n")
        )
        data = np.frombuffer(chunk, np.uint8)
        quote_indices = np.flatnonzero(data == ord('"'))
        newline_indices = np.flatnonzero(data == ord("\n"))
        record_ends = (
            offset
            + 1
            + newline_indices[
                (quote_count + np.searchsorted(quote_indices, newline_indices)) % 2 == 0
            ]
        )
        if len(record_ends) and record_ends[0] - block_start > max_record_bytes:
            blocks.append((block_start, None, record_count))
            block_start = int(record_ends[0])
            record_count = record_count + 1
            record_ends = record_ends[1:]
        if len(record_ends):
            blocks.append(
                (block_start, int(record_ends[-1]) - block_start, record_count)
            )
            block_start = int(record_ends[-1])
            record_count = record_count + len(record_ends)
        offset = offset + len(chunk)
        quote_count = quote_count + len(quote_indices)
        last_byte = chunk[-1:]
    if offset > block_start:
        blocks.append(
            (
                block_start,
                (
                    offset - block_start
                    if offset - block_start <= max_record_bytes
                    else None
                ),
                record_count,
            )
        )
    return {
        "sha256": digest.hexdigest(),
        "lines": line_count + (last_byte not in b"\r\n"),
        "blocks": blocks,
    }


def read_blocks(root: str, batch_bytes: int, batches: Batches) -> Batches:
    """Add a ``content`` column with the byte range given by each row's ``start`` and ``length``.

    A block with a null length gets an unclosed quote as placeholder content.
    """
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for row_number, row in enumerate(
            batch.select(["part", "start", "length"]).to_pylist(), start=1
        ):
            with filesystem.open_input_file(f"{base_path}/{row['part']}") as file:
                contents.append(
                    b'"'
                    if row["length"] is None
                    else file.read_at(row["length"], row["start"])
                )
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= batch_bytes or row_number == batch.num_rows:
                yield batch[row_number - len(contents) : row_number].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def write_files(root: str, batches: Batches) -> Batches:
    """Write each row's ``content`` to its ``part`` path. Task retries are idempotent: they rewrite the same bytes."""
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        for part, content in zip(
            batch["part"].to_pylist(), batch["content"], strict=True
        ):
            path = f"{base_path}/{part}"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["part"])
