"""Executor-side file operations that Spark's readers and writers don't support.

Spark can't read only the first line of a file, number lines, list hidden files, or set output file
names. These helpers run on executors and access the same storage through Arrow.
"""

import hashlib
import io
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def add_first_lines(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `first_line` column, read from each row's `file_path` under `root`."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        lines = []
        for file_path in batch["file_path"].to_pylist():
            with filesystem.open_input_stream(
                f"{base_path}/{file_path}", compression=None
            ) as stream:
                reader = io.TextIOWrapper(stream, encoding="utf-8", errors="replace")
                lines.append(reader.readline().removesuffix("\n"))
        yield batch.append_column("first_line", pa.array(lines, pa.string()))


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `place`, the one-based line number within each `split`, to a task's scanned lines."""
    prev_split, prev_line_number = None, 0
    for batch in filter(len, batches):
        splits = batch["split"].to_numpy()
        row_indices = np.arange(len(batch))
        is_split_start = np.append(splits[0] != prev_split, splits[1:] != splits[:-1])
        line_numbers = (
            row_indices
            + 1
            - np.maximum.accumulate(
                np.where(is_split_start, row_indices, -prev_line_number)
            )
        )
        prev_split = splits[-1]
        prev_line_number = line_numbers[-1]
        yield batch.append_column("place", pa.array(line_numbers))


def list_entry_names(root: str) -> list[str]:
    """List the names of all files and directories directly under `root`, including hidden ones."""
    filesystem, base_path = resolve_filesystem(root)
    return [
        entry.base_name
        for entry in filesystem.get_file_info(fs.FileSelector(base_path))
    ]


def list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list files at each `name` as `file_path`, `size`, `modified` (microseconds)."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        paths = [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
        for entry in filesystem.get_file_info(paths):
            selector = fs.FileSelector(entry.path, recursive=True)
            listing = [entry] if entry.is_file else filesystem.get_file_info(selector)
            if files := [file for file in listing if file.is_file]:
                yield pa.record_batch(
                    {
                        "file_path": [
                            file.path.removeprefix(f"{base_path}/") for file in files
                        ],
                        "size": [file.size for file in files],
                        "modified": [file.mtime_ns // 1000 for file in files],
                    }
                )


def write_chunk(chunks_root: str, lines: pa.Table) -> pa.Table:
    """Write one (`file_path`, `piece`) group to a chunk file in line order and return its key."""
    group_key = lines.select(["file_path", "piece"]).slice(0, 1)
    filesystem, base_path = resolve_filesystem(chunks_root)
    sorted_lines = lines.sort_by("line_no")["line"].combine_chunks()
    (text,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(sorted_lines)], sorted_lines), "\n"
    )
    with new_file(
        filesystem, f"{base_path}/{_chunk_file_name(**group_key.to_pylist()[0])}"
    ) as target:
        target.writelines([text.as_buffer(), b"\n"])
    return group_key


def concat_chunks(chunks_root: str, root: str, chunks: pa.Table) -> pa.Table:
    """Concatenate the chunks of one `file_path`, in order, into that file under `root`."""
    file_path = chunks["file_path"][0].as_py()
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"not a plain path below the landing folder: {file_path!r}")
    chunk_filesystem, chunk_base_path = resolve_filesystem(chunks_root)
    filesystem, base_path = resolve_filesystem(root)
    with new_file(filesystem, f"{base_path}/{file_path}") as target:
        for chunk_index in sorted(chunks["piece"].to_pylist()):
            chunk_path = f"{chunk_base_path}/{_chunk_file_name(file_path, chunk_index)}"
            with chunk_filesystem.open_input_stream(chunk_path) as source:
                shutil.copyfileobj(source, target)
    return pa.table({"file_path": [file_path]})


def _chunk_file_name(file_path: str, piece: int) -> str:
    return f"{hashlib.sha256(file_path.encode()).hexdigest()}_{piece}"


def resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and the path within it."""
    scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", hadoop_path).groups(
        ""
    )
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, base_path.rstrip("/") + path


@contextmanager
def new_file(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it, so task failures and retries are safe."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)
