"""Read and write binary files in shared storage from Spark tasks, using Arrow filesystems."""

import mmap
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

_BUFFER_BYTES = 2**20


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` only once it is complete."""
    filesystem, fs_path = _resolve_path(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.unfinished-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_stream(fs_path, None, _BUFFER_BYTES)


def read_parquet(path: str) -> pa.Table:
    """Read a Parquet table written by Spark into memory. The caller must ensure it is small."""
    filesystem, fs_path = _resolve_path(path)
    return pq.read_table(
        fs_path, filesystem=filesystem, use_threads=False
    ).combine_chunks()


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file. Remote files are downloaded into an anonymous memory map."""
    filesystem, fs_path = _resolve_path(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(fs_path) as file:
            return file.read_buffer()
    with filesystem.open_input_file(fs_path) as file:
        buffer = mmap.mmap(-1, file.size())
        file.readinto(buffer)
    return pa.py_buffer(buffer)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    local_path = re.sub("^file:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
