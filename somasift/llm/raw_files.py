"""Byte-range reads and raw file writes from tasks, which Spark's data sources do not support.

Locations are URIs that PyArrow can open: `file:`, `hdfs:`, `s3:` or `s3a:`, `gs:` or `abfs:`.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def read_items(
    file: pa.NativeFile, dtype: np.dtype, start_byte: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(start_byte)), dtype, count
    )


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, so task retries are safe."""
    fs, path = _resolve(uri)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
