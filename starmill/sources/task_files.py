"""Executor-side file I/O for operations that Spark's readers and writers don't support.

This covers writing a file under an exact name, reading only the start of a file, and listing empty
or hidden files. It uses ``pyarrow.fs``, so executors need their usual storage credentials (an
instance role, or ``libhdfs`` for HDFS).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    flush_every: int = 1024,
) -> DataFrame:
    """Map each row to the tuples from ``func(*row)``. Intended for tables with one row per file."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row] for b in batches for row in zip(*b.columns)
        )
        results = (result for row in rows for result in func(*row))
        while chunk := list(islice(results, flush_every)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


class Folder:
    """A folder on shared storage, identified by a fully qualified path. Connects lazily."""

    def __init__(self, location: str) -> None:
        self._uri = quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
        self._connection: tuple[fs.FileSystem, str] | None = None

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        self._connection = self._connection or fs.FileSystem.from_uri(self._uri)
        filesystem, base_path = self._connection
        return filesystem, f"{base_path.rstrip('/')}/{path}"

    def files_under(self, subfolder: str) -> Iterator[tuple[str, int, int | None]]:
        """Recursively yield the path, size and modification time of every file in a subfolder."""
        filesystem, prefix = self._resolve(subfolder)
        for entry in filesystem.get_file_info(fs.FileSelector(prefix, recursive=True)):
            if entry.is_file:
                yield subfolder + entry.path.removeprefix(
                    prefix
                ), entry.size, entry.mtime_ns

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading."""
        filesystem, full_path = self._resolve(path)
        return filesystem.open_input_stream(full_path, compression=None)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a file for writing at a path from ``build_stored_path``.

        Concurrent attempts of the same task cannot interleave their writes.
        """
        filesystem, target_path = self._resolve(path)
        parent = target_path.rpartition("/")[0]
        # Object stores publish a file on close and HDFS allows a single writer, so only a locally
        # mounted file system needs a temporary file followed by a rename.
        is_local = filesystem.type_name == "local"
        write_path = f"{parent}/.{uuid4().hex}.tmp" if is_local else target_path
        if is_local:
            filesystem.create_dir(parent)
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if is_local:
            filesystem.move(write_path, target_path)
