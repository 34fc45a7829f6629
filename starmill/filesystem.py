"""Folder listing and small metadata file I/O on Spark's configured Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(text: str) -> str:
    """Escape the wildcard characters in a path or name for use in a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", text)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def total_size_exceeds(
    spark: SparkSession, file_uris: Iterable[str], max_bytes: float
) -> bool:
    """Return whether the total file size exceeds ``max_bytes``, short-circuiting once it does."""
    resolved = (_resolve(spark, unquote(uri)) for uri in file_uris)
    sizes = (fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)
    return any(total > max_bytes for total in accumulate(sizes))


def list_names(
    spark: SparkSession, folder: str, *, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a folder's direct children."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if not folders_only or status.isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, src_path = _resolve(spark, path)
    _, dst_path = _resolve(spark, destination)
    if fs.exists(dst_path):
        raise FileExistsError(destination)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {path} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: If the path already exists.
    """
    tmp_path = f"{path}.{uuid4().hex}.tmp"
    fs, hadoop_path = _resolve(spark, tmp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, tmp_path, path)


class TemporaryFolder:
    """A new, uniquely named folder that is removed on request or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._target = _resolve(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)
