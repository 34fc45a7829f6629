"""Validate, extract and read lines from ZIP archives.

Each archive is one row (``archive_name``, ``content``), so parallelism scales up to one task per
archive. Members are decompressed in chunks rather than loaded fully into memory.
"""

from __future__ import annotations

import hashlib
import io
import logging
import lzma
import shutil
import struct
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import filesystem
from starmill.functions.csv_fields import strip_carriage_return
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize
from starmill.sources.stored_paths import build_stored_path, with_folder_conflicts
from starmill.sources.task_files import Folder, flat_map

log = logging.getLogger(__name__)

INPUT_SUBTREE = "bundle/INPUT/"
"""The archive folder that holds input files. Its first segment is stripped from their paths."""

CHUNK_BYTES = 2**20
_SPLIT_BYTES = 128 * 2**20

# Errors raised when decoding corrupt, encrypted or unsupported data. The archive is already in
# memory, so none of these can be a transient storage failure.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.zip`` files in a folder into a DataFrame with one row per archive."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(folder)
        .selectExpr("substring_index(path, '/', -1) as archive_name", "content")
    )


def _repartition_across_cores(archives: DataFrame) -> DataFrame:
    """Repartition small inputs to use all cores.

    Input splits are sized for reading, but decompression costs far more per byte.
    """
    df = archives.select("archive_name", "content")
    spark = archives.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if filesystem.total_size_exceeds(spark, df.inputFiles(), n_cores * _SPLIT_BYTES):
        return df
    return df.repartition(n_cores, "archive_name")


def _list_members(archive: ZipFile, subtree: str) -> list[tuple[str, ZipInfo]]:
    return [
        (member.filename.partition("/")[2], member)
        for member in archive.infolist()
        if member.filename.startswith(subtree) and not member.is_dir()
    ]


def _compute_size_and_checksum(archive: ZipFile, member: ZipInfo) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            size += len(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()


def inspect_archives(archives: DataFrame, subtree: str = INPUT_SUBTREE) -> DataFrame:
    """Validate every archive, log the rejected ones and return a materialized inventory.

    An entire archive is rejected as 'unreadable' if its central directory or a member under
    ``subtree`` is corrupt, or otherwise as 'unsafe' if such a member's path has a '..' segment.

    Returns:
        ``archive_name``, ``path``, ``status``, ``size_bytes`` and ``sha256``: one row with status
        'sound' per file of an accepted archive (the last member, for duplicate names), and one row
        with a null path per rejected archive.
    """

    def inspect_archive(name: str, content: bytes) -> list[tuple]:
        try:
            with ZipFile(io.BytesIO(content)) as archive:
                files = {
                    path: _compute_size_and_checksum(archive, m)
                    for path, m in _list_members(archive, subtree)
                }
        except _CORRUPT_ARCHIVE_ERRORS:
            return [(name, None, "unreadable", None, None)]
        if any(".." in path.split("/") for path in files):
            return [(name, None, "unsafe", None, None)]
        return [(name, path, "sound", *metadata) for path, metadata in files.items()]

    schema = "archive_name string, path string, status string, size_bytes bigint, sha256 string"
    inventory = materialize(
        flat_map(_repartition_across_cores(archives), inspect_archive, schema)
    )
    for name, status in (
        rejected_archives(inventory).hint("rebalance").toLocalIterator()
    ):
        log.warning("refused archive %s as %s", name, status)
    return inventory


def rejected_archives(inventory: DataFrame) -> DataFrame:
    """Return the name and status of each rejected archive in an inventory or extraction report."""
    return inventory.where("path is null").select("archive_name", "status")


def _filter_accepted_archives(archives: DataFrame, inventory: DataFrame) -> DataFrame:
    # Anti-join on the few rejected names, which Spark can broadcast, to avoid shuffling archives.
    rejected = materialize(rejected_archives(inventory))
    return _repartition_across_cores(archives).join(
        rejected, "archive_name", "left_anti"
    )


def unpack_archives(
    archives: DataFrame, output: str, subtree: str = INPUT_SUBTREE
) -> DataFrame:
    """Extract the files under ``subtree`` of every accepted archive into the ``output`` folder.

    If several archives contain the same path, the one whose name sorts last takes precedence.
    Paths are deduplicated before writing, so every run and task retry writes the same bytes.

    Returns:
        The rows of ``inspect_archives`` for the rejected archives and, with status 'extracted',
        for the written files. ``stored_as`` is the output path. It equals ``path`` unless that is
        too long, conflicts with a folder or is invalid on file systems (see ``build_stored_path``).
    """
    folder = Folder(filesystem.qualify_path(archives.sparkSession, output))
    inventory = inspect_archives(archives, subtree)
    deduplicated = deduplicate_by_key(
        inventory.where("path is not null"), ["path"], [F.desc("archive_name")]
    )
    output_files = materialize(
        with_folder_conflicts(deduplicated)
        .withColumn("status", F.lit("extracted"))
        .select(
            *inventory.columns,
            build_stored_path(F.col("path"), F.col("clashes")).alias("stored_as"),
        )
    )
    # Each collected list is bounded by its archive's member count. Only skipped or renamed files
    # are listed, so Spark can broadcast the overrides and avoid shuffling the archives.
    files = inventory.where("path is not null").select("archive_name", "path")
    targets = output_files.selectExpr("path", "archive_name as winner", "stored_as")
    overrides = materialize(
        lookup(files, targets, ["path"], "inner", SaltingSpec(files, "archive_name"))
        .selectExpr(
            "archive_name",
            "path",
            "if(archive_name = winner, stored_as, null) as target",
        )
        .where("not (target <=> path)")
        .groupBy("archive_name")
        .agg(F.collect_list(F.array("path", "target")).alias("exceptions"))
    )

    def extract_archive(
        name: str, content: bytes, overrides: list[list] | None
    ) -> Iterator[tuple]:
        targets_by_path = dict(overrides or ())
        with ZipFile(io.BytesIO(content)) as archive:
            for path, member in dict(_list_members(archive, subtree)).items():
                if target := targets_by_path.get(path, path):
                    with archive.open(member) as src, folder.create(target) as dst:
                        shutil.copyfileobj(src, dst, CHUNK_BYTES)
        yield (name,)

    accepted = _filter_accepted_archives(archives, inventory).join(
        overrides, "archive_name", "left"
    )
    flat_map(accepted, extract_archive, "archive_name string").write.format(
        "noop"
    ).mode("append").save()
    return output_files.unionByName(
        inventory.where("path is null"), allowMissingColumns=True
    )


def read_archive_lines(
    archives: DataFrame, inventory: DataFrame, subtree: str = INPUT_SUBTREE
) -> DataFrame:
    """Read lines from the files under ``subtree`` of accepted archives, without extracting to disk.

    ``inventory`` is the result of ``inspect_archives``, which also lists the rejected archives.
    Text is decoded as UTF-8 with invalid bytes replaced; BOMs and line endings are stripped.

    Returns:
        ``archive_name``, ``path``, ``line_no`` (1-based) and ``line``.
    """

    def read_chunks(name: str, content: bytes) -> Iterator[tuple]:
        with ZipFile(io.BytesIO(content)) as archive:
            for path, member in dict(_list_members(archive, subtree)).items():
                with archive.open(member) as stream:
                    yield from (
                        (name, path, *chunk) for chunk in _iter_line_chunks(stream)
                    )

    chunks = flat_map(
        _filter_accepted_archives(archives, inventory),
        read_chunks,
        "archive_name string, path string, first_line_no bigint, text string",
        flush_every=32,
    )
    return chunks.select("*", F.posexplode(F.split("text", "\n"))).select(
        "archive_name",
        "path",
        F.expr("first_line_no + pos as line_no"),
        strip_carriage_return(F.col("col")).alias("line"),
    )


def _iter_line_chunks(stream: io.BufferedIOBase) -> Iterator[tuple[int, str]]:
    line_no = 1
    chunk = (stream.read(CHUNK_BYTES) + stream.readline()).removeprefix(BOM_UTF8)
    while chunk:
        yield line_no, chunk.removesuffix(b"\n").decode(errors="replace")
        line_no += chunk.count(b"\n")
        chunk = stream.read(CHUNK_BYTES) + stream.readline()
