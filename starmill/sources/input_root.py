"""Discover batches of CSV files in the landing folder.

Executors list the files and read their headers, and the results stay in a DataFrame. The driver
collects only one summary per batch and source, regardless of the number or content of the files.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import filesystem
from starmill.functions.csv_fields import parse_header
from starmill.operators.frames import empty_frame, local_frame
from starmill.schemas import Schema, to_ddl
from starmill.scratch import materialize
from starmill.sources.manifest import expected_staging_columns, route_files
from starmill.sources.registry import DEFAULT_REGISTRY, Registry, Route
from starmill.sources.task_files import Folder, flat_map

# Files that are not stored under their original ``path``. A file may be split into several part
# files (``piece``), which give its lines when concatenated in ``place`` order.
ALIASES_SCHEMA: Schema = {"piece": "string", "path": "string", "place": "bigint"}

# Metadata for a routed file. ``positions`` holds each declared column's index in the header, or -1.
# The header is the first non-empty line, identified by size and digest; both are null if absent.
LAYOUT_SCHEMA: Schema = {
    "path": "string",
    "source": "string",
    "table_name": "string",
    "pieces": "array<string>",
    "size": "bigint",
    "modified": "bigint",
    "header_size": "int",
    "header_digest": "bigint",
    "width": "int",
    "positions": "array<int>",
    "unknown_column": "boolean",
    "batchid": "date",
}

# Spark skips hidden subfolders of a batch folder, so a scan must start inside the deepest one.
_SCAN_ROOT_PATTERN = r"(?s)\A(.*/[._][^/]*|[^/]*)/"


@dataclass(frozen=True)
class SourceBatch:
    """A summary of the files of one source in one batch.

    Attributes:
        n_headed: The number of files that have a header, and so may contain records.
        folders: The root folders to scan for the files; usually just the batch folder.
        digest: A fingerprint that changes if any file is added, removed or modified.
    """

    batchid: date
    source: str
    route: Route
    n_files: int
    n_headed: int
    n_pieces: int
    n_bytes: int
    folders: list[str]
    digest: int


@dataclass(frozen=True)
class InputFiles:
    """Materialized ``LAYOUT_SCHEMA`` rows and summaries for the routed files under ``location``."""

    location: str
    layouts: DataFrame
    deliveries: list[SourceBatch]


class InputRoot:
    """A folder of dated batch folders, read through a source registry.

    Files are identified by their stored paths, unless listed in ``aliases`` (``ALIASES_SCHEMA``).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        registry: Registry = DEFAULT_REGISTRY,
        aliases: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.registry = registry
        self.aliases = (
            empty_frame(spark, ALIASES_SCHEMA) if aliases is None else aliases
        )

    def at(self, location: str) -> InputRoot:
        """Return a copy of this root for batch folders that have been moved to ``location``."""
        return InputRoot(self.spark, location, self.registry, self.aliases)

    def batches(self) -> list[date]:
        """Return the dates of the batch folders, oldest first. Other folders are skipped."""
        names = filesystem.list_names(self.spark, self.location, folders_only=True)
        return [
            batch_date for batch_date in map(_parse_folder_date, names) if batch_date
        ]

    def manifest(self, batches: Sequence[date]) -> DataFrame:
        """List all files of the given batches on the executors and apply ``route_files``."""
        folders = [(batch_folder_name(batch),) for batch in batches]
        stored_files = flat_map(
            local_frame(self.spark, folders, {"folder": "string"}),
            Folder(self.location).files_under,
            "piece string, size bigint, modified bigint",
        )
        files = (
            stored_files.join(self.aliases, "piece", "left")
            .withColumn("path", F.coalesce("path", "piece"))
            # Rows are small, but each will cost a storage request, so balance partitions by count.
            .repartition(self.spark.sparkContext.defaultParallelism, "path")
            .groupBy("path")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, piece))).piece as pieces"
                ),
                F.expr("sum(size) as size"),
                F.expr("max(modified) as modified"),
            )
        )
        return route_files(files, self.registry)

    def layouts(self, batches: Sequence[date]) -> DataFrame:
        """Return a ``LAYOUT_SCHEMA`` row for each routed file of the given batches."""
        folder = Folder(self.location)

        def with_header(
            path: str, part_paths: list[str], *rest: object
        ) -> Iterator[tuple]:
            yield path, part_paths, *rest, _read_first_nonempty_line(folder, part_paths)

        routed_files = self.manifest(batches).where("status = 'routed'")
        schema = to_ddl(dict(routed_files.dtypes) | {"header": "binary"})
        delimiters = [route.delimiter for route in self.registry.values()]
        column_names = parse_header(
            F.col("header").cast("string"), F.col("delimiter"), delimiters
        )
        return (
            flat_map(routed_files, with_header, schema, flush_every=32)
            .withColumns(
                {"names": column_names, "declared": expected_staging_columns()}
            )
            .selectExpr(
                "*",
                "octet_length(header) as header_size",
                "if(header is null, null, xxhash64(header)) as header_digest",
                "size(names) as width",
                "transform(declared, name -> int(array_position(names, name)) - 1) as positions",
                "exists(names, name -> not array_contains(declared, name)) as unknown_column",
            )
            .selectExpr(*LAYOUT_SCHEMA)
        )

    def files(self, batches: Sequence[date]) -> InputFiles:
        """Return the routed files of the given batches."""
        return self.summarize(materialize(self.layouts(batches)))

    def summarize(self, layouts: DataFrame) -> InputFiles:
        """Build ``InputFiles`` by summarizing materialized ``layouts`` per batch and source."""
        scan_root = F.regexp_extract(F.col("pieces")[0], _SCAN_ROOT_PATTERN, 1)
        summaries = layouts.groupBy("batchid", "source").agg(
            F.expr("count(*) as n_files"),
            F.expr("count(header_size) as n_headed"),
            F.expr("sum(size(pieces)) as n_pieces"),
            F.expr("sum(size) as n_bytes"),
            F.sort_array(F.collect_set(scan_root)).alias("folders"),
            F.expr("bit_xor(xxhash64(path, size, modified, header_digest)) as digest"),
        )
        source_batches = [
            SourceBatch(**row.asDict(), route=self.registry[row.source])
            for row in sorted(summaries.collect())
        ]
        return InputFiles(self.location, layouts, source_batches)


def batch_folder_name(batch: date) -> str:
    """Return the name of a batch's folder, formatted as ``YYYYMMDD``."""
    return batch.isoformat().replace("-", "")


def _parse_folder_date(name: str) -> date | None:
    if not re.fullmatch("[0-9]{8}", name):
        return None
    try:
        return date(int(name[:4]), int(name[4:6]), int(name[6:]))
    except ValueError:
        return None


def _read_first_nonempty_line(folder: Folder, part_paths: list[str]) -> bytes | None:
    for part_path in part_paths:
        with io.BufferedReader(folder.open(part_path)) as stream:
            for line_index, line in enumerate(stream):
                text = line.removeprefix(BOM_UTF8) if line_index == 0 else line
                if text := text.removesuffix(b"\n").removesuffix(b"\r"):
                    return text
    return None
