"""Read CSV files into records aligned by column name.

Spark's CSV reader binds columns by position, so files with different headers would each need a
separate scan. Instead, all files of a source are read by one splittable text scan and joined to a
layout table that holds each file's column positions. There is no schema inference, and no shuffle
as long as that table is small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.filesystem import escape_glob
from starmill.functions.csv_fields import (
    split_fields,
    split_records,
    strip_carriage_return,
)
from starmill.operators.frames import empty_frame, union_all
from starmill.schemas import Field, Schema, Source
from starmill.sources.input_root import LAYOUT_SCHEMA, SourceBatch, InputFiles
from starmill.sources.stored_paths import build_stored_name_pattern

# Spark starts a task for every few dozen files, and each task writes its own staging files. When
# input files are small on average, the scan is coalesced to limit the number of output files.
_SMALL_FILE_BYTES = 2**20
_BYTES_PER_TASK = 32 * 2**20

_FILE_METADATA_COLUMNS = (
    "path",
    "batchid",
    "source",
    "width",
    "positions",
    "unknown_column",
)
_LINE_SCHEMA: Schema = {
    name: LAYOUT_SCHEMA[name] for name in _FILE_METADATA_COLUMNS
} | {
    "delimiter": "string",
    "line": "string",
    "is_header": "boolean",
}

# Spark reports a row's file path as a percent-encoded URI.
_FILE_PATH_EXPR = """if(contains(_metadata.file_path, '%'),
    url_decode(replace(_metadata.file_path, '+', '%2B')), _metadata.file_path)"""


def read_records(source: Source, files: InputFiles) -> DataFrame:
    """Read one row per record from the ``files`` routed to the source's table.

    Returns:
        The source's columns as strings, with missing values and null tokens as null; and
        ``path``, ``batchid``, ``source``, ``line``, ``surplus`` (the line has more fields than its
        header) and ``unknown_column`` (the header has a column that is not in the source schema).
    """
    lines = _read_lines(source, files)
    return _parse_lines(
        lines.where("not is_header").unionByName(_repeated_headers(lines)),
        source,
        files,
    )


def read_records_in_passes(source: Source, files: InputFiles) -> Iterator[DataFrame]:
    """Yield the rows of ``read_records`` as one or two DataFrames.

    The caller must write each DataFrame before requesting the next.

    A scan has no line numbers, so headers are identified by content. Later lines that match the
    header are records, and finding them requires a second scan. Matching lines are counted while
    the first DataFrame is written, and the second scan is only yielded if a header is repeated.
    """
    lines = _read_lines(source, files)
    observation = Observation()
    observed_lines = lines.observe(
        observation, F.expr("count_if(is_header) as n_headers")
    )
    yield _parse_lines(observed_lines.where("not is_header"), source, files)
    n_expected_headers = sum(
        batch.n_headed for batch in _non_empty_deliveries(source, files)
    )
    n_headers = observation.get["n_headers"] if n_expected_headers else 0
    if n_headers < n_expected_headers:
        raise OSError(
            f"files for {source.table} changed or vanished while they were being read"
        )
    if n_headers > n_expected_headers:
        yield _parse_lines(_repeated_headers(lines), source, files)


def _non_empty_deliveries(source: Source, files: InputFiles) -> list[SourceBatch]:
    return [b for b in files.deliveries if b.route.table == source.table and b.n_headed]


def _read_lines(source: Source, files: InputFiles) -> DataFrame:
    """Read every non-empty line, including headers, with its file's layout."""
    batches_by_source = defaultdict(list)
    for batch in _non_empty_deliveries(source, files):
        batches_by_source[batch.source].append(batch)
    scans = [_scan(files, batches) for batches in batches_by_source.values()]
    return (
        union_all(scans)
        if scans
        else empty_frame(files.layouts.sparkSession, _LINE_SCHEMA)
    )


def _scan(files: InputFiles, batches: Sequence[SourceBatch]) -> DataFrame:
    """Read the lines of source batches that share a registry entry."""
    spark = files.layouts.sparkSession
    source_name = batches[0].source
    route = batches[0].route
    # Listing a few folders is far cheaper than one request per file. The glob filter excludes most
    # unrelated files, and the join drops the lines of any that remain.
    lines = spark.read.text(
        [
            escape_glob(f"{files.location}/{name}")
            for batch in batches
            for name in batch.folders
        ],
        pathGlobFilter=build_stored_name_pattern(
            f"*.{escape_glob(source_name)}{{,.*}}.csv"
        ),
        recursiveFileLookup=True,
        wholetext=route.multiline,
        lineSep="\n",
    ).selectExpr(f"{_FILE_PATH_EXPR} as piece", "value as line")
    n_bytes = sum(batch.n_bytes for batch in batches)
    if n_bytes < sum(batch.n_pieces for batch in batches) * _SMALL_FILE_BYTES:
        lines = lines.coalesce(
            max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)
        )
    if route.multiline:
        lines = lines.withColumn(
            "line", F.explode(split_records(F.col("line"), route.delimiter))
        )
    layouts = (
        files.layouts.where(F.col("source") == source_name)
        .selectExpr(
            *_FILE_METADATA_COLUMNS,
            "header_size",
            "header_digest",
            "explode(pieces) as piece",
        )
        .withColumn("piece", F.concat(F.lit(f"{files.location}/"), "piece"))
    )
    is_header = F.expr(
        "octet_length(line) = header_size and xxhash64(line) = header_digest"
    )
    return (
        lines.withColumn("line", strip_carriage_return(F.col("line")))
        .where("line != ''")
        .join(layouts, "piece")
        .withColumns({"delimiter": F.lit(route.delimiter), "is_header": is_header})
        .selectExpr(*_LINE_SCHEMA)
    )


def _repeated_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.where("is_header")
        .groupBy(lines.columns)
        .agg(F.count("*").alias("n_lines"))
        .where("n_lines > 1")
        .selectExpr("*", "explode(sequence(2, n_lines)) as repetition")
        .drop("n_lines", "repetition")
    )


def _parse_lines(lines: DataFrame, source: Source, files: InputFiles) -> DataFrame:
    delimiters = {
        batch.route.delimiter for batch in _non_empty_deliveries(source, files)
    } or {";"}
    passthrough_columns = ["path", "batchid", "source", "line", "unknown_column"]
    field_exprs = [
        f"get(fields, positions[{i}]) as {name}"
        for i, name in enumerate(source.columns)
    ]
    return (
        lines.withColumn("fields", _split_line_fields(frozenset(delimiters)))
        .selectExpr(
            *field_exprs, *passthrough_columns, "size(fields) > width as surplus"
        )
        .selectExpr(
            *map(_replace_null_tokens, source.fields), *passthrough_columns, "surplus"
        )
    )


@cache
def _split_line_fields(delimiters: frozenset[str]) -> Column:
    return split_fields(F.col("line"), F.col("delimiter"), delimiters)


def _replace_null_tokens(field: Field) -> str:
    tokens = ", ".join(f"'{token}'" for token in field.null_tokens)
    return f"if({field.name} in ({tokens}), null, {field.name}) as {field.name}"
