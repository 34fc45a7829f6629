"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import SOURCES, Schema
from starmill.sources.tables import INPUT_ARCHIVES_SCHEMA, LANDING_LINES_SCHEMA

_TABLE_SCHEMAS = {source.raw_table: source.raw_schema for source in SOURCES}
_TABLE_SCHEMAS |= {
    "landing_lines": LANDING_LINES_SCHEMA,
    "input_archives": INPUT_ARCHIVES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Force large-data execution plans on small inputs: shuffle joins and multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _create_arrow_table(schema: Schema, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: Schema, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame from a schema and row tuples."""
    return spark.createDataFrame(_create_arrow_table(schema, rows))


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a root directory without newline translation."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def create_zip(*members: tuple[str, str | bytes]) -> bytes:
    """Create an in-memory ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def query_tables(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last. Float columns are only tiebreakers."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    dtypes = [table.schema.field(name).type for name in columns or table.column_names]
    sort_indices = sorted(
        range(len(dtypes)), key=lambda i: pa.types.is_floating(dtypes[i])
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def _sort_key(value: object) -> tuple:
    return value is None, (
        [_sort_key(v) for v in value] if isinstance(value, list) else value
    )


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected and type(got) is type(expected)


def diff_results(got: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch between two tables, or return an empty string if they match.

    Row order is ignored and floats are compared with a tolerance.
    """
    if got.column_names != expected.column_names:
        return f"columns {got.column_names} instead of {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(got), collect_sorted_rows(expected)
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            return f"{actual_row} instead of {expected_row} ({got.num_rows} and {expected.num_rows} rows)"
    if got.num_rows != expected.num_rows:
        return f"{got.num_rows} rows instead of {expected.num_rows}"
    return ""


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
