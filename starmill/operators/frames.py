"""Helpers to create DataFrames, union them and conform them to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.schemas import Schema


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty and can optimize out of joins and unions."""
    null_exprs = ", ".join(
        f"cast(null as {dtype}) as `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"select {null_exprs} limit 0")


def local_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a DataFrame of metadata rows, such as a file list, whose size the planner knows."""
    if not rows:
        return empty_frame(spark, schema)
    arrow_table = pa.table(
        [pa.array(values) for values in zip(*rows)], names=list(schema)
    )
    cast_exprs = [
        f"cast(`{name}` as {dtype}) as `{name}`" for name, dtype in schema.items()
    ]
    return spark.createDataFrame(arrow_table).selectExpr(*cast_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Conform a DataFrame to a table schema the way an ``INSERT`` with a column list does.

    Columns are matched by name and cast. An omitted column takes its default, or null. A null in
    a supplied column stays null.

    Raises:
        ValueError: If ``df`` has a column that is not in ``schema``.
    """
    input_columns = df.columns
    unknown_columns = [name for name in input_columns if name not in schema]
    if unknown_columns:
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")
    exprs = {**(defaults or {}), **{name: F.col(name) for name in input_columns}}
    return df.select(
        [
            exprs.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        ]
    )
