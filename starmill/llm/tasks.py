"""Vectorised Arrow UDFs over text columns, run on size-limited slices to bound task memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starmill.llm.ragged import run_starts

# Intermediate arrays use tens of bytes per byte of text. A text is never split, so one that exceeds
# this size produces a larger slice.
SLICE_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace malformed UTF-8, which Spark allows in strings, with U+FFFD."""
    return F.make_valid_utf8(text)


def slice_batches(batches: Iterable[Sequence[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Split a task's batches at row boundaries, based on the length of their texts and lists."""
    for columns in batches:
        end_offsets = np.cumsum(sum(map(_lengths, columns)), dtype=np.int64)
        starts = np.flatnonzero(run_starts(end_offsets // SLICE_BYTES)).tolist()
        for start, end in zip(starts, [*starts[1:], len(end_offsets)]):
            yield [column[start:end] for column in columns]
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS; a reused worker would otherwise keep its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    The 64 MB default has no benefit here, and several copies of a batch are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES * 15 // 16)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on each slice, with one Arrow array per argument."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    # Spark infers the UDF's evaluation type from these type hints.
    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in slice_batches(
            batch if isinstance(batch, tuple) else [batch] for batch in batches
        ):
            yield func(*columns).cast(arrow_type)

    return F.arrow_udf(run, spark_type)


def map_slices(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Map each slice of rows to the columns that ``func`` returns. The row count may change."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in slice_batches(batch.columns for batch in batches):
            yield pa.record_batch(list(func(*columns)), output_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(run, output_schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a prefix and a suffix to each text, treating null as empty."""
    return pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
