"""Sharding by a k-d tree over metadata.

The corpus is split recursively at the byte-weighted median of its widest dimension until the leaves
reach the target size. Shards are balanced in size, and each covers a narrow range of the metadata,
so a reader filtering on language, source or length can skip most of them.

All nodes of a level are split together, using running totals over range partitions. No node is
collected into a single task, however skewed the values are, and only metadata is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DatetimeType, NumericType

from starmill.operators.joins import SaltingSpec, lookup
from starmill.operators.ranking import running_totals
from starmill.scratch import materialize, materialize_steps

# Bounded because one small row per node is broadcast.
MAX_SHARDS = 1 << 20

# Duplicate texts stay in one shard if they take up at most this fraction of it.
_WHOLE_GROUP_SHARE = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to one of ``n_shards`` shards, or to shards of about ``target_bytes``.

    A row's size is the UTF-8 byte length of its text (0 for null) plus 1. Duplicate texts are
    assigned as a group, using the metadata of their lowest id. A group larger than both the largest
    document and 2% of a shard may be split, so no shard deviates from the mean size by more than
    the greater of those two. Shards are empty only if there are too few rows to fill them.

    Duplicate rows and rows with a null id are assigned like any other, each to its own slot. Ties
    in a dimension are broken by text hash and then by id. Empty input gives an empty result, and
    other columns are ignored.

    Args:
        docs: ``doc_id``, ``text`` and the dimensions.
        dimensions: Metadata columns. Numeric and datetime values keep their order, other values
            are ordered by hash, and nulls sort first. Ranges are relative to those of the whole
            corpus, and if several dimensions are equally wide, the first is split.

    Returns:
        Per row: ``doc_id``, ``size``, ``text_crc32`` (0 for null), the zero-based ``shard``,
        ``slot`` (the zero-based position in the shard, ordered by id) and the 64-bit ``digest`` of
        the text.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either n_shards or target_bytes"
        )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    point = [_coordinate(docs[name], docs.schema[name].dataType) for name in dimensions]
    metadata = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64("text").alias("digest"),
        F.array(point).alias("point"),
        F.monotonically_increasing_id().alias("serial"),
    )

    def build_assignments() -> DataFrame:
        df = materialize(metadata)
        total_size, max_doc_size, corpus_ranges = df.agg(
            F.coalesce(F.sum("size"), F.lit(1)),
            F.max("size"),
            _dimension_ranges(len(point)),
        ).first()
        n_leaves = -(-total_size // target_bytes) if n_shards is None else n_shards
        if not 1 <= n_leaves <= MAX_SHARDS:
            raise ValueError(f"there must be between 1 and {MAX_SHARDS} shards")
        max_group_size = max(
            max_doc_size or 0, _WHOLE_GROUP_SHARE * total_size / n_leaves
        )
        nodes = _group_duplicates(df, max_group_size).withColumns(
            {"shard": F.lit(0), "span": F.lit(n_leaves)}
        )
        for _ in range((n_leaves - 1).bit_length()):
            nodes = _split_level(materialize(nodes), corpus_ranges)
        columns = ["doc_id", "size", "text_crc32", "shard"]
        leaves = materialize(nodes.select(*columns, "digest", "serial"))
        order_by = ["doc_id", "digest", "serial"]
        slots = running_totals(leaves, order_by, {"slot": F.lit(1)}, by=["shard"])
        return slots.selectExpr(*columns, "slot - 1 as slot", "digest")

    return materialize_steps(docs.sparkSession, build_assignments)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as Parquet, partitioned by shard and sorted by slot.

    ``path`` must not exist yet. Rows with a duplicate or null id are matched by their text digest.
    """
    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    texts = docs.select(join_key, "text").dropDuplicates(["key"])
    keyed = assignments.withColumn("key", F.struct("doc_id", "digest"))
    joined = lookup(keyed, texts, ["key"], "inner", SaltingSpec(keyed, "shard, slot"))
    sorted_df = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "doc_id", "text").write.partitionBy(
        "shard"
    ).parquet(path)


def _coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DatetimeType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return F.when(value.isNotNull(), F.hash(value).cast("double"))


def _dimension_ranges(n_dimensions: int) -> Column:
    coordinates = [F.col("point")[i] for i in range(n_dimensions)]
    return F.array([F.coalesce(F.max(x) - F.min(x), F.lit(0.0)) for x in coordinates])


def _group_duplicates(df: DataFrame, max_group_size: float) -> DataFrame:
    """Give duplicates one ``point``, and add the offset from each row's end to its group midpoint.

    The rows of a group are adjacent in every sort order, so they share a midpoint and fall on the
    same side of a median. In a group larger than ``max_group_size``, each row uses its own midpoint.
    """
    duplicate_groups = (
        df.groupBy("digest")
        .agg(
            F.sum("size").alias("group_size"),
            F.count("*").alias("n"),
            F.min(F.struct("doc_id", "point"))["point"].alias("group_point"),
        )
        .where("n > 1")
    )
    joined = lookup(df, duplicate_groups, ["digest"], spread=SaltingSpec(df, "serial"))
    with_totals = running_totals(
        materialize(joined),
        ["doc_id", "serial"],
        {"through": F.col("size")},
        by=["digest"],
    )
    return with_totals.selectExpr(
        *[name for name in df.columns if name != "point"],
        "coalesce(group_point, point) as point",
        f"if(group_size <= {max_group_size}, group_size / 2 - through, -size / 2) as to_middle",
    )


def _split_level(df: DataFrame, corpus_ranges: Sequence[float]) -> DataFrame:
    """Split each non-leaf node in two. A node covers ``span`` shards starting at ``shard``."""
    scales = F.lit([1 / width if width else 0.0 for width in corpus_ranges])
    relative_ranges = F.zip_with(
        _dimension_ranges(len(corpus_ranges)), scales, lambda a, b: F.round(a * b, 9)
    )
    nodes = df.groupBy("shard").agg(
        F.sum("size").alias("total"), relative_ranges.alias("widths")
    )
    nodes = nodes.selectExpr(
        "shard", "total", "int(array_position(widths, array_max(widths))) - 1 as widest"
    )
    projected = df.join(F.broadcast(nodes), "shard").withColumn(
        "x", F.expr("point[widest]")
    )
    order_by = ["x", "digest", "doc_id", "serial"]
    with_totals = running_totals(
        projected, order_by, {"through": F.col("size")}, by=["shard"]
    )
    # For a leaf, n_left is 0, so all of its rows go right and keep their shard and span.
    n_left = F.shiftright("span", 1)
    goes_left = F.expr("through + to_middle") < F.col("total") / F.col("span") * n_left
    child_columns = {
        "shard": F.when(goes_left, F.col("shard")).otherwise(F.col("shard") + n_left),
        "span": F.when(goes_left, n_left).otherwise(F.col("span") - n_left),
    }
    return with_totals.withColumns(child_columns).select(df.columns)
