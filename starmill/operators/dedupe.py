"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.scratch import materialize

# The duplicate-key bitmap has 2 ** 26 bits, so at most 2 ** 20 words are ever broadcast.
_BITMAP_BITS = 26


def top_per_key(
    frame: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    position: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in the column ``position``.

    Spark applies the limit before the shuffle as well, so a hot key shuffles at most ``n`` rows per
    input partition. That holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return frame.withColumn(position, row_number).where(f"{position} <= {n}")


def deduplicate_by_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``.

    Ties are broken by all non-key columns in schema order, ascending with nulls last. The result
    is therefore deterministic regardless of partitioning, row order or task retries.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in frame.columns if name not in key]
    return top_per_key(frame, key, [*order, *tiebreakers], 1, "_choice").drop("_choice")


def split_duplicate_candidates(
    frame: DataFrame, key: str, taken: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into rows whose integer key is definitely unique and possible duplicates.

    A key is a duplicate if it repeats or appears in the single-column DataFrame ``taken``. Only
    keys are shuffled for this check. Bitmap collisions are harmless: they only add false positives
    to the possible duplicates.
    """
    word_index = f"shiftright(coalesce({key}, 0L) & {2**_BITMAP_BITS - 1}, 6)"
    bit_mask = f"shiftleft(1L, int(coalesce({key}, 0L) & 63))"
    keys = frame.select(key) if taken is None else frame.select(key).union(taken)
    duplicate_keys = keys.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    bitmap = duplicate_keys.groupBy(F.expr(f"{word_index} as _word")).agg(
        F.expr(f"bit_or({bit_mask}) as _marks")
    )
    joined = frame.join(
        F.broadcast(materialize(bitmap)), F.expr(f"{word_index} = _word"), "left"
    )
    is_unique = F.expr(f"(coalesce(_marks, 0L) & {bit_mask}) = 0")
    unique_rows, candidates = (
        joined.where(condition).select(frame.columns)
        for condition in (is_unique, ~is_unique)
    )
    return unique_rows, candidates
