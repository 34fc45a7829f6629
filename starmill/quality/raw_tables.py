"""Data quality checks on the raw tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import matching_labels
from starmill.model.cleaning import length_violations
from starmill.operators.frames import union_all
from starmill.schemas import (
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    SALES,
    SOURCES,
    Source,
)
from starmill.sources.tables import SourceTables


def find_duplicate_keys(raw: SourceTables) -> DataFrame:
    """Return ids that occur more than once within a table and batch.

    ``n_variants`` is the number of distinct rows among the ``n_rows``: 1 means harmless exact
    duplicates, more means conflicting records that the load must choose between.
    """

    def check_source(source: Source) -> DataFrame:
        return (
            raw[source]
            .where(f"{source.id} is not null")
            .groupBy(*source.raw_schema)
            .count()
            .groupBy("batchid", F.col(source.id).alias("key_value"))
            .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
            .where("n_rows > 1")
            .selectExpr(f"'{source.raw_table}' as table_name", "*")
        )

    return union_all(map(check_source, SOURCES))


def missing_values(raw: SourceTables) -> DataFrame:
    """Count nulls and blanks per table, batch and column. A required column fails on any null."""

    def build_counts_expr(source: Source, name: str) -> str:
        is_blank = (
            f"trim({name}) = ''" if source.raw_schema[name] == "string" else "false"
        )
        return f"""struct('{name}' as column_name, count(*) as n_rows,
            count(*) - count({name}) as n_null, count_if({is_blank}) as n_blank,
            {source.needs_id and name == source.id} as required)"""

    def check_source(source: Source) -> DataFrame:
        count_exprs = ", ".join(
            build_counts_expr(source, name) for name in source.columns
        )
        counts_df = (
            raw[source]
            .groupBy("batchid")
            .agg(F.expr(f"array({count_exprs}) as counts"))
        )
        return counts_df.selectExpr(
            f"'{source.raw_table}' as table_name", "batchid", "inline(counts)"
        )

    return union_all(map(check_source, SOURCES)).selectExpr(
        "*", "not required or n_null = 0 as passed"
    )


def domain_violations(raw: SourceTables) -> DataFrame:
    """Return one row per value that the star schema would reject as 'too_long' or 'bad_value'."""

    def check_source(source: Source) -> DataFrame:
        rules = length_violations(source) | {
            f"{field.name}:bad_value": field.form.is_malformed(F.col(field.name))
            for field in source.fields
            if field.text_in_raw
        }
        when_clauses = " ".join(
            f"when '{label}' then {label.partition(':')[0]}" for label in rules
        )
        return (
            raw[source]
            .select("*", F.explode(matching_labels(rules)).alias("fault"))
            .selectExpr(
                f"'{source.raw_table}' as table_name",
                "batchid",
                f"{source.id} as key_value",
                "split_part(fault, ':', 1) as column_name",
                "split_part(fault, ':', 2) as rule",
                f"case fault {when_clauses} end as value",
            )
        )

    return union_all(map(check_source, SOURCES))


@dataclass(frozen=True)
class SourceForeignKey:
    """A foreign key between two sources, and the batches a load searches to resolve it."""

    source: Source
    column: str
    target: Source
    looks_in: Literal["same batch", "any batch so far", "latest delivery"]


SOURCE_FOREIGN_KEYS = (
    SourceForeignKey(SALES, "customerid", CUSTOMERS, "any batch so far"),
    SourceForeignKey(SALES, "salespersonid", EMPLOYEES, "any batch so far"),
    SourceForeignKey(SALES, "productid", PRODUCTS, "any batch so far"),
    SourceForeignKey(CUSTOMERS, "cityid", CITIES, "same batch"),
    SourceForeignKey(EMPLOYEES, "cityid", CITIES, "same batch"),
    SourceForeignKey(CITIES, "countryid", COUNTRIES, "same batch"),
    SourceForeignKey(PRODUCTS, "categoryid", CATEGORIES, "latest delivery"),
)


def find_orphan_keys(
    raw: SourceTables, foreign_keys: Sequence[SourceForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values that have no matching master data when their batch loads.

    ``arrives_on`` is the first later batch that delivers the id, or null if none does. Both sides
    are aggregated to at most one row per id and batch before the join, so hot keys do not cause
    skew.
    """
    references_df = union_all(_count_references(raw, fk) for fk in foreign_keys)
    target_keys_df = (
        union_all(
            raw[target].selectExpr(
                f"'{target.table}' as target", f"{target.id} as orphan_id", "batchid"
            )
            for target in dict.fromkeys(fk.target for fk in foreign_keys)
        )
        .groupBy("target", "orphan_id")
        .agg(F.collect_set("batchid").alias("delivered"))
    )
    has_match = (
        "exists(delivered, day -> day <= batchid and (day >= since or since is null))"
    )
    return (
        references_df.join(target_keys_df, ["target", "orphan_id"], "left")
        .where(f"not coalesce({has_match}, false)")
        .groupBy("table_name", "column_name", "orphan_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.min("batchid").alias("first_batch"),
            F.max("batchid").alias("last_batch"),
            F.expr(
                "min(array_min(filter(delivered, day -> day > batchid))) as arrives_on"
            ),
        )
    )


def _count_references(raw: SourceTables, fk: SourceForeignKey) -> DataFrame:
    """Count rows per id and batch, adding the earliest batch (``since``) that may supply the id."""
    counts_df = (
        raw[fk.source]
        .where(f"{fk.column} is not null")
        .groupBy(F.col(fk.column).alias("orphan_id"), "batchid")
        .count()
    )
    if fk.looks_in == "latest delivery":
        counts_df = counts_df.withColumn(
            "days", raw[fk.target].selectExpr("collect_set(batchid)").scalar()
        )
        since_expr = "array_max(filter(days, day -> day <= batchid))"
    else:
        since_expr = "batchid" if fk.looks_in == "same batch" else "date(null)"
    return counts_df.selectExpr(
        f"'{fk.source.raw_table}' as table_name",
        f"'{fk.column}' as column_name",
        f"'{fk.target.table}' as target",
        *["orphan_id", "batchid", "count", f"{since_expr} as since"],
    )


def heavy_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return hot keys: values of integer columns that occur in at least ``min_share`` of all rows.

    The first pass builds a fixed-size frequent-items sketch, which has no false negatives. The
    second counts only those candidates, so ``approx_rows`` is exact. Neither pass shuffles the
    input rows, regardless of cardinality.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    candidate_columns = [
        F.when(
            F.col(name).isin([key for key in keys if key is not None]), F.col(name)
        ).alias(name)
        for name, keys in zip(columns, candidates)
    ]
    return (
        df.select(candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .selectExpr(
            "*", "sum(approx_rows) over (partition by column_name) as total_rows"
        )
        .where(f"key_value is not null and approx_rows >= total_rows * {min_share}")
    )
