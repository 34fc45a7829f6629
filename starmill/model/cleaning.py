"""Parsing and validation of source records into typed staging rows.

``validate_raw_rows`` and ``validate_file_records`` keep every input row and flag it as valid or
invalid, so one pass can write both the staging and quarantine tables. Their output has the source's
staging columns, the columns of ``QUARANTINE_SCHEMA`` and the ``accepted`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import matching_labels
from starmill.schemas import Field, Source
from starmill.sources.tables import SourceTables

# Defaults for the columns where null implies a specific value.
_NULL_DEFAULTS = {"discount": 0}


@dataclass(frozen=True)
class _ValidationRules:
    """Expressions to parse a source's text columns, detect violations and select staging columns."""

    parsed: dict[str, Column]
    faults: dict[str, Column]
    staged: list[str]

    @cached_property
    def fault_list(self) -> Column:
        """The names of the rules that a row violates."""
        return matching_labels(self.faults)


def _build_rules(source: Source, text_fields: Sequence[Field]) -> _ValidationRules:
    exprs = {
        f.name: f"_parsed_{f.name}" if f in text_fields else f.name
        for f in source.fields
    }
    parsed = {exprs[f.name]: f.form.parse(F.col(f.name)) for f in text_fields}
    violations = (
        {f"{source.id}:missing_id": F.col(source.id).isNull()}
        if source.needs_id
        else {}
    )
    for field in text_fields:
        malformed = field.form.is_malformed(F.col(field.name), F.col(exprs[field.name]))
        violations[f"{field.name}:bad_value"] = malformed
    for field in source.fields:
        if field.name in _NULL_DEFAULTS:
            default = f"cast({_NULL_DEFAULTS[field.name]} as {field.type})"
            exprs[field.name] = f"coalesce({exprs[field.name]}, {default})"
    return _ValidationRules(
        parsed,
        violations,
        [*(f"{v} as {name}" for name, v in exprs.items()), "batchid"],
    )


@cache
def _build_raw_rules(source: Source) -> _ValidationRules:
    return _build_rules(source, [field for field in source.fields if field.text_in_raw])


@cache
def _build_file_rules(source: Source) -> _ValidationRules:
    rules = _build_rules(source, [field for field in source.fields if field.form])
    schema_violations = {
        "*:unknown_column": F.col("unknown_column"),
        "*:surplus_fields": F.col("surplus"),
    }
    return _ValidationRules(
        rules.parsed,
        schema_violations | rules.faults | length_violations(source),
        rules.staged,
    )


def length_violations(source: Source) -> dict[str, Column]:
    """Return a condition per length-limited column, true if it exceeds the limit in code points."""
    return {
        f"{field.name}:too_long": F.expr(f"length({field.name}) > {field.max_length}")
        for field in source.fields
        if field.max_length
    }


def _apply_rules(
    df: DataFrame, source: Source, rules: _ValidationRules, record: str
) -> DataFrame:
    return (
        df.withColumns(rules.parsed)
        .withColumn("faults", rules.fault_list)
        .selectExpr(
            *rules.staged,
            f"'{source.table}' as table_name",
            "path",
            f"if(size(faults) = 0, null, {record}) as record",
            "faults",
            "size(faults) = 0 as accepted",
        )
    )


def validate_raw_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Validate a raw table. A row is invalid if its id is missing or a text value is malformed.

    For an invalid row, ``record`` holds the raw row as JSON.
    """
    json_expr = f"to_json(struct({', '.join(source.columns)}))"
    return _apply_rules(
        raw_df.selectExpr("*", "string(null) as path"),
        source,
        _build_raw_rules(source),
        json_expr,
    )


def validate_file_records(records: DataFrame, source: Source) -> DataFrame:
    """Validate ``read_records`` output against all declared rules: schema, id, types and lengths.

    For an invalid row, ``record`` holds the original line from the file.
    """
    return _apply_rules(
        records, source, _build_file_rules(source), record="make_valid_utf8(line)"
    )


def clean(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return the staging rows that pass ``validate_raw_rows``. Duplicates are kept."""
    rules = _build_raw_rules(source)
    df = raw_df
    for name, expr in rules.parsed.items():
        # Without the explode, Catalyst would inline the expression into the filter and parse twice.
        df = df.withColumn(name, F.explode(F.array(expr)))
    for violation in rules.faults.values():
        df = df.where(~violation)
    return df.selectExpr(*rules.staged)


def clean_tables(raw_tables: SourceTables) -> SourceTables:
    """Apply ``clean`` to each raw table."""
    return SourceTables(lambda source: clean(raw_tables[source], source))
