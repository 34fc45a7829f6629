"""Column expressions for splitting delimited text into records and fields."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Strip the leading byte order mark from the first line of a file."""
    return F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def split_records(content: Column, delimiter: str) -> Column:
    """Split file content into records on newlines, except those inside quoted fields."""
    quoted_pattern = rf"(?<![^{re.escape(delimiter)}\n]){_QUOTED_FIELD_PATTERN}"
    record_pattern = rf"((?:{quoted_pattern}|[^\n])++)"
    return F.regexp_extract_all(
        strip_byte_order_mark(content), F.lit(record_pattern), 1
    )


def split_fields(line: Column, delimiter: Column, delimiters: Iterable[str]) -> Column:
    """Split a line into field values, preserving whitespace and trailing empty fields.

    Unlike ``from_csv``, this needs no fixed column count, so it distinguishes empty fields from
    missing ones and retains extra fields. ``delimiters`` lists the possible values of
    ``delimiter``, so that each pattern is compiled once.
    """
    return F.coalesce(
        *[
            F.when(delimiter == d, _split_on_delimiter(line, d))
            for d in sorted(set(delimiters))
        ]
    )


def _split_on_delimiter(line: Column, delimiter: str) -> Column:
    sep = re.escape(delimiter)
    field_pattern = rf"{sep}({_QUOTED_FIELD_PATTERN}(?={sep}|\z)|[^{sep}]*+)"
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    # Fast path: most quoted fields contain no delimiter or quote, so their quotes can be dropped.
    simple_pattern = rf'(?:"[^"{sep}]*+"|[^"{sep}]*+)'
    is_simple = line.rlike(rf"\A{simple_pattern}(?:{sep}{simple_pattern})*+\z")
    return (
        F.when(~line.contains('"'), F.split(line, sep))
        .when(is_simple, F.split(F.replace(line, F.lit('"')), sep))
        .otherwise(unquoted_fields)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_header(
    header: Column, delimiter: Column, delimiters: Iterable[str]
) -> Column:
    """Parse a header line into lowercase column names, or an empty array if it is null."""
    fields = split_fields(header, delimiter, delimiters)
    return F.coalesce(F.transform(fields, F.lower), F.array())
