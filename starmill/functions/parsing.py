"""Strict parsing of raw text into typed values.

Spark's casts are lenient: they accept ``' 7 '``, ``'1e3'`` and ``'2022-1'``. Every format here
validates against a regex first, so unexpected text is reported instead of coerced. Parsing never
raises and does not depend on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _identity(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class TextFormat:
    """A text representation of a Spark type and the rules for parsing it.

    Attributes:
        type: The Spark type of the parsed value.
        pattern: The regex that the normalised text must fully match.
        tidy: Normalises the text before validation by removing insignificant characters.
        castable: Converts matching text into a format that Spark can cast.
    """

    type: str
    pattern: str
    tidy: Callable[[Column], Column] = _identity
    castable: Callable[[Column], Column] = _identity

    def parse(self, text: Column) -> Column:
        """Return the typed value, or null if the text is null, blank or malformed."""
        normalized = self.tidy(text)
        matches = normalized.rlike(rf"\A(?:{self.pattern})\z")
        return F.when(matches, self.castable(normalized).try_cast(self.type))

    def is_blank(self, text: Column) -> Column:
        """Return whether the text is null or empty after normalisation. Never returns null."""
        return text.isNull() | (self.tidy(text) == "")

    def is_malformed(self, text: Column, parsed: Column | None = None) -> Column:
        """Return whether non-blank text fails to parse. Pass ``parsed`` to avoid reparsing."""
        parsed = self.parse(text) if parsed is None else parsed
        return parsed.isNull() & ~self.is_blank(text)


def _integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1)


def _strip_commas(text: Column) -> Column:
    return F.trim(F.replace(text, F.lit(",")))


def _date_prefix(text: Column) -> Column:
    return F.substring(text, 1, 10)


def _compact_to_iso_date(text: Column) -> Column:
    return F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )


# Spreadsheet exports format integers as "7.0".
ID = TextFormat("bigint", r"-?[0-9]+(\.0)?", castable=_integer_part)
COUNT = TextFormat("int", ID.pattern, castable=_integer_part)

# Decimals are rounded to two places, half away from zero.
FRACTION = TextFormat("decimal(6,2)", _NUMBER_PATTERN)
AMOUNT = TextFormat("decimal(18,2)", _NUMBER_PATTERN)

# In a list price every comma is a thousands separator, so "4,20" parses as 420.
LIST_PRICE = TextFormat("decimal(18,2)", _NUMBER_PATTERN, tidy=_strip_commas)

COMPACT_DATE = TextFormat("date", r"(?!0000)[0-9]{8}", castable=_compact_to_iso_date)
DATE_PREFIX = TextFormat("date", _ISO_DATE_PATTERN, tidy=_date_prefix)
LOCAL_TIME = TextFormat("timestamp_ntz", rf"{_ISO_DATE_PATTERN}( {_TIME_PATTERN})?")
FLAG = TextFormat("boolean", "(?i)true|false")
