"""Date literals for column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date | None) -> Column:
    """Return a date-typed literal. Unlike ``lit``, this handles ``None`` and years before 1000."""
    return F.expr(f"date'{day}'" if day else "date(null)")
