"""The calendar dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar attribute columns; ``days`` is a label such as 'May 08, 2018'."""
    return {
        "days": F.date_format(day, "MMMM dd, yyyy"),
        "month_id": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "year": F.year(day),
    }


@dataclass(frozen=True)
class Calendar:
    """The dates from ``first`` to ``last`` inclusive, numbered from 1.

    A date's surrogate key is its position, so facts can compute their date key without a join.
    """

    first: date = date(2000, 1, 1)
    last: date = date(2100, 12, 31)

    def within(self, day: Column) -> Column:
        """Return the date, or null if it is outside the calendar range."""
        return F.when(day.between(self.first, self.last), day)

    def key(self, day: Column) -> Column:
        """Return the ``sk_date`` for a date, or null if it is outside the calendar range."""
        return F.datediff(self.within(day), date_literal(self.first)) + 1

    def day(self, key: Column) -> Column:
        """Convert an ``sk_date`` back to its date."""
        return F.date_add(date_literal(self.first), key - 1)

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the ``dim_time`` table."""
        n_days = (self.last - self.first).days + 1
        return (
            spark.range(1, n_days + 1, numPartitions=1)
            .selectExpr("int(id) as sk_date")
            .withColumn("date", self.day(F.col("sk_date")))
            .withColumns(day_attributes(F.col("date")))
        )


DEFAULT_CALENDAR = Calendar()
