"""Rebuild the date dimension and report sales outside its range."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.model.calendar import Calendar
from starmill.operators.constraints import ConstraintViolation
from starmill.plans.warehouse import DIM_TIME, FACT_SALES, Warehouse

UNCOVERED_DATES = "etl.uncovered_sale_dates"


def rebuild_calendar(
    warehouse: Warehouse, calendar: Calendar, sales: DataFrame
) -> DataFrame:
    """Replace ``dm.dim_time`` and return it.

    Any ``salesdate`` in the staged ``sales`` that falls outside the calendar has no date key and
    is written to ``UNCOVERED_DATES`` with its row count, ``n_sales``.

    Raises:
        ConstraintViolation: If the change would invalidate the date keys of existing facts.
            Once facts are loaded, the calendar can only be extended at its end.
    """
    snapshot = warehouse.snapshot()
    if (
        calendar.first != snapshot.calendar.first
        or calendar.last < snapshot.calendar.last
    ):
        if snapshot[FACT_SALES].folders:
            raise ConstraintViolation("stored facts point into the calendar as it is")
        snapshot = replace(snapshot, generation=uuid4().hex)
    sale_date = F.col("salesdate")
    out_of_range_sales = sales.where(
        sale_date.isNotNull() & calendar.within(sale_date).isNull()
    )
    outputs = {
        DIM_TIME: calendar.dimension(warehouse.spark),
        UNCOVERED_DATES: out_of_range_sales.groupBy(sale_date).agg(
            F.count("*").alias("n_sales")
        ),
    }
    tables = {name: warehouse.write(name, df) for name, df in outputs.items()}
    bounds = [calendar.first.isoformat(), calendar.last.isoformat()]
    warehouse.publish(replace(snapshot.with_tables(tables), calendar_days=bounds))
    return warehouse.read(tables[DIM_TIME])
