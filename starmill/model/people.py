"""Customers and employees: the two slowly changing dimensions (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.history import VersionedDimension
from starmill.operators.joins import SaltingSpec, is_broadcastable, lookup
from starmill.schemas import (
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    DIM_CUSTOMER_SCHEMA,
    DIM_EMPLOYEE_SCHEMA,
    EMPLOYEES,
    Source,
)
from starmill.sources.tables import SourceTables

# A customer version ends on the day the next one starts; an employee version ends the day before.
CUSTOMER = VersionedDimension(DIM_CUSTOMER_SCHEMA, days_before_next=0)
EMPLOYEE = VersionedDimension(DIM_EMPLOYEE_SCHEMA, days_before_next=1)


def _deduplicate_per_batch(staged: SourceTables, source: Source) -> DataFrame:
    return deduplicate_by_key(
        staged[source].where(f"{source.id} is not null"), [source.id, "batchid"]
    )


def build_geography_lookup(staged: SourceTables) -> DataFrame:
    """Return one row per city and batch, joined to its country from the same batch."""
    countries = _deduplicate_per_batch(staged, COUNTRIES).selectExpr(
        "*", "countryid as known_countryid"
    )
    return _deduplicate_per_batch(staged, CITIES).join(
        countries, ["countryid", "batchid"], "left"
    )


def _with_geography(
    staged: SourceTables, source: Source, places: DataFrame | None, by_id: bool
) -> DataFrame:
    """Join each person to geography from the same batch only, leaving nulls if there is no match."""
    places = build_geography_lookup(staged) if places is None else places
    df = _deduplicate_per_batch(staged, source)
    if by_id and is_broadcastable(places):
        df = df.repartition(source.id)
    return lookup(
        df, places, ["cityid", "batchid"], spread=SaltingSpec(staged[source], source.id)
    )


def flatten_customers(
    staged: SourceTables, places: DataFrame | None = None, by_id: bool = False
) -> DataFrame:
    """Return one row per customer and batch, with city, zip code and country.

    The country id comes from the country row, so it is null for an unknown country. ``places`` is
    an optional precomputed ``build_geography_lookup(staged)``. Set ``by_id`` if downstream steps
    partition by id: when ``places`` is broadcast, rows are then shuffled before the join widens them.
    """
    return _with_geography(staged, CUSTOMERS, places, by_id).selectExpr(
        "batchid",
        "customerid as customer_id",
        "firstname as customer_first_name",
        "middleinitial as customer_middle_initial_name",
        "lastname as customer_last_name",
        "address as customer_address",
        "cityid as customer_city_id",
        "cityname as customer_city_name",
        "zipcode as customer_zipcode",
        "known_countryid as customer_country_id",
        "countryname as customer_country_name",
        "countrycode as customer_country_code",
    )


def flatten_employees(
    staged: SourceTables, places: DataFrame | None = None, by_id: bool = False
) -> DataFrame:
    """Return one row per employee and batch, with city and country.

    The country id comes from the city row, so it is kept even for an unknown country.
    """
    return _with_geography(staged, EMPLOYEES, places, by_id).selectExpr(
        "batchid",
        "employeeid as employee_id",
        "firstname as employee_first_name",
        "middleinitial as employee_middle_initial",
        "lastname as employee_last_name",
        "birthdate as employee_birth_date",
        "gender as employee_gender",
        "cityid as employee_city_id",
        "cityname as employee_city_name",
        "countryid as employee_country_id",
        "countrycode as employee_country_code",
        "countryname as employee_country_name",
        "hiredate as employee_hire_date",
    )
