"""Schema definitions for the seven sources and the five star schema tables.

Reading, cleaning, validation and the quality checks are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from starmill.functions import parsing
from starmill.functions.parsing import TextFormat

Schema = dict[str, str]
"""Mapping of column names to Spark types, in column order."""

INITIAL_HIGH_WATER_MARK = date(1900, 1, 1)
"""The warehouse's high-water mark before its first load."""

OPEN_END_DATE = date(9999, 12, 31)
"""The end date of the current version of an SCD Type 2 record."""

# Strings that are treated as null in CSV files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in schema.items())


@dataclass(frozen=True)
class Field:
    """The definition of a source column.

    Attributes:
        name: The lower-case column name.
        form: The text format of a typed value in a file; ``None`` for plain strings.
        max_length: The strictest length limit, in code points, between source and star schema.
        text_in_raw: Whether the column stays a string in raw tables, where most columns are typed.
        null_tokens: The strings that are treated as null in a file.
    """

    name: str
    form: TextFormat | None = None
    max_length: int | None = None
    text_in_raw: bool = False
    null_tokens: tuple[str, ...] = NULL_TOKENS

    @property
    def type(self) -> str:
        """The Spark type in staging."""
        return self.form.type if self.form else "string"

    @property
    def raw_type(self) -> str:
        """The Spark type in a raw table."""
        return "string" if self.text_in_raw else self.type


@dataclass(frozen=True)
class Source:
    """The definition of a source dataset. The first field is its ID column.

    Attributes:
        table: The name of its staging table.
        raw_table: The name of its raw table, which holds parsed but uncleaned records.
        fields: Its columns, excluding the batch date.
        needs_id: Whether a record with a null ID is invalid. Null IDs are harmless in lookups.
    """

    table: str
    raw_table: str
    fields: tuple[Field, ...]
    needs_id: bool = True

    @property
    def id(self) -> str:
        """The name of the ID column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the batch date."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> Schema:
        """The schema of the staging table."""
        return {field.name: field.type for field in self.fields} | {"batchid": "date"}

    @property
    def raw_schema(self) -> Schema:
        """The schema of the raw table."""
        return {field.name: field.raw_type for field in self.fields} | {
            "batchid": "date"
        }


SALES = Source(
    "sales",
    "raw_sales",
    (
        Field("salesid", parsing.ID),
        Field("salespersonid", parsing.ID),
        Field("customerid", parsing.ID),
        Field("productid", parsing.ID),
        Field("quantity", parsing.COUNT),
        Field("discount", parsing.FRACTION),
        Field("totalprice", parsing.AMOUNT),
        Field("salesdate", parsing.COMPACT_DATE, text_in_raw=True),
        Field("transactionnumber", max_length=255),
    ),
)

CUSTOMERS = Source(
    "customers",
    "raw_customers",
    (
        Field("customerid", parsing.ID),
        Field("firstname", max_length=100),
        Field("middleinitial", max_length=5),
        Field("lastname", max_length=100),
        Field("cityid", parsing.ID),
        Field("address"),
    ),
)

EMPLOYEES = Source(
    "employee",
    "raw_employees",
    (
        Field("employeeid", parsing.ID),
        Field("firstname", max_length=100),
        Field("middleinitial", max_length=5),
        Field("lastname", max_length=100),
        Field("birthdate", parsing.DATE_PREFIX, text_in_raw=True),
        Field("gender", max_length=3),
        Field("cityid", parsing.ID),
        Field("hiredate", parsing.LOCAL_TIME),
    ),
)

PRODUCTS = Source(
    "products",
    "raw_products",
    (
        Field("productid", parsing.ID),
        Field("productname", max_length=50),
        Field("price", parsing.LIST_PRICE, text_in_raw=True),
        Field("categoryid", parsing.ID),
        Field("class", max_length=25),
        Field("modifydate", parsing.LOCAL_TIME),
        Field("resistant", max_length=25),
        Field("isallergic", parsing.FLAG),
        Field("vitalitydays", max_length=10),
    ),
)

CATEGORIES = Source(
    "categories",
    "raw_categories",
    (Field("categoryid", parsing.ID), Field("categoryname", max_length=255)),
    needs_id=False,
)

CITIES = Source(
    "cities",
    "raw_cities",
    (
        Field("cityid", parsing.ID),
        Field("cityname", max_length=100),
        Field("zipcode", max_length=10),
        Field("countryid", parsing.ID),
    ),
    needs_id=False,
)

COUNTRIES = Source(
    "countries",
    "raw_countries",
    (
        Field("countryid", parsing.ID),
        Field("countryname", max_length=100),
        # "NA" is a real country code.
        Field(
            "countrycode",
            max_length=5,
            null_tokens=tuple(t for t in NULL_TOKENS if t != "NA"),
        ),
    ),
    needs_id=False,
)

SOURCES = (SALES, CATEGORIES, CITIES, COUNTRIES, CUSTOMERS, EMPLOYEES, PRODUCTS)
SOURCES_BY_TABLE = {source.table: source for source in SOURCES}

DIM_TIME_SCHEMA: Schema = {
    "sk_date": "int",
    "date": "date",
    "days": "string",
    "month_id": "int",
    "month_name": "string",
    "year": "int",
}

DIM_PRODUCT_SCHEMA: Schema = {
    "sk_product": "bigint",
    "product_id": "bigint",
    "product_name": "string",
    "product_price": "decimal(18,2)",
    "category_id": "bigint",
    "category_name": "string",
    "modify_datetime": "timestamp_ntz",
    "insert_date": "date",
}

VALIDITY_SCHEMA: Schema = {
    "start_date": "date",
    "end_date": "date",
    "is_current": "boolean",
}

DIM_CUSTOMER_SCHEMA: Schema = {
    "sk_customer": "bigint",
    "customer_id": "bigint",
    "customer_first_name": "string",
    "customer_middle_initial_name": "string",
    "customer_last_name": "string",
    "customer_address": "string",
    "customer_city_id": "bigint",
    "customer_city_name": "string",
    "customer_zipcode": "string",
    "customer_country_id": "bigint",
    "customer_country_name": "string",
    "customer_country_code": "string",
    **VALIDITY_SCHEMA,
}

DIM_EMPLOYEE_SCHEMA: Schema = {
    "sk_employee": "bigint",
    "employee_id": "bigint",
    "employee_first_name": "string",
    "employee_middle_initial": "string",
    "employee_last_name": "string",
    "employee_birth_date": "date",
    "employee_gender": "string",
    "employee_city_id": "bigint",
    "employee_city_name": "string",
    "employee_country_id": "bigint",
    "employee_country_code": "string",
    "employee_country_name": "string",
    "employee_hire_date": "timestamp_ntz",
    **VALIDITY_SCHEMA,
}

FACT_SALES_SCHEMA: Schema = {
    "sk_date": "int",
    "sk_customer": "bigint",
    "sk_employee": "bigint",
    "sk_product": "bigint",
    "sales_id": "bigint",
    "transaction_no": "string",
    "quantity": "decimal(18,2)",
    "discount": "decimal(6,2)",
    "total_price": "decimal(18,2)",
    "insert_date": "date",
}

# Quarantined records: the original record and its validation failures as "column:rule".
QUARANTINE_SCHEMA: Schema = {
    "batchid": "date",
    "table_name": "string",
    "path": "string",
    "record": "string",
    "faults": "array<string>",
}
