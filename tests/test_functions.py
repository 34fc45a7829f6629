"""Tests for parsing, line totals, the calendar and CSV splitting against hand-computed values."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.functions import parsing
from starmill.functions.csv_fields import split_fields
from starmill.functions.money import line_total
from starmill.model.calendar import DEFAULT_CALENDAR
from starmill.queries.statements import statement
from tests.support import diff_results, create_df, query_tables

# Each case is (parser, expected values by input, malformed inputs). Malformed inputs are synthetic.
PARSING_CASES = {
    "id": (
        parsing.ID,
        {"7": 7, "7.0": 7, "-007": -7, "9223372036854775807": 2**63 - 1},
        ["7.00", "7.5", " 7", "7\n", "+7", "1e3", "-", "9223372036854775808", "٧"],
    ),
    "count": (parsing.COUNT, {"-2147483648": -(2**31)}, ["2147483648"]),
    "fraction": (
        parsing.FRACTION,
        {
            "0.125": Decimal("0.13"),
            "-0.125": Decimal("-0.13"),
            "0.1" + "4" * 60: Decimal("0.14"),
        },
        ["9999.995", ".5", "5.", "0,5"],
    ),
    "list price": (
        parsing.LIST_PRICE,
        {
            "1,204.50": Decimal("1204.50"),
            "4,20": Decimal(420),
            " 3.185 ": Decimal("3.19"),
        }
        | {" , ": None},
        ["1 000", "\t1", "free", "9999999999999999.995", "9" * 60],
    ),
    "compact day": (
        parsing.COMPACT_DATE,
        {
            "20200229": date(2020, 2, 29),
            "00010101": date.min,
            "15821010": date(1582, 10, 10),
        },
        ["21000229", "00000101", "2020022", "202002290", "20200229 ", "2020-2-2"],
    ),
    "leading day": (
        parsing.DATE_PREFIX,
        {"1980-02-03": date(1980, 2, 3), "1980-02-03 23:59:00.000": date(1980, 2, 3)},
        ["1980-2-3", "1980-02", " 1980-02-03", "1981-02-29"],
    ),
    "local time": (
        parsing.LOCAL_TIME,
        {
            "2022-03-27": datetime(2022, 3, 27),
            "2022-03-27 02:30:00.12": datetime(2022, 3, 27, 2, 30, 0, 120_000),
        },
        ["2022-03-27 24:00:00", "2022-03-27 02:30", "2022-03-27 02:30:00Z"],
    ),
    "flag": (parsing.FLAG, {"TRUE": True, "False": False}, ["t", "1", "yes"]),
}


@pytest.mark.parametrize("name", PARSING_CASES)
def test_parses_valid_input_and_flags_malformed_input(spark, name):
    parser, valid_cases, malformed_inputs = PARSING_CASES[name]
    expected = {
        text: (value, False)
        for text, value in (valid_cases | {None: None, "": None}).items()
    }
    expected |= {text: (None, True) for text in malformed_inputs}
    text_col = F.col("text")
    input_df = create_df(spark, {"text": "string"}, [(t,) for t in expected])
    parsed_rows = input_df.select(
        text_col, parser.parse(text_col), parser.is_malformed(text_col)
    ).collect()
    assert {row[0]: (row[1], row[2]) for row in parsed_rows} == expected


def test_line_totals_are_exact_and_rounded_to_cents_once(spark):
    cases = [
        (3, "0.35", "0.10", "0.95"),
        (-3, "0.35", "0.10", "-0.95"),
        (1000, "0.01", "0.55", "4.50"),
        (2, "9999999999999999.99", "0.50", "9999999999999999.99"),
        (2, "9999999999999999.99", "0.00", None),
        (None, "1.00", "0.00", None),
    ]
    line_items_df = create_df(
        spark,
        {"quantity": "int", "price": "decimal(18,2)", "discount": "decimal(6,2)"},
        [
            (quantity, Decimal(price), Decimal(discount))
            for quantity, price, discount, _ in cases
        ],
    )
    totals = line_items_df.select(
        line_total(*map(F.col, line_items_df.columns)).cast("string")
    ).collect()
    assert [total for (total,) in totals] == [case[-1] for case in cases]


def test_calendar_dimension(spark, empty_dir):
    calendar_df = DEFAULT_CALENDAR.dimension(spark)
    assert (
        diff_results(
            calendar_df.toArrow(), query_tables(empty_dir, statement("calendar_days"))
        )
        == ""
    )
    assert calendar_df.count() == 36_890
    assert calendar_df.where("sk_date = 6703").first()[1:] == (
        date(2018, 5, 8),
        "May 08, 2018",
        5,
        "May",
        2018,
    )
    assert calendar_df.where(
        DEFAULT_CALENDAR.key(F.col("date")) != F.col("sk_date")
    ).isEmpty()


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(3)
    delimiters = [";", "|", "\t", "^", "]", "\\"]
    cases = []
    for _ in range(500):
        delimiter = rng.choice(delimiters)
        alphabet = ['"', " ", "a", "é", delimiter]
        values = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4)]
        cases.append(
            (delimiter, values, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        )
    cases.append((";", ['say ";" ' * 50_000, ""], csv.QUOTE_MINIMAL))

    def build_input_row(delimiter, values, quoting):
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(values)
        return buffer.getvalue(), delimiter

    lines_df = create_df(
        spark,
        {"line": "string", "delimiter": "string"},
        [build_input_row(*c) for c in cases],
    )
    parsed_rows = lines_df.select(
        split_fields(F.col("line"), F.col("delimiter"), delimiters)
    ).collect()
    assert [fields for (fields,) in parsed_rows] == [values for _, values, _ in cases]


def test_split_fields_strips_only_enclosing_quotes(spark):
    # The lines with malformed quoting are synthetic test data.
    cases = {
        '"a";;"";b': ["a", "", "", "b"],
        '"a"b;c': ['"a"b', "c"],
        'a"b";"c': ['a"b"', '"c'],
        '"a;b";"c""d"': ["a;b", 'c"d'],
    }
    lines_df = create_df(spark, {"line": "string"}, [(line,) for line in cases])
    parsed_df = lines_df.select("line", split_fields(F.col("line"), F.lit(";"), [";"]))
    assert dict(parsed_df.collect()) == cases
