"""Generators for small source datasets with many edge cases.

All names, addresses and invalid values are synthetic. Values are sampled from short lists, so
ties, duplicates, reversals and nulls occur frequently.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from starmill.schemas import SALES, SOURCES_BY_TABLE, SOURCES, Source
from starmill.sources.registry import DEFAULT_REGISTRY
from tests.support import write_tables

RAW_BATCHES = [
    date(2021, 12, 31),
    *(
        date(2022, month, day)
        for month, day in [(3, 8), (3, 29), (3, 30), (4, 19), (4, 20)]
    ),
    date(2022, 9, 13),
]
FOLDERS = ["20221003", "20221005", "20221007", "20221009", "20221011"]
FIRST_DAMAGED_FOLDER = "20221009"

_MAX_DECIMAL = "9999999999999999.99"
_TIMES = [None, datetime(2022, 3, 27, 2, 30), datetime(1999, 1, 1, 0, 0, 0, 120_000)]
_NAMES = [None, "", "Ana", "ana ", "ÅSA", "åsa", "\U0001d49c", "Ａ", " "]

# Values that pass validation, by column.
_VALID_VALUES = {
    "salesid": [*range(-5, 250), 2**62],
    "salespersonid": [None, 1, 1, 2, 3, 4, 99],
    "employeeid": [1, 2, 3, 4, 5, 6],
    "customerid": [*[1] * 8, *range(-1, 14), 2**62],
    "productid": [*[1] * 4, *range(0, 14)],
    "categoryid": [None, 1, 2, 2, 3],
    "cityid": [None, 1, 2, 3, 4],
    "countryid": [None, 1, 2, 3],
    "quantity": [None, 0, -3, 1, 1, 3, 3, 7, 2**31 - 1],
    "discount": [None, *map(Decimal, ["0", "0.10", "0.15", "1.00", "-0.05"])],
    "totalprice": [None, *map(Decimal, ["0", "0.95", "-12.00", _MAX_DECIMAL])],
    "salesdate": [
        None,
        "",
        "00010101",
        "19991231",
        "20211231",
        "20220101",
        "20220308",
        "20220329",
    ]
    + [
        "20220330",
        "20220419",
        "20220630",
        "20220715",
        "20220913",
        "20221001",
        "21010101",
    ],
    "transactionnumber": [None, "", "t1", *["HOT"] * 6, *(f"T{n}" for n in range(12))],
    "firstname": _NAMES,
    "middleinitial": [None, None, "K"],
    "lastname": ["Reed", "Reed", "Reed", " REED", None],
    "address": ['1 "Elm"; left', '1 "Elm"; left', "2 Oak|b", "x\ry", None],
    "birthdate": [None, "", "1980-02-03", "1980-02-03 00:00:00.000", "0001-01-01?"],
    "gender": ["F", "F", None, "\U0001d49c" * 3],
    "hiredate": _TIMES,
    "productname": _NAMES,
    "price": [
        None,
        "",
        " , ",
        "0.35",
        " 1,204.50 ",
        "4,20",
        "3.185",
        "-0.005",
        "7",
        _MAX_DECIMAL,
    ],
    "class": [None, "Low"],
    "modifydate": _TIMES,
    "resistant": [None, "  "],
    "isallergic": [None, True, False],
    "vitalitydays": [None, "12.0"],
    "categoryname": [None, "Tools", "tools", "Toys"],
    "cityname": [None, "Alder", "Birch"],
    "zipcode": [None, "00420"],
    "countryname": [None, "Northland", "Südmark"],
    "countrycode": [None, "NA", "SM"],
}

# Missing, oversized or malformed values that can occur in both files and raw tables.
_INVALID_VALUES = {
    **{name: [None] for name in ("salesid", "employeeid", "customerid", "productid")},
    "salesdate": [
        "20220230",
        " 20220101",
        "20220101 ",
        "00000101",
        "2022-01-01",
        "２０２２０１０１",
    ],
    "price": ["1e3", "+1", ".5", "5.", "1 000", "\t1", "9999999999999999.995", "free"],
    "birthdate": ["1980-2-3", "1981-02-29", " 1980-02-03", "0000-01-01", " "],
    "transactionnumber": ["é" * 255, "é" * 256],
    "gender": ["Male"],
    "firstname": ["n" * 101],
    "countrycode": ["TOOBIG"],
}

# Invalid values that can occur only in text files, not in typed raw columns.
_INVALID_TEXT_VALUES = {
    "quantity": ["7.00", "2147483648", "1e2", " 1"],
    "cityid": ["9223372036854775808", "-", "x"],
    "discount": ["9999.995", "0,1", "0.1 "],
    "hiredate": [
        "2022-01-01T00:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01 00:00:00.1234567",
    ],
    "modifydate": ["2022-02-30", "2022-01-01 23:59:60"],
    "isallergic": ["yes", "1"],
}


def _generate_record(
    rng: Random, source: Source, *invalid_pools: dict[str, list]
) -> list:
    def sample_value(name: str) -> object:
        invalid = [value for pool in invalid_pools for value in pool.get(name, [])]
        return rng.choice(
            invalid if invalid and rng.random() < 0.08 else _VALID_VALUES[name]
        )

    return [sample_value(name) for name in source.columns]


def _generate_raw_rows(rng: Random, source: Source) -> list[tuple]:
    rows = []
    for batch in sorted(rng.sample(RAW_BATCHES, len(RAW_BATCHES) - 1)):
        for _ in range(90 if source is SALES else 7):
            is_duplicate = rows and rng.random() < 0.25
            record = (
                rng.choice(rows)[:-1]
                if is_duplicate
                else _generate_record(rng, source, _INVALID_VALUES)
            )
            rows.append((*record, batch))
    rng.shuffle(rows)
    return rows


def _format_value(rng: Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "", "NULL", "N/A", "nan"])
    if type(value) is int:
        return str(value) + rng.choice(["", ".0"])
    if isinstance(value, Decimal) and 0 < value < 1:
        return str(value) + rng.choice(["", "50", "49"])
    return str(value)


def _generate_file_lines(
    rng: Random, source_name: str, inject_errors: bool
) -> list[str]:
    route = DEFAULT_REGISTRY[source_name]
    source = SOURCES_BY_TABLE[route.table]
    columns = [source.id, *(name for name in source.columns[1:] if rng.random() < 0.95)]
    rng.shuffle(columns)
    columns += rng.choice([[], [], columns[:1], ["note"] if inject_errors else []])
    quote_all = rng.random() < 0.3
    line_end = rng.choice(["", "\r"])

    def format_line(values: list[str]) -> str:
        def quote_field(text: str) -> str:
            needs_quotes = quote_all or '"' in text or route.delimiter in text
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return route.delimiter.join(map(quote_field, values)) + line_end

    header = format_line([rng.choice([name, name.upper()]) for name in columns])
    lines = [*[line_end] * rng.choice([0, 0, 2]), header]
    for _ in range(rng.choice([0, 8, 8, 8, 8]) * (5 if source is SALES else 1)):
        record = _generate_record(
            rng,
            source,
            *([_INVALID_VALUES, _INVALID_TEXT_VALUES] if inject_errors else []),
        )
        values = [
            _format_value(rng, dict(zip(source.columns, record)).get(name))
            for name in columns
        ]
        edge_case_lines = [
            format_line(values[: columns.index(source.id) + 1]),
            line_end,
        ]
        if inject_errors:
            edge_case_lines += [format_line([*values, ""]), header, " "]
        lines.append(
            rng.choice(edge_case_lines) if rng.random() < 0.15 else format_line(values)
        )
    lines[0] = rng.choice(["", "\ufeff"]) + lines[0]
    return lines


def _generate_landing_lines(rng: Random) -> list[tuple]:
    unroutable_paths = [
        "20221003.sales.csv",
        "old/20221003.sales.csv",
        "20221301/20221301.sales.csv",
    ]
    unroutable_paths += [
        f"20221003/20221003.{suffix}"
        for suffix in ("sales.CSV", "Sales.csv", "csv", "x.sales.csv")
    ]
    files = {
        path: ["SalesID", "1"]
        for path in [*unroutable_paths, "20221005/20221003.sales.csv"]
    }
    files["20221012/notes.txt"] = ["a batch without any source"]
    files["20221005/20221005.categories.blank.csv"] = ["\ufeff\r", ""]
    for folder in FOLDERS:
        inject_errors = folder >= FIRST_DAMAGED_FOLDER
        for source_name in rng.sample(sorted(DEFAULT_REGISTRY), 6):
            files[f"{folder}/{folder}.{source_name}.csv"] = _generate_file_lines(
                rng, source_name, inject_errors
            )
        special_char_path = f"{folder}/_till=[1]/{folder} é+100%.sales.{{a,b}}.csv"
        files[special_char_path] = _generate_file_lines(rng, "sales", inject_errors)
    return [
        (
            path,
            line_no,
            line,
            datetime(2022, 10, 3) + timedelta(days=day_offset, hours=rng.randrange(2)),
        )
        for path, lines in files.items()
        for day_offset in [rng.randrange(4)]
        for line_no, line in enumerate(lines, start=1)
    ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write raw tables and a landing table to a folder, and return its path."""
    rng = Random(seed)
    tables = {source.raw_table: _generate_raw_rows(rng, source) for source in SOURCES}
    lines = _generate_landing_lines(rng)
    rng.shuffle(lines)
    return write_tables(folder, landing_lines=lines, **tables)
