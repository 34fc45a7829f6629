"""Tests for input file discovery and CSV ingestion. All file contents are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from starmill.model.cleaning import validate_file_records
from starmill.plans.staging import stage_source_files, ingest_files
from starmill.plans.warehouse import QUARANTINE
from starmill.quality.files import (
    BATCH_VALIDATION_RESULTS,
    INVALID_RECORDS,
    validate_batches,
)
from starmill.schemas import CITIES, SALES
from starmill.sources.csv_records import read_records
from starmill.sources.input_root import InputRoot
from starmill.sources.registry import parse_registry
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    collect_sorted_rows,
    override_spark_conf,
    write_files,
)

DAY = date(2022, 10, 3)
LINES_SCHEMA = {"path": "string", "line_no": "bigint", "line": "string"}


def read_source_rows(root, source, *columns):
    records_df = read_records(source, root.files(root.batches()))
    return collect_sorted_rows(records_df, *columns)


def test_discovery_skips_invalid_batch_dates_and_file_names(spark, tmp_path):
    routed = ["20221003/20221003.cities.csv", "20221003/_a/.b/20221003_eve.sales.2.csv"]
    skipped = [
        f"20221003/{name}" for name in ("20221002.sales.csv", "20221003.sales.CSV")
    ]
    skipped += ["20221301/20221301.sales.csv", "old/20221003.sales.csv", "20221004"]
    root = InputRoot(spark, write_files(tmp_path, dict.fromkeys(routed + skipped, "")))
    assert root.batches() == [DAY]
    assert [
        path for (path,) in collect_sorted_rows(root.files([DAY]).layouts, "path")
    ] == routed


def test_aligns_columns_by_name_and_preserves_raw_values(spark, tmp_path):
    files = {
        "20221003/20221003.cities.csv": "\ufeffCityID;CityName;Zipcode;CountryID\r\n"
        '1;"A;""x""";007;NA\r\n',
        "20221003/20221003.cities.2.csv": "\n\nzipcode;CITYID;zipcode\n\n 9 ;2;ignored\n;3;;\n8",
        "20221003/20221002.cities.csv": "cityid\n99",
    }
    root = InputRoot(spark, write_files(tmp_path / "in put 100%", files))
    assert read_source_rows(root, CITIES, *CITIES.columns, "surplus") == [
        ("1", 'A;"x"', "007", None, False),
        ("2", None, " 9 ", None, False),
        ("3", None, None, None, True),
        (None, None, "8", None, False),
    ]


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    files = {"20221003/20221003.cities.csv": b"cityid;cityname;n\xf6te\n1;K\xf6ln;x"}
    root = InputRoot(spark, write_files(tmp_path, files))
    validated_df = validate_file_records(
        read_records(CITIES, root.files([DAY])), CITIES
    )
    assert collect_sorted_rows(validated_df, "cityname", "record", "faults") == [
        ("K\ufffdln", "1;K\ufffdln;x", ["*:unknown_column"])
    ]


def test_quarantines_repeated_header_lines(spark, tmp_path, warehouse):
    files = {"20221003/20221003.sales.csv": "SalesID\n1\nSalesID\n2\nSalesID\n"}
    staged_df = stage_source_files(
        warehouse, SALES, InputRoot(spark, write_files(tmp_path / "in", files))
    )
    assert collect_sorted_rows(staged_df, "salesid") == [(1,), (2,)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINE), "table_name", "record", "faults"
    )
    assert quarantined_rows == [("sales", "SalesID", ["salesid:bad_value"])] * 2


def test_registry_routes_sources_with_different_delimiters_to_one_table(
    spark, tmp_path
):
    registry = parse_registry(
        """{"towns": {"file": "towns", "table": "cities", "delimiter": ","},
            "villages": {"table": "cities", "delimiter": "\\t"}}"""
    )
    files = {
        "20221003/20221003.towns.csv": "cityid,cityname\n1,a;b",
        "20221003/20221003.villages.csv": "cityid\tcityname\n2\tc,d",
        "20221003/20221003.cities.csv": "cityid;cityname\n3;e",
    }
    root = InputRoot(spark, write_files(tmp_path, files), registry)
    assert read_source_rows(root, CITIES, "cityid", "cityname") == [
        ("1", "a;b"),
        ("2", "c,d"),
    ]


def test_preserves_quoted_newlines_when_multiline_is_enabled(
    spark, tmp_path, warehouse
):
    registry = parse_registry(
        '{"towns": {"table": "cities", "delimiter": ";", "multiline": true}}'
    )
    content = '\ufeffcityname;cityid\r\n"Upper\r\n\n""Elm""";1\r\n\n5" Oak;2\nAsh;"3"'
    input_dir = write_files(tmp_path / "in", {"20221003/20221003.towns.csv": content})
    staged_df = stage_source_files(
        warehouse, CITIES, InputRoot(spark, input_dir, registry)
    )
    expected = [(1, 'Upper\r\n\n"Elm"'), (2, '5" Oak'), (3, "Ash")]
    assert collect_sorted_rows(staged_df, "cityid", "cityname") == expected


@pytest.mark.parametrize(
    "route", ['"table": "x", "delimiter": ";"', '"table": "sales", "delimiter": ""']
)
def test_registry_rejects_invalid_routes(route):
    with pytest.raises(ValueError):
        parse_registry(f'{{"sales": {{{route}}}}}')


def test_avoids_collect_and_forced_broadcast_of_headers_and_file_names(spark, tmp_path):
    files = {
        f"20221003/{n % 7}/20221003.sales.{n}.csv": f"salesid\n{n}" for n in range(2000)
    }
    files["20221003/20221003.sales.csv"] = "salesid;quantity\r" + "1;2\r" * 300_000
    file_listing = InputRoot(spark, write_files(tmp_path, files)).files([DAY])
    assert len(repr(file_listing.deliveries)) < 400
    assert file_listing.layouts.toArrow().nbytes < 300 * len(files)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        sales_df = read_records(SALES, file_listing).select("salesid")
        assert "Broadcast" not in get_final_plan(sales_df)
        assert sorted(int(row.salesid) for row in sales_df.collect()) == list(
            range(2000)
        )


def test_staging_fails_if_file_changes_after_listing(spark, tmp_path, warehouse):
    input_dir = write_files(
        tmp_path / "in", {"20221003/20221003.cities.csv": "cityid;zipcode\n1;2"}
    )
    file_listing = InputRoot(spark, input_dir).files([DAY])
    Path(input_dir, "20221003/20221003.cities.csv").write_text("zipcode;cityid\n2;1")
    with pytest.raises(OSError, match="changed or vanished"):
        ingest_files(warehouse, file_listing)


def test_validation_stores_invalid_records_and_batch_results(
    spark, tmp_path, warehouse
):
    files = {
        "20221003/20221003.sales.csv": "salesid;quantity\n1;2",
        "20221004/20221004.sales.csv": "salesid;quantity\n2;2\n;two;2",
    }
    root = InputRoot(spark, write_files(tmp_path / "in", files))
    validate_batches(warehouse, root, root.batches())
    assert collect_sorted_rows(warehouse.read(BATCH_VALIDATION_RESULTS)) == [
        (DAY, 0, True),
        (date(2022, 10, 4), 1, False),
    ]
    assert collect_sorted_rows(warehouse.read(INVALID_RECORDS), "record", "faults") == [
        (";two;2", ["*:surplus_fields", "salesid:missing_id", "quantity:bad_value"])
    ]
    assert warehouse.read("stg.sales").isEmpty()
