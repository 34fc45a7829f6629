"""Tests for extracting and reading ZIP archives."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from starmill.queries.ingest import extract_archives, scan_archive_lines
from starmill.queries.statements import statement
from starmill.sources import archives
from tests.support import collect_sorted_rows, write_tables, create_zip

SALES_FILE = "INPUT/20221102/20221102.sales.csv"


def flip_bit(archive: bytes, marker: bytes) -> bytes:
    offset = archive.index(marker) + len(marker) + 2
    return archive[:offset] + bytes([archive[offset] ^ 1]) + archive[offset + 1 :]


@pytest.fixture
def deliveries(tmp_path) -> str:
    # The corrupt and malicious (path traversal) archives are synthetic test data.
    rejected_member = ("bundle/INPUT/20221102/20221102.sales.lost.csv", "salesid\n666")
    archives_by_name = {
        "a.zip": create_zip(
            ("bundle/INPUT/", ""),
            ("bundle/INPUT/empty.txt", ""),
            (f"bundle/{SALES_FILE}", "salesid\n1\n"),
            ("bundle/input/other case.txt", "skipped"),
            ("bundle/DOCS/../skipped.txt", "skipped"),
        ),
        "b.zip": create_zip(
            (f"bundle/{SALES_FILE}", "salesid\n2"),
            (f"bundle/{SALES_FILE}", "salesid\n3"),
            ("bundle/INPUT/a..é.txt", b"\xef\xbb\xbfone\r\n\r\n\xff\rtwo\r\r\n\n"),
        ),
        "cut.zip": create_zip(rejected_member)[:-30],
        "flipped.zip": flip_bit(
            create_zip(rejected_member, ("bundle/INPUT/../x", "0123456789" * 9)),
            b"../x",
        ),
        "unsafe.zip": create_zip(
            rejected_member, ("bundle/INPUT/../../escaped.txt", "x")
        ),
    }
    return write_tables(
        tmp_path / "tables", input_archives=list(archives_by_name.items())
    )


def files_under(folder: Path) -> dict[str, bytes]:
    return {
        str(f.relative_to(folder)): f.read_bytes()
        for f in folder.rglob("*")
        if f.is_file()
    }


def test_extraction_writes_only_last_member_per_path_from_valid_archives(
    spark, tmp_path, deliveries
):
    output_dir = tmp_path / "around" / "output"
    report = collect_sorted_rows(extract_archives(spark, deliveries, str(output_dir)))
    extracted_files = files_under(output_dir)
    assert [row[:3] for row in report] == [
        ("a.zip", "INPUT/empty.txt", "extracted"),
        ("b.zip", SALES_FILE, "extracted"),
        ("b.zip", "INPUT/a..é.txt", "extracted"),
        ("cut.zip", None, "unreadable"),
        ("flipped.zip", None, "unreadable"),
        ("unsafe.zip", None, "unsafe"),
    ]
    assert {path: (size, digest) for _, path, _, size, digest in report if path} == {
        path: (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for path, content in extracted_files.items()
    }
    assert extracted_files[SALES_FILE] == b"salesid\n3"
    assert len(files_under(tmp_path / "around")) == len(extracted_files)

    assert (
        collect_sorted_rows(extract_archives(spark, deliveries, str(output_dir)))
        == report
    )
    assert files_under(output_dir) == extracted_files


def test_scan_reports_all_rejected_archives(spark, tmp_path, deliveries, caplog):
    scan_archive_lines(spark, deliveries, report=str(tmp_path / "refused"))
    rejected = [
        ("cut.zip", "unreadable"),
        ("flipped.zip", "unreadable"),
        ("unsafe.zip", "unsafe"),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "refused"))) == rejected
    )
    assert all(name in caplog.text for name, _ in rejected)


@pytest.mark.parametrize("chunk_bytes", [2, archives.CHUNK_BYTES])
def test_scan_returns_lines_from_valid_archives(
    spark, deliveries, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", chunk_bytes)
    assert collect_sorted_rows(scan_archive_lines(spark, deliveries)) == [
        ("a.zip", SALES_FILE, 1, "salesid"),
        ("a.zip", SALES_FILE, 2, "1"),
        ("b.zip", SALES_FILE, 1, "salesid"),
        ("b.zip", SALES_FILE, 2, "3"),
        *(
            ("b.zip", "INPUT/a..é.txt", line_no, line)
            for line_no, line in enumerate(["one", "", "\ufffd\rtwo\r", ""], start=1)
        ),
    ]
