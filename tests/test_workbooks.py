"""Round-trip tests for workbook ingestion: workbooks built from synthetic rows must load as exactly those rows."""

import hashlib
import html
import io
import re
import zipfile
from datetime import date
from decimal import Decimal
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest

from ledgerstar.layout import (
    MONTHLY_HEADERS,
    NATIONAL_SERIES_IDS,
    QUARTERLY_HEADERS,
    SOURCE_MANIFEST,
    WORKBOOK_FILES,
)
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import QUARANTINE_PATH
from ledgerstar.plans.facts import fact_macro_monthly
from ledgerstar.plans.reports import measure_table
from ledgerstar.plans.staging import stage_cpi_detail
from ledgerstar.sources import workbooks
from ledgerstar.streaming import deliveries
from tests.tables import (
    add_rows,
    column_letters,
    mapping_rows,
    monthly_row,
    quarterly_row,
    serial,
    workbook,
    write_tables,
)


def entry(file_name, cell_range, kind="bank_monthly", sheet="Data", sha256=None):
    return {
        "file_name": file_name,
        "kind": kind,
        "sheet": sheet,
        "cell_range": cell_range,
        "sha256": sha256,
    }


def make_archive_rows(files):
    return [{"file_name": name, "content": content} for name, content in files.items()]


def monthly_workbook(*rows):
    cells = [[row.get(column) for column in MONTHLY_HEADERS] for row in rows]
    return workbook({"Data": [list(MONTHLY_HEADERS.values()), *cells]})


def test_monthly_load_maps_cells_by_header_and_preserves_raw_values(spark, tmp_path):
    note = "line one\nline two & <three> " * 800
    sheet = [
        ["A title outside the range"],
        ["ABN", "Footnote", "ABN", "Extra", "ABN", "Period", "Cash held "],
        ["outside", note, " 0123 ", "x", "second", "4.6234E+4", "1"],
        [],
        [None, "#REF!", "", None, None, "1.3180000000000001"],
        [],
        [None, "below the range"],
    ]
    name = "_hidden/.odd: name+%41.xlsx"
    data_dir = write_tables(
        tmp_path,
        workbook_files=make_archive_rows(
            {
                name: workbook({"Data ": [["decoy"]], "Data": sheet}),
                "unlisted.xlsx": b"",
            }
        ),
        source_manifest=[entry(name, "B2:G6")] * 2,
    )
    loaded_df = workbooks.load_monthly_workbooks(spark, data_dir)
    assert loaded_df.columns == ["file_name", "sheet", "row_no", *MONTHLY_HEADERS]
    assert sorted(
        loaded_df.select(
            "file_name", "row_no", "footnote", "abn", "period", "cash_held"
        ).collect()
    ) == [
        (name, 3, note, " 0123 ", "4.6234E+4", None),
        (name, 4, None, None, None, None),
        (name, 5, "#REF!", None, "1.3180000000000001", None),
        (name, 6, None, None, None, None),
    ]


def test_large_sheets_round_trip_from_downloads_directory(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    expected = []
    downloads_dir.mkdir()
    for index in range(6):
        rows = [
            [f"{index}/{row}/{column}" for column in QUARTERLY_HEADERS]
            for row in range(index * 600)
        ]
        (downloads_dir / f"q {index}%20.xlsx").write_bytes(
            workbook({"Data": [list(QUARTERLY_HEADERS.values()), *rows]})
        )
        expected += [
            (f"q {index}%20.xlsx", "Data", row_no, *row)
            for row_no, row in enumerate(rows, start=2)
        ]
    manifest = [
        entry(f"q {index}%20.xlsx", f"A1:O{index * 600 + 1}", "bank_quarterly")
        for index in range(6)
    ]
    data_dir = write_tables(tmp_path, source_manifest=manifest)
    assert (
        sorted(
            workbooks.load_quarterly_workbooks(
                spark, data_dir, downloads=str(downloads_dir)
            ).collect()
        )
        == expected
    )


def test_zero_byte_download_is_not_reported_as_missing(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    (downloads_dir / "cut off+%41.xlsx").touch()
    data_dir = write_tables(
        tmp_path,
        source_manifest=[
            entry("cut off+%41.xlsx", "A1:B2"),
            entry("gone.xlsx", "A1:B2"),
        ],
    )
    assert sorted(
        workbooks.source_fingerprints(spark, data_dir, str(downloads_dir)).collect()
    ) == [
        ("cut off+%41.xlsx", 0, hashlib.sha256(b"").hexdigest(), "UNPINNED"),
        ("gone.xlsx", None, None, "MISSING"),
    ]
    validation_df = workbooks.workbook_schema_gate(spark, data_dir, str(downloads_dir))
    assert [row.status for row in sorted(validation_df.collect())] == [
        "NOT_WORKBOOK",
        "NO_FILE",
    ]


def test_file_discovery_handles_hidden_long_and_special_character_names(
    spark, tmp_path
):
    downloads_dir = tmp_path / "down loads"
    content = monthly_workbook(monthly_row("A", "2026-07-31"))
    names = sorted(
        [
            "März.xlsx",
            "a,b.xlsx",
            "_july.xlsx",
            ".june.xlsx",
            "a:[b]*.xlsx",
            f"{'long' * 60}.xlsx",
        ]
    )
    downloads_dir.mkdir()
    for name in [*names, "_extra.xlsx"]:
        (downloads_dir / name).write_bytes(content)
    manifest = [
        entry(name, "A1:M2", sha256=hashlib.sha256(content).hexdigest())
        for name in names
    ]
    data_dir = write_tables(tmp_path, source_manifest=manifest)
    status_df = workbooks.source_fingerprints(
        spark, data_dir, str(downloads_dir)
    ).select("file_name", "status")
    assert dict(status_df.collect()) == dict.fromkeys(names, "MATCH") | {
        "_extra.xlsx": "UNLISTED"
    }
    loaded_df = workbooks.load_monthly_workbooks(
        spark, data_dir, downloads=str(downloads_dir)
    )
    assert sorted(row.file_name for row in loaded_df.collect()) == names


def test_out_of_order_rows_keep_their_row_numbers(spark):
    source_zip = zipfile.ZipFile(
        io.BytesIO(
            workbook({"Data": [["H"], *([str(number)] for number in range(2500))]})
        )
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as reordered_zip:
        for name in source_zip.namelist():
            reordered_zip.writestr(
                name,
                re.sub(
                    rb'(<row r="1">.*?)(<row r="9">.*)(</sheetData>)',
                    rb"\2\1\3",
                    source_zip.read(name),
                ),
            )
    files_df = spark.createDataFrame([("book", content.getvalue())], WORKBOOK_FILES)
    rows_df = workbooks.explode_range_rows(
        workbooks.read_ranges(
            files_df,
            spark.createDataFrame([entry("book", "A1:A2501")], SOURCE_MANIFEST),
        )
    )
    assert sorted(rows_df.select("row_no", "headers", "cells").collect()) == [
        (n + 2, ["H"], [str(n)]) for n in range(2500)
    ]


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    sheets = {
        "Data": [["Series ID", "S1"], ["1", " "], [], ["3", "30"]],
        "Twice": [["Series ID", "S1", "S1"]],
        "Gap": [["Series ID", None, "S1"]],
        "Panel": [["Period", "ABN"]],
        "Lower": [],
        "Reversed": [],
    }
    valid_content = workbook(sheets)
    files = {
        "sound": valid_content,
        "whole": valid_content,
        "unlisted": valid_content,
        "empty": b"",
        "page": b"<html>",
        "cut": valid_content[:-30],
        "flipped": valid_content[:90]
        + bytes([valid_content[90] ^ 255])
        + valid_content[91:],
    }
    manifest = [
        *[
            entry(name, "A1:B5", "rates")
            for name in ["sound", "whole", "absent", "empty", "page", "cut", "flipped"]
        ],
        entry("sound", "A1:C1", "rates", "Twice"),
        entry("sound", "A1:C1", "rates", "Gap"),
        entry("sound", "A1:B1", "bank_monthly", "Panel"),
        entry("sound", "A1-B2", "rates", "Data "),
        entry("sound", "a1:b2", "rates", "Lower"),
        entry("sound", "B2:A1", "rates", "Reversed"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        workbook_files=make_archive_rows(files),
        source_manifest=manifest * 2,
    )


def test_schema_gate_reports_first_error_per_manifest_entry(spark, faulty):
    null_stats = (None, None, None, None)
    assert {
        row[:2]: row[2:]
        for row in workbooks.workbook_schema_gate(spark, faulty).collect()
    } == {
        ("sound", "Data"): (2, 4, "Series ID", 0, "PASS"),
        ("whole", "Data"): (2, 4, "Series ID", 0, "PASS"),
        ("sound", "Twice"): (3, 0, "Series ID", 0, "BAD_HEADER"),
        ("sound", "Gap"): (3, 0, "Series ID", 0, "BAD_HEADER"),
        ("sound", "Panel"): (2, 0, "Period", 11, "BAD_HEADER"),
        ("sound", "Data "): (*null_stats, "NO_SHEET"),
        ("sound", "Lower"): (*null_stats, "BAD_RANGE"),
        ("sound", "Reversed"): (*null_stats, "BAD_RANGE"),
        ("absent", "Data"): (*null_stats, "NO_FILE"),
        **{
            (name, "Data"): (*null_stats, "NOT_WORKBOOK")
            for name in ["empty", "page", "cut", "flipped"]
        },
    }


def test_series_load_keeps_empty_cells_and_quarantines_unreadable_entries(
    spark, faulty, tmp_path
):
    loaded_df = workbooks.load_series_workbooks(spark, faulty, warehouse=str(tmp_path))
    cells = [
        (2, 2, "S1", "1", " "),
        (3, 2, "S1", None, None),
        (4, 2, "S1", "3", "30"),
        (5, 2, "S1", None, None),
    ]
    assert sorted(loaded_df.collect()) == [
        (name, "Data", "rates", *cell) for name in ["sound", "whole"] for cell in cells
    ]
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/raw/series_cells/{QUARANTINE_PATH}")
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "NO_FILE": 1,
        "NOT_WORKBOOK": 4,
        "NO_SHEET": 1,
        "BAD_RANGE": 2,
    }


def test_intake_logs_and_loads_each_file_exactly_once_across_restart(
    spark, faulty, tmp_path, stop_once
):
    files = pq.read_table(f"{faulty}/workbook_files.parquet").to_pylist()
    manifest = pq.read_table(f"{faulty}/source_manifest.parquet").to_pylist()
    data_dir = write_tables(
        tmp_path, workbook_files=files[:1], source_manifest=manifest
    )
    stop_once(deliveries, "workbook_intake/batch=0")
    with pytest.raises(Exception, match="stopped for the test"):
        deliveries.stream_workbook_intake(spark, data_dir, str(tmp_path))
    add_rows(data_dir, "workbook_files", files[1:])

    assert sorted(
        deliveries.stream_workbook_intake(spark, data_dir, str(tmp_path)).collect()
    ) == [
        *[(name, "FAILED", 0, 0, 0) for name in ["cut", "empty", "flipped", "page"]],
        ("sound", "PARTIAL", 4, 4, 4),
        ("unlisted", "UNLISTED", 0, 0, 0),
        ("whole", "LOADED", 1, 4, 4),
    ]
    cells_df = spark.read.parquet(f"{tmp_path}/raw/workbook_cells").select(
        "file_name", "row_no", "header", "raw_value"
    )
    non_null_cells = [
        (2, "S1", " "),
        (2, "Series ID", "1"),
        (4, "S1", "30"),
        (4, "Series ID", "3"),
    ]
    assert sorted(cells_df.collect()) == [
        (name, *cell) for name in ["sound", "whole"] for cell in non_null_cells
    ]


def test_fact_load_requires_matching_checksum_and_is_idempotent_on_restart(
    spark, tmp_path, stop_once
):
    files = {
        "1": monthly_workbook(
            monthly_row("A", "2026-06-30", assets="1"),
            monthly_row("A", "2026-07-31", assets="2"),
        ),
        "2": monthly_workbook(
            *[
                monthly_row("A", "2026-07-31", assets=text)
                for text in ["3", "4", "n/a", None]
            ]
        ),
        "3": monthly_workbook(monthly_row("A", "2026-07-31", assets="5")),
        "4": monthly_workbook(monthly_row("A", "2026-07-31", assets="6")),
        "5": b"damaged",
    }
    checksums = {
        name: hashlib.sha256(content).hexdigest().upper()
        for name, content in files.items()
    }
    checksums |= {"3": "0", "4": None}
    manifest = [
        entry(name, "A1:M6", sha256=checksum) for name, checksum in checksums.items()
    ]
    data_dir = write_tables(
        tmp_path,
        workbook_files=make_archive_rows(files),
        source_manifest=manifest * 2,
        bank_mapping=mapping_rows("A", "A"),
    )
    stop_once(workbooks, "staging/verified_bank_monthly")
    with pytest.raises(ConnectionError):
        workbooks.workbooks_to_fact(spark, data_dir, warehouse=str(tmp_path))

    fact_df = workbooks.workbooks_to_fact(spark, data_dir, warehouse=str(tmp_path))
    fact_rows = sorted(
        fact_df.select(
            "bank_code", "report_date", "file_name", "assets_million"
        ).collect()
    )
    assert fact_rows == [
        ("A", date(2026, 6, 30), "1", 1),
        ("A", date(2026, 7, 31), "2", 4),
    ]
    assert spark.read.parquet(f"{tmp_path}/raw/verified_bank_monthly").count() == 10
    reasons_by_layer = {
        layer: sorted(
            pq.read_table(
                f"{tmp_path}/{layer}/verified_bank_monthly/{QUARANTINE_PATH}"
            )["reason"].to_pylist()
        )
        for layer in ["raw", "staging", "mart"]
    }
    assert reasons_by_layer == {
        "raw": ["CHANGED", "NOT_WORKBOOK", "UNPINNED"],
        "staging": ["BAD_NUMBER"],
        "mart": ["MISSING_VALUE", "SUPERSEDED", "SUPERSEDED"],
    }


def write_pinned_tables(output_dir, downloads, stale=()):
    """Archive workbooks keyed by (kind, range) as 0.xlsx, 1.xlsx, etc. Files in ``stale`` get a mismatched checksum."""
    files = {
        f"{index}.xlsx": content for index, content in enumerate(downloads.values())
    }
    checksums = {
        name: "0" if name in stale else hashlib.sha256(content).hexdigest()
        for name, content in files.items()
    }
    manifest = [
        entry(name, cell_range, kind, sha256=checksums[name])
        for name, (kind, cell_range) in zip(files, downloads)
    ]
    archive = make_archive_rows(files | {"unlisted.xlsx": b""})
    return write_tables(
        output_dir,
        bank_mapping=mapping_rows("A", "B"),
        workbook_files=archive,
        source_manifest=manifest,
    )


def test_builds_model_end_to_end_from_downloaded_workbooks(spark, tmp_path, stop_once):
    def make_series_workbook(source, *rows):
        return workbook(
            {"Data": [["Series ID", *NATIONAL_SERIES_IDS[source].values()], *rows]}
        )

    quarterly_record = quarterly_row("A", "2026-03-31", rwa="7000")
    category_headers = [
        [None, "Index ; All items ; Here ;"],
        ["Unit", "Index Numbers"],
        *[[]] * 7,
        ["Series ID", "S1"],
    ]
    downloads = {
        ("bank_monthly", "A1:M3"): monthly_workbook(
            *[monthly_row("A", "2026-03-31", assets=n) for n in ["1", "2000"]]
        ),
        ("bank_quarterly", "A1:O2"): workbook(
            {
                "Data": [
                    list(QUARTERLY_HEADERS.values()),
                    [quarterly_record.get(column) for column in QUARTERLY_HEADERS],
                ]
            }
        ),
        ("rates", "A1:D2"): make_series_workbook(
            "rates", [serial("2026-03-31"), "4.35", "4.3", "4.5"]
        ),
        ("rates", "A1:B2"): workbook(
            {"Data": [["Series ID", "REGIONAL"], [serial("2026-03-31"), "9"]]}
        ),
        ("cpi_monthly", "A1:D2"): make_series_workbook(
            "cpi_monthly", [serial("2026-03-01"), "101", "3.5", "0.2"]
        ),
        ("cpi_quarterly", "A1:C2"): make_series_workbook(
            "cpi_quarterly", [serial("2026-03-01"), "101", "0.9"]
        ),
        ("cpi_detail", "A10:B11"): workbook(
            {"Data": [*category_headers, [serial("2026-03-01"), "101"]]}
        ),
        ("bank_monthly", "A1:M2"): monthly_workbook(
            monthly_row("A", "2026-03-31", assets="9999")
        ),
    }
    data_dir = write_pinned_tables(tmp_path, downloads, stale=["7.xlsx"])
    stop_once(workbooks, "raw_rates.parquet")
    with pytest.raises(ConnectionError):
        workbooks.workbooks_to_raw_tables(spark, data_dir, warehouse=str(tmp_path))
    entries = sorted(
        workbooks.workbooks_to_raw_tables(
            spark, data_dir, warehouse=str(tmp_path)
        ).collect()
    )
    assert [row.status for row in entries] == [
        *["LOADED"] * 3,
        "NO_NATIONAL_SERIES",
        *["LOADED"] * 3,
        "CHANGED",
    ]
    assert {
        table.stem: len(pq.read_table(table)) for table in (tmp_path / "raw").iterdir()
    } == {
        **dict.fromkeys(
            ["raw_bank_quarterly", "raw_rates", "raw_cpi_monthly", "raw_cpi_quarterly"],
            1,
        ),
        **dict.fromkeys(["bank_mapping", "raw_bank_monthly"], 2),
        "raw_series_cells": 9,
        "raw_cpi_detail": 11,
    }
    measures_df = measure_table(spark, f"{tmp_path}/raw")
    assert measures_df.select(
        "total_assets", "risk_weighted_assets", "cash_rate_target", "cpi_yoy"
    ).collect() == [(2, 7, 0.0435, 0.035)]
    assert stage_cpi_detail(spark, f"{tmp_path}/raw").collect() == [
        (
            "6",
            date(2026, 3, 31),
            "S1",
            "All items",
            "cpi_index",
            "Index Numbers",
            "Data",
            101,
        )
    ]

    regional_series = {"rates": dict.fromkeys(NATIONAL_SERIES_IDS["rates"], "REGIONAL")}
    workbooks.workbooks_to_raw_tables(
        spark, data_dir, f"{tmp_path}/regional", series=regional_series
    )
    assert [
        row.cash_rate_target_pct
        for row in fact_macro_monthly(spark, f"{tmp_path}/regional/raw").collect()
    ] == [9]


def test_rebuild_from_downloads_keeps_all_series_and_reports_rejects(
    spark, tmp_path, stop_once
):
    quarterly_rows = [quarterly_row("A", "2026-03-31", rwa=rwa) for rwa in ["1", "2"]]
    rate_rows = [
        ["Series ID", "R", "R"],
        *(
            [serial(day), rate, "1"]
            for day, rate in [("2026-01-31", "1"), ("2026-02-28", "2")]
        ),
        [serial("2026-03-31"), "2", "n/a"],
        ["footer", None, None],
    ]
    cpi_rows = [
        ["Series ID", "P"],
        [serial("2026-02-01"), "100"],
        *[[serial("2026-03-01"), "101"]] * 2,
    ]
    monthly_rows = [
        monthly_row("A", "2026-02-28"),
        monthly_row("A", "2026-03-31"),
        monthly_row("B", "2026-03-31"),
    ]
    downloads = {
        ("bank_monthly", "A1:M4"): monthly_workbook(*monthly_rows),
        ("bank_quarterly", "A1:O3"): workbook(
            {
                "Data": [
                    list(QUARTERLY_HEADERS.values()),
                    *(
                        [row.get(name) for name in QUARTERLY_HEADERS]
                        for row in quarterly_rows
                    ),
                ]
            }
        ),
        ("rates", "A1:C5"): workbook({"Data": rate_rows}),
        ("cpi_monthly", "A1:B4"): workbook({"Data": cpi_rows}),
        ("cpi_quarterly", "A1:B3"): workbook({"Data": cpi_rows}),
        ("rates", "A1:C4"): workbook({"Data": rate_rows}),
        ("rates", "B1:C4"): workbook({"Data": rate_rows}),
    }
    data_dir = write_pinned_tables(tmp_path, downloads, stale=["5.xlsx"])
    stop_once(workbooks, "fact_series_quarterly")
    with pytest.raises(ConnectionError):
        workbooks.rebuild_from_downloads(spark, data_dir, str(tmp_path))

    # Restart with a nonexistent downloads directory so that no workbook can be loaded twice.
    macro_df = workbooks.rebuild_from_downloads(
        spark, data_dir, str(tmp_path), downloads=f"{tmp_path}/nowhere"
    )
    actual = [
        (row.grain, row.file_name, row.column_no, row.report_date.month, *row[-2:])
        for row in macro_df.collect()
    ]
    assert sorted(actual) == [
        ("monthly", "2.xlsx", 2, 2, 1, 2),
        ("monthly", "2.xlsx", 2, 3, 2, 2),
        ("monthly", "2.xlsx", 3, 2, 1, 1),
        ("monthly", "2.xlsx", 3, 3, 2, None),
        ("monthly", "3.xlsx", 2, 2, 1, 100),
        ("monthly", "3.xlsx", 2, 3, 2, None),
        ("quarterly", "2.xlsx", 2, 3, 1, Decimal("1.666667")),
        ("quarterly", "2.xlsx", 3, 3, 1, None),
        ("quarterly", "4.xlsx", 2, 3, 1, 101),
    ]
    assert [
        row.rwa_million
        for row in Mart(spark, str(tmp_path)).fact("fact_bank_quarterly").collect()
    ] == [2]
    rejected_df = spark.read.parquet(f"{tmp_path}/reports/refused_entries").select(
        "file_name", "reason"
    )
    assert dict(rejected_df.collect()) == {
        "5.xlsx": "CHANGED",
        "6.xlsx": "NO_DATE_COLUMN",
        "unlisted.xlsx": "UNLISTED",
    }
    quarantined_cells = pq.read_table(
        f"{tmp_path}/staging/stage_series_cells/{QUARANTINE_PATH}"
    )
    assert sorted(quarantined_cells["reason"].to_pylist()) == [
        "BAD_NUMBER",
        "INVALID_DATE",
        "INVALID_DATE",
    ]


def test_reconciliation_counts_duplicates_and_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    row = monthly_row("A", "2026-07-31")
    files = {
        "same": monthly_workbook(row),
        "drifted": monthly_workbook(row, row, row),
        "bare": monthly_workbook(),
        "bad": b"",
    }
    stored_rows = [
        monthly_row("A", "2026-07-31", source_file="same"),
        monthly_row("A", "2026-07-31", source_file="drifted"),
        monthly_row("A", "2026-07-31", source_file="drifted", footnote=""),
        monthly_row("A", "2026-07-31", source_file="bad"),
    ]
    manifest = [
        entry("same", "A1:M2"),
        entry("drifted", "A1:M4"),
        entry("bare", "A1:M1"),
        entry("bad", "A1:M2"),
    ]
    data_dir = write_tables(
        tmp_path,
        workbook_files=make_archive_rows(files),
        source_manifest=manifest,
        raw_bank_monthly=stored_rows,
    )
    assert sorted(workbooks.reconcile_monthly_workbooks(spark, data_dir).collect()) == [
        ("bare", 0, 0, 0, 0, "PASS"),
        ("drifted", 3, 2, 2, 1, "FAIL"),
        ("same", 1, 1, 0, 0, "PASS"),
    ]


def test_quarter_means_require_a_complete_quarter_per_series(spark, tmp_path):
    sheet = [
        ["R1", "Series ID", "R2"],
        ["-1", serial("2026-01-31"), "1"],
        ["0", serial("2026-02-28"), "n/a"],
        ["-1", serial("2026-03-31"), "1"],
        ["1", serial("2026-04-30"), None],
        ["1", serial("2026-04-30"), None],
        ["1", serial("2026-06-15"), None],
        ["9", "Source: made up", "9"],
    ]
    files = make_archive_rows({"rates": workbook({"Data": sheet})})
    data_dir = write_tables(
        tmp_path,
        workbook_files=files,
        source_manifest=[entry("rates", "A1:C9", "rates")],
    )
    assert sorted(
        row[2:]
        for row in workbooks.compute_complete_quarter_means(spark, data_dir).collect()
    ) == [
        ("R1", date(2026, 3, 31), 3, 3, 3, 3, Decimal("-0.666667")),
        ("R1", date(2026, 6, 30), 3, 2, 2, 3, None),
        ("R2", date(2026, 3, 31), 3, 3, 3, 2, None),
        ("R2", date(2026, 6, 30), 3, 2, 2, 0, None),
    ]


def read_cells_with_regex(content, sheet):
    """Parse cells with regular expressions as a minimal reference reader. Return None if the sheet is not found."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        f'<sheet name="{re.escape(sheet)}"[^>]*r:id="(\\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return None
    sheet_path = re.search(
        f'Id="{sheet_match[1]}"[^>]*Target="[^"]*?(worksheets/[^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]

    def extract_text(xml):
        return html.unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)</[tv]>", xml))
        )

    shared_strings = [
        extract_text(xml)
        for xml in parts.get("xl/sharedStrings.xml", "").split("</si>")
    ]
    cells = re.findall(
        r'<c r="(\w+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    )
    return {
        ref: (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attrs
            else extract_text(xml)
        )
        or None
        for ref, attrs, xml in cells
    }


def test_sample_archive_matches_reference_reader(spark, sample_dir):
    files_df = spark.read.parquet(f"{sample_dir}/workbook_files.parquet")
    manifest_df = spark.read.parquet(f"{sample_dir}/source_manifest.parquet")
    contents = dict(files_df.collect())
    letters = [column_letters(number) for number in range(1, 703)]
    expected = {}
    for manifest_row in manifest_df.collect():
        bounds = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d+)", manifest_row.cell_range)
        cells = read_cells_with_regex(
            contents.get(manifest_row.file_name, b""), manifest_row.sheet
        )
        if bounds and cells is not None:
            columns = letters[letters.index(bounds[1]) : letters.index(bounds[3]) + 1]
            for row_no in range(int(bounds[2]) + 1, int(bounds[4]) + 1):
                pairs = [
                    (cells.get(f"{column}{bounds[2]}"), cells.get(f"{column}{row_no}"))
                    for column in columns
                ]
                expected[manifest_row.file_name, manifest_row.sheet, row_no] = pairs

    rows = workbooks.explode_range_rows(
        workbooks.read_ranges(files_df, manifest_df)
    ).collect()
    assert len(rows) == len(expected) > 1000
    for row in rows:
        assert list(zip_longest(row.headers, row.cells)) == expected.pop(
            (row.file_name, row.sheet, row.row_no)
        )
