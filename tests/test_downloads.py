"""Tests for recursive file listing, chunked reads of large workbooks and workbook-based jobs. All data is synthetic."""

import hashlib
import io
import random
import re
import tracemalloc
import zipfile
from datetime import date

import pyarrow.fs as pafs
import pytest

from ledgerstar.layout import MONTHLY_HEADERS, QUARTERLY_HEADERS
from ledgerstar.operators.publishing import read_quarantine
from ledgerstar.plans import facts, pages_from_downloads, reports, value_checks
from ledgerstar.sources import workbooks
from tests.tables import (
    mapping_rows,
    monthly_row,
    quarterly_row,
    serial,
    workbook,
    write_tables,
)


def entry(name, cell_range, kind="rates", content=None, sheet="Data"):
    checksum = content and hashlib.sha256(content).hexdigest()
    return {
        "file_name": name,
        "kind": kind,
        "sheet": sheet,
        "cell_range": cell_range,
        "sha256": checksum,
    }


def panel_workbook(headers, rows):
    return workbook(
        {
            "Data": [
                list(headers.values()),
                *([row.get(column) for column in headers] for row in rows),
            ]
        }
    )


def rewrite_workbook(content, transform):
    buffer = io.BytesIO()
    original = zipfile.ZipFile(io.BytesIO(content))
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in original.namelist():
            archive.writestr(name, transform(original.read(name)))
    return buffer.getvalue()


def read_column(content, last_row, **part):
    bounds = {
        "header_row": 1,
        "last_row": last_row,
        "first_column": 1,
        "last_column": 1,
    }
    file = {
        "file_name": "book",
        "content": content,
        "entries": [{"sheet": "Data", **bounds}],
        **part,
    }
    return workbooks.read_file_blocks(file, False, False)


@pytest.mark.parametrize(
    ("change", "is_sound"),
    [
        (lambda xml: xml, True),
        (
            lambda xml: xml.replace(
                b"<si><t>text 40 \xc3\xa9</t></si>", b"<!--<si>--><si/>"
            ),
            True,
        ),
        (
            lambda xml: re.sub(rb"<(/?)(?=\w)", rb"<\1x:", xml).replace(
                b"xmlns=", b"xmlns:x="
            ),
            True,
        ),
        (lambda xml: xml.decode().encode("utf-16"), True),
        (lambda xml: xml.replace(b"</sst>", b"<si><t>unused</si></sst>"), False),
        (lambda xml: xml[: xml.rindex(b"<si>")] + b"</sst>", False),
    ],
)
@pytest.mark.parametrize("rows", [96, 100])
def test_paged_shared_strings_match_in_memory_read(monkeypatch, change, is_sound, rows):
    valid_workbook = workbook({"Data": [[f"text {n} é"] for n in range(1, rows + 1)]})
    content = rewrite_workbook(
        valid_workbook, lambda xml: change(xml) if xml.startswith(b"<sst") else xml
    )
    in_memory_blocks = list(read_column(content, rows))
    assert [block.get("reason") for block in in_memory_blocks] == [
        None if is_sound else "NOT_WORKBOOK"
    ]
    monkeypatch.setattr(workbooks, "SPOOL_BYTES", 100)
    monkeypatch.setattr(workbooks, "CACHED_PAGES", 1)
    assert list(read_column(content, rows)) == in_memory_blocks


def test_chunked_read_does_not_hold_all_shared_strings_in_memory():
    texts = [f"note {n} " * 300 for n in range(30_000)]
    content = workbook({"Data": [[text] for text in texts]})
    tracemalloc.start()
    [block] = read_column(content, len(texts), part=3, parts=16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert block["rows"] == [
        [text] for text in texts[block["rows_before"] + 1 :][:2001]
    ]
    assert peak_bytes < sum(map(len, texts)) / 3


def test_reports_use_configured_series_and_restart_does_not_reread_downloads(
    spark, tmp_path, stop_once
):
    months = ["2026-01-31", "2026-02-28", "2026-03-31"]
    monthly_rows = [
        monthly_row(code, day, assets="1500")
        for code in "AB"
        for day in [*months, "2027-01-31"]
    ]
    rate_rows = [
        ["Series ID", "T", "other", "I", "B", "T"],
        *([serial(day), str(n), "9", "2", "3", "8"] for n, day in enumerate(months)),
    ]
    files = {
        "2026/monthly": (
            "bank_monthly",
            "A1:M9",
            panel_workbook(MONTHLY_HEADERS, monthly_rows),
        ),
        "quarterly": (
            "bank_quarterly",
            "A1:O2",
            panel_workbook(QUARTERLY_HEADERS, [quarterly_row("A", "2026-03-31")]),
        ),
        "rates": ("rates", "A1:F4", workbook({"Data": rate_rows})),
        "unnamed": (
            "rates",
            "A1:B2",
            workbook({"Data": [["Series ID", "t"], [serial(months[0]), "5"]]}),
        ),
        "cpi": (
            "cpi_monthly",
            "A1:B3",
            workbook(
                {"Data": [["Series ID", "Y"], *[[serial("2026-01-01"), "2.5"]] * 2]}
            ),
        ),
        "prices": (
            "cpi_quarterly",
            "A1:C2",
            workbook(
                {"Data": [["Series ID", "X", "Q"], [serial("2026-03-01"), "101", "1"]]}
            ),
        ),
    }
    (tmp_path / "downloads/2026").mkdir(parents=True)
    for name, (_, _, content) in (files | {"changed": files["rates"]}).items():
        (tmp_path / "downloads" / name).write_bytes(content)
    manifest = [
        entry(name, cell_range, kind, content)
        for name, (kind, cell_range, content) in files.items()
    ]
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A", "B"),
        source_manifest=[*manifest, entry("changed", "A1:F4", content=b"x")],
    )
    series_ids = {
        "rates": {"mm_target": "T", "mm_interbank": "I", "mm_bill_3m": "B"},
        "cpi_monthly": {"yoy_all": "Y"},
        "cpi_quarterly": {"index_all": "X", "qoq_all": "Q"},
    }

    def run_reports(downloads_dir, **options):
        rows = pages_from_downloads.downloads_to_reports(
            spark, data_dir, str(tmp_path), downloads_dir, series_ids, **options
        ).collect()
        return {row[:-1]: row.value for row in rows}

    stop_once(facts, "fact_macro_monthly")
    with pytest.raises(ConnectionError):
        run_reports(f"{tmp_path}/downloads")
    actual = run_reports("no such folder")
    february = date(2026, 2, 28)
    march = date(2026, 3, 31)
    assert actual["overview_report", "card", None, march, "total_assets"] == 3
    assert actual["lending_report", "comparison", "B", march, "housing_loans"] == 0.2
    assert actual["capital_report", "comparison", "A", march, "lcr_ratio"] == 0.1
    assert actual["macro_report", "card", None, march, "cpi_yoy"] is None
    target_rates = {
        key[3]: value
        for key, value in actual.items()
        if key[1::3] == ("trend", "cash_rate_target")
    }
    assert target_rates == {february: 0.01, march: 0.02}
    assert sorted(
        value for key, value in actual.items() if key[0] == "fact_macro_quarterly"
    ) == [1, 1, 2, 3, 101]
    assert (
        run_reports("no such folder", month="2026-02", banks=["A"])[
            "overview_report", "card", None, february, "total_assets"
        ]
        == 1.5
    )

    assert spark.read.parquet(f"{tmp_path}/reports/refused_entries").collect() == [
        ("changed", "Data", "CHANGED")
    ]
    assert sorted(
        row.column_name
        for row in spark.read.parquet(f"{tmp_path}/reports/absent_series").collect()
    ) == ["index_all", "mom_all"]
    quarantine_df = read_quarantine(spark, f"{tmp_path}/mart/fact_macro_monthly")
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "NO_RATE_ROW",
        "REPEATED_PRICE_ROW",
    ]


def test_value_checks_fail_only_where_workbook_and_model_differ(spark, tmp_path):
    loaded_rows = [
        monthly_row("A", "2026-06-30", deposits="0"),
        monthly_row("A", "2026-07-31"),
        monthly_row("A", "2012-12-31"),
    ]
    workbook_rows = [
        loaded_rows[0],
        loaded_rows[1]
        | {
            "period": serial("2026-07-15"),
            "investment_loans": "100.0001",
            "assets": "n/a",
        },
        loaded_rows[2],
    ]
    workbook_rows += [
        loaded_rows[0] | {"period": "soon"},
        loaded_rows[0] | {"abn": "unmapped"},
    ]
    q1_row = quarterly_row("A", "2026-03-31", nsfr_ratio=None)
    data_dir = write_tables(
        tmp_path,
        bank_mapping=[*mapping_rows("A", "A"), {"bank_abn": "0A"}],
        raw_bank_monthly=loaded_rows,
        raw_bank_quarterly=[q1_row],
        workbook_files=[
            {
                "file_name": "m",
                "content": panel_workbook(MONTHLY_HEADERS, workbook_rows),
            },
            {
                "file_name": "q",
                "content": panel_workbook(
                    QUARTERLY_HEADERS, [q1_row, q1_row | {"lcr_ratio": "0.100001"}]
                ),
            },
        ],
        source_manifest=[
            entry("m", "A1:M9", "bank_monthly"),
            entry("q", "A1:O3", "bank_quarterly"),
        ],
    )
    checks_df = value_checks.supplied_value_checks(spark, data_dir)
    assert checks_df.columns == [
        *(
            "file_name",
            "sheet",
            "row_no",
            "bank_code",
            "year_month",
            "measure",
            "expected_value",
            "actual_value",
            "status",
        )
    ]
    rows = checks_df.collect()
    failures = {
        (row.file_name, row.row_no, row.measure): row[6:8]
        for row in rows
        if row.status == "FAIL"
    }
    out_of_range = {
        key: values for key, values in failures.items() if key[:2] == ("m", 4)
    }
    assert (
        len(rows) == 3 * 7 + 2 * 5
        and len(out_of_range) == 7
        and all(actual is None for _, actual in out_of_range.values())
    )
    assert {
        key: values for key, values in failures.items() if key not in out_of_range
    } == {
        ("m", 3, "total_assets"): (None, 0.1),
        ("m", 3, "housing_loans"): (pytest.approx(0.2000001, abs=1e-12), 0.2),
        ("q", 3, "lcr_ratio"): (0.100001, 0.1),
    }
