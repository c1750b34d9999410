"""Tests on small, hand-checkable rate and price sheets: valid sheets pass and each fault fails the expected checks."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.layout import QUARTER, RELEASE, SHEET_COLUMNS, Span
from ledgerstar.operators.publishing import QUARANTINE_PATH
from ledgerstar.plans import prices, series_audits
from tests.tables import (
    add_rows,
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)

QUARTER_LABELS = [date(2025, month, 1) for month in (3, 6, 9, 12)]
ONE_YEAR = replace(
    RELEASE, cpi_quarters=Span(date(2025, 3, 31), date(2025, 12, 31), QUARTER)
)
METRICS = {
    "Index": "cpi_index",
    "Quarterly change": "cpi_qoq_pct",
    "Contribution": "cpi_contribution_index_points",
}
# Synthetic series by sheet, as (series ID, measure, category, four quarterly values).
SERIES = {
    "Data1": [
        ("I0", "Index", "All items", ["100", "101", "102", "103"]),
        ("I1", "Index", "Food", ["50", "51", "52", "53"]),
        ("Q0", "Quarterly change", "All items", [None, "1", "1", "1"]),
        ("Q1", "Quarterly change", "Food", [None, "2", "0", "-1"]),
    ],
    "Data2": [
        ("Q2", "Quarterly change", "Rent", [None, "2", "3", "4"]),
        ("C0", "Contribution", "All items", [None, None, "102", "103"]),
    ],
}

# Each fault maps (sheet, row) to None (drop the row), a row number (copy that row) or a dict of cell overrides.
FAULTS = {
    "sound": {},
    "second sheet lacks a quarter": {("Data2", 12): None},
    "first quarter lost": {("Data1", 11): None},
    "quarter repeated": {("Data1", 15): 14},
    "index is no number": {("Data1", 12): {2: "n/a"}},
    "change blank moved": {("Data1", 11): {4: "2"}, ("Data1", 13): {4: None}},
    "contribution blank moved": {("Data2", 12): {2: "101"}, ("Data2", 14): {2: None}},
    "dates unreadable or mislabelled": {
        ("Data1", 12): {0: "June"},
        ("Data1", 13): {0: serial("2025-09-02")},
    },
    "headline changed": {("Data1", 14): {1: "103.1", 3: "1.1"}},
    "wrong signs": {("Data1", 11): {2: "0"}, ("Data2", 14): {2: "-1"}},
    "column added": {("Data2", 10): {3: "NEW"}},
    "column lost": {("Data2", 10): {2: None}},
    "second sheet empty": {("Data2", row_no): None for row_no in range(11, 15)},
}
ALIGNMENT_ISSUES = {
    "second sheet lacks a quarter": {
        "Data2": {
            "row_count_difference": 1,
            "quarter_count_difference": 1,
            "missing_quarters_in_span": 1,
        },
        "Cross_sheet": {"dates_only_in_data1": 1},
    },
    "first quarter lost": {
        "Data1": {
            "row_count_difference": 1,
            "quarter_count_difference": 1,
            "endpoint_mismatches": 1,
        },
        "Cross_sheet": {"dates_only_in_data2": 1},
    },
    "quarter repeated": {
        "Data1": {"row_count_difference": 1, "duplicate_quarter_groups": 1}
    },
    "dates unreadable or mislabelled": {
        "Data1": {
            "quarter_count_difference": 1,
            "invalid_dates": 1,
            "non_quarter_label_rows": 1,
            "missing_quarters_in_span": 1,
        },
        "Cross_sheet": {"dates_only_in_data1": 1, "dates_only_in_data2": 2},
    },
    "second sheet empty": {
        "Data2": {
            "row_count_difference": 4,
            "quarter_count_difference": 4,
            "missing_quarters_in_span": 1,
            "endpoint_mismatches": 2,
        },
        "Cross_sheet": {"dates_only_in_data1": 4},
    },
}
ROWS, NUMBERS, FIRST, LAST = (
    f"series_{stat}_mismatches"
    for stat in ["row_count", "numeric_count", "first_date", "last_date"]
)
NULL_PATTERN_CHECK = "unexpected_null_pattern_cells"
REGISTER_ISSUES = {
    "second sheet lacks a quarter": {ROWS: 2, NUMBERS: 1, FIRST: 1},
    "first quarter lost": {ROWS: 4, NUMBERS: 2, FIRST: 2},
    "quarter repeated": {ROWS: 4, NUMBERS: 4},
    "index is no number": {NUMBERS: 1},
    "change blank moved": {FIRST: 1, NULL_PATTERN_CHECK: 2},
    "contribution blank moved": {FIRST: 1, LAST: 1, NULL_PATTERN_CHECK: 2},
    "dates unreadable or mislabelled": {FIRST: 2},
    "wrong signs": {"nonpositive_index_cells": 1, "negative_contribution_cells": 1},
    "column added": {"unexpected_series_columns": 1},
    "column lost": {
        "missing_series_columns": 1,
        ROWS: 1,
        NUMBERS: 1,
        FIRST: 1,
        LAST: 1,
    },
    "second sheet empty": {ROWS: 2, NUMBERS: 2, FIRST: 2, LAST: 2},
}


def write_cpi_tables(output_dir, faults_by_workbook, **other_tables):
    detail_rows = []
    register_rows = []
    block_rows = []
    for workbook, fault in faults_by_workbook.items():
        for sheet, series in SERIES.items():
            sheet_key = {"workbook": workbook, "sheet": sheet}
            rows = {
                1: [
                    None,
                    *(
                        f"{measure} ; {category} ; Here ;"
                        for _, measure, category, _ in series
                    ),
                ],
                10: ["Series ID", *(series_id for series_id, *_ in series), None],
            }
            for quarter, label in enumerate(QUARTER_LABELS):
                rows[11 + quarter] = [
                    serial(label),
                    *(values[quarter] for *_, values in series),
                ]
            for row_no, change in (
                (row_no, change)
                for (name, row_no), change in FAULTS[fault].items()
                if name == sheet
            ):
                if isinstance(change, dict):
                    rows[row_no] = [
                        change.get(offset, cell)
                        for offset, cell in enumerate(rows[row_no])
                    ]
                else:
                    rows[row_no] = rows.get(change)
            detail_rows += [
                sheet_key | {"row_no": row_no, "cells": cells}
                for row_no, cells in rows.items()
                if cells
            ]

            for column, (series_id, measure, _, values) in enumerate(series, start=2):
                expected_dates = [
                    label for label, value in zip(QUARTER_LABELS, values) if value
                ]
                coverage = {
                    "expected_start": expected_dates[0],
                    "expected_end": expected_dates[-1],
                    "expected_count": len(expected_dates),
                }
                register_rows.append(
                    sheet_key
                    | coverage
                    | {"metric": METRICS[measure], "series_ids": [series_id]}
                )
                block_rows.append(
                    sheet_key
                    | {
                        "metric": METRICS[measure],
                        "first_col": column,
                        "last_col": column,
                    }
                )
    return write_tables(
        output_dir,
        raw_cpi_detail=detail_rows,
        series_register=register_rows,
        sheet_blocks=block_rows,
        **other_tables,
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a dataset with one workbook per fault, named after that fault."""
    quarterly_rows = [
        quarterly_row("A", day) for day in ["2025-06-30", "2025-12-31", "2026-03-31"]
    ]
    faults_by_workbook = {fault: fault for fault in FAULTS}
    return write_cpi_tables(
        tmp_path_factory.mktemp("prices"),
        faults_by_workbook,
        bank_mapping=mapping_rows("A"),
        raw_bank_quarterly=quarterly_rows,
    )


def filter_by_workbook(rows, workbook):
    return sorted(row[1:] for row in rows if row.workbook == workbook)


def test_each_calendar_fault_fails_expected_alignment_checks(spark, data):
    issues = {}
    for workbook, scope, check, count in series_audits.detail_sheet_alignment(
        spark, data, ONE_YEAR
    ).collect():
        if count:
            issues.setdefault(workbook, {}).setdefault(scope, {})[check] = count
    assert issues == ALIGNMENT_ISSUES


def test_each_series_fault_fails_expected_register_checks(spark, data):
    issues = {}
    for workbook, check, count in series_audits.detail_register_audit(
        spark, data, ONE_YEAR
    ).collect():
        if count:
            issues.setdefault(workbook, {})[check] = count
    assert issues == REGISTER_ISSUES


@pytest.mark.parametrize(
    ("fault", "expected"),
    [
        ("sound", {}),
        ("headline changed", {"index_mismatch_rows": 1, "qoq_mismatch_rows": 1}),
        ("first quarter lost", {"matched_quarters": 3, "rows_missing_in_detail": 1}),
    ],
)
def test_headline_is_reconciled_with_quarterly_cpi(spark, tmp_path, fault, expected):
    published_rows = [
        {
            "period_raw": serial(label),
            "index_all": str(100 + quarter),
            "qoq_all": "1" if quarter else None,
        }
        for quarter, label in enumerate(QUARTER_LABELS)
    ]
    data_dir = write_cpi_tables(
        tmp_path, {"national": fault}, raw_cpi_quarterly=published_rows
    )
    report = series_audits.headline_cross_check(spark, data_dir, ONE_YEAR).collect()
    assert {
        row.check_name: row.actual_count for row in report if row.status == "FAIL"
    } == expected


def test_family_profile_distinguishes_blank_from_invalid_and_counts_signs(spark, data):
    profile = series_audits.detail_family_profile(spark, data).collect()
    assert filter_by_workbook(profile, "index is no number") == [
        ("cpi_contribution_index_points", 1, 4, 2, 0, 0, 0),
        ("cpi_index", 2, 8, 0, 1, 0, 0),
        ("cpi_qoq_pct", 3, 12, 3, 0, 1, 1),
    ]
    assert ("column added", "unassigned", 1, 4, 4, 0, 0, 0) in profile


def test_coverage_counts_cells_in_bank_reporting_quarters(spark, data):
    assert filter_by_workbook(
        series_audits.detail_required_coverage(spark, data).collect(),
        "quarter repeated",
    ) == [
        ("cpi_contribution_index_points", 1, 3, 2, 1, 2),
        ("cpi_index", 2, 6, 6, 6, 2),
        ("cpi_qoq_pct", 3, 9, 8, 8, 3),
    ]


def test_latest_headline_rows_merge_the_two_sheets(spark, data):
    rows = series_audits.latest_headline_rows(spark, data, count=2).collect()
    assert filter_by_workbook(rows, "sound") == [
        (QUARTER_LABELS[2], 2, 102, 1, 102),
        (QUARTER_LABELS[3], 1, 103, 1, 103),
    ]
    assert filter_by_workbook(rows, "second sheet empty") == [
        (QUARTER_LABELS[2], 2, 102, 1, None),
        (QUARTER_LABELS[3], 1, 103, 1, None),
    ]


def test_price_mart_loads_or_quarantines_every_cell_and_feeds_ranking(
    spark, data, tmp_path
):
    fact_rows = prices.price_detail_mart(spark, data, str(tmp_path)).collect()
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/fact_price_detail/{QUARANTINE_PATH}"
    )
    assert quarantine_df.groupBy("workbook", "reason").count().collect() == [
        ("quarter repeated", "REPEATED_KEY", 8)
    ]
    assert (
        len(fact_rows) + 8
        == spark.read.parquet(f"{tmp_path}/staging/stage_cpi_detail").count()
    )
    assert (
        "sound",
        "Q1",
        date(2025, 3, 31),
        "2025 Q1",
        "Data1",
        "Food",
        "Here",
        "cpi_qoq_pct",
        None,
        None,
    ) in fact_rows
    assert sorted(
        prices.price_detail_mart(spark, data, str(tmp_path)).collect()
    ) == sorted(fact_rows)

    ranking = prices.category_inflation_ranking(
        spark, "no raw tables", str(tmp_path)
    ).collect()
    assert [
        (row[0], row[1].month, *row[3:])
        for row in filter_by_workbook(ranking, "quarter repeated")
    ] == [
        ("Q1", 6, 2, 1, 2, 1, 1),
        ("Q1", 9, 0, 2, 2, 1, -1),
        ("Q2", 6, 2, 1, 2, 1, 1),
        ("Q2", 9, 3, 1, 2, 1, 2),
        ("Q2", 12, 4, 1, 1, None, None),
    ]


def test_schema_audit_reports_missing_extra_retyped_and_duplicate_columns(
    spark, tmp_path
):
    rate_columns = dict.fromkeys(SHEET_COLUMNS["raw_rates"], ["1"]) | {
        "mm_volume": [1],
        "Extra": ["1"],
    }
    del rate_columns["mm_target"]
    columns_by_table = {
        "raw_rates": rate_columns,
        "raw_cpi_monthly": dict.fromkeys(SHEET_COLUMNS["raw_cpi_monthly"], ["1"]),
        "raw_cpi_quarterly": dict.fromkeys(
            reversed(SHEET_COLUMNS["raw_cpi_quarterly"]), ["1"]
        ),
    }
    for name, columns in columns_by_table.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    sheets = [
        ("fine", 10, ["x", " A ", None, "B"]),
        ("odd", 10, ["A", "b", "b", "b", "B"]),
        ("bare", 11, ["1", "2"]),
    ]
    add_rows(
        tmp_path,
        "raw_cpi_detail",
        [
            {"workbook": "w", "sheet": name, "row_no": row_no, "cells": cells}
            for name, row_no, cells in sheets
        ],
    )
    register_rows = [
        {"workbook": "w", "sheet": name, "series_ids": ["B", "A", None]}
        for name in ["fine", "odd", "gone"]
    ]
    add_rows(tmp_path, "series_register", register_rows)

    audit_rows = series_audits.series_schema_audit(spark, str(tmp_path)).collect()
    assert {row.sheet or row.table_name: row[3:] for row in audit_rows} == {
        "raw_rates": (16, 1, 0, "period_raw", "mm_target", "Extra", "FAIL"),
        "raw_cpi_monthly": (28, 0, 0, "period_raw", "", "", "PASS"),
        "raw_cpi_quarterly": (19, 0, 0, "qoq_c8", "", "", "FAIL"),
        "fine": (3, 0, 0, "period_raw", "", "", "PASS"),
        "odd": (5, 0, 1, "period_raw", "A", "b", "FAIL"),
        "bare": (1, 0, 0, "period_raw", "", "", "PASS"),
        "gone": (0, 0, 0, None, "A,B,period_raw", "", "FAIL"),
    }


def test_sample_national_tables_pass_schema_audit(spark, sample_dir):
    audit_rows = series_audits.series_schema_audit(spark, sample_dir).collect()
    assert [row.status for row in audit_rows if row.workbook is None] == ["PASS"] * 3


@pytest.fixture(scope="module")
def national(spark, tmp_path_factory):
    """Run the national audits on sheets with one fault of each kind and return the results by audit name."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("national"),
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[
            monthly_row("A", "2025-02-28"),
            monthly_row("A", "2025-03-31"),
        ],
        raw_bank_quarterly=[quarterly_row("A", "2025-03-31")],
        raw_rates=[
            rate_row("2025-01-31", target="0"),
            rate_row("2025-03-31", target="-1"),
            rate_row("2025-03-31", target="n/a"),
            rate_row("2025-04-15", target=" "),
            {"period_raw": "Source: made up"},
        ],
        raw_cpi_monthly=[
            {
                "period_raw": serial("2025-03-01"),
                "index_all": "100",
                "yoy_all": "2",
                "mom_all": "0",
            },
            {"period_raw": serial("2025-04-01"), "index_all": "101", "mom_all": "1"},
        ],
        raw_cpi_quarterly=[
            {"period_raw": serial("2025-02-01"), "index_all": "100", "qoq_all": "1"}
        ],
    )
    audit_names = [
        "audit_series_calendars",
        "audit_series_values",
        "required_series_coverage",
        "latest_national_rows",
    ]
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(
                audit_names,
                pool.map(
                    lambda name: getattr(series_audits, name)(
                        spark, data_dir
                    ).collect(),
                    audit_names,
                ),
            )
        )


def test_calendar_audit_counts_invalid_mislabelled_duplicate_and_missing_periods(
    national,
):
    assert sorted(national["audit_series_calendars"]) == [
        ("raw_cpi_monthly", 2, 0, date(2025, 3, 1), date(2025, 4, 1), 2, 0, 0, 0),
        ("raw_cpi_quarterly", 1, 0, date(2025, 2, 1), date(2025, 2, 1), 1, 1, 0, 0),
        ("raw_rates", 5, 1, date(2025, 1, 31), date(2025, 4, 15), 3, 1, 1, 1),
    ]


def test_value_audit_detects_unexpected_null_pattern(national):
    assert ("raw_rates", "mm_target", 5, 2, 1, 1, 1, None) in national[
        "audit_series_values"
    ]
    assert ("raw_cpi_monthly", "yoy_all", 2, 1, 0, 0, 0, 2) in national[
        "audit_series_values"
    ]
    assert ("raw_cpi_monthly", "mom_all", 2, 0, 0, 0, 1, 0) in national[
        "audit_series_values"
    ]


def test_required_coverage_counts_rows_and_missing_periods(national):
    assert ("bank_months", "mm_target", 2, 2, 1, 0, 1) in national[
        "required_series_coverage"
    ]
    assert ("bank_quarter_months", "mm_target", 3, 3, 2, 1, 1) in national[
        "required_series_coverage"
    ]
    assert ("bank_quarters", "index_all", 1, 0, 0, 0, 1) in national[
        "required_series_coverage"
    ]


def test_preview_orders_duplicate_dates_by_value_and_skips_footer(national):
    target_rows = [
        row
        for row in national["latest_national_rows"]
        if row.metric == "cash_rate_target_pct"
    ]
    assert sorted(
        (row.position, row.source_date.month, row.value) for row in target_rows
    ) == [
        (1, 4, None),
        (2, 3, -1),
        (3, 3, None),
        (4, 1, 0),
    ]
