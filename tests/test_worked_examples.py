"""Tests for bank audits, measures and comparisons on synthetic panel data small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerstar.plans import (
    analysis,
    bank_audits,
    fact_checks,
    measures,
    reports,
    staging,
    warehouse,
)
from tests.tables import (
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)

LAST_MARCH = date(2024, 3, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
DECEMBER = date(2024, 12, 31)
ALL_NULLS = (None,) * 8


def balances(assets, loans, deposits):
    return {
        "assets": f"{assets}000",
        "loans": f"{loans}000",
        "deposits": f"{deposits}000",
    }


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Bank A reports through March and restates its March assets and CET1 ratio. B stops in February; C has no data."""
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        bank_mapping=mapping_rows("A", "B", "C"),
        raw_bank_monthly=[
            monthly_row("A", LAST_MARCH, **balances(2, 1, 1)),
            monthly_row("A", FEBRUARY, **balances(4, 3, 1)),
            monthly_row("B", FEBRUARY, **balances(12, 1, 7)),
            monthly_row("A", MARCH, **balances(8, 2, 0)),
            monthly_row("A", MARCH, "2026-02-01", **balances(5, 2, 0)),
        ],
        raw_bank_quarterly=[
            quarterly_row("B", DECEMBER, cet1_capital="3000", rwa="9000"),
            quarterly_row("A", MARCH, cet1_capital="1000", rwa="7000"),
            quarterly_row(
                "A",
                MARCH,
                "2026-02-01",
                cet1_capital="1000",
                rwa="7000",
                cet1_ratio="0.100001",
            ),
        ],
        raw_rates=[
            rate_row(str(FEBRUARY), target="4"),
            rate_row(str(MARCH), target="5"),
        ],
        report_selections=[
            {"selection_id": 0},
            {"selection_id": 1, "bank_codes": ["A"]},
            {"selection_id": 2, "bank_codes": ["B", "B", "C"]},
            {"selection_id": 3, "bank_codes": ["A", "B"], "year_month": "2025-02"},
            {"selection_id": 4, "bank_codes": ["C"]},
            {
                "selection_id": 5,
                "bank_codes": [],
                "calendar_year": 2024,
                "year_quarter": "2025 Q1",
            },
        ],
    )


def test_closing_balances_use_latest_month_per_selection(spark, data):
    one_bank_components, two_bank_components = (
        tuple(map(Decimal, amounts))
        for amounts in [("0.2", "0.1", "0.1"), ("0.4", "0.2", "0.2")]
    )
    assert sorted(measures.closing_balances(spark, data).collect()) == [
        (0, MARCH, 5, 2, 0, *one_bank_components, None),
        (1, MARCH, 5, 2, 0, *one_bank_components, None),
        (2, FEBRUARY, 12, 1, 7, *one_bank_components, 1 / 7),
        (3, FEBRUARY, 16, 4, 8, *two_bank_components, 0.5),
        (4, *ALL_NULLS),
        (5, *ALL_NULLS),
    ]


def test_capital_balances_use_quarter_ends_only(spark, data):
    assert sorted(measures.capital_balances(spark, data).collect()) == [
        (0, MARCH, 1, 7),
        (1, MARCH, 1, 7),
        (2, DECEMBER, 3, 9),
        *[(selection_id, None, None, None) for selection_id in (3, 4, 5)],
    ]


def test_trends_ignore_period_filter_and_skip_months_without_facts(spark, data):
    trends = sorted(
        row
        for row in measures.selection_trends(spark, data).collect()
        if row.selection_id >= 2
    )
    assert trends == [
        (2, FEBRUARY, 1, 12, 1, 7),
        (3, LAST_MARCH, 1, 2, 1, 1),
        (3, FEBRUARY, 2, 16, 4, 8),
        (3, MARCH, 1, 5, 2, 0),
    ]


def test_peer_share_denominator_includes_all_banks_reporting_on_same_date(spark, data):
    assert sorted(measures.selection_peer_share(spark, data).collect())[1:5] == [
        (1, MARCH, 1, 1, None),
        (2, FEBRUARY, 0.75, 0.25, 0.875),
        (3, FEBRUARY, 1, 1, 1),
        (4, None, None, None, None),
    ]
    assert sorted(analysis.peer_share(spark, data).collect())[1:] == [
        ("A", FEBRUARY, 0.25, 0.75, 0.125, 0.5, 0.5, 0.5),
        ("A", MARCH, 1, 1, None, 1, 1, 1),
        ("B", FEBRUARY, 0.75, 0.25, 0.875, 0.5, 0.5, 0.5),
    ]


def test_measure_assertions_fail_for_selections_with_restated_closing_assets(
    spark, data
):
    checks = measures.measure_assertions(spark, data).collect()
    assert len(checks) == 18
    assert sorted(row[:4] for row in checks if row.status == "FAIL") == [
        (selection_id, *failure)
        for selection_id in (0, 1)
        for failure in [("assets_yoy", 1.5, 3), ("total_assets", 5, 8)]
    ]


def test_value_checks_fail_only_revised_ratio_and_accept_null_capital_mid_quarter(
    spark, data
):
    checks = measures.report_value_checks(spark, data).collect()
    assert len(checks) == 6 * 14
    assert [row for row in checks if row.status == "FAIL"] == [
        (1, "cet1_ratio", 0.100001, 0.1, "FAIL")
    ]
    assert (3, "cet1_capital", None, None, "PASS") in checks and (
        3,
        "cash_rate_target",
        0.04,
        0.04,
        "PASS",
    ) in checks


def test_revisions_are_reported_by_month_and_metric(spark, data):
    revisions = warehouse.snapshot_revisions(spark, data).collect()
    assert len(revisions) == 3 * 7
    assert [row for row in revisions if row.revised_rows] == [
        (MARCH, "assets_million", 1, 0, 1, -3000, 3000)
    ]


def test_each_matrix_subtotal_has_its_own_closing_date(spark, data):
    assert {
        row[:3]: row[3:6]
        for row in reports.closing_balance_matrix(spark, data).collect()
    } == {
        ("BANK_YEAR", "A", 2024): (LAST_MARCH, 1, 2),
        ("BANK_YEAR", "A", 2025): (MARCH, 1, 5),
        ("BANK_YEAR", "B", 2025): (FEBRUARY, 1, 12),
        ("BANK", "A", None): (MARCH, 1, 5),
        ("BANK", "B", None): (FEBRUARY, 1, 12),
        ("YEAR", None, 2024): (LAST_MARCH, 1, 2),
        ("YEAR", None, 2025): (MARCH, 1, 5),
        ("TOTAL", None, None): (MARCH, 1, 5),
    }


def test_period_labels_have_calendar_order_and_closing_assets(spark, data):
    labels = {
        row.label: row[2:] for row in reports.period_label_order(spark, data).collect()
    }
    assert len(labels) == 12 + 168 + 56
    assert [labels[label] for label in ["March", "April", "2025-02", "2024 Q1"]] == [
        (3, 3, MARCH, 5),
        (4, 4, None, None),
        (202502, 146, FEBRUARY, 16),
        (20241, 45, LAST_MARCH, 2),
    ]


def test_period_change_uses_exact_prior_period_or_returns_null(spark, data):
    changes = {
        row[:2]: row[3:]
        for row in analysis.period_change(spark, data).collect()
        if row.metric == "assets"
    }
    assert changes["A", MARCH] == (5000, 1000, 25, 3000, 150)
    assert changes[None, MARCH] == (5000, -11000, -68.75, 3000, 150)
    assert changes["A", FEBRUARY] == (4000, None, None, None, None)


def test_leaders_keep_ties_and_rank_single_bank_as_highest_and_lowest(spark, data):
    leaders = analysis.measure_leaders(spark, data).collect()

    def get_leaders(report_date, measure):
        return sorted(row[2:] for row in leaders if row[:2] == (report_date, measure))

    assert get_leaders(FEBRUARY, "assets") == [
        ("HIGHEST", "B", 12000),
        ("LOWEST", "A", 4000),
    ]
    assert get_leaders(FEBRUARY, "housing_loans") == [
        (rank, code, 200) for rank in ["HIGHEST", "LOWEST"] for code in "AB"
    ]
    assert get_leaders(DECEMBER, "lcr_ratio") == [
        ("HIGHEST", "B", Decimal("0.1")),
        ("LOWEST", "B", Decimal("0.1")),
    ]


def test_missing_month_gaps_are_classified_by_position(spark, data):
    start_date = date(2019, 3, 31)
    end_date = date(2026, 7, 31)
    assert sorted(fact_checks.missing_bank_months(spark, data).collect()) == [
        ("A", start_date, date(2024, 2, 29), 60, "LEADING"),
        ("A", date(2024, 4, 30), date(2025, 1, 31), 10, "INTERIOR"),
        ("A", date(2025, 4, 30), end_date, 16, "TRAILING"),
        ("B", start_date, date(2025, 1, 31), 71, "LEADING"),
        ("B", MARCH, end_date, 17, "TRAILING"),
        ("C", start_date, end_date, 89, "ALL"),
    ]


def test_measure_table_includes_facts_outside_calendar_unless_filtered_by_period(
    spark, tmp_path
):
    rows = [
        monthly_row("A", "2026-07-31"),
        monthly_row("A", "2027-01-31", assets="500"),
        monthly_row("B", "2012-12-31"),
    ]
    selections = [
        {"selection_id": index, "bank_codes": [code]} for index, code in enumerate("AB")
    ]
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A", "B"),
        raw_bank_monthly=rows,
        report_selections=selections,
    )

    def get_closing_assets(**options):
        measures_df = reports.measure_table(
            spark, data_dir, by=["bank_code"], **options
        )
        return (
            measures_df.orderBy("bank_code")
            .select("month_end", "total_assets")
            .collect()
        )

    assert get_closing_assets() == [
        (date(2027, 1, 31), Decimal("0.5")),
        (date(2012, 12, 31), Decimal("0.1")),
    ]
    assert get_closing_assets() == [
        row[1:3] for row in sorted(measures.closing_balances(spark, data_dir).collect())
    ]
    assert get_closing_assets(period="2026") == [(date(2026, 7, 31), Decimal("0.1"))]


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    """Bank A has a duplicate mapping, so its rows are double-counted. B and C share an ABN that has no source rows."""
    headers = {
        1: [
            None,
            " Index ; Food ; North ;",
            "index ; Food",
            "Contribution ; Other ; North ;",
            "Index ; No id ;",
        ],
        2: [None, " Points ", " "],
        10: ["Series ID", "S1 ", "S2", "S1", " "],
    }
    return write_tables(
        tmp_path_factory.mktemp("dirty"),
        bank_mapping=[
            *mapping_rows("A", "A", "B"),
            {"bank_code": "C", "bank_abn": " 0B", "bank_name": " "},
        ],
        raw_bank_monthly=[
            monthly_row("A", "2025-01-31", row_id=1, assets="n/a"),
            monthly_row(
                "A", "2025-01-15", row_id=2, assets=" ", institution_name="Renamed"
            ),
            monthly_row("A", "2025-04-30", row_id=3, assets="-0.00004"),
            monthly_row("A", "2025-04-30", row_id=4, assets="-1", period="April"),
            monthly_row("UNMAPPED", "2025-04-30", row_id=5, assets="n/a"),
        ],
        raw_bank_quarterly=[
            quarterly_row(
                "A",
                "2024-03-31",
                row_id=1,
                entity_quarter_end=serial("2024-02-29"),
                nsfr_ratio=" ",
            ),
            quarterly_row("A", "2024-06-30", row_id=2, lcr_ratio="12%"),
            quarterly_row(
                "A",
                "2024-12-31",
                row_id=3,
                entity_quarter_end="?",
                lcr_ratio="0",
                nsfr_ratio=None,
            ),
        ],
        raw_cpi_detail=[
            {"workbook": "w", "sheet": "s", "row_no": row_no, "cells": cells}
            for row_no, cells in headers.items()
        ],
    )


def test_staging_rejects_list_each_invalid_cell_of_mapped_rows_once(spark, dirty):
    assert sorted(staging.staging_rejects(spark, dirty).collect()) == [
        ("monthly", 1, "assets", "n/a", "BAD_NUMBER"),
        ("monthly", 2, "assets", " ", "EMPTY_AMOUNT"),
        ("monthly", 4, "period", "April", "INVALID_DATE"),
        ("quarterly", 2, "lcr_ratio", "12%", "BAD_NUMBER"),
        ("quarterly", 3, "entity_quarter_end", "?", "INVALID_DATE"),
    ]


def test_series_catalog_uses_leftmost_column_for_duplicate_id(spark, dirty):
    assert sorted(staging.series_catalog(spark, dirty).collect()) == [
        ("w", "s", "S1", 2, "Food", "North", "cpi_index", "Points"),
        ("w", "s", "S2", 3, "Food", None, None, None),
    ]


def test_dimension_audit_fails_duplicate_codes_shared_abns_and_blank_names(
    spark, dirty, data
):
    assert sorted(bank_audits.bank_dimension_audit(spark, dirty).collect()) == [
        ("A", 2, 0, 1, 0, 4, 1, "FAIL"),
        ("B", 1, 0, 1, 1, 0, 0, "FAIL"),
        ("C", 1, 1, 1, 1, 0, 0, "FAIL"),
    ]
    assert ("B", 1, 0, 1, 0, 1, 0, "PASS") in bank_audits.bank_dimension_audit(
        spark, data
    ).collect()


def test_calendar_audit_counts_joined_rows_and_keeps_banks_without_data(spark, dirty):
    calendars = {
        row[:2]: row[2:]
        for row in bank_audits.audit_bank_calendars(spark, dirty).collect()
    }
    assert calendars["monthly", "A"] == (
        8,
        2,
        date(2025, 1, 15),
        date(2025, 4, 30),
        2,
        2,
        2,
        2,
    )
    assert calendars["quarterly", "A"] == (6, 0, LAST_MARCH, DECEMBER, 0, 3, 3, 1)
    assert calendars["monthly", "B"] == (0, 0, None, None, 0, 0, 0, None)


def test_value_audit_checks_signs_after_rounding(spark, dirty):
    profiles = {
        row.metric: row[2:]
        for row in bank_audits.audit_bank_values(spark, dirty).collect()
    }
    assert len(profiles) == 17
    assert [
        profiles[metric] for metric in ["assets", "loans", "lcr_ratio", "nsfr_ratio"]
    ] == [
        (8, 2, 2, 2, 2),
        (8, 0, 0, 0, 0),
        (6, 0, 2, 0, 2),
        (6, 4, 0, 0, 0),
    ]


def test_quarterly_date_audit_cross_checks_period_and_entity_dates(spark, dirty):
    assert dict(bank_audits.audit_quarterly_dates(spark, dirty).collect()) == {
        "invalid_period_dates": 0,
        "invalid_entity_dates": 2,
        "period_not_quarter_end": 0,
        "entity_not_quarter_end": 2,
        "period_entity_mismatch": 2,
        "duplicate_bank_period_groups": 3,
    }


def test_liquidity_gaps_are_counted_between_first_and_last_observation(spark, dirty):
    assert sorted(bank_audits.liquidity_availability(spark, dirty).collect()) == [
        ("A", "LCR", 2, LAST_MARCH, DECEMBER, 2),
        ("A", "MLH", 0, None, None, None),
        ("A", "NSFR", 1, date(2024, 6, 30), date(2024, 6, 30), 0),
    ]
