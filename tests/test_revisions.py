"""Tests for the restatement log, revision triangle and point-in-time reports against hand-calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from ledgerstar.plans import loads, reports, revisions
from tests.comparison import assert_same_rows
from tests.tables import mapping_rows, monthly_row, quarterly_row, serial, write_tables

OCTOBER = "2025-10-31"
FEBRUARY, MARCH = (datetime(2026, month, 1, tzinfo=UTC) for month in (2, 3))


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Return (data_dir, warehouse_dir) for a warehouse built from pre-2026 rows, then updated with the rest."""
    monthly_rows = [
        monthly_row("A", OCTOBER, "2025-11-30T23:59:59"),
        monthly_row("B", OCTOBER, "2025-11-20", assets="50"),
        monthly_row("A", OCTOBER, "2025-12-10"),
        monthly_row("A", OCTOBER, "2026-01-01", assets="110", loans="100.0001"),
        monthly_row("C", OCTOBER, "2026-01-15", assets="5"),
        monthly_row("C", OCTOBER, "2026-01-16", assets="6"),
        monthly_row(
            "A", OCTOBER, "2026-02-01", loans="100.0001", source_file="late.xlsx"
        ),
    ]
    quarterly_rows = [
        quarterly_row("A", "2025-09-30", "2025-11-01"),
        quarterly_row(
            "A",
            "2025-09-30",
            "2026-02-10",
            lcr_ratio=None,
            entity_quarter_end=serial("2025-08-31"),
        ),
    ]
    warehouse_dir = tmp_path_factory.mktemp("revised")
    data_dir = write_tables(
        warehouse_dir,
        bank_mapping=mapping_rows("A", "B", "C"),
        raw_bank_monthly=monthly_rows,
        raw_bank_quarterly=quarterly_rows,
    )
    loads.fact_version_history(spark, data_dir, str(warehouse_dir))
    return data_dir, str(warehouse_dir)


def test_restatement_log_lists_values_changed_between_timestamps(spark, places):
    def get_restatements(**time_range):
        rows = revisions.restatement_log(
            spark, "no such folder", places[1], **time_range
        ).collect()
        return {
            (row.bank_code, row.column_name): (*row[4:8], row.source_file[:4])
            for row in rows
        }

    loans_change = ("100.0000", "100.0001", Decimal("0.0001"))
    assert get_restatements(until=FEBRUARY) == {
        ("A", "assets_million"): ("100.0000", "110.0000", 10, 1, "deli"),
        ("A", "loans_million"): (*loans_change, 1, "deli"),
    }
    assert get_restatements() == {
        ("A", "loans_million"): (*loans_change, 2, "late"),
        ("A", "lcr_ratio"): ("0.100000", None, None, 1, "deli"),
        ("A", "entity_quarter_end"): ("2025-09-30", "2025-08-31", None, 1, "deli"),
    }
    assert (
        get_restatements(since=MARCH)
        == get_restatements(since=FEBRUARY, until=FEBRUARY)
        == {}
    )
    with pytest.raises(ValueError, match="before it begins"):
        get_restatements(since=MARCH, until=FEBRUARY)


def test_revision_triangle_splits_changes_into_new_banks_and_restatements(
    spark, places
):
    rows = (
        revisions.revision_triangle(spark, "no such folder", places[1])
        .filter("metric = 'assets_million'")
        .collect()
    )
    assert sorted(row[2:] for row in rows) == [
        (date(2025, 11, 30), 1, 2, 150, 150, 0),
        (date(2026, 1, 31), 2, 3, 166, 5, 11),
        (date(2026, 2, 28), 3, 3, 156, 0, -10),
    ]


@pytest.mark.parametrize(
    ("page", "period", "measure", "shown"),
    [
        (
            reports.overview_report,
            "2025-10",
            "total_assets",
            {"A": 0.11, "B": 0.05, "C": 0.006},
        ),
        (
            reports.lending_report,
            "2025-10",
            "business_loans",
            {"A": 0.1, "B": 0.1, "C": 0.1},
        ),
        (reports.capital_report, "2025 Q3", "lcr_ratio", {"A": 0.1}),
    ],
)
def test_point_in_time_report_is_reproducible_from_history_or_raw_rows(
    spark, places, page, period, measure, shown
):
    report_rows = page(
        spark, "no such folder", places[1], period, as_of=FEBRUARY
    ).collect()
    comparison_rows = [
        row
        for row in report_rows
        if (row.view_name, row.measure) == ("comparison", measure)
    ]
    assert {row.bank_code: row.value for row in comparison_rows} == pytest.approx(shown)
    assert_same_rows(
        report_rows, page(spark, places[0], None, period, as_of=FEBRUARY).collect()
    )
