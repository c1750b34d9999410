"""Tests for measures, report pages and comparisons using small datasets with known results."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from ledgerstar.plans import analysis, measures, reports
from tests.tables import (
    add_rows,
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)

# Published figures of four Australian banks: assets in millions for July 2025 and July 2026, then the common equity,
# liquidity coverage and stable funding ratios for the first quarter of 2026.
PUBLISHED_MEASURES = {
    "ANZ": ("754398.9", "780912.1", "0.124", "1.318", "1.149"),
    "CBA": ("1152432.3", "1252448.9", "0.116", "1.328", "1.155"),
    "NAB": ("982740.3", "983839.0", "0.116", "1.316", "1.157"),
    "WBC": ("1086938.7", "1192153.7", "0.124", "1.322", "1.123"),
}
JULY = date(2026, 7, 31)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    # Only the combined loans and deposits are published figures; they are split evenly over the four banks.
    june = {"loans": "2940446.4", "deposits": "2531612.1"}
    july = {"loans": "2953249.1", "deposits": "2552487.0"}
    july |= {"owner_occupied_loans": "1838828.3", "business_loans": "892452.8"}
    june, july = (
        {name: str(Decimal(total) / 4) for name, total in totals.items()}
        for totals in (june, july)
    )
    monthly_rows, quarterly_rows = [], []
    for code, (
        prior_year_assets,
        assets,
        cet1,
        lcr,
        nsfr,
    ) in PUBLISHED_MEASURES.items():
        monthly_rows.append(monthly_row(code, "2025-07-31", assets=prior_year_assets))
        monthly_rows.append(monthly_row(code, "2026-06-30", **june))
        monthly_rows.append(
            monthly_row(code, JULY, assets=assets, investment_loans="0", **july)
        )
        quarterly_rows.append(quarterly_row(code, "2025-12-31", lcr_ratio=None))
        quarterly_rows.append(
            quarterly_row(
                code, "2026-03-31", cet1_ratio=cet1, lcr_ratio=lcr, nsfr_ratio=nsfr
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("published"),
        bank_mapping=mapping_rows(*PUBLISHED_MEASURES),
        raw_bank_monthly=monthly_rows,
        raw_bank_quarterly=quarterly_rows,
        raw_rates=[
            rate_row("2026-06-30", "4.35", "4.35", "4.4"),
            rate_row("2026-07-31", "4.35", "4.35", "4.48"),
        ],
        raw_cpi_monthly=[
            {"period_raw": serial("2026-06-01"), "yoy_all": "3.8"},
            {"period_raw": serial("2026-07-01"), "yoy_all": "3.5"},
        ],
        report_selections=[
            {"selection_id": 0},
            {"selection_id": 1, "bank_codes": ["ANZ", "ANZ", "unknown"]},
            {"selection_id": 2, "bank_codes": ["ANZ", "WBC"]},
            {"selection_id": 3, "year_month": "2026-02"},
            {"selection_id": 4, "bank_codes": []},
        ],
    )


def view(rows, view_name):
    return {
        (row.bank_code, row.measure): row.value
        for row in rows
        if row.view_name == view_name
    }


def test_league_table_matches_published_shares_and_growth(spark, data):
    ranking_df = analysis.asset_league_table(spark, data)
    assert sorted(
        ranking_df.select(
            "position", "bank_code", "assets_text", "share_text", "yoy_text"
        ).collect()
    ) == [
        (1, "CBA", "1,252.45", "29.75%", "8.68%"),
        (2, "WBC", "1,192.15", "28.32%", "9.68%"),
        (3, "NAB", "983.84", "23.37%", "0.11%"),
        (4, "ANZ", "780.91", "18.55%", "3.51%"),
    ]


def test_overview_cards_match_published_totals(spark, data):
    assert view(reports.overview_report(spark, data).collect(), "card") == {
        (None, "total_assets"): 4209.3537,
        (None, "total_loans"): 2953.2491,
        (None, "total_deposits"): 2552.487,
        (None, "loan_to_deposit"): approx(2953.2491 / 2552.487, abs=1e-10),
        (None, "assets_yoy"): approx(4209.3537 / 3976.5102 - 1, abs=1e-10),
    }


def test_comparisons_match_published_findings(spark, data):
    def get_july_aggregates(job):
        rows = job(spark, data).collect()
        return [
            row
            for row in rows
            if row.report_date == JULY and not row.asDict().get("bank_code")
        ]

    assert round(get_july_aggregates(analysis.top_two_share)[0].top_share, 4) == 0.5808
    assert get_july_aggregates(analysis.measure_spread)[0][3:] == (
        Decimal("400.7621"),
        13,
    )
    assert [
        round(share, 4) for share in get_july_aggregates(analysis.component_mix)[0][2:6]
    ] == [0.6226, 0.3022, 0.9248, 0.0752]
    changes = {
        row.measure: round(row.change_points, 2)
        for row in get_july_aggregates(analysis.point_change)
    }
    assert (
        changes["loan_to_deposit"],
        changes["cpi_yoy"],
        changes["cash_rate_target"],
    ) == (-0.45, -0.3, 0)
    quarterly_rows = analysis.peer_range(spark, data).collect()
    ranges = {
        row.measure: row.range_points
        for row in quarterly_rows
        if row.report_date.year == 2026
    }
    assert ranges == {
        "cet1_ratio": Decimal("0.8"),
        "lcr_ratio": Decimal("1.2"),
        "nsfr_ratio": Decimal("3.4"),
    }


def test_ratios_require_exactly_one_selected_bank_even_when_values_match(spark, data):
    ratios = sorted(measures.single_bank_ratios(spark, data).collect())
    assert [(row.selected_banks, row.cet1_ratio) for row in ratios] == [
        (4, None),
        (1, Decimal("0.124")),
        (2, None),
        (4, None),
        (0, None),
    ]


def test_macro_measures_ignore_bank_filter(spark, data):
    macro_rows = sorted(measures.macro_measures(spark, data).collect())
    latest = (0.0435, 0.035)
    assert [(row.cash_rate_target, row.cpi_yoy) for row in macro_rows] == [
        latest,
        latest,
        latest,
        (None, None),
        latest,
    ]


def test_cards_and_comparisons_filter_by_period_and_bank_but_trends_only_by_bank(
    spark, data
):
    rows = reports.overview_report(
        spark, data, month="2025-07", banks=["ANZ"]
    ).collect()
    assert view(rows, "comparison") == {("ANZ", "total_assets"): 754.3989}
    assert view(rows, "card")[None, "assets_yoy"] is None
    trend = sorted(
        (row.report_date, row.value)
        for row in rows
        if row[0] == "trend" and row.measure == "total_assets"
    )
    assert trend == [
        (date(2025, 7, 31), 754.3989),
        (date(2026, 6, 30), 0.1),
        (JULY, 780.9121),
    ]

    rows = reports.capital_report(
        spark, data, quarter="2025 Q4", banks=["NAB"]
    ).collect()
    assert view(rows, "card") == {
        (None, "cet1_capital"): 0.1,
        (None, "risk_weighted_assets"): 0.1,
    }
    assert view(rows, "comparison") == {
        ("NAB", "cet1_ratio"): 0.1,
        ("NAB", "nsfr_ratio"): 0.1,
    }
    assert view(rows, "trend")["NAB", "lcr_ratio"] == 1.316

    assert ("card", date(2026, 6, 30), "cpi_yoy", 0.038) in reports.macro_report(
        spark, data, month="2026-06"
    ).collect()


def test_measure_table_aggregates_with_or_without_grouping_columns(spark, data):
    columns = ["total_assets", "assets_yoy", "cpi_yoy", "cet1_capital", "cet1_ratio"]
    yearly_df = reports.measure_table(
        spark, data, by=["calendar_year"], banks=["ANZ", "WBC"]
    ).orderBy("calendar_year")
    assert yearly_df.select(*columns).collect() == [
        (Decimal("1841.3376"), None, None, Decimal("0.2"), None),
        (
            Decimal("1973.0658"),
            approx(1973.0658 / 1841.3376 - 1),
            0.035,
            Decimal("0.2"),
            None,
        ),
    ]
    totals_df = reports.measure_table(
        spark, data, by=[], period="2026", banks=["ANZ", "unknown"]
    )
    assert totals_df.select(*columns).collect() == [
        (
            Decimal("780.9121"),
            approx(780.9121 / 754.3989 - 1),
            0.035,
            Decimal("0.1"),
            Decimal("0.124"),
        )
    ]
    assert reports.measure_table(spark, data, by=[], period="2026-02").select(
        *columns
    ).collect() == [(None,) * 5]


def test_empty_bank_filter_returns_cards_with_null_values(spark, data):
    rows = reports.lending_report(spark, data, banks=[]).collect()
    assert [(row.view_name, row.value) for row in rows] == [("card", None)] * 3


@pytest.mark.parametrize("label", ["2026-13", "2026-7", "2026 Q5", "July 2026", ""])
def test_malformed_period_label_is_rejected(label):
    with pytest.raises(ValueError, match="neither a month"):
        reports.parse_period_end(label)


def test_yoy_growth_handles_leap_day_and_different_banks_per_period(spark, tmp_path):
    rows = [
        monthly_row("A", "2020-02-29", assets="100"),
        monthly_row("B", "2020-02-29", assets="100"),
        monthly_row("B", "2021-01-31", assets="900"),
        monthly_row("A", "2021-02-28", assets="250"),
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A", "B"), raw_bank_monthly=rows
    )
    add_rows(
        data_dir,
        "report_selections",
        [{"selection_id": 1, "bank_codes": ["A", "B"], "calendar_year": 2021}],
    )
    assert measures.assets_yoy(spark, data_dir).collect() == [
        (1, date(2021, 2, 28), Decimal("0.25"), date(2020, 2, 29), Decimal("0.2"), 0.25)
    ]


def test_display_text_rounds_half_away_from_zero_and_avoids_negative_zero(
    spark, tmp_path
):
    assets = {
        "A": ("20000", "20001"),
        "B": ("20000", "19999"),
        "C": ("125.0001", "125"),
        "D": ("0", "-4"),
    }
    rows = [
        monthly_row(code, day, assets=amount)
        for code, amounts in assets.items()
        for day, amount in zip(["2025-07-31", "2026-07-31"], amounts)
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows(*assets), raw_bank_monthly=rows
    )
    ranking_df = analysis.asset_league_table(spark, data_dir)
    assert sorted(
        ranking_df.select("bank_code", "assets_text", "yoy_text").collect()
    ) == [
        ("A", "20.00", "0.01%"),
        ("B", "20.00", "-0.01%"),
        ("C", "0.13", "0.00%"),
        ("D", "0.00", "BLANK"),
    ]


def test_point_change_is_zero_for_equal_ratios_of_different_amounts(spark, tmp_path):
    months = {
        "2026-01-31": "1.1",
        "2026-02-28": "1.21",
        "2026-03-31": "1.331",
        "2026-04-30": "1.4641",
    }
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[
            monthly_row("A", day, loans=loans, deposits=f"{loans}e1")
            for day, loans in months.items()
        ],
        raw_rates=[rate_row(day, target=rate) for day, rate in months.items()],
    )
    changes = (
        analysis.point_change(spark, data_dir).dropna(subset="bank_code").collect()
    )
    assert [row.change_points for row in sorted(changes)] == [None, 0, 0, 0]
    assert analysis.loan_rate_sensitivity(spark, data_dir).collect() == [
        ("A", 3, 0, 10, None)
    ]
