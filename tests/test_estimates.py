"""Test approximate aggregations, clustering and distributed algorithms against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerstar.plans import analysis, bank_audits
from tests.comparison import run_sql_definition
from tests.tables import (
    add_rows,
    mapping_rows,
    monthly_row,
    quarterly_row,
    write_tables,
)


def test_panel_estimates_are_within_five_percent_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    bank_counts = {
        "2025-11-30": 9000,
        "2025-12-15": 20000,
        "2025-12-31": 20000,
        "2026-01-31": 3,
    }
    rows = [
        monthly_row(str(i), day)
        for day, bank_count in bank_counts.items()
        for i in range(bank_count)
    ]
    rows += [
        monthly_row("1", "2026-01-31", abn=" 01 "),
        monthly_row("1", "2030-01-31", abn=" "),
    ]
    rows += [monthly_row("new", "2026-01-31", period="soon")]
    summary = bank_audits.approx_panel_summary(
        spark, write_tables(tmp_path, raw_bank_monthly=rows)
    ).collect()
    summary_by_year = {
        year: (count, str(first), str(last), *estimates)
        for year, count, first, last, *estimates in summary
    }
    assert summary_by_year == {
        2025: (
            49000,
            "2025-11-30",
            "2025-12-31",
            pytest.approx(20000, rel=0.05),
            pytest.approx(29000, rel=0.05),
        ),
        2026: (4, "2026-01-31", "2026-01-31", 3, 3),
        None: (
            49004,
            "2025-11-30",
            "2026-01-31",
            pytest.approx(20000, rel=0.05),
            pytest.approx(29003, rel=0.05),
        ),
    }

    duplicated_dir = write_tables(tmp_path / "repeated", raw_bank_monthly=rows[::-1])
    add_rows(duplicated_dir, "raw_bank_monthly", rows[::3])
    summary_with_duplicates = bank_audits.approx_panel_summary(
        spark, duplicated_dir
    ).collect()
    assert {row[0]: row[4:] for row in summary_with_duplicates} == {
        row[0]: row[4:] for row in summary
    }


@pytest.fixture(scope="module")
def many_banks(tmp_path_factory):
    rng = random.Random(3)
    codes = [f"B{i}" for i in range(4001)]

    def sample_amount():
        return rng.choice(["-5", "0", "50", "140", *[f"{rng.uniform(0, 100):.3f}"] * 6])

    amount_columns = [
        "assets",
        "owner_occupied_loans",
        "business_loans",
        "household_deposits",
    ]
    return write_tables(
        tmp_path_factory.mktemp("many_banks"),
        bank_mapping=mapping_rows(*codes),
        raw_bank_monthly=[
            monthly_row(
                code,
                "2026-07-31",
                investment_loans="0",
                **{name: sample_amount() for name in amount_columns},
            )
            for code in codes
        ],
        raw_bank_quarterly=[
            quarterly_row(
                "B0", "2025-12-31", cet1_ratio="999999999999.999999", lcr_ratio=None
            ),
            *[
                quarterly_row(
                    code,
                    "2026-03-31",
                    cet1_ratio=sample_amount(),
                    lcr_ratio=str(rng.random()),
                )
                for code in codes
            ],
        ],
    )


@pytest.mark.parametrize("tables", ["many_banks", "messy_dir"])
def test_approx_quartiles_are_published_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for _, day, measure, value in run_sql_definition("published_ratios", data_dir)[1]:
        if value is not None:
            groups[day, measure].append(value)

    estimates = analysis.approx_ratio_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.bank_count for row in estimates} == {
        group: len(values) for group, values in groups.items()
    }
    for row in estimates:
        values = sorted(groups[row[:2]])
        for quantile, estimate in zip([0.25, 0.5, 0.75], row[3:]):
            rank_errors = [
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == estimate
            ]
            assert min(rank_errors) <= 0.01 * len(values) + 1


@pytest.mark.parametrize("bank_count", [0, 1, 9])
def test_identical_banks_form_one_peer_group(spark, tmp_path, bank_count):
    codes = [f"B{i}" for i in range(bank_count)]
    rows = [monthly_row(code, "2026-07-31") for code in codes]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows(*codes), raw_bank_monthly=rows
    )
    assert [
        bank.peer_group
        for bank in analysis.bank_peer_clusters(spark, data_dir).collect()
    ] == [0] * bank_count


def test_empty_input_produces_no_estimates(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert bank_audits.approx_panel_summary(spark, data_dir).isEmpty()
    assert analysis.approx_ratio_quantiles(spark, data_dir).isEmpty()


def test_lineage_finds_connected_components_with_long_chain_and_skewed_name(
    spark, tmp_path
):
    chain_codes = [f"C{i:03}" for i in range(200)]
    random.Random(5).shuffle(chain_codes)
    code_name_pairs = [
        (code, f"name {index + offset}")
        for index, code in enumerate(chain_codes)
        for offset in (0, 1)
    ]
    code_name_pairs += [(f"S{i:04}", " Stock Name ") for i in range(3000)] + [
        ("alone", " "),
        ("apart", None),
    ]
    rows = [
        monthly_row(code, "2026-07-31", institution_name=name)
        for code, name in code_name_pairs
    ]
    rows += [
        monthly_row("", "2026-07-31", abn=" ", institution_name=name)
        for name in ["name 0", "Stock Name"]
    ]

    lineage_df = bank_audits.institution_lineage(
        spark, write_tables(tmp_path, raw_bank_monthly=rows)
    )
    assert sorted(
        lineage_df.groupBy("lineage_abn", "lineage_size").count().collect()
    ) == [
        ("0C000", 200, 200),
        ("0S0000", 3000, 3000),
        ("0alone", 1, 1),
        ("0apart", 1, 1),
    ]
