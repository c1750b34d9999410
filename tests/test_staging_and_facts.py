from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerstar.layout import RELEASE
from ledgerstar.operators.publishing import QUARANTINE_PATH, LoadRefused
from ledgerstar.plans import facts, staging
from tests.tables import (
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        staging.stage_bank_monthly,
        staging.stage_bank_quarterly,
        staging.stage_rates,
        staging.stage_cpi_monthly,
        staging.stage_cpi_quarterly,
        staging.stage_cpi_detail,
        facts.fact_bank_monthly,
        facts.fact_bank_quarterly,
        facts.fact_macro_monthly,
        facts.fact_macro_quarterly,
    ],
)
def test_strict_load_of_invalid_input_writes_nothing(spark, messy_dir, tmp_path, job):
    with pytest.raises(LoadRefused):
        job(spark, messy_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.rglob("*.parquet"))


def test_strict_load_of_valid_input_is_written_and_not_overwritten(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[monthly_row("A", "2026-07-31")],
    )
    for job in [staging.stage_bank_monthly, facts.fact_bank_monthly]:
        assert job(spark, data_dir, f"{tmp_path}/warehouse", strict=True).count() == 1
        with pytest.raises(FileExistsError):
            job(spark, data_dir, f"{tmp_path}/warehouse")


def test_strict_fact_load_rejects_duplicate_key_from_duplicate_mapping_row(
    spark, tmp_path
):
    rows = [monthly_row("A", "2026-07-31")]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A", "A"), raw_bank_monthly=rows
    )
    with pytest.raises(LoadRefused, match="SUPERSEDED"):
        facts.fact_bank_monthly(spark, data_dir, strict=True)


def test_malformed_rows_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [
        monthly_row("A", "2026-04-30", loans=None),
        monthly_row("A", "2026-05-31", loans=" "),
        monthly_row("A", "2026-06-30", loans="1,204.5"),
        monthly_row("A", "2026-07-31", period="Jul-26"),
        monthly_row("UNMAPPED", "2026-07-31", loans="n/a"),
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A"), raw_bank_monthly=rows
    )
    staged_df = staging.stage_bank_monthly(spark, data_dir, str(tmp_path))
    assert staged_df.select("report_date", "loans_million").collect() == [
        (date(2026, 4, 30), None)
    ]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/staging/stage_bank_monthly/{QUARANTINE_PATH}"
    )
    assert set(quarantine_df.select("period", "loans", "reason").collect()) == {
        (serial("2026-05-31"), " ", "BAD_NUMBER"),
        (serial("2026-06-30"), "1,204.5", "BAD_NUMBER"),
        ("Jul-26", "100", "INVALID_DATE"),
    }


def test_every_staged_row_is_loaded_or_quarantined(spark, tmp_path):
    rows = [
        monthly_row("A", "2026-07-31", "2026-08-02", assets="2"),
        monthly_row("A", "2026-07-31", "2026-08-01", assets="1"),
        monthly_row("A", "2026-07-31", "2026-08-03", assets="3", loans=None),
        monthly_row("A", "2026-07-15", "2026-08-04", assets="4"),
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A"), raw_bank_monthly=rows
    )
    assert [
        row.assets_million
        for row in facts.fact_bank_monthly(spark, data_dir, str(tmp_path)).collect()
    ] == [2]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/fact_bank_monthly/{QUARANTINE_PATH}"
    )
    assert sorted(quarantine_df.select("assets_million", "reason").collect()) == [
        (1, "SUPERSEDED"),
        (3, "MISSING_VALUE"),
        (4, "NOT_PERIOD_END"),
    ]


def test_fact_load_from_raw_quarantines_malformed_row(spark, tmp_path):
    rows = [monthly_row("A", "2026-06-30"), monthly_row("A", "2026-07-31", loans="n/a")]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A"), raw_bank_monthly=rows
    )
    with pytest.raises(LoadRefused, match="BAD_NUMBER"):
        facts.fact_bank_monthly(spark, data_dir, str(tmp_path), strict=True)
    assert facts.fact_bank_monthly(spark, data_dir, str(tmp_path)).count() == 1
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/fact_bank_monthly/{QUARANTINE_PATH}"
    )
    assert quarantine_df.select("bank_code", "raw_text.loans", "reason").collect() == [
        ("A", "n/a", "BAD_NUMBER")
    ]


def test_macro_monthly_requires_one_complete_rate_row_and_allows_missing_prices(
    spark, tmp_path
):
    months = ["2026-01-31", "2026-02-28", "2026-03-31", "2026-04-30", "2026-05-31"]
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[monthly_row("A", month) for month in months],
        raw_rates=[
            rate_row(months[0]),
            *[rate_row(months[2])] * 2,
            rate_row(months[3], bill=""),
            rate_row(months[4]),
        ],
        raw_cpi_monthly=[{"period_raw": serial("2026-05-01"), "index_all": "100"}] * 2,
    )
    fact_df = facts.fact_macro_monthly(spark, data_dir, str(tmp_path))
    assert fact_df.collect() == [(date(2026, 1, 31), 1, 1, 1, None, None, None)]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/fact_macro_monthly/{QUARANTINE_PATH}"
    ).orderBy("report_date")
    expected_reasons = [
        "NO_RATE_ROW",
        "REPEATED_RATE_ROW",
        "MISSING_RATE",
        "REPEATED_PRICE_ROW",
    ]
    assert [row.reason for row in quarantine_df.collect()] == expected_reasons


def test_only_complete_quarters_are_averaged(spark, tmp_path):
    rate_rows = [
        rate_row("2025-01-31", "1", "-1"),
        rate_row("2025-02-28", "2", "-2"),
        rate_row("2025-03-31", "2", "-2", None),
        *[rate_row("2025-04-30"), rate_row("2025-06-30")],
        *[rate_row("2025-07-31"), rate_row("2025-07-31"), rate_row("2025-09-30")],
        *[rate_row("2025-10-31"), rate_row("2025-11-15"), rate_row("2025-12-31")],
    ]
    raw_df = spark.read.parquet(
        f"{write_tables(tmp_path, raw_rates=rate_rows)}/raw_rates.parquet"
    )
    assert sorted(
        facts.quarterly_rate_means(staging.type_rates(raw_df).accepted).collect()
    ) == [
        (date(2025, 3, 31), Decimal("1.666667"), Decimal("-1.666667"), None),
        (date(2025, 6, 30), None, None, None),
        (date(2025, 9, 30), None, None, None),
        (date(2025, 12, 31), None, None, None),
    ]


def test_dim_date_writes_calendar_audit_and_uncovered_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[
            monthly_row("A", day) for day in ["2012-12-31", "2012-12-31", "2013-01-31"]
        ],
        raw_bank_quarterly=[quarterly_row("A", "2027-03-31")],
    )
    assert facts.dim_date(spark, data_dir, str(tmp_path)).count() == 5113
    audit_rows = spark.read.parquet(f"{tmp_path}/reports/calendar_audit").collect()
    counts = {
        row.check_name: row.actual_count for row in audit_rows if row.actual_count
    }
    assert counts == {"month_end_rows": 168, "quarter_end_rows": 56, "leap_day_rows": 3}
    assert sorted(
        spark.read.parquet(f"{tmp_path}/reports/uncovered_dates").collect()
    ) == [
        ("monthly", date(2012, 12, 31), 2),
        ("quarterly", date(2027, 3, 31), 1),
    ]


def test_calendar_audit_detects_each_kind_of_corruption(spark):
    release = replace(
        RELEASE, calendar_start=date(2024, 1, 1), calendar_end=date(2024, 6, 30)
    )
    date_col = F.col("calendar_date")
    calendar_df = facts.build_calendar(spark, release)
    invalid_values = {
        "month_number": 9,
        "month_name": "Mai",
        "year_month_sort": 1,
        "month_end_date": date_col,
        "is_month_end": True,
    }
    is_target_date = date_col == date(2024, 5, 5)
    corrupted_df = (
        calendar_df.union(calendar_df.filter(date_col == date(2024, 4, 2)))
        .filter(~date_col.isin(date(2024, 2, 29), date(2024, 6, 30)))
        .withColumns(
            {
                name: F.when(is_target_date, value).otherwise(F.col(name))
                for name, value in invalid_values.items()
            }
        )
        .withColumn(
            "year_quarter", F.when(date_col != date(2024, 1, 9), F.col("year_quarter"))
        )
    )
    assert Counter(
        row.status for row in facts.validate_calendar(calendar_df, release).collect()
    ) == {"PASS": 13}
    passed_df = facts.validate_calendar(corrupted_df, release).filter(
        F.col("status") == "PASS"
    )
    assert passed_df.isEmpty()
